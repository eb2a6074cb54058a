"""From raw documents to a training stream of token ids.

STAGES are applied in order. Each takes (spark, docs, folder), where docs are
the documents that its predecessor kept, and gives the documents it keeps; the
last gives the digests of the written token stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.decontamination import drop_leaks
from subsight.llm.mixing import sample_mix
from subsight.llm.near_duplicates import drop_near_duplicates
from subsight.llm.quality_classifier import fit_quality_model, score_quality
from subsight.llm.token_blocks import token_corpus
from subsight.session import materialize
from subsight.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier accepts, trained on the labels table.

    A null text counts as an empty one. Without documents of both labels there
    is nothing to learn from, and all documents stay.
    """
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    if not model.feature_value.any():
        return docs
    own = {c: f"_own_{c}" for c in docs.columns if c in ("score", "predicted")}
    good = score_quality(docs.withColumnsRenamed(own), model).where("predicted = 1")
    return good.select(*(F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; texts without words are one group."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark table; those without words always stay."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def keep_target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which small sources, languages and topics weigh more; a missing one is a class of its own."""
    return sample_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids to the shared folder; a null text has its end id only. Gives a digest for each document."""
    return token_corpus(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("mixing", keep_target_mix),
    ("token blocks", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each stage's result written before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Sampling a corpus to target shares of source, language and topic.

Tokens are counted in cells, one for each combination of the three. Iterative
proportional fitting rakes the cells' weights until their sums meet the target
shares along every dimension, and each document is kept with a probability in
proportion to its cell's weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.words import Words, pieces
from subsight.session import materialize
from subsight.tables import read_table

DIMENSIONS = ("source", "lang", "topic")
#: Classes with a smaller share of the tokens are raked together, which bounds the number of cells.
SMALLEST_SHARE = 2e-3
POOLED, MISSING = "(other)", "(none)"
#: Topics are told apart by this many random splits of the vocabulary.
TOPIC_SPLITS = 3


def with_topic(docs: DataFrame) -> DataFrame:
    """Add n_tokens (words) and topic to every document, from its whole text.

    The topic is a locality-sensitive hash of the vocabulary: each of a few
    random splits of all words of six bytes or more tells on which side most of
    the text's words lie, so texts that share words tend to share topics.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = Words(piece.column("text"))
            long = np.flatnonzero(words.end - words.start >= 6)
            hashes, text = words.hashes()[long], words.text_index()[long]
            topic = np.zeros(piece.num_rows, np.int64)
            for split in range(TOPIC_SPLITS):
                side = ((hashes >> np.uint64(split)) & np.uint64(1)).astype(np.float64) - 0.5
                topic |= (np.bincount(text, side, piece.num_rows) > 0).astype(np.int64) << split
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(words.counts.astype(np.int64)), pa.array([f"topic{t}" for t in topic], pa.string())],
                [*piece.schema.names, "n_tokens", "topic"])

    docs = docs.drop("n_tokens", "topic")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(measure, f"{types}{', ' if types else ''}n_tokens long, topic string")


def rake(cells: pd.DataFrame, targets: dict[str, dict[str, float]], rounds: int = 500, tolerance: float = 1e-6) -> np.ndarray:
    """Weight of each cell (columns of ``targets`` and tokens) that meets every target share of weighted tokens.

    A class without a target gets weight 0. Where targets contradict each other
    the last round's weights stand.
    """
    tokens = cells["tokens"].to_numpy(np.float64)
    weight = np.ones(len(cells))
    margins = []
    for name, target in targets.items():
        codes, classes = pd.factorize(cells[name])
        margins.append((codes, np.array([target.get(c, 0.0) for c in classes])))
    for _ in range(rounds):
        off = 0.0
        for codes, goal in margins:
            mass = np.bincount(codes, weight * tokens, len(goal))
            mass = mass / max(mass.sum(), 1e-300)
            factor = np.divide(goal, mass, out=np.zeros_like(goal), where=mass > 0)
            off = max(off, float(np.abs(goal - mass)[mass > 0].max(initial=0)))
            weight = weight * factor[codes]
        if off < tolerance:
            break
    return weight


def _classes(cells: DataFrame, targets: dict[str, dict[str, float]], power: float = 0.7) -> DataFrame:
    """Every class with its target share, the name it is raked under, and its part in that.

    Dimensions without ``targets`` aim at shares flattened by ``power``, so
    small classes gain against large ones. A class is raked on its own if it is
    large or has a target of its own, else together with the other small ones
    of its dimension. ``part`` then corrects the common weight, so that each
    small class gets its own target's share of it.
    """
    spark = cells.sparkSession
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("dimension"), F.col(c).alias("class")) for c in DIMENSIONS)))
    tokens = cells.where("tokens > 0").select("tokens", each.alias("in")).groupBy("in.dimension", "in.class").agg(F.sum("tokens").alias("tokens"))
    given = spark.createDataFrame([(c, name, float(share)) for c in DIMENSIONS for name, share in (targets.get(c) or {}).items()],
                                  "dimension string, class string, given double")
    own = F.col("dimension").isin([c for c in DIMENSIONS if targets.get(c)])
    classes = materialize(tokens.join(given, ["dimension", "class"], "left").withColumn(
        "goal", F.when(own, F.coalesce("given", F.lit(0.0))).otherwise(F.pow("tokens", F.lit(power)))), "classes")
    sums = classes.groupBy("dimension").agg(F.sum("tokens").alias("all_tokens"), F.sum("goal").alias("all_goals"))
    classes = classes.join(F.broadcast(sums), "dimension").select("dimension", "class", "tokens", F.try_divide("goal", "all_goals").alias("goal"), F.when(
        F.col("given").isNotNull() | (F.col("tokens") >= SMALLEST_SHARE * F.col("all_tokens")), F.col("class")).otherwise(POOLED).alias("pool"))
    pools = classes.groupBy("dimension", "pool").agg(F.sum("goal").alias("pool_goal"), F.sum("tokens").alias("pool_tokens"))
    part = F.coalesce(F.try_divide(F.col("goal") * F.col("pool_tokens"), F.col("pool_goal") * F.col("tokens")), F.lit(0.0))
    return materialize(classes.join(pools, ["dimension", "pool"]).withColumn("part", part), "class-targets")


def cell_probabilities(measured: DataFrame, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """For every combination of classes in ``measured``, the probability with which to keep its documents.

    Without ``targets`` each dimension aims at its own flattened shares.
    """
    names = [F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in DIMENSIONS]
    cells = materialize(measured.select(*names, "n_tokens").groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    classes = _classes(cells, targets or {})
    pooled = cells
    for c in DIMENSIONS:
        pooled = pooled.join(classes.where(F.col("dimension") == c).select(
            F.col("class").alias(c), F.col("pool").alias(f"_{c}"), F.col("part").alias(f"part_{c}")), c)
    pooled = materialize(pooled, "pooled-cells")
    keys = [f"_{c}" for c in DIMENSIONS]
    # At most 1 / SMALLEST_SHARE classes of a dimension are large; the caller names the others that are raked on their own.
    table = pooled.groupBy(*keys).agg(F.sum("tokens").alias("tokens")).toPandas()
    goals: dict[str, dict[str, float]] = {key: {} for key in keys}
    for row in classes.select("dimension", "pool", "pool_goal").distinct().collect():
        goals[f"_{row['dimension']}"][row["pool"]] = row["pool_goal"] or 0.0
    table["weight"] = rake(table, goals)
    weights = measured.sparkSession.createDataFrame(table[[*keys, "weight"]], ", ".join(f"{k} string" for k in keys) + ", weight double")
    weight = F.col("weight") * F.col("part_source") * F.col("part_lang") * F.col("part_topic")
    rates = materialize(pooled.join(weights, keys).select(*DIMENSIONS, F.when(F.col("tokens") > 0, weight).otherwise(0.0).alias("weight")), "rates")
    highest = rates.agg(F.max("weight")).first()[0] or 1.0
    return rates.select(*DIMENSIONS, (F.col("weight") / highest).alias("probability"))


def _decide(measured: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """Add probability and sampled to each row."""
    on = [F.coalesce(measured[c].cast("string"), F.lit(MISSING)) == rates[c] for c in DIMENSIONS]
    draw = F.pmod(F.xxhash64(measured["doc_id"], F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return measured.join(rates, on, "left").select(
        *(measured[c] for c in measured.columns), F.coalesce(rates["probability"], F.lit(0.0)).alias("probability"),
        (draw < F.coalesce(rates["probability"], F.lit(0.0))).alias("sampled"))


def mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, seed: int = 11) -> DataFrame:
    """Decide for every document whether the mixed corpus holds it.

    Returns doc_id, source, lang, topic, n_tokens, probability and sampled. The
    best-represented need is met in full (probability 1), so this is the largest
    sample with the target shares that repeats no document. Texts without words
    carry no tokens and take their cell's probability. A missing source or lang
    is a class of its own. The draw depends on doc_id and ``seed`` alone.
    """
    measured = materialize(with_topic(docs.select("doc_id", "source", "lang", "text")).drop("text"), "measured")
    return _decide(measured, cell_probabilities(measured, targets), seed).select(
        "doc_id", *DIMENSIONS, "n_tokens", "probability", "sampled")


def sample_mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, seed: int = 11) -> DataFrame:
    """The documents of the mixed corpus, with all their columns, whatever their names.

    Nulls and texts without words are treated as by :func:`mix`. Rows that
    repeat a doc_id stay or go together if they are in the same cell.
    """
    measured = materialize(with_topic(docs.select("source", "lang", "text")).drop("text"), "measured")
    own = {c: f"_own_{c}" for c in docs.columns if c in ("n_tokens", "topic", "probability", "sampled")}
    chosen = _decide(with_topic(docs.withColumnsRenamed(own)), cell_probabilities(measured, targets), seed).where("sampled")
    return chosen.select(*(F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns))


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Mixing decisions for the documents table."""
    return mix(read_table(spark, folder, "documents"))

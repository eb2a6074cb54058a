"""Words of a corpus grouped with their more frequent spelling.

Two words are near if one inserted, deleted or replaced character separates
them. All such pairs are found exactly with a dictionary of trie nodes: the
words' prefixes are the nodes of one trie, their suffixes those of another, and
both are numbered. A word is then a pair (prefix node, suffix node) at each
place where it can be cut. Leaving out the character behind a cut gives another
pair. Equal pairs among the latter differ in one replaced character; a pair of
the former that equals one of the latter lacks one character of the other word.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight import session
from subsight.llm.words import pieces
from subsight.tables import read_table

#: Letters of a word after A-Z were lower-cased.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: One in so many occurrences loses a character.
MISSPELT = 97


def misspell(doc_id: int | None, counts: dict[str, int], every: int = MISSPELT) -> Iterator[tuple[str, int]]:
    """The words of a document, of which about one in ``every`` lacks a character, the same one each time."""
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word, count in counts.items():
        draw = zlib.crc32(word.encode(), start)
        if draw % every == 0:
            at = draw % len(word)
            word = word[:at] + word[at + 1:]
        yield word, count


def count_words(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """(word, n) of all words with ``shortest`` characters and ``fewest`` occurrences in the whole texts.

    Typing errors are simulated, see :func:`misspell`. A null text has no
    words. Counts are added up for each piece of the corpus before they are
    shuffled, so a very frequent word is no hot key.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            total: Counter[str] = Counter()
            for doc_id, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                lowered = (text or "").encode().lower().decode()
                for word, n in misspell(doc_id, Counter(LETTERS.findall(lowered))):
                    if len(word) >= shortest:
                        total[word] += n
            yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _number(paths: DataFrame, name: str) -> DataFrame:
    """Every distinct path of a trie with a number for its node."""
    nodes = paths.select(name).distinct().withColumn(f"{name}_node", F.monotonically_increasing_id())
    return session.materialize(nodes, f"{name}-nodes")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of distinct words that differ by exactly one inserted, deleted or replaced character.

    Each pair is given in both directions, once. ``words`` has a column
    ``word``; nulls and repeats in it are ignored.
    """
    words = words.select("word").where("word IS NOT NULL").distinct()
    at = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    cuts = session.materialize(words.select("word", at).select(
        "word", F.expr("left(word, at)").alias("prefix"), F.expr("substring(word, at + 1)").alias("suffix"),
        F.expr("IF(at < length(word), substring(word, at + 2), NULL)").alias("rest")), "cuts")
    prefixes, suffixes = _number(cuts, "prefix"), _number(cuts, "suffix")
    rests = suffixes.select(F.col("suffix").alias("rest"), F.col("suffix_node").alias("rest_node"))
    pairs = session.materialize(cuts.join(prefixes, "prefix").join(suffixes, "suffix").join(rests, "rest", "left").select(
        "word", "prefix_node", "suffix_node", "rest_node"), "node-pairs")
    without = pairs.where("rest_node IS NOT NULL").select("prefix_node", F.col("rest_node").alias("node"), "word")
    whole = pairs.select("prefix_node", F.col("suffix_node").alias("node"), "word")
    other = without.withColumnRenamed("word", "near")
    replaced = without.join(other, ["prefix_node", "node"]).where("word <> near").select("word", "near")
    shorter = whole.join(other, ["prefix_node", "node"]).select("word", "near")
    longer = shorter.select(F.col("near").alias("word"), F.col("word").alias("near"))
    # Doubled letters let a word lack the same character in two places.
    return replaced.union(shorter).union(longer).distinct()


def follow(links: DataFrame, steps: int) -> DataFrame:
    """(word, root): where each word's chain of ``links`` (word, form) ends; chains have at most ``steps`` links."""
    roots = links.select("word", F.col("form").alias("root"))
    for _ in range(max(steps - 1, 0).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = session.materialize(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")
    return roots


def group_spellings(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """One row for each word: its usual form, and the root that the forms lead to.

    The form is the most frequent near word (of ties the first in code-point
    order) if it occurs at least twice as often, else null. n_near is the
    number of near words and form_n how often the form occurs.
    """
    session.allow_skew_splits(docs.sparkSession)
    words = session.materialize(count_words(docs, shortest, fewest), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("_best"))
    usual = F.coalesce(-F.col("_best.rank") >= 2 * F.col("n"), F.lit(False))
    rows = session.materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("_best.near")).alias("form"), F.when(usual, -F.col("_best.rank")).alias("form_n")), "forms")
    # Along a chain the counts double at least, which bounds its length.
    largest = rows.agg(F.max("n")).first()[0] or 1
    roots = follow(rows.where("form IS NOT NULL"), int(largest).bit_length())
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants in the documents table."""
    return group_spellings(read_table(spark, folder, "documents"))

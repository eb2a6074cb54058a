"""Near-duplicate documents by ProbMinHash.

A text is its five-word shingles, each weighted by how often it occurs (with
falling returns). Every shingle sends exponentially spaced arrivals to the slots
of a signature, at a rate equal to its weight; a slot keeps its earliest. Two
texts then agree in a slot with a probability equal to their probability
Jaccard similarity. A shingle stops as soon as its next arrival is later than
every slot's, so most send one arrival only.

Texts that agree in all slots of a band meet in a bucket. First each is compared
with one leader of its bucket, a different one in every band, which joins nearly
all that belong together at a cost linear in the bucket. Then only texts that
are still outside the largest group of a bucket are compared with the members of
its other groups, so no link between groups is lost. Sketches of 1,024 bits tell
within that join which of them are too far apart; the others' texts are compared
exactly, as all before, on the whole sets of shingles. Groups are the connected
components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.operators.components import components
from subsight.llm.words import Words, mix, pieces, span_hashes
from subsight.session import materialize
from subsight.tables import read_table

SHINGLE_WORDS = 5
#: 24 bands of 4 slots: a pair of similarity 0.8 shares no band in 1 of 300,000 cases.
BANDS, ROWS = 24, 4
#: 64-bit parts of a sketch.
SKETCH = [f"bits{i}" for i in range(16)]


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of the texts: hash, text, and number of occurrences.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = Words(texts)
    hashes = words.hashes()
    at = words.windows(SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    shingle = np.concatenate([span_hashes(hashes, at, at + SHINGLE_WORDS),
                              span_hashes(hashes, words.first[short], words.first[short + 1])])
    text = np.concatenate([words.text_index()[at], short])
    _, where, count = np.unique(mix(shingle + text.astype(np.uint64)), return_index=True, return_counts=True)
    return shingle[where], text[where], count


def signatures(texts: pa.Array, slots: int = BANDS * ROWS, weighted: bool = True) -> np.ndarray:
    """ProbMinHash signature of each text; slots of a text without words are 0.

    Unweighted, two texts agree in a slot with a probability equal to the
    Jaccard similarity of their shingle sets.
    """
    shingle, text, count = _shingles(texts)
    weight = 1 + np.log(count) if weighted else np.ones(len(count))
    earliest = np.full(len(texts) * slots, np.inf)
    winner = np.zeros(len(texts) * slots, dtype=np.uint64)
    time, turn = np.zeros(len(shingle)), 0
    while len(shingle):
        turn += 1
        draw = mix(shingle + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / weight
        slot = text * slots + (mix(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = earliest[slot] == time
        winner[slot[won]] = shingle[won]
        going = time < earliest.reshape(-1, slots).max(axis=1)[text]
        shingle, text, weight, time = shingle[going], text[going], weight[going], time[going]
    return winner.reshape(-1, slots)


def sketches(texts: pa.Array, at_once: int = 1024) -> np.ndarray:
    """One random bit for each slot of an unweighted signature, in 64-bit parts: equal slots have equal bits."""
    slots = 64 * len(SKETCH)
    parts = [np.zeros((0, len(SKETCH)), np.int64)]
    for low in range(0, len(texts), at_once):
        bits = mix(signatures(texts.slice(low, at_once), slots, weighted=False) + mix(np.arange(slots, dtype=np.uint64))) & np.uint64(1)
        parts.append(np.packbits(bits.astype(np.uint8), axis=1).view(np.int64))
    return np.concatenate(parts)


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Jaccard similarity of the shingle sets of each pair of texts (0 where both are empty)."""
    sets = []
    for texts in (left, right):
        shingle, text, _ = _shingles(texts)
        sets.append((mix(shingle + text.astype(np.uint64)), text))
    (a, text_a), (b, text_b) = sets
    shared = np.bincount(text_a[np.isin(a, b, assume_unique=True)], minlength=len(left))
    total = np.bincount(text_a, minlength=len(left)) + np.bincount(text_b, minlength=len(left)) - shared
    return shared / np.maximum(total, 1)


def text_key(column: str = "text") -> Column:
    """Identity of a text: rows with equal texts are one node of the graph, as are all without a word."""
    return F.xxhash64(F.when(F.btrim(column, F.lit("\t\n\x0b\f\r ")) == "", "").otherwise(F.coalesce(column, F.lit(""))))


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents whose texts are equal or share ``threshold`` of their five-word shingles.

    Returns doc_id, text_key, group_id (the smallest doc_id of its group),
    group_size and kept (true for the row that stands for its group), one row
    for each input row. Texts without words are copies of each other. Rows
    without a doc_id stand for a group only where no other row does. Rows that
    repeat both doc_id and text are treated alike. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", text_key().alias("text_key"))

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            slots = signatures(piece.column("text"))
            some = np.flatnonzero(slots.any(axis=1))
            flat = slots[some].reshape(-1)
            at = np.arange(0, len(flat), ROWS)
            band = np.tile(np.arange(BANDS, dtype=np.uint64), len(some))
            bucket = mix(span_hashes(flat, at, at + ROWS) + band)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.view(np.int64)), piece.column("text_key").take(pa.array(np.repeat(some, BANDS)))],
                ["bucket", "node"])

    members = materialize(docs.mapInArrow(buckets, "bucket long, node long").distinct(), "buckets")
    leaders = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min_by("node", F.xxhash64("bucket", "node")).alias("leader")).where("size > 1")
    members = materialize(members.join(leaders, "bucket").select("bucket", "node", "leader"), "shared-buckets")
    texts = materialize(docs.select("text_key", "text").join(
        members.select(F.col("node").alias("text_key")).distinct(), "text_key", "left_semi").dropDuplicates(["text_key"]), "texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            alike = pa.array(similarity(piece.column("text"), piece.column("other")) >= threshold)
            yield piece.select(["a", "b"]).filter(alike)

    def linked(met: DataFrame) -> DataFrame:
        pairs = met.where("node <> other").select(
            F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        return materialize(
            pairs.join(texts.withColumnRenamed("text_key", "a"), "a")
            .join(texts.select(F.col("text_key").alias("b"), F.col("text").alias("other")), "b")
            .select("a", "b", "text", "other").mapInArrow(compare, "a long, b long"), "alike")

    links = linked(members.select("node", F.col("leader").alias("other")))
    # Members that their buckets' leaders left outside the largest group there meet everyone of another group.
    roots = components(links)
    placed = materialize(members.select("bucket", "node").join(roots, "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("root")), "placed")
    largest = (placed.groupBy("bucket", "root").count().groupBy("bucket")
               .agg(F.count("*").alias("groups"), F.max_by("root", F.struct("count", "root")).alias("main")).where("groups > 1"))
    split = placed.join(largest, "bucket")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(c) for c in ("text_key", "root", "buckets", "mains")), *map(pa.array, sketches(piece.column("text")).T)],
                ["node", "root", "buckets", "mains", *SKETCH])

    # A text is in one bucket a band at most, so these lists are short. They travel with the text and need no join back.
    own = split.groupBy(F.col("node").alias("text_key"), "root").agg(F.collect_list(F.struct("bucket", "main")).alias("places"))
    sketched = texts.join(own, "text_key").select(
        "text_key", "text", "root", F.col("places.bucket").alias("buckets"), F.col("places.main").alias("mains")).mapInArrow(
        sketch, "node long, root long, buckets array<long>, mains array<long>, " + ", ".join(f"{part} long" for part in SKETCH))
    split = materialize(sketched.selectExpr("node", "root", "buckets", *SKETCH, "inline(arrays_zip(buckets, mains)) AS (bucket, main)"),
                        "split-buckets")
    strays = split.where("root <> main").select(
        "bucket", F.col("node").alias("other"), F.col("root").alias("other_root"), F.col("buckets").alias("other_buckets"),
        *(F.col(part).alias(f"other_{part}") for part in SKETCH))
    # Half of the unequal slots differ in their bit. Four deviations more than expected at the threshold are let through.
    expected = 32 * len(SKETCH) * (1 - threshold)
    differing = " + ".join(f"bit_count({part} ^ other_{part})" for part in SKETCH)
    # Of all buckets that two texts share, only the first lets them meet, and two strays meet once.
    more = linked(split.join(strays, "bucket").where(
        f"root <> other_root AND (root = main OR node < other) AND {differing} <= {expected + 4 * expected**0.5} "
        "AND array_min(array_intersect(buckets, other_buckets)) = bucket").select("node", "other"))
    if not more.isEmpty():
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    rows = materialize(docs.select("doc_id", "text_key").join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
                       .select("doc_id", "text_key", F.coalesce("root", "text_key").alias("root")), "grouped")
    groups = rows.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"),
                                      F.min(F.struct("doc_id", "text_key")).alias("first"),
                                      F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))).alias("named"))
    chosen = F.coalesce("named", "first")
    return rows.join(groups, "root").select(
        "doc_id", "text_key", "group_id", "group_size",
        F.struct("doc_id", "text_key").eqNullSafe(chosen).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: one of each group stays, with all its columns."""
    kept = near_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]) & (text_key() == kept["_key"]), "left_semi")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))

"""Language-model scores from a log-frequency Bloom filter.

The model knows exact counts of single words and quantised counts of all word
pairs. A pair seen c times is stored once for every level up to 1 + log(c), each
level under its own hashes, so a reader finds the count by probing level after
level until a probe misses. Spark builds the filter in slices, as many as the
corpus needs.

What is broadcast at a time is bounded, and nothing is lost for it. Texts are
scored in passes, each with the slices that fit ``PASS_BYTES``, and what the
passes add to a text's score is summed. The most frequent words are broadcast;
the exact counts of all others come from a join with the full table of counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.words import Words, mix, pieces
from subsight.session import materialize
from subsight.tables import read_table

#: Ratio between the counts of two neighbouring levels.
LEVEL_BASE = 1.5
#: Hashes of each level, and filter bits for each stored level.
PROBES, BITS = 4, 10
#: Weight of the pair estimate against the single-word estimate.
PAIR_WEIGHT = 0.6
#: Training tokens whose pairs are counted together in one group.
SLICE_TOKENS = 4_000_000
#: Bytes of the filter that are broadcast for one pass over the texts.
PASS_BYTES = 128 << 20

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_END = np.uint64(0x5BD1E995A0761D65)
#: Count that a level stands for: the geometric mean of the smallest and largest it holds (level 0: none).
_LEVEL_COUNT = np.array([0.0, *(math.sqrt(math.ceil(LEVEL_BASE**i) * (math.ceil(LEVEL_BASE ** (i + 1)) - 1)) for i in range(64))])


@dataclass
class LanguageModel:
    """Counts of a training corpus: the full tables, and the words that are broadcast."""

    counts: DataFrame  #: word (hash), count
    tokens: int
    distinct: int
    floor: int  #: all words at least this frequent are held below
    words: np.ndarray
    word_counts: np.ndarray
    slices: DataFrame  #: slice of the pair filter, bits
    slice_bytes: np.ndarray


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (each text's lower-cased words, then its end) and how many each text has."""
    words = Words(texts)
    sizes = words.counts + 1
    out = np.full(int(sizes.sum()), _END)
    out[np.arange(len(words)) + words.text_index()] = words.hashes(_LOWER)
    return out, sizes


def _sum_equal(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts[:0]


def _accumulate(parts: Iterator[np.ndarray], limit: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts of the values in ``parts``, added up for as many parts as stay under ``limit`` distinct values."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for part in parts:
        more, seen = np.unique(part, return_counts=True)
        keys, counts = _sum_equal(np.concatenate([keys, more]), np.concatenate([counts, seen]))
        if len(keys) > limit:
            yield keys, counts
            keys, counts = keys[:0], counts[:0]
    if len(keys):
        yield keys, counts


def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text begins after an end."""
    return mix(np.concatenate([[_END], tokens[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _probe(keys: np.ndarray, level: int, sizes: np.ndarray) -> np.ndarray:
    """Bits of each key at one level, within its slice of the given number of bits."""
    h = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) % sizes for i in range(PROBES)]).astype(np.int64)


def fit_language_model(docs: DataFrame, max_entries: int = 4_000_000) -> LanguageModel:
    """Count words and word pairs of every whole text in ``docs`` (column text; null: an empty text).

    About ``max_entries`` words at most are held for broadcasting, which has no effect on scores.
    """
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _accumulate(_tokens(x.column("text"))[0] for x in pieces(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "count"])

    counts = materialize(docs.select("text").mapInArrow(count_words, "word long, count long")
                         .groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # At most tokens / highest words are as frequent as the highest floor.
    highest = max(1, math.ceil(tokens / max_entries))
    frequent = dict(counts.groupBy(F.least("count", F.lit(highest)).alias("count")).agg(F.count("*")).collect())
    floor, entries = highest, frequent.get(highest, 0)
    while floor > 1 and entries + frequent.get(floor - 1, 0) <= max_entries:
        floor -= 1
        entries += frequent.get(floor, 0)
    held = counts.where((F.col("count") >= floor) | (F.col("word") == int(_END.view(np.int64)))).toArrow()
    words = held.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, word_counts = words[order], held.column("count").to_numpy()[order]
    slice_bits = max(4, math.ceil(math.log2(max(1, tokens / SLICE_TOKENS))))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = np.uint64(32 - slice_bits)
        for keys, seen in _accumulate(_pairs(_tokens(x.column("text"))[0]) >> short for x in pieces(batches)):
            cuts = np.searchsorted(keys, np.arange(2**slice_bits + 1, dtype=np.uint64) << np.uint64(32))
            for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if b > a:
                    yield pa.RecordBatch.from_pydict({
                        "slice": pa.array([part], pa.int32()), "keys": [keys[a:b].astype(np.uint32).tobytes()],
                        "seen": [np.minimum(seen[a:b], 2**32 - 1).astype(np.uint32).tobytes()]})

    def build_slice(group: pa.Table) -> pa.Table:
        keys, seen = (np.frombuffer(b"".join(group.column(c).to_pylist()), np.uint32) for c in ("keys", "seen"))
        keys, seen = _sum_equal(keys, seen.astype(np.int64))
        keys = keys.astype(np.uint64)
        levels = 1 + np.floor(np.log(seen) / math.log(LEVEL_BASE)).astype(np.int64)
        size = 64 * max(1, math.ceil(int(levels.sum()) * BITS / 64))
        bits = np.zeros(size, dtype=bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            bits[_probe(keys[levels >= level], level, np.uint64(size))] = True
        return pa.table({"slice": group.column("slice")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    slices = materialize(docs.select("text").mapInArrow(count_pairs, "slice int, keys binary, seen binary")
                         .groupBy("slice").applyInArrow(build_slice, "slice int, bits binary"), "pair-slices")
    slice_bytes = np.zeros(2**slice_bits, np.int64)
    for part, size in slices.select("slice", F.length("bits")).collect():
        slice_bytes[part] = size
    return LanguageModel(counts, int(tokens), int(distinct), floor, words, word_counts, slices, slice_bytes)


def _pair_counts(keys: np.ndarray, slice_bits: int, low: int, slice_start: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Estimated count of each pair (0: not held) in slices from ``low`` on, by probing levels until one misses."""
    part = (keys >> np.uint64(64 - slice_bits)).astype(np.int64) - low
    short = (keys >> np.uint64(32 - slice_bits)) & np.uint64(2**32 - 1)
    start, size = slice_start[part], np.diff(slice_start)[part].astype(np.uint64)
    level = np.zeros(len(keys), dtype=np.int64)
    alive = np.flatnonzero(size)
    while len(alive):
        at = _probe(short[alive], int(level[alive[0]]) + 1, size[alive]) + start[alive]
        alive = alive[((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0)]
        level[alive] += 1
        alive = alive[level[alive] < len(_LEVEL_COUNT) - 1]
    return _LEVEL_COUNT[level]


def _passes(slice_bytes: np.ndarray, pass_bytes: int) -> list[tuple[int, int]]:
    """Runs of slices (first, last exclusive) of at most ``pass_bytes``, or of one slice."""
    runs, low = [], 0
    for high in range(1, len(slice_bytes) + 1):
        if high == len(slice_bytes) or slice_bytes[low : high + 1].sum() > pass_bytes:
            runs.append((low, high))
            low = high
    return runs


def score_texts(docs: DataFrame, model: LanguageModel, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Score every whole text of ``docs``.

    Adds n_tokens, n_known (tokens seen in training), base_score (log10
    probability under single-word counts, half a count added to each) and score
    (log10 probability under the model). A null text is empty and has only its
    end. Other columns pass through, so none may have one of these names.
    """
    spark = docs.sparkSession
    z = math.log10(model.tokens + 0.5 * (model.distinct + 1))
    back_off = math.log10(1 - PAIR_WEIGHT)
    complete, slice_bits = model.floor == 1, len(model.slice_bytes).bit_length() - 1
    kept = [c for c in docs.columns if c != "text"]
    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    runs = _passes(model.slice_bytes, pass_bytes)
    texts = docs.select(*(f"`{c}`" for c in kept), "text", F.monotonically_increasing_id().alias("row_no"))
    if len(runs) > 1:
        # Row numbers must be the same in every pass.
        texts = materialize(texts, "numbered-texts")
    lexicon = spark.sparkContext.broadcast((model.words, model.word_counts))

    def scored_pass(low: int, high: int) -> DataFrame:
        built = dict(model.slices.where(F.col("slice").between(low, high - 1)).collect())
        shared = spark.sparkContext.broadcast((np.cumsum([0, *(8 * model.slice_bytes[low:high])]),
                                               np.frombuffer(b"".join(built.pop(i, b"") for i in range(low, high)), np.uint8)))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (words, counts), (slice_start, bits) = lexicon.value, shared.value
            # The last entry is for words that are not held.
            counts = np.append(counts, 0)
            for piece in pieces(batches):
                stream, sizes = _tokens(piece.column("text"))
                first = np.cumsum(sizes) - sizes
                # Texts repeat their words and pairs: each different one is looked up once.
                different, place = np.unique(stream, return_inverse=True)
                count_of = counts[_find(words, different)][place]
                context_of = np.concatenate([counts[_find(words, np.array([_END]))], count_of[:-1]])
                pairs = _pairs(stream)
                part = pairs >> np.uint64(64 - slice_bits)
                here = np.flatnonzero((part >= low) & (part < high))
                different, place = np.unique(pairs[here], return_inverse=True)
                pair = _pair_counts(different, slice_bits, low, slice_start, bits)[place]
                found, pair = here[pair > 0], pair[pair > 0]
                previous = np.concatenate([[_END], stream[:-1]])[found]
                count, context = count_of[found], context_of[found]
                held = (count > 0) & (context > 0)
                chance = (count[held] + 0.5) / 10**z
                gain = np.log10(PAIR_WEIGHT * np.minimum(1.0, pair[held] / context[held]) / ((1 - PAIR_WEIGHT) * chance) + 1)
                text = np.repeat(np.arange(piece.num_rows), sizes)
                row = {"row_no": piece.column("row_no"), "gain": pa.array(np.bincount(text[found[held]], gain, piece.num_rows), pa.float64())}
                left = np.flatnonzero(~held) if not complete else np.zeros(0, np.int64)
                row["rare_pairs"] = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(found[left], np.append(first, len(stream))), pa.int32()),
                    pa.StructArray.from_arrays(
                        [pa.array(stream[found[left]].view(np.int64)), pa.array(count[left]), pa.array(previous[left].view(np.int64)),
                         pa.array(context[left]), pa.array(pair[left])], ["word", "count", "previous", "context", "pair"]))
                if low == 0:
                    base = np.log10(count_of + 0.5) - z
                    rare = np.flatnonzero(count_of == 0) if not complete else np.zeros(0, np.int64)
                    row |= {c: piece.column(c) for c in kept}
                    row |= {"n_tokens": pa.array(sizes.astype(np.int64)),
                            "held": pa.array(np.add.reduceat(count_of > 0, first, dtype=np.int64)),
                            "held_base": pa.array(np.add.reduceat(base, first)),
                            "held_score": pa.array(np.add.reduceat(base + back_off * (context_of > 0), first)),
                            "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, np.append(first, len(stream))), pa.int32()),
                                                             pa.array(stream[rare].view(np.int64)))}
                yield pa.RecordBatch.from_pydict(row)

        schema = ("row_no long, gain double, "
                  "rare_pairs array<struct<word: long, count: long, previous: long, context: long, pair: double>>")
        if low == 0:
            schema += f", {types}n_tokens long, held long, held_base double, held_score double, rare array<long>"
        result = materialize((texts if low == 0 else texts.select("row_no", "text")).mapInArrow(score, schema), "scored-texts")
        shared.unpersist()
        return result

    scored, *others = [scored_pass(low, high) for low, high in runs]
    nothing = F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base")
    more = [x.select("row_no", *nothing, F.col("gain").alias("value")) for x in others]
    if not complete:
        counts = model.counts.where(F.col("count") < model.floor)
        # Each word is the one before another token once.
        seen = F.log10((F.col("count") + 0.5) / 0.5)
        more.append(scored.select("row_no", F.explode("rare").alias("word")).join(counts, "word").select(
            "row_no", F.lit(1).cast("long").alias("known"), seen.alias("base"), (seen + back_off).alias("value")))
        for x in (scored, *others):
            pairs = x.select("row_no", F.inline("rare_pairs"))
            for word, count in (("word", "count"), ("previous", "context")):
                # Words whose count is known join nothing; their row number spreads them.
                pairs = pairs.withColumn("_key", F.when(F.col(count) == 0, F.col(word)).otherwise(F.col("row_no"))).join(
                    counts.select(F.col("word").alias("_key"), F.col("count").alias("_count")), "_key", "left").withColumn(
                    count, F.when(F.col(count) == 0, F.col("_count")).otherwise(F.col(count))).drop("_key", "_count")
            chance = (F.col("count") + 0.5) / 10**z
            ratio = F.least(F.lit(1.0), F.col("pair") / F.col("context"))
            more.append(pairs.where("count IS NOT NULL AND context IS NOT NULL").select(
                "row_no", *nothing, F.log10(PAIR_WEIGHT * ratio / ((1 - PAIR_WEIGHT) * chance) + 1).alias("value")))
    known, base, value = F.lit(0), F.lit(0.0), F.lit(0.0)
    if more:
        added = reduce(DataFrame.union, more).groupBy("row_no").agg(*(F.sum(c).alias(f"_{c}") for c in ("known", "base", "value")))
        scored = scored.join(added, "row_no", "left")
        known, base, value = (F.coalesce(f"_{c}", F.lit(0)) for c in ("known", "base", "value"))
    return scored.select(
        *(f"`{c}`" for c in kept), "n_tokens", (F.col("held") + known).alias("n_known"),
        (F.col("held_base") + base).alias("base_score"), (F.col("held_score") + F.col("gain") + value).alias("score"))


def score_against_rest(docs: DataFrame, folds: int = 5, fold: int = 1) -> DataFrame:
    """Score all documents with a model of those outside one fold of crc32(doc_id).

    Documents without a doc_id are in no fold and so belong to the training part.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    model = fit_language_model(docs.where("not held_out"))
    return score_texts(docs, model).select("doc_id", "held_out", "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def run_ngram_score(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the documents table, one fifth of it held out from training."""
    return score_against_rest(read_table(spark, folder, "documents"))

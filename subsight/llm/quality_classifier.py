"""A text classifier over learned subword embeddings.

Each word is the mean of the vectors of its hashed features (the word itself
and its character n-grams), a text is the mean of its words, and a softmax over
two classes gives the score. Vectors and output weights are learned by
stochastic gradient descent in numpy on a bounded sample of labelled texts.

Means and the output layer are linear, so after training every feature shrinks
to one number, its share in the difference of the two classes. Scoring a text
then takes the mean of its words' numbers, each worked out once per piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.words import _BYTE_VALUES, Words, mix, pieces, span_hashes
from subsight.tables import read_table

NGRAMS = (3, 4, 5)
BUCKET_BITS = 17
#: Stands in for every word that begins a repeated passage, so that repetition has a vector of its own.
REPEATED = b"\n"
#: Bytes of text scored at once: the work arrays take many times as much memory.
SCORED_BYTES = 1 << 20
_SAMPLE = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("quality", pa.int32())])


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of each word, flat, and where each word's begin (one more for the end)."""
    text = np.frombuffer(b"".join(b"<%b>" % w for w in words), np.uint8)
    size = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    end = np.cumsum(size)
    values = _BYTE_VALUES[text]
    hashes, owners = [span_hashes(values, end - size, end)], [np.arange(len(words))]
    char = np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text))
    owner = np.append(np.repeat(np.arange(len(words)), size)[char[:-1]], -1)
    for n in NGRAMS:
        at = np.flatnonzero(owner[: len(char) - n] == owner[n - 1 : -1]) if len(char) > n else np.zeros(0, np.int64)
        hashes.append(span_hashes(values, char[at], char[at + n]) + np.uint64(n))
        owners.append(owner[at])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    buckets = (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)[order]
    return buckets, np.searchsorted(owner[order], np.arange(len(words) + 1))


def _distinct(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts, the features of the distinct ones, and which distinct word each is."""
    words = Words(texts)
    hashes = words.hashes()
    _, where, which = np.unique(hashes, return_index=True, return_inverse=True)
    which = np.where(_repeats(words, hashes), len(where), which)
    return words, *word_features([*(words.word(i) for i in where), REPEATED]), which


def _repeats(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Whether each word begins three words that the text already held."""
    at = words.windows(3)
    key = mix(span_hashes(hashes, at, at + 3) + words.text_index()[at].astype(np.uint64))
    out = np.zeros(len(words), dtype=bool)
    out[at] = True
    out[at[np.unique(key, return_index=True)[1]]] = False
    return out


@dataclass
class QualityModel:
    feature_value: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; one without words gets that of the bias alone."""
        words, buckets, first, which = _distinct(texts)
        if not len(words):
            value = np.zeros(len(texts))
        else:
            word_value = np.add.reduceat(self.feature_value[buckets], first[:-1]) / np.diff(first)
            total = np.bincount(words.text_index(), word_value[which], len(texts))
            value = total / np.maximum(words.counts, 1)
        return 1 / (1 + np.exp(-np.clip(value + self.bias, -500, 500)))


def train(texts: pa.Array, labels: np.ndarray, size: int = 16, epochs: int = 8, rate: float = 2.0,
          batch: int = 16, seed: int = 1) -> QualityModel:
    """Learn from labelled texts (labels 0 and 1). Without both labels every text scores 0.5."""
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(2**BUCKET_BITS), 0.0)
    # Each text as its distinct buckets with their weights in its mean.
    docs = []
    for i in range(len(texts)):
        words, buckets, first, which = _distinct(texts.slice(i, 1))
        if not len(words):
            docs.append((np.zeros(1, np.int64), np.zeros(1, np.float32)))
            continue
        share = np.bincount(which, minlength=len(first) - 1) / len(words) / np.diff(first)
        bucket, at = np.unique(buckets, return_inverse=True)
        docs.append((bucket.astype(np.int32), np.bincount(at, np.repeat(share, np.diff(first))).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (2**BUCKET_BITS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps = epochs * -(-len(docs) // batch)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for low in range(0, len(docs), batch):
            chosen = order[low : low + batch]
            lr = rate * (1 - step / steps)
            step += 1
            hidden = np.stack([docs[i][1] @ vectors[docs[i][0]] for i in chosen])
            z = hidden @ output + bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(chosen)), labels[chosen]] -= 1
            grads = p @ output.T
            output -= lr / len(chosen) * hidden.T @ p
            bias -= lr / len(chosen) * p.sum(axis=0)
            for i, grad in zip(chosen, grads):
                vectors[docs[i][0]] -= lr * np.outer(docs[i][1], grad)
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000) -> QualityModel:
    """Train on at most ``max_labelled`` documents, drawn by a hash of doc_id from all that have a label of 0 or 1."""
    chosen = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "quality").limit(max_labelled))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=_SAMPLE).sort_by(
            [("doc_id", "ascending"), ("quality", "ascending"), ("text", "ascending")]).combine_chunks()
        texts = rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string())
        model = train(texts, rows.column("quality").to_numpy().astype(np.int64))
        yield pa.RecordBatch.from_pydict({"feature_value": [model.feature_value.astype(np.float64).tobytes()], "bias": [model.bias]})

    # The sample is bounded, so one worker can learn from it.
    model = sample.select("doc_id", "text", F.col("quality").cast("int")).repartition(1).mapInArrow(
        learn, "feature_value binary, bias double").first()
    if model is None:  # no labelled row, hence no partition to learn from
        return train(pa.array([], pa.string()), np.zeros(0, np.int64))
    return QualityModel(np.frombuffer(model.feature_value), model.bias)


def score_quality(docs: DataFrame, model: QualityModel, accept: float = 0.7) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from ``accept`` on) to every document, from its whole text alone.

    A null text counts as an empty one. Other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=SCORED_BYTES):
            value = shared.value.score(piece.column("text"))
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(value), pa.array((value >= accept).astype(np.int32))],
                                             [*piece.schema.names, "score", "predicted"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{types}, score double, predicted int")


def in_held_out_part(parts: int = 4, part: int = 2):
    """Whether crc32(doc_id as text) puts a row into the part kept from training (a missing doc_id never does)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of the held-out quarter."""
    model = fit_quality_model(docs, labels.where(~in_held_out_part()))
    return score_quality(docs.select("doc_id", in_held_out_part().alias("held_out"), "text"), model).drop("text")


def run_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the documents table, learned from the labels table."""
    return classify_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))

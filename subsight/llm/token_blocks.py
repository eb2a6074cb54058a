"""Token ids of a corpus in patched frame-of-reference blocks.

A written corpus is a Parquet dataset whose rows are segments: runs of whole
documents, in document order, with their ids in one binary payload. A payload
cuts its ids into blocks of 128. Each block subtracts its smallest id and packs
the rest at the bit width that a share of its values fits into; the few larger
values are outliers, kept in exception lists. An index holds where every
block's packed bytes and exceptions start, so a reader can decode any run of
blocks alone.

Payload, little-endian: ids (u32), blocks (u32), exceptions (u32); per block
smallest id (u32), packed start (u32), exception start (u32), width (u8); per
exception position in its block (u8) and value above the smallest id (u32);
then the packed bits.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from subsight.llm.words import Words, pieces
from subsight.session import run_dir
from subsight.tables import read_table

BLOCK = 128
#: Share of a block's values that must fit the packed width.
PACKED_SHARE = 0.9
#: A segment is closed once it holds this many ids.
SEGMENT_IDS = 1 << 20

SEGMENT_SCHEMA = ("shard int, offset long, n_ids long, doc_ids array<bigint>, doc_sizes array<int>, payload binary")
_SEGMENT_ARROW = pa.schema([("shard", pa.int32()), ("offset", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int32())),
                            ("payload", pa.binary())])

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


# --- blocks ---------------------------------------------------------------------

def _bit_length(x: np.ndarray) -> np.ndarray:
    return np.frexp(x.astype(np.float64))[1].astype(np.uint8)


def pack(ids: np.ndarray) -> bytes:
    """Encode ids below 2**32 as one payload."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    padded = np.empty(blocks * BLOCK, dtype=np.uint32)
    padded[:n] = ids
    if n:
        padded[n:] = padded[n - 1]
    values = padded.reshape(-1, BLOCK)
    low = values.min(axis=1) if blocks else np.zeros(0, np.uint32)
    values = values - low[:, None]
    rank = int(PACKED_SHARE * (BLOCK - 1))
    width = _bit_length(np.partition(values, rank, axis=1)[:, rank]) if blocks else np.zeros(0, np.uint8)
    block, position = np.nonzero(_bit_length(values) > width[:, None])
    outliers = values[block, position]
    starts = np.zeros(blocks + 1, dtype=np.uint32)
    np.cumsum(width.astype(np.uint32) * (BLOCK // 8), out=starts[1:])
    packed = np.empty(int(starts[-1]), dtype=np.uint8)
    for w in map(int, np.unique(width)):
        if w:
            rows = np.flatnonzero(width == w)
            bits = np.unpackbits(values[rows].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1,
                                 count=w, bitorder="little")
            packed[starts[rows][:, None] + np.arange(w * (BLOCK // 8))] = np.packbits(
                bits, bitorder="little").reshape(len(rows), -1)
    first_outlier = np.searchsorted(block, np.arange(blocks)).astype("<u4")
    head = np.array([n, blocks, len(outliers)], dtype="<u4")
    return b"".join(x.tobytes() for x in (
        head, low.astype("<u4"), starts[:-1].astype("<u4"), first_outlier, width,
        position.astype(np.uint8), outliers.astype("<u4"), packed))


def unpack(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Decode the ids of blocks first to last (exclusive; default: all) of a payload."""
    n, blocks, outliers = (int(x) for x in np.frombuffer(payload, "<u4", 3))
    at = 12
    low, starts, first_outlier = np.frombuffer(payload, "<u4", 3 * blocks, at).reshape(3, blocks)
    at += 12 * blocks
    width = np.frombuffer(payload, np.uint8, blocks, at)
    at += blocks
    position = np.frombuffer(payload, np.uint8, outliers, at)
    at += outliers
    values_above = np.frombuffer(payload, "<u4", outliers, at)
    packed = np.frombuffer(payload, np.uint8, offset=at + 4 * outliers)
    last = blocks if last is None else min(last, blocks)
    out = np.zeros((max(0, last - first), BLOCK), dtype=np.uint32)
    for w in map(int, np.unique(width[first:last])):
        if w:
            rows = np.flatnonzero(width[first:last] == w)
            raw = packed[starts[first:last][rows].astype(np.int64)[:, None] + np.arange(w * (BLOCK // 8))]
            bits = np.unpackbits(raw.reshape(-1), bitorder="little").reshape(-1, w)
            whole = np.zeros((len(bits), 4), dtype=np.uint8)
            whole[:, : -(-w // 8)] = np.packbits(bits, axis=1, bitorder="little")
            out[rows] = whole.view("<u4").reshape(len(rows), BLOCK)
    ends = np.append(first_outlier, outliers)
    a, b = (int(ends[first]), int(ends[last])) if last > first else (0, 0)
    block = np.repeat(np.arange(blocks), np.diff(ends.astype(np.int64)))[a:b] - first
    out[block, position[a:b]] = values_above[a:b]
    out += low[first:last][:, None]
    return out.reshape(-1)[: max(0, min(n, last * BLOCK) - first * BLOCK)]


# --- tokens ---------------------------------------------------------------------

class WordTokens:
    """Token ids of whole texts, encoding each distinct word once.

    The tokenizer splits at white space and punctuation, folds A-Z and works
    on each part alone, so the ids of a text are those of its words in turn; a
    full stop or comma that ends a word is encoded apart. Texts that may hold
    special tokens are encoded whole.
    """

    #: Distinct words remembered by a task.
    REMEMBERED = 3_000_000

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tail_ids = np.zeros(256, dtype=np.uint32)
        for mark in b".,":
            self.tail_ids[mark], = self._encode([chr(mark)])[0]
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: Words, hashes: np.ndarray) -> None:
        unique, where = np.unique(hashes, return_index=True)
        if len(self.known):
            found = self.known[np.minimum(np.searchsorted(self.known, unique), len(self.known) - 1)] == unique
            if len(self.known) + len(unique) > self.REMEMBERED:
                self._forget()
            else:
                unique, where = unique[~found], where[~found]
        new = self._encode([words.word(i).decode("utf-8", "replace") for i in where])
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        flat = np.fromiter((i for ids in new for i in ids), np.uint32, int(sizes.sum()))
        at = len(self.ids) + np.cumsum(sizes) - sizes
        known = np.concatenate([self.known, unique])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.at = np.concatenate([self.at, at])[order]
        self.size = np.concatenate([self.size, sizes])[order]
        self.ids = np.concatenate([self.ids, flat])

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, ``end_id`` after each, and how many each text has."""
        words = Words(texts)
        last, before = words.data[words.end - 1], words.data[np.maximum(words.end - 2, 0)]
        tail = (self.tail_ids[last] > 0) & (words.end - words.start > 1) & _ALNUM[before]
        words.end = words.end - tail
        hashes = words.hashes(_LOWER)
        self._learn(words, hashes)
        entry = np.searchsorted(self.known, hashes)
        body = self.size[entry]
        doc_words = np.zeros(len(words.first) - 1, np.int64)
        total = np.concatenate([[0], np.cumsum(body + tail)])
        doc_words[:] = total[words.first[1:]] - total[words.first[:-1]]
        sizes = doc_words + 1
        out = np.full(int(sizes.sum()), end_id, dtype=np.uint32)
        begin = total[:-1] + words.text_index()
        step = np.arange(int(body.sum())) - np.repeat(np.cumsum(body) - body, body)
        out[np.repeat(begin, body) + step] = self.ids[np.repeat(self.at[entry], body) + step]
        out[(begin + body)[tail]] = self.tail_ids[last[tail]]
        special = [i for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:]))
                   if b"<|" in memoryview(words.data)[a:b].tobytes()] if b"<|" in words.data.tobytes() else []
        if special:
            parts = np.split(out, np.cumsum(sizes)[:-1])
            for i in special:
                text = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes().decode("utf-8", "replace")
                parts[i] = np.array([*self._encode([text])[0], end_id], dtype=np.uint32)
                sizes[i] = len(parts[i])
            out = np.concatenate(parts)
        return out, sizes


def token_segments(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Segments of the documents' ids in ascending doc_id order (null first, ties by text)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, shard, offset = WordTokens(tokenizer_json), TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def segment() -> pa.RecordBatch:
            nonlocal offset
            ids = np.concatenate([x[1] for x in held])
            row = {"shard": shard, "offset": offset, "n_ids": len(ids),
                   "doc_ids": [i for x in held for i in x[0].to_pylist()],
                   "doc_sizes": np.concatenate([x[2] for x in held]), "payload": pack(ids)}
            offset += len(ids)
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENT_ARROW)

        for piece in pieces(batches):
            held.append((piece.column("doc_id"), *tokens(piece.column("text"), end_id)))
            if sum(len(x[1]) for x in held) >= SEGMENT_IDS:
                yield segment()
        if held:
            yield segment()

    # The bounds of the ranges come from a sample on the driver, which must not hold texts.
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(encode, SEGMENT_SCHEMA)


def write_token_blocks(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2) -> None:
    """Encode every document and write its ids, each text followed by ``end_id``, to ``path``.

    A null text is an empty one. Documents of equal doc_id are all kept, in
    order of text. An empty table writes a dataset without segments.
    """
    token_segments(docs, tokenizer_json, end_id).write.option("compression", "none").parquet(path)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a written corpus: where its ids start, how many they are and their CRC-32.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per written part, so the table of their starts is as small as the list of files.
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")
    starts = shards.select("shard", before.alias("shard_start"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = unpack(row.column("payload")[0].as_buffer()).astype("<u4", copy=False)
                sizes = row.column("doc_sizes").flatten().to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                view = memoryview(ids).cast("B")
                crc = [zlib.crc32(view[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [row.column("doc_ids").flatten(), pa.array(ends - sizes + row.column("start")[0].as_py()),
                     pa.array(sizes), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = segments.join(F.broadcast(starts), "shard").select(
        (F.col("shard_start") + F.col("offset")).alias("start"), "doc_ids", "doc_sizes", "payload")
    return rows.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    """The tokenizer definition in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_corpus(docs: DataFrame, tokenizer_json: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the documents' token blocks to the shared folder and return the digests read back from them."""
    path = run_dir(docs.sparkSession, "token-blocks")
    write_token_blocks(docs, path, tokenizer_json or default_tokenizer(), end_id)
    return read_token_digests(docs.sparkSession, path)


def run_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Token blocks of the documents table."""
    return token_corpus(read_table(spark, folder, "documents"))

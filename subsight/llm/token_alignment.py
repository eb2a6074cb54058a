"""How the tokens of one tokenizer correspond to those of another, over a whole corpus.

Both tokenizers cut the same bytes of a text, so two tokens are linked where
their byte ranges overlap. A pair of token ids counts in how many documents it
is linked.

The pairs of all documents are counted outside of memory. Each piece of the
corpus sorts its (pair, document) records, splits them by radix of the first
tokenizer's id and stores each part as a compressed run. Runs of a part are
merged through a heap of their next blocks, which adds up the counts. Merged
pairs stand in order of the first tokenizer's id, so the most frequent partners
of an id are neighbours. Lastly every run passes by its part's counts and gives
back to its documents what their links contribute.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.words import pieces
from subsight.session import materialize
from subsight.tables import read_table

#: Parts into which the pairs are split by the first tokenizer's id.
PARTS = 32
#: Runs that one task merges, or passes by the counts of their part.
RUNS_AT_ONCE = 64
#: Pairs in a compressed block.
BLOCK = 1 << 16

#: Splits a text before byte-level merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space this long is too deep for the fast encoder's pattern matching.
LONG_GAP = re.compile(r"\s{1000}")


class TokenizerPair:
    """A byte-level BPE tokenizer (a) and a SentencePiece model (b), from their files' contents."""

    def __init__(self, a_json: str, b_model: bytes):
        self.a_json, self.b_model = a_json, b_model

    def __getstate__(self):
        return {"a_json": self.a_json, "b_model": self.b_model}

    @cached_property
    def a_bytes(self) -> list[bytes]:
        """The bytes of each id; a vocabulary writes unprintable ones as characters from U+0100 on."""
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        moved = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(moved)}
        vocabulary = json.loads(self.a_json)["model"]["vocab"]
        out = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            out[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        return out

    @cached_property
    def b_bytes(self) -> list[bytes]:
        pieces_ = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces_)]

    @cached_property
    def _b(self):
        from sentencepiece import SentencePieceProcessor
        return SentencePieceProcessor(model_proto=self.b_model)

    @cached_property
    def _a_exact(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(self.a_json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _a_fast(self):
        """The same merges in a faster encoder, which needs ids in the order of the merges."""
        import tiktoken
        model = json.loads(self.a_json)["model"]
        merged = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
        if any(model["vocab"][token] != 256 + i for i, token in enumerate(merged)):
            raise ValueError("the byte-level tokenizer's ids are not in the order of its merges")
        ranks = {self.a_bytes[i]: i for i in range(256 + len(merged))}
        return tiktoken.Encoding("pair", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a space and the text by both; none if either doesn't reproduce its bytes, or the text is empty."""
        if not text:
            return [], []
        spaced = " " + text
        a = self._a_exact.encode(spaced, add_special_tokens=False).ids if LONG_GAP.search(text) else self._a_fast.encode_ordinary(spaced)
        b = self._b.encode(text)
        raw = spaced.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != raw or b"".join(map(self.b_bytes.__getitem__, b)) != raw:
            return [], []
        return a, b


def default_pair() -> TokenizerPair:
    """The two tokenizers in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return TokenizerPair(a.read(), b.read())


class Alignment:
    """Links and groups of the tokens of some texts, all texts' bytes laid end to end."""

    def __init__(self, encoded: list[tuple[list[int], list[int]]], a_length: np.ndarray, b_length: np.ndarray):
        self.a = np.array([i for a, _ in encoded for i in a], np.int64)
        self.b = np.array([i for _, b in encoded for i in b], np.int64)
        self.n_a = np.array([len(a) for a, _ in encoded], np.int64)
        self.n_b = np.array([len(b) for _, b in encoded], np.int64)
        self.a_end, self.b_end = np.cumsum(a_length[self.a]), np.cumsum(b_length[self.b])
        #: Between two neighbouring ends of either kind exactly one token of each overlaps: a link.
        ends = np.union1d(self.a_end, self.b_end)
        self.common = np.intersect1d(self.a_end, self.b_end, assume_unique=True)
        text_end = np.concatenate([[0], self.a_end])[np.cumsum(self.n_a)]
        self.link_a, self.link_b = self.a[np.searchsorted(self.a_end, ends)], self.b[np.searchsorted(self.b_end, ends)]
        self.n_links = np.diff(np.searchsorted(ends, text_end, "right"), prepend=0)
        self.n_groups = np.diff(np.searchsorted(self.common, text_end, "right"), prepend=0)

    def group_digests(self, a_text: np.ndarray, b_text: np.ndarray) -> list[str]:
        """For each text the SHA-256 of its groups written out, '' without tokens.

        ``a_text`` and ``b_text`` hold every id in decimals. A group's first
        ids end with a bar, its second ones with a semicolon.
        """
        a_group, b_group = np.searchsorted(self.common, self.a_end), np.searchsorted(self.common, self.b_end)
        group = np.arange(len(self.common))
        out = np.empty((len(self.a) + len(self.b), 2), object)
        a_at = np.arange(len(self.a)) + np.searchsorted(b_group, group)[a_group]
        b_at = np.arange(len(self.b)) + np.searchsorted(a_group, group, "right")[b_group]
        out[a_at, 0], out[b_at, 0] = a_text[self.a], b_text[self.b]
        out[:, 1] = b","
        out[a_at[np.isin(self.a_end, self.common, assume_unique=True)], 1] = b"|"
        out[b_at[np.isin(self.b_end, self.common, assume_unique=True)], 1] = b";"
        stops = np.cumsum(self.n_a + self.n_b)
        flat = out.reshape(-1)
        return [hashlib.sha256(b"".join(flat[2 * low:2 * high - 1].tolist())).hexdigest() if high > low else ""
                for low, high in zip([0, *stops[:-1].tolist()], stops.tolist())]


# --- runs -----------------------------------------------------------------------

def _compress(*columns: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.concatenate([c.astype("<u8") for c in columns]).tobytes())


def _blocks(keys: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Sorted keys with their counts, compressed in blocks."""
    return [_compress(np.diff(keys[at:at + BLOCK], prepend=0), counts[at:at + BLOCK]) for at in range(0, len(keys), BLOCK)]


def _read(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    step, counts = np.frombuffer(zstandard.ZstdDecompressor().decompress(block), "<u8").astype(np.int64).reshape(2, -1)
    return np.cumsum(step), counts


def merge_runs(runs: Iterable[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs of (key, count) blocks, adding up the counts of equal keys.

    Only one block of each run is open. A heap tells whose block ends first: up
    to there every run's open block is complete.
    """
    waiting = [iter(run) for run in runs]
    opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    heap: list[tuple[int, int]] = []

    def advance(i: int) -> None:
        block = next(waiting[i], None)
        if block is not None:
            opened[i] = _read(block)
            heapq.heappush(heap, (int(opened[i][0][-1]), i))

    for i in range(len(waiting)):
        advance(i)
    while heap:
        end = heap[0][0]
        taken = []
        for i, (keys, counts) in opened.items():
            cut = np.searchsorted(keys, end, "right")
            taken.append((keys[:cut], counts[:cut]))
            opened[i] = keys[cut:], counts[cut:]
        while heap and heap[0][0] == end:
            _, i = heapq.heappop(heap)
            del opened[i]
            advance(i)
        keys, counts = (np.concatenate(column) for column in zip(*taken))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        yield keys[first], np.add.reduceat(counts, first)


RUN_SCHEMA = ("run string, part int, pairs array<binary>, links binary, docs array<struct<doc_id:bigint,n_a:bigint,n_b:bigint,"
              "n_groups:bigint,n_links:bigint,groups_sha256:string>>")
_DOCS = pa.list_(pa.struct([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                            ("groups_sha256", pa.string())]))
_RUN_ARROW = pa.schema([("run", pa.string()), ("part", pa.int32()), ("pairs", pa.list_(pa.binary())), ("links", pa.binary()), ("docs", _DOCS)])


def write_runs(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """One row for each piece of the corpus (part null), with its documents, and one for each part of its pairs.

    ``pairs`` are the part's pairs and in how many of the piece's documents
    each is linked; ``links`` are these documents' places, and how often.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_bytes, b_bytes = tokenizers.a_bytes, tokenizers.b_bytes
        a_length, b_length = (np.array([len(x) for x in table]) for table in (a_bytes, b_bytes))
        a_text, b_text = (np.array([b"%d" % i for i in range(len(table))], object) for table in (a_bytes, b_bytes))
        width = -(-len(a_bytes) // PARTS)
        for number, piece in enumerate(pieces(batches)):
            run = f"{TaskContext.get().partitionId()}-{number}"
            found = Alignment([tokenizers.encode(text) for text in piece.column("text").to_pylist()], a_length, b_length)
            docs = zip(piece.column("doc_id").to_pylist(), *(c.tolist() for c in (found.n_a, found.n_b, found.n_groups, found.n_links)),
                       found.group_digests(a_text, b_text))
            names = [field.name for field in _DOCS.value_type]
            rows = [(run, None, None, None, [dict(zip(names, doc)) for doc in docs])]
            pair = (found.link_a % PARTS * width + found.link_a // PARTS) * len(b_bytes) + found.link_b
            doc = np.repeat(np.arange(piece.num_rows), found.n_links)
            records, times = np.unique(pair * piece.num_rows + doc, return_counts=True)
            pair, doc = records // piece.num_rows, records % piece.num_rows
            edges = np.searchsorted(pair, np.arange(PARTS + 1) * width * len(b_bytes))
            for part, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
                if high > low:
                    first = np.flatnonzero(np.diff(pair[low:high], prepend=-1))
                    rows.append((run, part, _blocks(pair[low:high][first], np.diff(first, append=high - low)),
                                 _compress(doc[low:high], times[low:high]), None))
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _RUN_ARROW)], schema=_RUN_ARROW)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, RUN_SCHEMA)


def count_pairs(runs: DataFrame, n_runs: int) -> DataFrame:
    """(part, pairs): all pairs of each part with the number of documents that link them.

    Runs are merged a bounded number at a time, then the results of this, until
    each part has one run left.
    """

    def merge(table: pa.Table) -> pa.Table:
        merged = list(merge_runs(table.column("pairs").to_pylist()))
        keys, counts = (np.concatenate(column) for column in zip(*merged))
        return pa.table({"part": table.column("part")[:1], "pairs": pa.array([_blocks(keys, counts)], pa.list_(pa.binary()))})

    merged = runs.where("part IS NOT NULL").select("part", "pairs")
    while True:
        n_runs = -(-n_runs // RUNS_AT_ONCE)
        batch = F.pmod(F.xxhash64("pairs"), F.lit(n_runs))
        merged = materialize(merged.groupBy("part", batch.alias("batch")).applyInArrow(merge, "part int, pairs array<binary>"), "pair-counts")
        if n_runs <= 1:
            return merged


def contribute(runs: DataFrame, counts: DataFrame, n_runs: int, n_b_ids: int) -> DataFrame:
    """(run, sums): for each run and part, what its links give to each of its documents.

    That is the sum of their counts, and how many have the highest count of
    their first id. A part's runs are dealt to several tasks, each with a copy
    of the part's counts, so that a frequent token doesn't overload one.
    """

    def passing(table: pa.Table) -> pa.Table:
        rows = table.select(["run", "pairs", "links"]).to_pylist()
        keys, counts = (np.concatenate(c) for c in zip(*(_read(b) for row in rows if row["run"] is None for b in row["pairs"])))
        side = np.flatnonzero(np.diff(keys // n_b_ids, prepend=-1))
        best = counts == np.repeat(np.maximum.reduceat(counts, side), np.diff(side, append=len(keys)))
        names, sums = [], []
        for row in rows:
            if row["run"] is not None:
                pair, n_docs = (np.concatenate(c) for c in zip(*map(_read, row["pairs"])))
                at = np.repeat(np.searchsorted(keys, pair), n_docs)
                doc, times = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["links"]), "<u8").astype(np.int64).reshape(2, -1)
                total = np.zeros((2, int(doc.max()) + 1), np.int64)
                np.add.at(total[0], doc, times * counts[at])
                np.add.at(total[1], doc, times * best[at])
                names.append(row["run"])
                sums.append(_compress(*total))
        return pa.table({"run": pa.array(names, pa.string()), "sums": pa.array(sums, pa.binary())})

    deals = -(-n_runs // RUNS_AT_ONCE)
    copies = counts.select(F.lit(None).cast("string").alias("run"), "part", "pairs", F.lit(None).cast("binary").alias("links"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(deals - 1).cast("long"))).alias("deal"))
    dealt = runs.where("part IS NOT NULL").select("run", "part", "pairs", "links", F.pmod(F.xxhash64("run"), F.lit(deals)).alias("deal"))
    return dealt.unionByName(copies).groupBy("part", "deal").applyInArrow(passing, "run string, sums binary")


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair | None = None) -> DataFrame:
    """For each document, its tokens by both tokenizers, their groups and links.

    Groups are the shortest runs of tokens that both tokenizers end together.
    n_best are the links whose pair occurs in as many documents as any pair of
    its first id; count_sum adds up these numbers of documents over all links.
    Texts that are null or empty, or whose bytes a tokenizer doesn't reproduce,
    have no tokens: all numbers are 0 and groups_sha256 is ''. One row for each
    input row; repeated rows count as documents of their own.
    """
    tokenizers = tokenizers or default_pair()
    runs = materialize(write_runs(docs, tokenizers), "alignment-runs")
    n_runs = max(1, runs.where("part IS NULL").count())
    given = contribute(runs, count_pairs(runs, n_runs), n_runs, len(tokenizers.b_bytes))
    output = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

    def finish(table: pa.Table) -> pa.Table:
        docs = pa.concat_arrays([chunk.flatten() for chunk in table.column("docs").drop_null().chunks])
        columns = dict(zip([field.name for field in docs.type], docs.flatten()))
        total = np.zeros((2, len(docs)), np.int64)
        for sums in table.column("sums").drop_null().to_pylist():
            part = np.frombuffer(zstandard.ZstdDecompressor().decompress(sums), "<u8").astype(np.int64).reshape(2, -1)
            total[:, :part.shape[1]] += part
        columns |= {"count_sum": pa.array(total[0]), "n_best": pa.array(total[1])}
        return pa.table({name: columns[name] for name in output})

    rows = runs.where("part IS NULL").select("run", "docs").unionByName(given, allowMissingColumns=True)
    return rows.groupBy("run").applyInArrow(finish, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in output))


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of the documents table."""
    return align_tokens(read_table(spark, folder, "documents"))

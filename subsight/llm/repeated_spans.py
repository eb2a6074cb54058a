"""Removal of long word sequences that an earlier document already holds.

The corpus is seen as a de Bruijn graph: every window of 50 consecutive words
is an edge between its first and last 49 words. Writing all edges out would
multiply the corpus, so each task compacts them first. Windows of a text that
follow each other and share an anchor (the smallest hash among their 10-word
runs) form one path. Equal windows have equal anchors wherever they stand, so
joins on the anchor find every meeting of texts:

* where a whole path also stands in an earlier document, all its windows are
  repeats: a nonbranching path needs no closer look;
* where texts with one anchor differ, the graph branches, and only the first
  copy of each such path is split into its windows, which are compared alone.

Repeats come back as word coordinates of their documents, whose union is cut
from the texts. Nothing gathers an anchor's occurrences in one task: every
step is a partially aggregated minimum and a join that Spark can split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.words import Words, joined, pieces, sliding_min, span_hashes
from subsight.session import materialize
from subsight.tables import read_table

#: Words of the runs among which a window's anchor is chosen.
ANCHOR_WORDS = 10


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each position, the anchor of the window that starts there."""
    size = min(ANCHOR_WORDS, window)
    at = np.arange(max(0, len(hashes) - size + 1))
    return sliding_min(span_hashes(hashes, at, at + size), window - size + 1)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def window_paths(docs: DataFrame, window: int) -> DataFrame:
    """One row per path: its anchor, the hash of all its words, and where it stands."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = Words(piece.column("text"))
            at = words.windows(window)
            if not len(at):
                continue
            hashes = words.hashes()
            anchor = _anchors(hashes, window)[at]
            new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(at) != 1)]))
            size = np.diff(np.append(new, len(at)))
            start = at[new]
            text = np.searchsorted(words.first, start, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [_signed(anchor[new]), _signed(span_hashes(hashes, start, start + size - 1 + window)),
                 piece.column("doc_id").take(pa.array(text)), piece.column("row_key").take(pa.array(text)),
                 pa.array(start - words.first[text], pa.int32()), pa.array(size, pa.int32())],
                ["anchor", "path", "doc_id", "row_key", "start", "size"])

    return docs.mapInArrow(paths, "anchor long, path long, doc_id long, row_key long, start int, size int")


def remove_repeated_spans(docs: DataFrame, window: int = 50, with_text: bool = True) -> DataFrame:
    """Cut every word covered by a ``window``-word sequence that also starts in a document of smaller doc_id.

    Returns doc_id, n_words, n_removed, kept_sha256 and kept_text (the kept
    words joined by one space; null unless ``with_text``) for each input row. Windows are judged on the
    input texts. A null text has no words. A row with a null doc_id is kept
    whole and is no source for others; rows of equal doc_id do not shorten each
    other. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    paths = materialize(window_paths(docs, window), "window-paths")

    firsts = paths.groupBy("anchor", "path").agg(F.min("doc_id").alias("first_doc"))
    shared = (firsts.groupBy("anchor").agg(F.count("*").alias("branches"), F.min("first_doc").alias("anchor_doc"),
                                           F.max("first_doc").alias("last_doc"))
              .where("branches > 1 and anchor_doc < last_doc").select("anchor", F.lit(True).alias("branching")))
    repeated = paths.join(firsts, ["anchor", "path"]).where("first_doc < doc_id").select(
        "row_key", "start", "size", F.lit(False).alias("split"))
    branching = (paths.join(shared, "anchor").join(firsts, ["anchor", "path"]).where("first_doc = doc_id")
                 .select("row_key", "start", "size", F.lit(True).alias("split")))
    marks = repeated.unionByName(branching).groupBy("row_key").agg(F.collect_list(F.struct("start", "size", "split")).alias("marks"))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish texts without branching paths; give the others with the windows to compare."""
        for piece in pieces(batches):
            words = Words(piece.column("text"))
            hashes = words.hashes()
            text, start, size, split = _flat_marks(piece.column("marks"))
            start = start + words.first[text]
            covered = _covered(len(words), start[~split], size[~split] + window - 1)
            open_texts = np.zeros(piece.num_rows, dtype=bool)
            open_texts[text[split]] = True
            row = _result(piece, words, covered, with_text)
            at = _ranges(start[split], size[split])
            owner = np.repeat(text[split], size[split])
            order = np.argsort(owner, kind="stable")
            at, owner = at[order], owner[order]
            windows = pa.StructArray.from_arrays(
                [_signed(_anchors(hashes, window)[at] if len(at) else hashes[:0]), _signed(span_hashes(hashes, at, at + window)),
                 pa.array(at - words.first[owner], pa.int32())], ["anchor", "hash", "start"])
            bounds = np.searchsorted(owner, np.arange(piece.num_rows + 1))
            row["windows"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), windows)
            done = pa.array(~open_texts)
            row["text"] = piece.column("text").take(pa.array(np.arange(piece.num_rows), mask=~open_texts))
            row["row_key"], row["marks"], row["done"] = piece.column("row_key"), piece.column("marks"), done
            yield pa.RecordBatch.from_pydict(row)

    result = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    settled = materialize(docs.join(marks, "row_key", "left").mapInArrow(
        settle, f"{result}, windows array<struct<anchor: long, hash: long, start: int>>, text string, row_key long, "
                "marks array<struct<start: int, size: int, split: boolean>>, done boolean"), "settled-texts")

    windows = settled.where("not done").select("doc_id", "row_key", F.explode("windows").alias("w")).select(
        "doc_id", "row_key", "w.*")
    window_firsts = windows.groupBy("anchor", "hash").agg(F.min("doc_id").alias("first_doc"))
    found = (windows.join(window_firsts, ["anchor", "hash"]).where("first_doc < doc_id")
             .groupBy("row_key").agg(F.collect_set("start").alias("starts")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = Words(piece.column("text"))
            text, start, size, split = _flat_marks(piece.column("marks"))
            covered = _covered(len(words), (start + words.first[text])[~split], size[~split] + window - 1)
            starts = piece.column("starts")
            owner = np.repeat(np.arange(piece.num_rows), pa.compute.fill_null(pa.compute.list_value_length(starts), 0).to_numpy())
            at = starts.flatten().to_numpy().astype(np.int64) + words.first[owner]
            covered |= _covered(len(words), at, np.full(len(at), window))
            yield pa.RecordBatch.from_pydict(_result(piece, words, covered, with_text))

    open_rows = settled.where("not done").select("doc_id", "row_key", "text", "marks").join(found, "row_key", "left")
    return settled.where("done").select("doc_id", "n_words", "n_removed", "kept_sha256", "kept_text").unionByName(
        open_rows.mapInArrow(finish, result))


def _flat_marks(marks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = pa.compute.fill_null(pa.compute.list_value_length(marks), 0).to_numpy()
    flat = marks.flatten()
    return (np.repeat(np.arange(len(marks)), sizes), flat.field("start").to_numpy().astype(np.int64),
            flat.field("size").to_numpy().astype(np.int64), flat.field("split").to_numpy(zero_copy_only=False).astype(bool))


def _covered(n: int, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which of n words lie in one of the runs."""
    change = np.bincount(start, minlength=n + 1) - np.bincount(start + size, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


def _result(piece: pa.RecordBatch, words: Words, covered: np.ndarray, with_text: bool) -> dict[str, pa.Array]:
    kept = joined(words, ~covered)
    removed = np.concatenate([[0], np.cumsum(covered)])[words.first]
    return {"doc_id": piece.column("doc_id"), "n_words": pa.array(words.counts.astype(np.int64)),
            "n_removed": pa.array(np.diff(removed).astype(np.int64)),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()) if with_text else pa.nulls(len(kept), pa.string())}


def run_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the documents table left after removing repeated spans of 50 words, as digests."""
    return remove_repeated_spans(read_table(spark, folder, "documents"), with_text=False).drop("kept_text")

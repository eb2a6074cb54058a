"""Benchmark items that leaked into documents, found by latent semantic retrieval.

Documents and items are cut into overlapping passages of 16 words, weighted by
inverse corpus frequency. A randomised singular value decomposition, run by
Spark over the item passages, gives the latent space of the benchmark. A
document passage becomes a candidate for an item by its cosine there, lowered by
the weight of its words that no item has. A passage where such words outweigh the
rest is passed over without being projected.

The latent space blurs rare words and short items, so places that share a few of
an item's rarest words are candidates too. Text that holds enough of an item to
be a paraphrase cannot lack them, so no copy depends on its cosine.

Candidates are settled word by word: the longest common subsequence of the item
and the text around the passage must hold most of the item, or, for a
paraphrase, a good part of it and nearly all of the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.near_duplicates import text_key
from subsight.llm.words import Words, pieces
from subsight.tables import read_table

PASSAGE, STRIDE = 16, 4
#: Corpus frequencies are kept for this many hashed words.
FREQUENCY_BITS = 20
_BLOCK = 4096
#: Items searched for in one pass over the corpus.
ITEMS_AT_ONCE = 5000
RANK = 256
CANDIDATE_COSINE = 0.6
COPIED, PARAPHRASED, ANSWERED = 0.8, 0.6, 0.8
#: Rare words of an item that make a place in a text a candidate.
RARE_SHARED = 3

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_MARKS = np.zeros(256, dtype=bool)
_MARKS[list(b".,;:!?\"'()")] = True


def _normal_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of the texts with hashes that ignore case and one mark at their end."""
    words = Words(texts)
    words.end = words.end - (_MARKS[words.data[words.end - 1]] & (words.end - words.start > 1))
    return words, words.hashes(_LOWER)


def _passages(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last word (exclusive, within all words) of every passage of texts with these word counts."""
    number = np.where(counts > 0, 1 + -(-np.maximum(counts - PASSAGE, 0) // STRIDE), 0)
    text = np.repeat(np.arange(len(counts)), number)
    first = np.cumsum(counts) - counts
    step = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    start = step * STRIDE
    return text, first[text] + start, first[text] + np.minimum(start + PASSAGE, counts[text])


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse corpus frequency of every hashed word, from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**FREQUENCY_BITS, np.int64)
        for piece in pieces(batches):
            total += np.bincount((_normal_words(piece.column("text"))[1] >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64),
                                 minlength=len(total))
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(total) // _BLOCK), pa.int32()),
                                          "counts": [x.tobytes() for x in total.reshape(-1, _BLOCK)]})

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in group.column("counts").to_pylist())
        return pa.table({"block": group.column("block")[:1], "counts": [total.tobytes()]})

    rows = (docs.select("text").mapInArrow(count, "block int, counts binary").groupBy("block")
            .applyInArrow(add, "block int, counts binary").toArrow().sort_by("block"))
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.int64)
    if not len(counts):
        counts = np.zeros(2**FREQUENCY_BITS, np.int64)
    return np.log((counts.sum() + 1) / (counts + 0.5)).clip(0.1).astype(np.float32)


def latent_space(spark: SparkSession, passages: pa.Table, terms: int, rank: int = RANK, rounds: int = 3) -> np.ndarray:
    """Leading right singular vectors (terms by rank) of weighted passages (columns term, weight: lists).

    A random start is multiplied by the matrix and its transpose, each part of
    the passages on its own worker, and made orthogonal between the rounds.
    """
    table = spark.createDataFrame(passages).repartition(max(1, min(200, passages.num_rows // 500)))
    basis = np.linalg.qr(np.random.default_rng(5).normal(size=(terms, min(rank, terms, passages.num_rows))))[0]
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(shared.value)
            for batch in batches:
                for term, weight in zip(batch.column("term"), batch.column("weight")):
                    at, value = term.values.to_numpy(), weight.values.to_numpy()
                    np.add.at(total, at, np.outer(value, value @ shared.value[at]))
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

        parts = table.mapInArrow(multiply, "part binary").toLocalIterator()
        basis = np.linalg.qr(sum(np.frombuffer(x.part).reshape(basis.shape) for x in parts))[0]
    return basis


def common_subsequence(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, all rows of its table at once in the bits of an integer."""
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        hit = row & where.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _rare_words(texts: list[np.ndarray], weights: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words of each item of which every paraphrase has some.

    A paraphrase lacks at most n - need of an item's n words, so it has at least
    ``shared`` of any n - need + shared of them; the rarest are taken. Returns
    where each vocabulary word's items begin in the list of items (one more
    entry for unknown words), that list, and ``shared`` of each item.
    """
    words, owners, shared = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.ones(len(texts), np.int64)
    for i, text in enumerate(texts):
        need = int(np.ceil(PARAPHRASED * len(text) - 1e-9))
        shared[i] = max(1, min(RARE_SHARED, need))
        order = np.argsort(-weights[(text >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)], kind="stable")
        words.append(np.searchsorted(vocabulary, np.unique(text[order[: len(text) - need + shared[i]]])))
        owners.append(np.full(len(words[-1]), i))
    word, owner = np.concatenate(words), np.concatenate(owners)
    order = np.argsort(word, kind="stable")
    return np.searchsorted(word[order], np.arange(len(vocabulary) + 2)), owner[order], shared


def _rare_places(at: np.ndarray, first: np.ndarray, rare: tuple[np.ndarray, ...], reach: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, item and word position wherever enough rare words of an item follow within its reach."""
    begin, owners, shared = rare
    number = np.diff(begin)[at]
    hits = np.flatnonzero(number)
    number = number[hits]
    word = np.repeat(hits, number)
    owner = owners[np.repeat(begin[at[hits]] - (np.cumsum(number) - number), number) + np.arange(len(word))]
    order = np.argsort(owner, kind="stable")
    word, owner = word[order], owner[order]
    last = np.arange(len(word)) + shared[owner] - 1
    inside = np.flatnonzero(last < len(word))
    last = last[inside]
    text = np.searchsorted(first, word, "right") - 1
    near = (owner[last] == owner[inside]) & (text[last] == text[inside]) & (word[last] - word[inside] < reach[owner[inside]])
    inside = inside[near]
    return zip(text[inside].tolist(), owner[inside].tolist(), word[inside].tolist())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it holds, as a copy or a paraphrase.

    Returns doc_id, text_key, item_id, cosine (of the best passage), overlap
    (share of the item found in order) and answer_overlap. An item's answer is
    its column ``answer`` if there is one, else its last quarter. Items without
    words match nothing, nor do null or empty texts. The benchmark is worked
    through in blocks of ITEMS_AT_ONCE, each with a pass over the documents.
    """
    docs = docs.select("doc_id", "text", text_key().alias("text_key"))
    answer = "answer" if "answer" in benchmark.columns else F.lit(None).cast("string").alias("answer")
    items = benchmark.select("item_id", "text", answer).where("text IS NOT NULL").toLocalIterator()
    weights, found, block = word_weights(docs), [], []
    for item in items:
        block.append(item.asDict())
        if len(block) == ITEMS_AT_ONCE:
            found.append(_find_block(docs, block, weights))
            block = []
    if block or not found:
        found.append(_find_block(docs, block, weights))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _find_block(docs: DataFrame, items: list[dict], weights: np.ndarray) -> DataFrame:
    spark = docs.sparkSession
    schema = "doc_id long, text_key long, item_id long, cosine double, overlap double, answer_overlap double"
    words, hashes = _normal_words(pa.array([x["text"] for x in items], pa.string()))
    if not len(words):
        return spark.createDataFrame([], schema)
    vocabulary = np.unique(hashes)
    item, start, end = _passages(words.counts)
    weigh = lambda h: weights[(h >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
    size = end - start
    at = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
    lists = pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32())
    basis = latent_space(spark, pa.table({
        "term": pa.ListArray.from_arrays(lists, pa.array(np.searchsorted(vocabulary, hashes[at]))),
        "weight": pa.ListArray.from_arrays(lists, pa.array(weigh(hashes[at]).astype(np.float64)))}), len(vocabulary))
    # One more row of zeros stands for the words that no item has.
    vectors = np.vstack([basis * weights[(vocabulary >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)][:, None],
                         np.zeros(basis.shape[1])]).astype(np.float32)
    queries = np.add.reduceat(vectors[np.searchsorted(vocabulary, hashes[at])], np.cumsum(size) - size)
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
    texts = [hashes[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:])]
    answers = []
    for row, text in zip(items, texts):
        own = _normal_words(pa.array([row["answer"]], pa.string()))[1].tolist()
        answers.append(own or text[-max(1, len(text) // 4):])
    ids = [x["item_id"] for x in items]
    rare = _rare_words([hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])], weights, vocabulary)
    shared = spark.sparkContext.broadcast((vocabulary, vectors, queries, item, texts, answers, ids, weights, rare))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, vectors, queries, item, texts, answers, ids, weights, rare = shared.value
        reach = np.array([len(x) + PASSAGE for x in texts])
        terms = [np.searchsorted(vocabulary, np.array(x, np.uint64)) for x in texts]
        for piece in pieces(batches):
            words, hashes = _normal_words(piece.column("text"))
            text, start, end = _passages(words.counts)
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            energy = weights[(hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)].astype(np.float64) ** 2
            every, some = (np.concatenate([[0], np.cumsum(x)]) for x in (energy, energy * known))
            known_share = (some[end] - some[start]) / np.maximum(every[end] - every[start], 1e-9)
            near = np.flatnonzero(known_share >= CANDIDATE_COSINE**2)
            at = np.append(np.where(known, at, len(vocabulary)), len(vocabulary))

            def project(chosen: np.ndarray) -> np.ndarray:
                span = start[chosen][:, None] + np.arange(PASSAGE)
                terms = np.where(span < end[chosen][:, None], at[np.minimum(span, len(at) - 1)], len(vocabulary))
                latent = vectors[terms[:, 0]]
                for place in range(1, PASSAGE):
                    latent += vectors[terms[:, place]]
                scale = np.sqrt(known_share[chosen]) / np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
                return latent * scale.astype(np.float32)[:, None]

            best: dict[tuple[int, int], list[tuple[float, int]]] = {}
            for low in range(0, len(near), 1024):
                some_near = near[low : low + 1024]
                cosine = project(some_near) @ queries.T
                for i, j in zip(*divmod(np.flatnonzero(cosine >= CANDIDATE_COSINE), cosine.shape[1])):
                    best.setdefault((int(text[some_near[i]]), int(item[j])), []).append((float(cosine[i, j]), int(start[some_near[i]])))
            for doc, which, place in _rare_places(at[:-1], words.first, rare, reach):
                best.setdefault((doc, which), []).append((-1.0, place))
            rows, belongs = [], np.zeros(len(vocabulary) + 1, bool)
            for (doc, which), hits in best.items():
                goal, answer = texts[which], answers[which]
                result = (0.0, 0.0)
                place = np.unique([x[1] for x in hits])
                low = np.maximum(place - len(goal), words.first[doc])
                high = np.minimum(place + PASSAGE + len(goal), words.first[doc + 1])
                # Only the item's own words can be common to both, so a stretch with too few of them is no copy.
                belongs[terms[which]] = True
                base = int(low[0])
                own = belongs[at[base : high[-1]]]
                belongs[terms[which]] = False
                total = np.concatenate([[0], np.cumsum(own)])
                enough = total[high - base] - total[low - base] >= PARAPHRASED * len(goal) - 1e-9
                low, high = low[enough].tolist(), high[enough].tolist()
                # No stretch has more in common with the item than all of a run of them together, so runs are halved only if they may hold it.
                runs = [(0, len(low))] if low else []
                while runs:
                    i, j = runs.pop()
                    a, b = low[i], high[j - 1]
                    overlap = common_subsequence(goal, hashes[a:b][own[a - base : b - base]].tolist()) / len(goal)
                    if overlap < max(PARAPHRASED, result[0]):
                        continue
                    if j - i > 1:
                        runs += [((i + j) // 2, j), (i, (i + j) // 2)]
                    else:
                        result = max(result, (overlap, common_subsequence(answer, hashes[a:b].tolist()) / len(answer)))
                if result[0] >= COPIED or result[0] >= PARAPHRASED and result[1] >= ANSWERED:
                    cosine, place = max(hits)
                    if cosine < 0:
                        around = np.flatnonzero((text == doc) & (end > place - len(goal)) & (start < place + len(goal)))
                        cosine = float((project(around) @ queries[item == which].T).max())
                    rows.append((doc, ids[which], cosine, *result))
            doc, *values = zip(*rows) if rows else [()] * 5
            doc = pa.array(doc, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(doc), piece.column("text_key").take(doc), pa.array(values[0], pa.int64()),
                 *(pa.array(x, pa.float64()) for x in values[1:])],
                ["doc_id", "text_key", "item_id", "cosine", "overlap", "answer_overlap"])

    return docs.mapInArrow(search, schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = find_leaks(docs, benchmark).select("text_key").distinct()
    return docs.join(leaks, text_key() == leaks["text_key"], "left_anti")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the benchmark table found in the documents table."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_key")

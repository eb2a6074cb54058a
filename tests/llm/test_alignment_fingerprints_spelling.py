"""Fingerprints, token alignment and spelling variants against plain Python on small made-up texts."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from subsight.llm import fingerprints, spelling, token_alignment

RNG = np.random.default_rng(5)
VOCABULARY = ["".join(RNG.choice(list("abcdeé"), RNG.integers(4, 9))) for _ in range(150)]


def text(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, n))


#: Made-up documents: copied, edited, null, empty and blank texts, repeated rows, long ones and odd characters.
LONG = text(2000)
DOCS = [(1, LONG), (3, LONG), (50, LONG.replace(VOCABULARY[3] + " ", "other ", 1)), (4, None), (5, ""), (6, " \t\n"), (7, text(80)),
        (7, text(80)), (8, "one two"), (None, text(40)), (100, LONG), (150, text(300)), (11, "Straße 😀 ÀÉ <|endoftext|> <s>  x\r\n" + " " * 1200 + "end"),
        (12, "the the the cat's cat's 1234567 Überzahl, überzahl.")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1, "clash") for i, t in DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n_a int, word string").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def by_text(rows):
    return sorted(map(tuple, rows), key=str)


def test_fingerprints_and_edited_texts(docs, no_docs):
    rows = fingerprints.fingerprint_documents(docs).collect()
    order = sorted(((i, t or "") for i, t in DOCS), key=lambda d: (d[0] is not None, d[0] or 0, d[1]))
    want = []
    for at, (doc_id, body) in enumerate(order):
        quarter = len(body) // 4
        edited = body[:len(body) - quarter] + order[(at + 1) % len(order)][1][:quarter]
        want.append((doc_id, len(body), hashlib.sha256(edited.encode()).hexdigest()))
    assert by_text((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == by_text(want)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].fingerprint == by_id[3].fingerprint == by_id[100].fingerprint
    assert by_id[1].near_next == 1.0 and by_id[150].near_edited > by_id[150].near_next
    values = [int(r.fingerprint, 16) for r in rows]
    for r in rows:
        near = sum((int(r.fingerprint, 16) ^ other).bit_count() <= 3 for other in values) - 1
        assert r.n_near == (near if r.doc_id is not None and r.doc_id % 50 == 0 else None)
    assert fingerprints.fingerprint_documents(no_docs).count() == 0


def test_votes_equal_a_count_of_bits(spark):
    terms = [int(x) for x in RNG.integers(-2**63, 2**63, 1000)]
    df = spark.createDataFrame([(terms,)], "terms array<long>")
    votes = df.select(fingerprints._count_votes(F.col("terms"))).first()[0]
    assert votes == [sum(t >> (i % 8 * 8 + i // 8) & 1 for t in terms) for i in range(64)]


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_block_tables_find_every_neighbour(spark, radius):
    base = [int(x) for x in RNG.integers(-2**63, 2**63, 20)]
    values = base + [b ^ sum(1 << int(i) for i in set(RNG.integers(0, 63, RNG.integers(1, 9)))) for b in base for _ in range(20)]
    df = spark.createDataFrame([(v,) for v in values + values[:30] + [None]], "fingerprint long")
    found = fingerprints.within_radius(df, df, radius).collect()
    want = {(a, b) for a in values for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= radius}
    assert len(found) == len(want) and set(map(tuple, found)) == want


def aligned(pair, docs):
    """The same numbers from one walk along the tokens of each text."""
    corpus, rows = Counter(), []
    for doc_id, body in docs:
        a, b = pair.encode(body or "")
        ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for ids, table in ((a, pair.a_bytes), (b, pair.b_bytes))]
        links, groups, i, j, start = [], [], 0, 0, (0, 0)
        while i < len(a):
            links.append((a[i], b[j]))
            x, y = ends[0][i], ends[1][j]
            i, j = i + (x <= y), j + (y <= x)
            if x == y:
                groups.append(",".join(map(str, a[start[0]:i])) + "|" + ",".join(map(str, b[start[1]:j])))
                start = i, j
        corpus.update(set(links))
        rows.append((doc_id, a, b, groups, links))
    best = defaultdict(int)
    for (a, _), n in corpus.items():
        best[a] = max(best[a], n)
    return [(doc_id, len(a), len(b), len(groups), len(links), sum(corpus[k] == best[k[0]] for k in links), sum(corpus[k] for k in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for doc_id, a, b, groups, links in rows]


def test_token_alignment_matches_a_plain_walk(docs, no_docs, monkeypatch):
    want = by_text(aligned(token_alignment.default_pair(), DOCS))
    assert by_text(token_alignment.align_tokens(docs).collect()) == want
    monkeypatch.setattr(token_alignment, "RUNS_AT_ONCE", 2)
    assert by_text(token_alignment.align_tokens(docs.repartition(7)).collect()) == want
    assert token_alignment.align_tokens(no_docs).count() == 0


def test_special_tokens_are_plain_text():
    pair = token_alignment.default_pair()
    for body in ("<|endoftext|>", "</s> <unk>", "a" + " " * 3000 + "b"):
        a, b = pair.encode(body)
        assert b"".join(pair.a_bytes[i] for i in a) == b"".join(pair.b_bytes[i] for i in b) == (" " + body).encode()
        assert a == pair._a_exact.encode(" " + body, add_special_tokens=False).ids


def test_runs_merge_like_one_count(monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", 50)
    total, runs = Counter(), []
    for n in (1, 40, 700, 0, 300):
        part = Counter(RNG.integers(0, 900, n).tolist())
        total += part
        keys = np.array(sorted(part), np.int64)
        runs.append(token_alignment._blocks(keys, np.array([part[k] for k in keys.tolist()], np.int64)))
    merged = [pair for keys, counts in token_alignment.merge_runs(runs) for pair in zip(keys.tolist(), counts.tolist())]
    assert merged == sorted(total.items())


def test_near_words_are_exact(spark):
    alphabet = list("abé")
    words = sorted({"".join(RNG.choice(alphabet, RNG.integers(1, 7))) for _ in range(250)} | {"", "aaaa", "aaa"})
    found = spelling.near_words(spark.createDataFrame([(w,) for w in [*words, "aaa", None]], "word string")).collect()
    letters = alphabet

    def edits(word):
        for i in range(len(word) + 1):
            yield from (word[:i] + c + word[i:] for c in letters)
        for i in range(len(word)):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in letters)

    known = set(words)
    want = {(w, e) for w in words for e in edits(w) if e in known and e != w}
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_spelling_variants(docs, no_docs):
    counts = Counter()
    for doc_id, body in DOCS:
        for run in re.findall("[A-Za-zÀ-ÿ]+", body or ""):
            word = run.translate({c: c + 32 for c in range(65, 91)})
            draw = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            counts[word if draw % 97 else word[:draw % len(word)] + word[draw % len(word) + 1:]] += 1
    known = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    rows = {r.word: r for r in spelling.group_spellings(docs).collect()}
    assert {w: r.n for w, r in rows.items()} == known
    for r in rows.values():
        if r.form is not None:
            assert known[r.form] == r.form_n >= 2 * r.n and r.n_near > 0 and r.root == rows[r.form].root
        else:
            assert r.root == r.word
    assert any(r.form for r in rows.values())
    assert spelling.group_spellings(no_docs).count() == 0


def test_chains_of_forms_end_at_their_root(spark):
    links = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(13)], "word string, form string")
    assert {r.root for r in spelling.follow(links, 13).collect()} == {"w13"}

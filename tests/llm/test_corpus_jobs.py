"""The text-corpus jobs against plain Python on small made-up texts."""

import hashlib
import re
import zlib
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from subsight.llm import (
    decontamination, mixing, near_duplicates, ngram_score, perspectives, quality_classifier, quality_rules,
    repeated_spans, token_blocks, url_filter,
)
from subsight.operators import components

WORD = re.compile("[^\x20\x09-\x0D]+")
RNG = np.random.default_rng(3)
VOCABULARY = [f"w{i}" for i in range(400)]


def text(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, n))


LONG = text(300)
#: Made-up documents: plain, copied, edited, null, empty, blank, repeated rows, and odd white space.
DOCS = [(1, LONG), (2, LONG), (3, LONG.replace("w7 ", "changed ")), (4, None), (5, ""), (6, " \t\n"), (7, text(80)), (7, text(80)),
        (8, "one two"), (None, LONG), (9, text(60) + " " + " ".join(LONG.split()[100:170]) + "\n\n" + text(30)),
        (10, "A\x0bb c  <|endoftext|> D."), (11, "same line\nsame line\nsame line\n" * 30), (12, text(5000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if (i or 0) % 2 else None, "a", "clash") for i, t in DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def key(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def test_blocks_round_trip():
    for ids in (RNG.integers(0, 49408, 1000), RNG.zipf(1.3, 5000) % 2**32, np.zeros(0, int), np.full(129, 7)):
        payload = token_blocks.pack(ids)
        assert (token_blocks.unpack(payload) == ids).all()
        assert (token_blocks.unpack(payload, 1, 3) == ids[128:384]).all()


def test_token_blocks_match_whole_text_encoding(docs, no_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(token_blocks.default_tokenizer())
    rows = token_blocks.token_corpus(docs).orderBy("start").collect()
    order = sorted(DOCS, key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, (x[1] or "").encode()))
    want, at = [], 0
    for doc_id, body in order:
        ids = tokenizer.encode(body or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert [tuple(r) for r in rows] == want
    assert token_blocks.token_corpus(no_docs).count() == 0


def test_repeated_spans_match_brute_force(docs, no_docs):
    first = {}
    split = [(i, WORD.findall(t or "")) for i, t in DOCS]
    for i, words in split:
        for p in range(len(words) - 49 if i is not None else 0):
            span = tuple(words[p:p + 50])
            first[span] = min(first.get(span, i), i)
    want = []
    for i, words in split:
        cut = {q for p in range(len(words) - 49 if i is not None else 0) if first[tuple(words[p:p + 50])] < i for q in range(p, p + 50)}
        kept = " ".join(w for q, w in enumerate(words) if q not in cut)
        want.append((i, len(words), len(cut), hashlib.sha256(kept.encode()).hexdigest(), kept))
    assert sorted(map(tuple, repeated_spans.remove_repeated_spans(docs).collect()), key=key) == sorted(want, key=key)
    assert repeated_spans.remove_repeated_spans(no_docs).count() == 0


def test_quality_measures_match_brute_force(docs, no_docs):
    want = []
    for i, body in DOCS:
        body = body or ""
        words, lines = WORD.findall(body), [x for x in body.split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {q for p, w in enumerate(windows) if seen[w] > 1 for q in (p, p + 1, p + 2)}
        want.append((i, len(words), sum(map(len, words)), sum(body.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
                     len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    rows = quality_rules.filter_quality(docs).collect()
    assert sorted((tuple(r)[:7] for r in rows), key=key) == sorted(want, key=key)
    assert not any(r.kept for r in rows if r.base_failed)
    assert quality_rules.filter_quality(no_docs).count() == 0


def test_rule_order_does_not_change_verdicts(docs):
    measured = quality_rules.text_measures(docs)
    names = list(quality_rules.RULES)
    both = measured.select(quality_rules.apply_rules(measured, quality_rules.RULES, names).alias("a"),
                           quality_rules.apply_rules(measured, quality_rules.RULES, names[::-1]).alias("b"))
    assert both.where("a <> b").count() == 0


def test_near_duplicates(docs, no_docs):
    groups = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).where("doc_id IS NOT NULL").collect()}
    assert groups[1].group_id == groups[2].group_id == groups[3].group_id == 1
    assert groups[1].kept and not groups[2].kept and not groups[3].kept
    assert groups[4].group_id == groups[5].group_id == groups[6].group_id == 4
    assert groups[12].group_size == 1 and groups[12].kept
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.where("doc_id IN (1, 2, 3) OR doc_id IS NULL").count() == 1
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_signatures_estimate_similarity():
    words = text(2000).split()
    other = words[:1700] + text(300).split()
    pair = pa.array([" ".join(words), " ".join(other)])
    slots = near_duplicates.signatures(pair, 2048)
    assert abs((slots[0] == slots[1]).mean() - near_duplicates.similarity(pair[:1], pair[1:])[0]) < 0.05


def test_groups_match_brute_force_around_the_threshold(spark):
    # Made-up edits of one text, from hardly changed to half rewritten, all meeting in the same buckets.
    base, rows = text(150).split(), []
    for i in range(240):
        words = list(base)
        for at in RNG.choice(150, i % 12, replace=False):
            words[at] = f"new{i}"
        rows.append((i, " ".join(words)))
    left, right = np.triu_indices(len(rows), 1)
    texts = pa.array([t for _, t in rows])
    alike = near_duplicates.similarity(texts.take(pa.array(left)), texts.take(pa.array(right))) >= 0.8
    group = list(range(len(rows)))
    for a, b in zip(left[alike], right[alike]):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert 1 < len(set(group)) < 200
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(group))


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 101), (7, 7)]
    roots = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 1 for i in range(2, 41)}, 101: 100, 102: 100}


def test_components_of_settled_and_missing_links(spark):
    for links in ([(2, 1), (1, 3), (6, 5)], []):
        roots = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
        assert roots == ({2: 1, 3: 1, 6: 5} if links else {})


def test_components_check_once_a_round(spark, monkeypatch):
    """Each check's tasks cost memory of Spark's driver, however few the links."""
    calls = []
    for name in ("_settled", "materialize"):
        monkeypatch.setattr(components, name, lambda *a, f=getattr(components, name), name=name: calls.append(name) or f(*a))
    components.components(spark.createDataFrame([(3, 2), (2, 1)], "a long, b long"))
    assert calls.count("_settled") == calls.count("materialize") - 1  # the links are written once before the first round


def test_leaks_are_found_and_others_left(spark, docs, no_docs):
    leaked, paraphrased = " ".join(LONG.split()[40:70]), LONG.split()[200:240]
    paraphrased[5:9] = ["other", "words"]
    items = spark.createDataFrame([(1, leaked), (2, " ".join(paraphrased)), (3, text(40)), (4, None), (5, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert {(i, j) for i in (1, 2, None) for j in (1, 2)} <= found and not {j for _, j in found} - {1, 2}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()} >= {4, 5, 6, 7, 8, 12}
    assert decontamination.find_leaks(no_docs, items).count() == decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_short_paraphrases_are_found_at_every_offset(spark):
    # Made-up items whose copies have five words replaced, the last quarter intact.
    items, rows = [], []
    for n in range(15, 21):
        words = text(n).split()
        items.append((n, " ".join(words)))
        for shift in range(8):
            words[2:12:2] = [f"other{n}-{shift}-{i}" for i in range(5)]
            rows.append((100 * n + shift, " ".join([*text(20 + shift).split(), *words, text(30)])))
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i // 100) for i, _ in rows}


def test_whole_copies_are_found_among_many_items(spark):
    words = [f"v{i}" for i in range(8000)]
    items = [(i, " ".join(RNG.choice(words, 15 + i % 40))) for i in range(600)]
    rows = [(i, " ".join([*RNG.choice(words, 20 + i % 7), t, *RNG.choice(words, 25)])) for i, t in items]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i, _ in items]


def test_common_subsequence():
    assert decontamination.common_subsequence([1, 2, 3, 4], [9, 1, 3, 9, 4, 2]) == 3
    assert decontamination.common_subsequence([1, 1, 1], [1, 1]) == 2


def test_mix_meets_targets(spark, docs, no_docs):
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.8, "de": 0.2}, "topic": {"x": 0.3, "y": 0.7}}
    import pandas as pd
    cells = pd.DataFrame([(s, l, t, RNG.integers(100, 9000)) for s in "ab" for l in ("en", "de") for t in "xy"],
                         columns=["source", "lang", "topic", "tokens"])
    weighted = cells.assign(mass=mixing.rake(cells, targets) * cells.tokens)
    for name, goal in targets.items():
        assert (weighted.groupby(name).mass.sum() / weighted.mass.sum()).to_dict() == pytest.approx(goal, abs=1e-4)
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(DOCS) and all(0 <= r.probability <= 1 for r in rows)
    assert mixing.sample_mix(docs).columns == docs.columns
    assert mixing.mix(no_docs).count() == mixing.sample_mix(no_docs).count() == 0


def test_mix_meets_targets_and_keeps_rare_sources(spark):
    words = " ".join(VOCABULARY[:50])
    sources = ["big"] * 6000 + ["small"] * 1500 + [f"tail{i % 40}" for i in range(400)] + ["rare"] * 3
    table = spark.createDataFrame([(i, words, "en", s, "own") for i, s in enumerate(sources)],
                                  "doc_id long, text string, lang string, source string, sampled string")
    targets = {"source": {"big": 0.5, "small": 0.5}}
    kept = Counter(r.source for r in mixing.sample_mix(table, targets).collect())
    assert set(kept) == {"big", "small"} and abs(kept["big"] - kept["small"]) < 200 and kept["small"] == 1500
    rates = {r.source: r.probability for r in mixing.mix(table, {"source": {"big": 0.5, "rare": 0.5}}).select("source", "probability").distinct().collect()}
    assert rates["rare"] == 1.0 and rates["big"] == pytest.approx(3 / 6000) and rates["small"] == 0.0
    rates = {r.source: r.probability for r in mixing.mix(table).select("source", "probability").distinct().collect()}
    counts = Counter(sources)
    for source, rate in rates.items():
        assert rate == pytest.approx((counts[source] / counts["rare"]) ** -0.3, rel=1e-6)
    kept = mixing.sample_mix(table)
    assert kept.columns == table.columns and {r.sampled for r in kept.select("sampled").distinct().collect()} == {"own"}


def test_classifier_separates_unseen_texts(spark, no_docs):
    rows = [(i, text(40) if i % 2 else "bad" + " | ".join(text(40).split()), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality_classifier.classify_documents(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    held = scored.where("held_out").collect()
    assert held and all(r.predicted == r.doc_id % 2 for r in held)
    unlabelled = quality_classifier.classify_documents(table.select("doc_id", "text"), table.select("doc_id", "quality").limit(0))
    assert {r.score for r in unlabelled.collect()} == {0.5}
    assert quality_classifier.classify_documents(no_docs, table.select("doc_id", "quality")).count() == 0


def test_base_scores_match_brute_force(docs, no_docs):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    split = [(i, [*WORD.findall((t or "").translate(lower)), "\n"]) for i, t in DOCS]
    out = {i for i, _ in split if i is not None and zlib.crc32(str(i).encode()) % 5 == 1}
    seen = Counter(w for i, words in split if i not in out for w in words)
    total = sum(seen.values())
    want = sorted(((i, i in out, len(words), sum(seen[w] > 0 for w in words), total,
                    float(sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words))) for i, words in split), key=key)
    got = sorted(map(tuple, ngram_score.score_against_rest(docs).collect()), key=key)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert [g[5] for g in got] == pytest.approx([w[5] for w in want])
    assert ngram_score.score_against_rest(no_docs).count() == 0


def test_scores_use_every_pair_whatever_is_broadcast(docs):
    split = [[w.lower() for w in WORD.findall(t or "")] + ["\n"] for _, t in DOCS]
    stream = ["\n", *(w for words in split for w in words)]
    seen, pairs = Counter(stream[1:]), Counter(zip(stream, stream[1:]))
    total = len(stream) - 1 + 0.5 * (len(seen) + 1)
    level = {1: 1, 2: 2, 3: 3, 4: 20**0.5, 5: 20**0.5, 6: 42**0.5, 7: 42**0.5}
    want = {}
    for (i, _), words in zip(DOCS, split):
        want[i] = sum(np.log10(0.6 * min(1, level.get(pairs[a, b], pairs[a, b]) / seen[a]) + 0.4 * (seen[b] + 0.5) / total)
                      for a, b in zip(["\n", *words], words))
    texts = docs.select("doc_id", "text")
    for entries, size in ((4_000_000, 1 << 27), (40, 1 << 27), (40, 2000)):
        scored = ngram_score.score_texts(texts, ngram_score.fit_language_model(texts, entries), size).collect()
        assert len(scored) == len(DOCS) and all(r.n_known == r.n_tokens for r in scored)
        assert {r.doc_id: r.score for r in scored} == pytest.approx(want, rel=0.02)


def test_perspectives(spark):
    # Made-up dialogue turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|end|>"), (1, 2, "bob", "Hello <|end|>"),
             (1, 3, "ann", None), (2, 0, "system", "Alone"), (None, 0, "cat", "x"), (3, 0, None, "who"), (3, 1, "dan", "me")]
    turns += [(4, i, "ann" if i % 2 else "bob", str(i)) for i in range(25)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {(r.conv_id, r.speaker, r.part): r for r in perspectives.rotate_perspectives(table, 10).collect()}
    assert set(rows) == {(1, "ann", 0), (1, "bob", 0), (None, "cat", 0), (3, "dan", 0),
                         *((4, s, p) for s in ("ann", "bob") for p in range(3))}
    ann = rows[1, "ann", 0]
    assert ann.text == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=bob|>\nHello < |end|><|end|>\n"
                        "<|assistant|>\n<|end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.trained] == ["Hi<|end|>\n", "<|end|>\n"]
    assert [rows[4, "ann", p].n_turns for p in range(3)] == [10, 10, 5]
    assert perspectives.rotate_perspectives(table.limit(0)).count() == 0


def test_url_filter_uses_entries_of_the_fetch_time(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = spark.createDataFrame([
        ("bad", "block", "Spam.example", "add", day(5)), ("bad", "block", "spam.example", "remove", day(10)),
        ("good", "allow", "spam.example/ok", "add", day(1)), ("bad", "block", None, "add", day(1))],
        "list_name string, policy string, pattern string, action string, changed_at timestamp")
    captures = [(1, "http://www.spam.example/x?q=1", day(4)), (2, "http://www.spam.example/x?q=1", day(5)),
                (3, "http://spam.example:80/x", day(10)), (4, "https://spam.example/ok/page", day(6)), (5, "notspam.example", day(6)),
                (6, None, day(6)), (7, "", day(6)), (8, "http://spam.example", None), (9, "http://spam.example", day(6)),
                (9, "http://spam.example", day(6))]
    rows = url_filter.filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), entries).collect()
    assert Counter((r.page_id, r.blocked) for r in rows) == Counter(
        {(1, False): 1, (2, True): 1, (3, False): 1, (4, False): 1, (5, False): 1, (6, False): 1, (7, False): 1, (8, False): 1, (9, True): 2})

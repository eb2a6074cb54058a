"""The stage classifier against a sequential model of each rule, on every short history."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from subsight.operators.stages import RULES, classify_by_rules, classify_payments

# One payment: (promo flag, payment type as exported). The last two symbols are
# dirty spellings: a missing type, and a missing promo flag with a padded,
# lower-cased autopay.
SYMBOLS = [(1, "Автоплатеж"), (1, "Первичный"), (0, "Автоплатеж"), (0, "Первичный"), (0, None),
           (None, "автоплатеж ")]


def model(seq, rule):
    """Walk one subscription in time order, as the rule is defined."""
    out, had_promo, eligible_before = [], False, 0
    for promo, kind in seq:
        is_promo = promo == 1
        kind = (kind or "").strip().lower()
        auto, prim = kind == "автоплатеж", kind == "первичный"
        if rule == "after_promo":
            eligible = not is_promo and auto and had_promo
        elif rule == "promo_or_primary":
            eligible = not is_promo and ((auto and had_promo) or (prim and not had_promo))
        else:
            eligible = not is_promo and auto
        if is_promo:
            out.append("promo")
        elif eligible and eligible_before == 0:
            out.append("full")
        elif auto and eligible_before > 0:
            out.append("repeat")
        else:
            out.append("other")
        eligible_before += eligible
        had_promo = had_promo or is_promo
    return out


def histories(max_len=5):
    for n in range(1, max_len + 1):
        yield from itertools.product(range(len(SYMBOLS)), repeat=n)


@pytest.fixture(scope="module")
def sequences(spark):
    base = dt.datetime(2025, 1, 1)
    rows, expected = [], {}
    for i, seq in enumerate(histories()):
        for pos, sym in enumerate(seq):
            promo, kind = SYMBOLS[sym]
            # Some histories share one timestamp (ties go by payment_id) or end with a missing time.
            paid = base + dt.timedelta(hours=0 if i % 4 == 1 else pos)
            if i % 3 == 0 and pos == len(seq) - 1:
                paid = None
            rows.append((f"{i:05d}-{pos}", f"s{i}@example.com", 1, paid, kind, promo))
        expected[i] = [SYMBOLS[s] for s in seq]
    df = spark.createDataFrame(rows, "payment_id string, email string, package_id long, "
                                     "paid_at timestamp_ntz, payment_type string, promo int")
    return df, expected


@pytest.mark.parametrize("rule", RULES)
def test_every_short_history(spark, sequences, rule):
    df, expected = sequences
    got = {}
    for r in classify_payments(df, rule).select("payment_id", "stage").collect():
        i, pos = r["payment_id"].split("-")
        got.setdefault(int(i), {})[int(pos)] = r["stage"]
    assert len(got) == len(expected)
    for i, seq in expected.items():
        assert [got[i][p] for p in range(len(seq))] == model(seq, rule), (i, seq)


@pytest.mark.parametrize("rule", RULES)
def test_at_most_one_full_and_partition_independent(spark, sequences, rule):
    df, _ = sequences
    one = classify_payments(df.repartition(1), rule)
    many = classify_payments(df.repartition(17), rule)
    assert one.filter("stage = 'full'").groupBy("email").count().filter("count > 1").count() == 0
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


# Histories in time order: P promo, a non-promo autopay, p non-promo primary.
FIXTURE_CASES = [
    ("Paaa", ["promo full repeat repeat"] * 3),
    ("paa", ["other other other", "full repeat repeat", "other full repeat"]),
    ("aa", ["other other", "other other", "full repeat"]),
    ("aPa", ["other promo full", "other promo full", "full promo repeat"]),
    ("pPa", ["other promo full", "full promo repeat", "other promo full"]),
    ("Ppa", ["promo other full"] * 3),
    ("PaPa", ["promo full promo repeat"] * 3),
]


@pytest.mark.parametrize("history,by_rule", FIXTURE_CASES, ids=[c[0] for c in FIXTURE_CASES])
def test_documented_cases(spark, history, by_rule):
    code = {"P": (1, "Первичный"), "a": (0, "Автоплатеж"), "p": (0, "Первичный")}
    base = dt.datetime(2025, 3, 1)
    rows = [(f"id{k}", "x@example.com", 7, base + dt.timedelta(days=k), code[c][1], code[c][0])
            for k, c in enumerate(history)]
    df = spark.createDataFrame(rows, "payment_id string, email string, package_id long, "
                                     "paid_at timestamp_ntz, payment_type string, promo int")
    for rule, want in zip(RULES, by_rule):
        got = [r["stage"] for r in classify_payments(df, rule).orderBy("payment_id").collect()]
        assert " ".join(got) == want, rule


def test_classifier_plan_has_no_window_or_python(spark, sequences):
    df, _ = sequences
    plan = classify_payments(df, "after_promo")._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_several_rules_at_once_shuffle_the_rows_once(spark, sequences):
    df, _ = sequences
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = classify_by_rules(df, {rule: rule for rule in RULES}, ["payment_id", "email", "package_id", "paid_at"])
        together = {r["payment_id"]: r for r in out.collect()}
        plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ReusedExchange" in plan
    for rule in RULES:
        alone = {r["payment_id"]: r["stage"] for r in classify_payments(df, rule).collect()}
        assert alone == {i: r[rule] for i, r in together.items()}

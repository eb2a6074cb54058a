"""Column expressions on small hand-made rows, including the dirty forms the exports hold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from subsight.functions import dates as D
from subsight.functions import numbers as N
from subsight.functions import text as X
from subsight.sources.notes import exclusion_pairs
from subsight.sources.store import parse_store_pages, store_performance


def one(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_russian_dates(spark):
    nnbsp = "\u202f"
    texts = [f"3 мая 2025{nnbsp}г.", "5 авг. 2025 г.", f"31 февр. 2025{nnbsp}г.", "1 сент. 2024 г.",
             f"12 нояб. 2024{nnbsp}г.", "7 фев. 2025 г.", "9 май. 2025 г.", "2 июля 2024 г.",
             "4 foo 2024 г.", "garbage", None]
    got = [r[0] for r in one(spark, texts).select(D.russian_date("v")).collect()]
    assert got == [dt.date(2025, 5, 3), dt.date(2025, 8, 5), None, dt.date(2024, 9, 1),
                   dt.date(2024, 11, 12), dt.date(2025, 2, 7), dt.date(2025, 5, 9), dt.date(2024, 7, 2),
                   None, None, None]


def test_iso_week_and_month_of_year_end(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30, 10),)], "t timestamp_ntz")
    r = df.select(D.iso_year("t"), D.iso_week("t"), D.year("t"), D.month("t"),
                  D.week_start("t"), D.week_end("t")).first()
    assert tuple(r) == (2025, 1, 2024, 12, dt.date(2024, 12, 30), dt.date(2025, 1, 5))


def test_previous_week():
    assert D.previous_week(dt.date(2025, 1, 8)) == (dt.date(2024, 12, 30), dt.date(2025, 1, 5))
    assert D.previous_week(dt.date(2024, 1, 17)) == (dt.date(2024, 1, 8), dt.date(2024, 1, 14))


def test_percent_numbers_and_sheet_values(spark):
    nbsp = "\u00a0"
    pct = [f"12,5{nbsp}%", f"43{nbsp}%", "-", "7,93 %", "abc"]
    assert [r[0] for r in one(spark, pct).select(N.percent("v")).collect()] == \
        [Decimal("12.50"), Decimal("43.00"), None, Decimal("7.93"), None]
    ints = [f"1{nbsp}200", "150", "", "12a"]
    assert [r[0] for r in one(spark, ints).select(N.spaced_integer("v")).collect()] == [1200, 150, None, None]
    cells = ["", "n/a", "#DIV/0!", "=C11/C3", "11,12", f"4{nbsp}288", "1e3", " 7 "]
    assert [r[0] for r in one(spark, cells).select(N.sheet_number("v")).collect()] == \
        [None, None, None, None, 11.12, 4288.0, None, 7.0]


def test_comma_forms(spark):
    df = spark.createDataFrame([(Decimal("8.50"),), (Decimal("3.00"),), (Decimal("12.34"),)], "d decimal(9,2)")
    assert [r[0] for r in df.select(N.comma_decimal_short("d")).collect()] == ["8,5", "3,0", "12,34"]
    assert [r[0] for r in df.select(N.comma_decimal_2("d")).collect()] == ["8,50", "3,00", "12,34"]


def test_app_suffix_and_labels(spark):
    apps = ["ANDROID | Lumo Kino", "IOS |Lumo Kids", "WEB", "TV|  Big", None]
    assert [r[0] for r in one(spark, apps).select(X.app_suffix("v")).collect()] == \
        ["Lumo Kino", "Lumo Kids", None, "Big", None]
    df = spark.createDataFrame([("a@example.com", None, None, Decimal("349"))],
                               "e string, d string, t string, a decimal(18,2)")
    r = df.select(X.user_label("e", "d"), X.payment_label("e", "d", "t", "a")).first()
    assert r[0] == "a@example.com — unknown"
    assert r[1] == "a@example.com — unknown — [unknown] — 349.00₽"


def test_null_tokens_and_strip(spark):
    vals = ["null", "None", "N/A", " Organic ", "NULL", None]
    got = [r[0] for r in one(spark, vals).select(X.null_tokens("v")).collect()]
    assert got == [None, None, None, " Organic ", "NULL", None]
    assert one(spark, ["  Органика\t"]).select(X.norm("v")).first()[0] == "органика"


def test_exclusion_pairs(spark):
    # Made-up note lines for the test: staff pairs in several separators and dirty forms.
    lines = [
        "тестовые: qa@team.example — 0af9e1, b@team.example — 12ab",
        "c@team.example\t—\tdeadbeef  d@team.example — ABCDEF",
        "e@team.example – 0abc",
        "f@other.example — 0abc",
        "g@team.example — 12Ab34",
        "",
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "note_id long, line string")
    got = sorted(tuple(r) for r in exclusion_pairs(df).collect())
    assert got == [("b@team.example", "12ab"), ("c@team.example", "deadbeef"),
                   ("g@team.example", "12"), ("qa@team.example", "0af9e1")]


def test_store_lines_quarantine_and_repeats(spark):
    nnbsp, nbsp = "\u202f", "\u00a0"
    rows = [
        (1, "f1", f"3 мая 2025{nnbsp}г.", f"1{nbsp}200", "150", f"12,5{nbsp}%", "-", "-", "-", None),
        (1, "f1", f"3 мая 2025{nnbsp}г.", f"1{nbsp}200", "150", f"12,5{nbsp}%", "-", "-", "-", None),
        (1, "f1", "31 февр. 2025 г.", "10", "1", "10 %", "-", "-", "-", None),
        (1, "f1", "5 авг. 2025 г.", "10", "2", "-", "-", "-", "-", "note"),
    ]
    ddl = ("account_id long, file_name string, date_text string, visitors_text string, installs_text string, "
           "conversion_text string, peer_median_text string, peer_p25_text string, peer_p75_text string, "
           "notes string")
    df = spark.createDataFrame(rows, ddl)
    daily = sorted(tuple(r) for r in store_performance(df).select("date", "visitors", "conversion").collect())
    assert daily == [(dt.date(2025, 5, 3), 1200, Decimal("12.50")), (dt.date(2025, 8, 5), 10, None)]
    assert parse_store_pages(df).filter(F.col("date").isNull()).count() == 1

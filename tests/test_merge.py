"""Merges report every action, and a second merge of the same source changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from subsight.operators.merge import merge_changes, upsert, upsert_cells

D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)
KEYS = ["account_id", "date", "campaign"]
M = ["impressions", "clicks", "installations"]
DDL = "account_id long, date date, campaign string, impressions long, clicks long, installations long"


def actions(df):
    return {(r["date"], r["campaign"]): r["action"] for r in df.collect()}


def test_merge_changes_and_rerun(spark):
    # Made-up campaign rows for the test.
    target = spark.createDataFrame([(1, D1, "a", 10, 1, 0), (1, D1, "a", 10, 1, 0), (1, D2, "a", 5, 1, 1),
                                    (1, D3, "old", 1, 1, 1)], DDL)
    source = spark.createDataFrame([(1, D1, "a", 10, 1, 0), (1, D2, "a", 6, 1, 1), (1, D2, "b", 3, 0, 0)], DDL)
    merged = merge_changes(target, source, KEYS, M)
    assert actions(merged) == {(D1, "a"): "unchanged", (D2, "a"): "updated", (D2, "b"): "inserted",
                               (D3, "old"): "kept"}
    assert merged.filter((F.col("campaign") == "a") & (F.col("date") == D2)).first()["impressions"] == 6
    again = merge_changes(merged.drop("action"), source, KEYS, M)
    assert {a for a in actions(again).values()} == {"unchanged", "kept"}


def test_upsert_overwrites_and_stamps(spark):
    ddl = "account_id long, date date, v long, updated_at timestamp_ntz"
    old = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame([(1, D1, 1, old), (1, D2, 2, old)], ddl)
    source = spark.createDataFrame([(1, D2, 2), (1, D3, 3)], "account_id long, date date, v long")
    now = F.lit(dt.datetime(2025, 2, 1)).cast("timestamp_ntz")
    merged = upsert(target, source, ["account_id", "date"], ["v"], stamp_col="updated_at", run_at=now)
    got = {r["date"]: (r["v"], r["action"], r["updated_at"]) for r in merged.collect()}
    assert got == {D1: (1, "kept", old), D2: (2, "overwritten", dt.datetime(2025, 2, 1)),
                   D3: (3, "inserted", dt.datetime(2025, 2, 1))}
    again = upsert(merged.drop("action"), source, ["account_id", "date"], ["v"], stamp_col="updated_at", run_at=now)
    assert sorted((r["date"], r["v"]) for r in again.collect()) == sorted((d, v[0]) for d, v in got.items())


def test_upsert_cells_reports_unknown_days(spark):
    ddl = "account_id long, date date, metric string, value string"
    target = spark.createDataFrame([(1, D1, "a", "1"), (1, D1, "b", "x"), (1, D2, "a", "")], ddl)
    cells = spark.createDataFrame([(1, D1, "a", "5"), (1, D3, "a", "7")], ddl)
    got = {(r["date"], r["metric"]): (r["value"], r["action"]) for r in upsert_cells(target, cells).collect()}
    assert got == {(D1, "a"): ("5", "written"), (D1, "b"): ("x", "kept"), (D2, "a"): ("", "kept"),
                   (D3, "a"): ("7", "appended")}


def test_backfill_resumes_without_rewriting_days(spark, sf001):
    import tempfile
    from subsight.plans.marketing import KPI_MEASURES, kpi_backfill, resume_kpi_backfill
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    stored = spark.read.parquet(f"{sf001}/kpi_days.parquet")
    stamp = F.lit(dt.datetime(2025, 7, 1)).cast("timestamp_ntz")
    table = tempfile.mkdtemp(prefix="backfill-") + "/kpi"
    first = resume_kpi_backfill(responses, stored, "2024-07-01", "2025-06-29", table, 61, stamp, max_steps=2)
    assert first.filter("date > '2024-10-30' AND action <> 'kept'").count() == 0
    resumed = resume_kpi_backfill(responses, stored, "2024-07-01", "2025-06-29", table, 61, stamp)
    again = resume_kpi_backfill(responses, stored, "2024-07-01", "2025-06-29", table, 61, stamp)
    cols = ["account_id", "date", *KPI_MEASURES, "action"]
    want = sorted(tuple(r) for r in kpi_backfill(responses, stored, "2024-07-01", "2025-06-29").select(*cols).collect())
    assert sorted(tuple(r) for r in resumed.select(*cols).collect()) == want
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == want

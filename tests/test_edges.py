"""Edge cases of the documented decisions, properties of attribution, and plan shapes of every job."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subsight.operators.attribution import attribute_first, install_map
from subsight.plans import conversions, marketing, payments, store
from subsight.plans.marketing import campaign_stats
from subsight.plans.store import store_conversion_sync
from subsight.sources import analytics, exports
from subsight.sources.csv_files import read_installs_csv

D = dt.date(2025, 1, 10)


def test_store_sync_tolerance(spark):
    # Made-up store conversions and sheet cells for the test.
    daily = spark.createDataFrame(
        [(1, D, Decimal("11.13")), (1, D + dt.timedelta(1), Decimal("11.14")), (1, D + dt.timedelta(2), Decimal("5.00")),
         (1, D + dt.timedelta(3), Decimal("7.00")), (2, D, Decimal("1.00"))],
        "account_id long, date date, conversion decimal(9,2)")
    cells = spark.createDataFrame(
        [(1, D, "store_conversion", "11,12"), (1, D + dt.timedelta(1), "store_conversion", "11,12"),
         (1, D + dt.timedelta(2), "store_conversion", "n/a"), (1, D + dt.timedelta(3), "row_07", "3")],
        "account_id long, date date, metric string, value string")
    got = {(r["account_id"], r["date"]): (r["action"], r["new_value"])
           for r in store_conversion_sync(daily, cells).collect()}
    assert got == {(1, D): ("unchanged", "11,12"), (1, D + dt.timedelta(1)): ("updated", "11,14"),
                   (1, D + dt.timedelta(2)): ("updated", "5,00"), (1, D + dt.timedelta(3)): ("updated", "7,00"),
                   (2, D): ("missing_date", None)}


def test_push_rows_replace_campaign_rows(spark):
    name = "Lumo Android push"
    d1, d2, d3 = D, D + dt.timedelta(1), D + dt.timedelta(2)
    campaigns = spark.createDataFrame(
        [(1, d1, name, 100, 5, 1), (1, d1, "Search", 50, 2, 0), (1, d3, name, 70, 3, 2)],
        "account_id long, date date, campaign string, impressions long, clicks long, installations long")
    pushes = spark.createDataFrame([(1, d1, 900), (1, d2, 400)], "account_id long, date date, received long")
    got = {(r["date"], r["campaign"]): tuple(r)[3:] for r in campaign_stats(campaigns, pushes, name).collect()}
    assert got == {(d1, name): (900, 5, 1), (d1, "Search"): (50, 2, 0), (d2, name): (400, 0, 0),
                   (d3, name): (70, 3, 2)}


def test_first_install_attribution_keeps_rows_and_revenue(spark, sf01):
    pays = conversions.one_per_payment(spark.read.parquet(f"{sf01}/payments.parquet"))
    attributed = attribute_first(pays, spark.read.parquet(f"{sf01}/installs.parquet"))
    before = pays.agg(F.count(F.lit(1)), F.sum("amount")).first()
    after = attributed.agg(F.count(F.lit(1)), F.sum("amount")).first()
    assert tuple(before) == tuple(after)


def test_install_file_order_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="inst-split-")
    lines = ["tracker_name,profile_id"] + [f"T{i % 7},d{i % 50}" for i in range(2000)]
    with open(os.path.join(folder, "installs.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        df = read_installs_csv(spark, folder)
        parts = df.rdd.getNumPartitions()
        got = {r["profile_id"]: (r["tracker_name"], r["install_rows"]) for r in install_map(df).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert parts > 1
    assert got == {f"d{k}": (f"T{k % 7}", 40) for k in range(50)}


JOBS = [getattr(m, n) for m in (conversions, marketing, payments, store, analytics, exports)
        for n in sorted(dir(m)) if n.startswith("run_")]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__[4:] for j in JOBS])
def test_plans_stay_in_the_jvm(spark, sf001, job):
    df = job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Window" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_store_sync_writes_only_updates(spark):
    from subsight.plans.store import apply_store_sync
    cells = spark.createDataFrame(
        [(1, D, "store_conversion", "11,12"), (1, D, "row_07", "3"), (1, D + dt.timedelta(1), "store_conversion", "")],
        "account_id long, date date, metric string, value string")
    daily = spark.createDataFrame([(1, D, Decimal("11.50")), (1, D + dt.timedelta(1), Decimal("2.00")),
                                   (1, D + dt.timedelta(5), Decimal("3.00"))],
                                  "account_id long, date date, conversion decimal(9,2)")
    sheet = apply_store_sync(cells, store_conversion_sync(daily, cells))
    got = {(r["date"], r["metric"]): r["value"] for r in sheet.collect()}
    assert got == {(D, "store_conversion"): "11,50", (D, "row_07"): "3",
                   (D + dt.timedelta(1), "store_conversion"): "2,00"}


def test_kpi_rounding_is_half_even_on_exact_sums(spark):
    from subsight.plans.marketing import daily_kpi, install_split, site_totals
    from subsight.sources.analytics import RESPONSE_SCHEMA
    # Made-up responses for one day: organic devices 18.6 + 433.9 = 452.5, paid 2.5.
    fetched = dt.datetime(2025, 1, 11, 7)

    def row(rid, report, body):
        return (rid, report, 1, 11, D, D, fetched, 200, body)

    def item(name, value, source=None):
        return {"dimensions": [{"id": source, "name": name}], "metrics": [value]}

    rows = [
        row(1, "acquisition", {"data": [item("Organic", 18.6), item(" (organic) ", 433.9), item("Ads", 2.5)],
                               "totals": None}),
        row(2, "traffic_totals", {"data": [], "totals": [10.0, 3.5, 3.615, 2.625]}),
    ]
    responses = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    split = install_split(responses).first()
    assert (split["app_organic"], split["app_non_organic"]) == (452, 2)
    totals = site_totals(responses).first()
    assert (totals["new_users"], totals["vod_conversion"], totals["simple_conversion"]) == \
        (4, Decimal("3.62"), Decimal("2.62"))
    kpi = daily_kpi(responses).first()
    assert (kpi["app_organic"], kpi["app_non_organic"], kpi["ym_organic"], kpi["new_users"]) == (452, 2, 0, 4)

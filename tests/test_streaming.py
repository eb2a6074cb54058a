"""Streams fed file by file, stopped and restarted, end where the batch jobs do."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from subsight.plans.conversions import run_weekly_stage_summary, weekly_stage_summary, payment_stages
from subsight.plans.marketing import daily_kpi, run_daily_kpi
from subsight.sources.analytics import RESPONSE_SCHEMA
from subsight.sources.exports import parse_export_lines, run_payment_export_ingest
from subsight.streaming.exports import ingested_payments, run_export_ingest_stream, start_export_ingest
from subsight.streaming.kpi import current_kpi, run_kpi_stream_daily, start_kpi_stream
from subsight.streaming.sources import run_to_end
from subsight.streaming.stages import (
    bucket_of, current_stage_counts, run_payments_stream_stage_counts, start_stage_counts,
)
from tests.compare import spark_rows


def land(df, folder, name):
    """Write one landed file (a single Parquet part) into the watched folder."""
    tmp = tempfile.mkdtemp(prefix="land-")
    df.coalesce(1).write.parquet(f"{tmp}/out")
    part = [f for f in os.listdir(f"{tmp}/out") if f.endswith(".parquet")][0]
    os.replace(f"{tmp}/out/{part}", os.path.join(folder, f"{name}.parquet"))


def groups(values, n):
    values = sorted(values)
    size = (len(values) + n - 1) // n
    return [values[i:i + size] for i in range(0, len(values), size)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stage_counts_across_restarts(spark, request, folder):
    payments = spark.read.parquet(f"{request.getfixturevalue(folder)}/payments.parquet")
    files = [r[0] for r in payments.select("export_file").distinct().collect()]
    base = tempfile.mkdtemp(prefix="stages-")
    landing, state, ckpt = f"{base}/landing", f"{base}/state", f"{base}/ckpt"
    os.makedirs(landing)
    parts = groups(files, 3)
    for i, group in enumerate(parts):
        land(payments.filter(F.col("export_file").isin(group)), landing, f"part{i}")
        run_to_end(start_stage_counts(spark, landing, state, ckpt, payments.schema))
    run_to_end(start_stage_counts(spark, landing, state, ckpt, payments.schema))
    got = spark_rows(current_stage_counts(spark, state))
    assert got == spark_rows(weekly_stage_summary(payment_stages(payments)))


def test_export_ingest_each_file_once(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet")
    names = [r[0] for r in lines.select("file_name").distinct().collect()]
    base = tempfile.mkdtemp(prefix="ingest-")
    landing, tables, ckpt = f"{base}/landing", f"{base}/tables", f"{base}/ckpt"
    os.makedirs(landing)
    for i, group in enumerate(groups(names, 2)):
        land(lines.filter(F.col("file_name").isin(group)), landing, f"part{i}")
        run_to_end(start_export_ingest(spark, landing, tables, ckpt))
        run_to_end(start_export_ingest(spark, landing, tables, ckpt))
    rows, _ = parse_export_lines(lines)
    assert spark_rows(ingested_payments(spark, tables)) == spark_rows(rows)


def test_kpi_stream_revisions(spark, sf001):
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    base = tempfile.mkdtemp(prefix="kpi-")
    landing, state, ckpt = f"{base}/landing", f"{base}/state", f"{base}/ckpt"
    os.makedirs(landing)
    cut = responses.approxQuantile("response_id", [0.5], 0.0)[0]
    # Earlier fetches first; later fetches (including revisions) arrive after a restart.
    ordered = responses.select(*[f.name for f in RESPONSE_SCHEMA.fields])
    land(ordered.filter(F.col("response_id") <= cut), landing, "first")
    run_to_end(start_kpi_stream(spark, landing, state, ckpt))
    land(ordered.filter(F.col("response_id") > cut), landing, "second")
    run_to_end(start_kpi_stream(spark, landing, state, ckpt))
    got = current_kpi(spark, state)
    want = daily_kpi(responses)
    assert spark_rows(got, want.columns) == spark_rows(want)


def spoil(folder, wanted):
    """Make the data files unreadable whose path ``wanted`` accepts; returns how many."""
    spoilt = 0
    for path, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet") and wanted(path):
                os.remove(os.path.join(path, f".{name}.crc"))
                with open(os.path.join(path, name), "wb") as f:
                    f.write(b"unreadable")
                spoilt += 1
    return spoilt


def test_stage_counts_leave_other_buckets_alone(spark, sf001):
    payments = spark.read.parquet(f"{sf001}/payments.parquet")
    base = tempfile.mkdtemp(prefix="buckets-")
    landing, state, ckpt = f"{base}/landing", f"{base}/state", f"{base}/ckpt"
    os.makedirs(landing)
    land(payments, landing, "all")
    run_to_end(start_stage_counts(spark, landing, state, ckpt, payments.schema))
    # A made-up payment of one subscription, with an id of its own.
    one = payments.filter("email IS NOT NULL AND package_id IS NOT NULL").limit(1).withColumn("payment_id", F.lit("made-up-1"))
    land(one, landing, "one")
    one = spark.read.schema(payments.schema).parquet(f"{landing}/one.parquet")
    own = payments.join(one.select("email", "package_id"), ["email", "package_id"], "left_semi").select("payment_id")
    buckets = payments.join(own, "payment_id", "left_semi").unionByName(one).select(bucket_of(64)).distinct().collect()
    needed = {f"bucket={r[0]}" for r in buckets}
    assert spoil(state, lambda path: "bucket=" in path and os.path.basename(path) not in needed) > 50
    run_to_end(start_stage_counts(spark, landing, state, ckpt, payments.schema))
    (touched,) = [d for d in os.listdir(f"{state}/staged/v=1") if d.startswith("bucket=")]
    assert touched in needed


def test_kpi_stream_leaves_other_months_alone(spark, sf001):
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet").select(*[f.name for f in RESPONSE_SCHEMA.fields])
    base = tempfile.mkdtemp(prefix="months-")
    landing, state, ckpt = f"{base}/landing", f"{base}/state", f"{base}/ckpt"
    os.makedirs(landing)
    land(responses, landing, "all")
    run_to_end(start_kpi_stream(spark, landing, state, ckpt))
    again = responses.filter("report = 'traffic' AND date_from IS NOT NULL").orderBy("date_from", "response_id").limit(1)
    month = again.first().date_from.strftime("in_month=%Y%m")
    land(again, landing, "again")
    assert spoil(state, lambda path: "in_month=" in path and os.path.basename(path) != month) > 2
    run_to_end(start_kpi_stream(spark, landing, state, ckpt))
    for table in ("latest", "kpi"):
        assert [d for d in os.listdir(f"{state}/{table}/v=1") if d.startswith("in_month=")] == [month]


def test_streams_of_empty_tables(spark, sf001, tmp_path):
    for table in ("payments", "api_responses"):
        land(spark.read.parquet(f"{sf001}/{table}.parquet").limit(0), str(tmp_path), table)
    assert run_payments_stream_stage_counts(spark, str(tmp_path)).count() == 0
    assert run_kpi_stream_daily(spark, str(tmp_path)).count() == 0


def check_folder_of_files(spark, source, root, table, stream, batch):
    """A stream over a table kept as a folder of several files gives all that the batch job does."""
    spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    got, want = stream(spark, root), batch(spark, source)
    assert want.count() > 0 and spark_rows(got, want.columns) == spark_rows(want)


def test_export_ingest_of_a_folder_of_files(spark, sf001, tmp_path):
    check_folder_of_files(spark, sf001, str(tmp_path), "export_lines", run_export_ingest_stream, run_payment_export_ingest)


def test_kpi_stream_of_a_folder_of_files(spark, sf001, tmp_path):
    check_folder_of_files(spark, sf001, str(tmp_path), "api_responses", run_kpi_stream_daily, run_daily_kpi)


def test_stage_counts_of_a_folder_of_files(spark, sf001, tmp_path):
    check_folder_of_files(spark, sf001, str(tmp_path), "payments", run_payments_stream_stage_counts, run_weekly_stage_summary)

"""The daily KPI table maintained as analytics responses land.

Each micro-batch merges its successful fetches into the stored usable
response per request (a later fetch replaces an earlier one; failures change
nothing), recomputes the KPI rows of the (account, day) pairs the batch
touched from those responses, and upserts them into the stored KPI table.
Both tables are kept by month, and a batch reads and rewrites only the months
of its responses. They are versioned per batch and progress is checkpointed, so
a restarted stream resumes without applying a batch twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight import session
from subsight.operators.dedup import keep_last
from subsight.operators.merge import upsert
from subsight.plans.marketing import KPI_MEASURES, daily_kpi
from subsight.sources.analytics import REQUEST, RESPONSE_SCHEMA, is_success
from subsight.streaming.sources import landed_table, parquet_stream, run_to_end
from subsight.streaming.state import PartitionedTable

DAILY_REPORTS = ("acquisition", "traffic", "traffic_totals")
KEEP = [*REQUEST, "fetched_at", "response_id", "body"]


def month_of(day: str) -> Column:
    """The month of a date as a number such as 202407; 0 without a date."""
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0)).alias("in_month")


def start_kpi_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str,
                     glob: str | None = None, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Start the stream; returns the running ``StreamingQuery``."""
    responses = parquet_stream(spark, source_dir, RESPONSE_SCHEMA, glob, max_files_per_trigger)
    latest_table = PartitionedTable(spark, f"{state_dir}/latest", "in_month")
    kpi_table = PartitionedTable(spark, f"{state_dir}/kpi", "in_month")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        daily = batch.filter(F.col("report").isin(*DAILY_REPORTS))
        months = [r[0] for r in daily.select(month_of("date_from")).distinct().collect()]
        fresh = daily.filter(is_success()).select(*KEEP, month_of("date_from"))
        base = latest_table.read(months, before=batch_id)
        merged = fresh if base is None else base.unionByName(fresh)
        latest = latest_table.write(keep_last(merged, list(REQUEST), ["fetched_at", "response_id"]), months, batch_id)
        days = daily.select("account_id", "date_from").distinct()
        usable = (latest.join(days, ["account_id", "date_from"], "left_semi")
                  .withColumn("http_status", F.lit(200)))
        kpi = daily_kpi(usable)
        stored = kpi_table.read(months, before=batch_id)
        new = kpi if stored is None else upsert(stored, kpi, ["account_id", "date"], KPI_MEASURES)
        kpi_table.write(new.select("account_id", "date", *KPI_MEASURES, month_of("date")), months, batch_id)

    writer = responses.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_kpi(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The KPI table so far, or None before the first batch."""
    kpi = PartitionedTable(spark, f"{state_dir}/kpi", "in_month").read()
    return None if kpi is None else kpi.drop("in_month")


def run_kpi_stream_daily(spark: SparkSession, root: str) -> DataFrame:
    base = session.run_dir(spark, "kpi_stream_daily")
    query = start_kpi_stream(spark, landed_table(root, "api_responses"), f"{base}/state", f"{base}/checkpoint")
    run_to_end(query)
    return current_kpi(spark, f"{base}/state").select("account_id", "date", *KPI_MEASURES)

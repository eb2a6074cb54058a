"""Persisting reports and table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("parquet", "csv", "json", "orc")


def _flatten_for_text(df: DataFrame, sep: str = "; ") -> DataFrame:
    """Text formats cannot hold arrays: join them into one string."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name).cast("array<string>"), sep).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_report(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                 partition_by: list[str] | None = None, single_file: bool = False) -> str:
    """Write a finished report for sheets and dashboards.

    ``single_file`` coalesces to one output file, meant only for reports whose
    size is bounded by their keys (periods x packages), never for row-level
    outputs.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    out = _flatten_for_text(df) if fmt == "csv" else df
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a snapshot to a new location and return it read back from there.

    Reading back cuts the lineage: later steps and reruns start from the
    stored files, not from a recomputation of the inputs. Zstandard stores
    payment and device ids, which hardly repeat, in about half the space.
    """
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
                     properties: dict | None = None) -> None:
    """Append a report to a database table."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def run_report_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the monthly tracker report as CSV and Parquet and return what was written."""
    from subsight.plans.conversions import run_monthly_tracker_conversions
    from subsight.session import run_dir

    base = run_dir(spark, "report_export")
    report = run_monthly_tracker_conversions(spark, root)
    write_report(report, f"{base}/monthly_tracker_conversions.parquet")
    write_report(report, f"{base}/monthly_tracker_conversions.csv", fmt="csv")
    return spark.read.parquet(f"{base}/monthly_tracker_conversions.parquet")


#: Presentation order of the reports: newest period first, then the largest
#: revenue, with the group keys as tie-breakers.
DISPLAY_ORDER = {
    "weekly_conversions": [("iso_year", False), ("iso_week", False), ("package", True)],
    "monthly_conversions": [("year", False), ("month", False), ("package", True)],
    "tracker_revenue": [("revenue", False), ("tracker_name", True)],
    "monthly_tracker_conversions": [("year", False), ("month", False), ("revenue", False), ("tracker", True)],
    "monthly_tracker_repeats": [("year", False), ("month", False), ("revenue", False), ("tracker", True)],
    "residual_monthly_stats": [("year", True), ("month", True), ("tracker", True)],
    "weekly_repeat_details": [("iso_year", True), ("iso_week", True), ("paid_at", True), ("payment_id", True)],
}


def for_display(df: DataFrame, report: str) -> DataFrame:
    """A finished report sorted for people to read (a global sort: for bounded reports)."""
    order = [F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last() for c, up in DISPLAY_ORDER[report]]
    return df.orderBy(*order)

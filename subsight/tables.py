"""Reading the named input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables of this project, one Parquet file (or folder) per table.
TABLES = (
    "payments", "export_lines", "installs", "exclusion_notes", "api_responses",
    "store_pages", "metric_cells", "kpi_days", "campaign_days", "csv_lines", "payments_db",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

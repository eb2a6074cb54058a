"""Ingest payment export files continuously as they land.

Lines of newly landed files are parsed exactly like the batch reader (same
typed rows, same quarantine). A landed file must hold whole export files, as
the layout of an export file is decided from all of its lines. Typed rows and
quarantined lines are appended per micro-batch to
``<table_dir>/payments/batch_id=<n>`` and ``<table_dir>/quarantine/...``;
a replayed batch overwrites its own folder, and the checkpoint records which
files were processed, so each file is ingested once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from subsight import session
from subsight.sources.exports import EXPORT_COLUMNS, parse_export_lines
from subsight.streaming.sources import landed_table, parquet_stream, run_to_end

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def start_export_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                        glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the stream; returns the running ``StreamingQuery``."""
    lines = parquet_stream(spark, source_dir, LINE_SCHEMA, glob, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows, quarantine = parse_export_lines(batch)
        rows.write.mode("overwrite").parquet(f"{table_dir}/payments/batch_id={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{table_dir}/quarantine/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_payments(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed payment table the stream has appended so far."""
    return spark.read.parquet(f"{table_dir}/payments").select(
        "file_name", "line_no", *[n for n, _ in EXPORT_COLUMNS])


def run_export_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    base = session.run_dir(spark, "export_ingest_stream")
    query = start_export_ingest(spark, landed_table(root, "export_lines"), f"{base}/tables", f"{base}/checkpoint")
    run_to_end(query)
    return ingested_payments(spark, f"{base}/tables")

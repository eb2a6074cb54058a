"""Streaming file sources over landed Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parquet_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files landing in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landed_table(root: str, name: str) -> str:
    """The stream source for table ``name`` of ``root``, be it one Parquet file or a folder of them.

    The braces make the path a pattern: a stream takes a plain path for a folder and refuses a single file.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")

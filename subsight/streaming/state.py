"""Versioned state tables written by micro-batches.

A micro-batch writes its new state to ``<root>/v=<batch_id>`` (overwriting a
partial write of the same batch) and then appends ``batch_id`` to the commit
log ``<root>/_commits``. Readers take the newest committed version. A batch
that is replayed after a failure therefore rewrites the same version from the
same inputs, and the state never counts a batch twice.

A :class:`PartitionedTable` has such versions for each value of one column, so a
micro-batch reads and writes only the partitions that it touches.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def latest_version(self, before: int | None = None) -> int | None:
        try:
            log = self.spark.read.parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None
        if before is not None:
            log = log.filter(F.col("version") < before)
        return log.agg(F.max("version")).first()[0]

    def read(self, before: int | None = None) -> DataFrame | None:
        v = self.latest_version(before)
        return None if v is None else self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(version))
        (self.spark.createDataFrame([(int(version),)], "version long")
         .write.mode("append").parquet(f"{self.root}/_commits"))
        return self.spark.read.parquet(self.path(version))


class PartitionedTable:
    """A table whose partitions, by the whole-number column ``key``, are replaced one by one.

    A version holds the partitions written with it. The commit log names them,
    and whether they have rows; readers take the newest committed version of each.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def _versions(self, before: int | None) -> dict[int, int]:
        """The version to read of every partition that has rows: as many entries as partitions."""
        log = self.spark.read.parquet(f"{self.root}/_commits")
        if before is not None:
            log = log.filter(F.col("version") < before)
        newest = log.groupBy("part").agg(F.max(F.struct("version", "filled")).alias("last"))
        return {r.part: r.version for r in newest.filter("last.filled").select("part", "last.version").collect()}

    def read(self, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame | None:
        """The rows of ``parts`` (default: all), or None if nothing was ever written."""
        try:
            schema = self.spark.read.parquet(f"{self.root}/_schema").schema
            versions = self._versions(before)
        except AnalysisException:
            return None
        chosen = versions if parts is None else set(parts) & set(versions)
        paths = [f"{self.root}/v={versions[p]}/{self.key}={p}" for p in sorted(chosen)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths).select(*schema.names)

    def write(self, df: DataFrame, parts: Iterable[int], version: int) -> DataFrame:
        """Replace ``parts`` by the rows of ``df``, all of which must belong to them."""
        df.limit(0).write.mode("overwrite").parquet(f"{self.root}/_schema")
        path = f"{self.root}/v={version}"
        (df.hint("rebalance", self.key).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(self.key).parquet(path))
        filled = {r[0] for r in self.spark.read.schema(df.schema).parquet(path).select(self.key).distinct().collect()}
        parts = list(parts)
        (self.spark.createDataFrame([(int(p), int(version), p in filled) for p in parts], "part long, version long, filled boolean")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_commits"))
        return self.read(parts, before=version + 1)

"""Weekly stage counts kept current while export rows arrive as a stream.

A late promo changes the stage of later payments of its subscription, so a
micro-batch cannot just add its rows to the counts. Subscriptions are spread
over ``buckets`` by a hash of ``(email, package_id)``, and each batch

1. appends its rows to the stored history of their buckets, and their payment
   ids with the bucket to a narrow index that is spread by id (a replay
   overwrites both);
2. finds the subscriptions it touches in the index - those of its rows and of
   stored rows sharing their payment ids (a copy can move a payment to another
   subscription);
3. reclassifies the whole history of exactly those subscriptions from the raw
   rows, so repeated payment ids still count once;
4. replaces only the touched buckets of the staged table and of the
   per-bucket weekly summary.

Within one package an e-mail lives in exactly one bucket, so distinct payers
per (week, package, stage) add up across buckets: the current counts are a
small sum over the per-bucket summaries. History is read from the touched
buckets, and from others only where they hold a copy of a touched payment.
Progress is checkpointed; a replayed batch recomputes the same buckets from the
same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from subsight import session
from subsight.plans.conversions import MONEY, payment_stages, with_iso_week
from subsight.streaming.sources import landed_table, parquet_stream, run_to_end
from subsight.streaming.state import PartitionedTable

SUBSCRIPTION = ["email", "package_id"]
SUMMARY_KEYS = ["iso_year", "iso_week", "package_id", "stage"]


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*SUBSCRIPTION), F.lit(buckets)).cast("int")


class History:
    """All rows received so far by subscription bucket, and an index from payment ids to buckets."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, buckets: int):
        self.spark, self.root, self.buckets = spark, root, buckets
        kept = lambda *names: StructType([schema[n] for n in names]).add("bucket", IntegerType())
        self.row_schema = kept(*schema.names).add("batch_id", LongType())
        self.id_schema = kept("payment_id", *SUBSCRIPTION).add("id_part", IntegerType()).add("batch_id", LongType())

    def _id_part(self) -> Column:
        return F.pmod(F.xxhash64("payment_id"), F.lit(self.buckets)).cast("int").alias("id_part")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("bucket", bucket_of(self.buckets))
        ids = rows.select("payment_id", *SUBSCRIPTION, "bucket", self._id_part()).distinct()
        for df, name, key in ((rows, "rows", "bucket"), (ids, "ids", "id_part")):
            (df.hint("rebalance", key).write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(key).parquet(f"{self.root}/{name}/batch_id={batch_id}"))

    def rows(self, buckets: list[int], up_to: int) -> DataFrame:
        return (self.spark.read.schema(self.row_schema).parquet(f"{self.root}/rows")
                .filter(F.col("bucket").isin(buckets) & (F.col("batch_id") <= up_to)).drop("bucket", "batch_id"))

    def find(self, ids: DataFrame, up_to: int) -> DataFrame:
        """Index entries (payment_id, subscription, bucket) of these payment ids."""
        parts = values(ids.select(self._id_part()))
        return (self.spark.read.schema(self.id_schema).parquet(f"{self.root}/ids")
                .filter(F.col("id_part").isin(parts) & (F.col("batch_id") <= up_to)).join(ids, "payment_id", "left_semi"))


def values(df: DataFrame) -> list[int]:
    """The different values of a column of bucket numbers."""
    return [r[0] for r in df.distinct().collect()]


def start_stage_counts(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, schema,
                       glob: str | None = None, max_files_per_trigger: int | None = None,
                       rule: str = "after_promo", buckets: int = 64, available_now: bool = True):
    """Start the stream; returns the running ``StreamingQuery``."""
    payments = parquet_stream(spark, source_dir, schema, glob, max_files_per_trigger)
    history = History(spark, f"{state_dir}/history", schema, buckets)
    staged_table = PartitionedTable(spark, f"{state_dir}/staged", "bucket")
    summary_table = PartitionedTable(spark, f"{state_dir}/summary", "bucket")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def store(df: DataFrame, name: str) -> DataFrame:
            path = f"{state_dir}/work/batch_id={batch_id}/{name}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)

        history.append(batch, batch_id)
        touched = store(history.find(batch.select("payment_id").distinct(), batch_id)
                        .select(*SUBSCRIPTION, "bucket").dropna().distinct(), "touched")
        hit = values(touched.select("bucket"))
        ids = store(history.rows(hit, batch_id).join(touched, SUBSCRIPTION, "left_semi").select("payment_id").distinct(), "ids")
        # Copies of a payment may belong to subscriptions in other buckets.
        rows = history.rows(values(history.find(ids, batch_id).select("bucket")), batch_id).join(ids, "payment_id", "left_semi")
        content = (payment_stages(rows, rule, materialize=False).join(touched, SUBSCRIPTION, "left_semi")
                   .withColumn("bucket", bucket_of(buckets)))
        current = staged_table.read(hit, before=batch_id)
        if current is not None:
            content = current.join(touched, SUBSCRIPTION, "left_anti").unionByName(content)
        content = staged_table.write(content, hit, batch_id)
        summary_table.write(_bucket_summary(content.filter(F.col("paid_at").isNotNull())), hit, batch_id)

    writer = payments.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _bucket_summary(staged: DataFrame) -> DataFrame:
    """Weekly stage summary computed separately per bucket."""
    rows = with_iso_week(staged)
    return rows.groupBy("bucket", *SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count_distinct("email").alias("payers"))


def current_stage_counts(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The weekly counts so far: per-bucket summaries added up."""
    per_bucket = PartitionedTable(spark, f"{state_dir}/summary", "bucket").read()
    if per_bucket is None:
        return None
    return per_bucket.groupBy(*SUMMARY_KEYS).agg(
        F.sum("payments").cast("long").alias("payments"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("payers").cast("long").alias("payers"))


def run_payments_stream_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    from subsight.tables import read_table

    schema = read_table(spark, root, "payments").schema
    base = session.run_dir(spark, "payments_stream_stage_counts")
    query = start_stage_counts(spark, landed_table(root, "payments"), f"{base}/state", f"{base}/checkpoint", schema)
    run_to_end(query)
    return current_stage_counts(spark, f"{base}/state")

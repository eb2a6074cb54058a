"""The payment store as a partitioned database scan.

The store holds 19 columns per payment. The scan selects them for a set of
app ids; Spark pushes the projection and the ``IN`` filter into the query and
splits the read into ``num_partitions`` ranges of ``id`` so executors fetch in
parallel instead of one connection reading everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns of the payment store, in stored order.
STORE_COLUMNS = (
    "id", "order_id", "price", "status", "created_date", "pack_id", "pack_identifier_id", "user_id",
    "email", "device", "device_name", "cancel_reason", "is_refund", "refund_amount", "user_pack_id",
    "platform_id", "app_id", "is_autopay", "is_promo",
)


def read_payments_db(spark: SparkSession, url: str, table: str, app_ids: Sequence[int],
                     lower_id: int, upper_id: int, num_partitions: int = 64,
                     properties: dict | None = None) -> DataFrame:
    """Payments of the given apps, read in ``num_partitions`` parallel id ranges."""
    df = spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=num_partitions, properties=properties or {})
    return df.select(*STORE_COLUMNS).filter(F.col("app_id").isin(list(app_ids)))


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest id, for choosing partition ranges (one small query)."""
    query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)

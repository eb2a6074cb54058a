"""Global row numbers without gathering the rows in one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight import session


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows 1, 2, 3 and so on in ``order``, which must tell all rows apart.

    The rows are cut into ranges and sorted within these. A range's rows are
    counted where they lie, so only one number for each range has to be known
    elsewhere: how many rows all ranges before it hold.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id's upper bits are the number of the range, its lower 33 count the rows of it.
    placed = session.materialize(ranged.withColumn("_id", F.monotonically_increasing_id()), "positions")
    placed = placed.withColumns({"_range": F.shiftright("_id", 33), "_row": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = placed.groupBy("_range").count().orderBy("_range").collect()
    before, total = [], 0
    for row in sizes:
        before.append((row["_range"], total))
        total += row["count"]
    offsets = df.sparkSession.createDataFrame(before, "_range long, _before long")
    return placed.join(F.broadcast(offsets), "_range").select(
        (F.col("_before") + F.col("_row") + 1).alias(name), *(f"`{c}`" for c in df.columns))

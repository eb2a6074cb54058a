"""Keep one row per key, chosen by an explicit order.

Spark rows have no order, so "first" and "last" are always stated as an
ordering over columns. Both operators are single aggregations (the pick is a
``min``/``max`` over a struct whose leading fields are the order), which Spark
pre-aggregates on the map side, so a key with very many copies never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool) -> DataFrame:
    keys = list(keys)
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*order, *rest)
    agg = (F.max if largest else F.min)(packed).alias("_row")
    picked = df.groupBy(*keys).agg(agg)
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + rest]).select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` (remaining columns break ties)."""
    return _pick(df, keys, order, largest=False)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the largest by ``order`` (later writes replace earlier ones)."""
    return _pick(df, keys, order, largest=True)

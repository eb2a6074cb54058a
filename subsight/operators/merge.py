"""Keyed merges of a source into a stored target, reporting an action per row.

Plain Parquet tables have no ``MERGE INTO``, so a merge returns the whole
target after the merge as a new snapshot; jobs write it to a new location and
never over their input. Every merge is one full outer join on the keys (or an
anti join plus a union), so it runs as a single shuffle whatever the sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.operators.dedup import keep_first


def _tagged(df: DataFrame, keys: Sequence[str], cols: Sequence[str], prefix: str, flag: str) -> DataFrame:
    return df.select(*keys, *[F.col(c).alias(prefix + c) for c in cols], F.lit(True).alias(flag))


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse copies of a key (stored tables may hold repeated rows)."""
    return keep_first(df, keys, [])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], measures: Sequence[str],
           stamp_col: str | None = None, run_at: Column | None = None) -> DataFrame:
    """Insert absent keys, overwrite every measure of present keys, keep the rest.

    ``action`` is ``inserted``, ``overwritten`` or ``kept``. With ``stamp_col``
    kept rows keep their stored stamp and written rows get ``run_at``.
    """
    keys, measures = list(keys), list(measures)
    t_cols = measures + ([stamp_col] if stamp_col else [])
    t = _tagged(one_per_key(target.select(*keys, *t_cols), keys), keys, t_cols, "_t_", "_in_t")
    s = _tagged(one_per_key(source.select(*keys, *measures), keys), keys, measures, "_s_", "_in_s")
    j = t.join(s, keys, "full_outer")
    in_s = F.col("_in_s").isNotNull()
    out = [F.when(in_s, F.col("_s_" + m)).otherwise(F.col("_t_" + m)).alias(m) for m in measures]
    if stamp_col:
        out.append(F.when(in_s, run_at).otherwise(F.col("_t_" + stamp_col)).alias(stamp_col))
    action = (F.when(~in_s, "kept").when(F.col("_in_t").isNull(), "inserted").otherwise("overwritten"))
    return j.select(*keys, *out, action.alias("action"))


def merge_changes(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  measures: Sequence[str]) -> DataFrame:
    """Insert absent keys, update keys whose measures differ, leave equal ones.

    ``action`` is ``inserted``, ``updated``, ``unchanged`` or (target rows the
    source does not mention) ``kept``. Nulls compare equal. Merging the same
    source again reports no ``inserted`` or ``updated`` rows.
    """
    keys, measures = list(keys), list(measures)
    t = _tagged(one_per_key(target.select(*keys, *measures), keys), keys, measures, "_t_", "_in_t")
    s = _tagged(one_per_key(source.select(*keys, *measures), keys), keys, measures, "_s_", "_in_s")
    j = t.join(s, keys, "full_outer")
    in_s = F.col("_in_s").isNotNull()
    same = F.lit(True)
    for m in measures:
        same = same & F.col("_s_" + m).eqNullSafe(F.col("_t_" + m))
    action = (F.when(~in_s, "kept").when(F.col("_in_t").isNull(), "inserted")
              .when(same, "unchanged").otherwise("updated"))
    out = [F.when(in_s, F.col("_s_" + m)).otherwise(F.col("_t_" + m)).alias(m) for m in measures]
    return j.select(*keys, *out, action.alias("action"))


def upsert_cells(target: DataFrame, cells: DataFrame, day_keys: Sequence[str] = ("account_id", "date"),
                 cell_key: str = "metric", value_col: str = "value") -> DataFrame:
    """Write cells into a metric-by-date sheet stored in long form.

    A source cell replaces the stored one: ``written`` when the sheet already
    knew its day, ``appended`` when the day is new. Other stored cells are
    ``kept``. The ``appended`` rows are the report of days the sheet lacked.
    """
    day_keys = list(day_keys)
    keys = day_keys + [cell_key]
    stored = target.select(*keys, value_col).distinct()
    new = one_per_key(cells.select(*keys, value_col), keys)
    known = stored.select(*day_keys).distinct().withColumn("_known", F.lit(True))
    written = (new.join(known, day_keys, "left")
               .withColumn("action", F.when(F.col("_known"), "written").otherwise("appended"))
               .drop("_known"))
    kept = stored.join(new.select(*keys), keys, "left_anti").withColumn("action", F.lit("kept"))
    return kept.unionByName(written)


def unknown_days(target: DataFrame, cells: DataFrame, day_keys: Sequence[str] = ("account_id", "date")) -> DataFrame:
    """Days of ``cells`` the stored sheet has no cell for."""
    day_keys = list(day_keys)
    return cells.select(*day_keys).distinct().join(target.select(*day_keys).distinct(), day_keys, "left_anti")


def upsert_known_cells(target: DataFrame, cells: DataFrame, day_keys: Sequence[str] = ("account_id", "date"),
                       cell_key: str = "metric", value_col: str = "value") -> DataFrame:
    """Like :func:`upsert_cells`, but refuse to write when a day is unknown.

    The strict variant for sheets whose date columns are maintained by hand:
    it runs one small job to look for unknown days and raises if there are any.
    """
    missing = unknown_days(target, cells, day_keys).limit(5).collect()
    if missing:
        raise ValueError(f"days missing from the sheet: {[tuple(r) for r in missing]}")
    return upsert_cells(target, cells, day_keys, cell_key, value_col)


def metric_matrix(cells: DataFrame, dates, row_keys: Sequence[str] = ("account_id", "metric"),
                  date_col: str = "date", value_col: str = "value") -> DataFrame:
    """The sheet view: one row per account and metric, one column per date of ``dates``.

    ``dates`` is an explicit, bounded list (the dates shown on the sheet);
    pivoting on all dates of a growing table would grow the column count with
    the data.
    """
    dates = list(dates)
    picked = cells.filter(F.col(date_col).isin(dates))
    wide = picked.groupBy(*row_keys).pivot(date_col, dates).agg(F.max(value_col))
    return wide.select(*row_keys, *[F.col(f"`{d}`").alias(str(d)) for d in dates])

"""Store-page conversion: daily rows, weekly pooling, sheet sync and the overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight import session
from subsight.functions.dates import week_start
from subsight.functions.numbers import comma_decimal_2, sheet_number
from subsight.operators.merge import upsert_cells
from subsight.plans.marketing import daily_kpi
from subsight.sources.sinks import write_table
from subsight.sources.store import store_performance
from subsight.tables import read_table

#: Largest difference between stored and fresh conversion that is left alone.
TOLERANCE = "0.01"


def store_conversion_sync(daily: DataFrame, cells: DataFrame, metric: str = "store_conversion",
                          tolerance: str = TOLERANCE) -> DataFrame:
    """Update-only sync of daily store conversion into the sheet's cells.

    Days the sheet does not know are reported as ``missing_date`` and not
    written. A known day is ``updated`` when the stored value is blank,
    non-numeric or off by more than the tolerance (exact decimal compare), else
    ``unchanged``.
    """
    source = daily.filter(F.col("conversion").isNotNull()).select("account_id", "date", "conversion")
    known = cells.select("account_id", "date").distinct().withColumn("_known", F.lit(True))
    stored = (cells.filter(F.col("metric") == metric)
              .groupBy("account_id", "date").agg(F.max("value").alias("stored_value")))
    j = source.join(known, ["account_id", "date"], "left").join(stored, ["account_id", "date"], "left")
    stored_num = sheet_number("stored_value", "decimal(38,10)")
    off = F.abs(stored_num - F.col("conversion")) > F.lit(tolerance).cast("decimal(38,10)")
    action = (F.when(F.col("_known").isNull(), "missing_date")
              .when(stored_num.isNull() | off, "updated")
              .otherwise("unchanged"))
    new_value = (F.when(action == "updated", comma_decimal_2("conversion"))
                 .when(action == "unchanged", F.col("stored_value")))
    return j.select("account_id", "date", "conversion", "stored_value",
                    new_value.alias("new_value"), action.alias("action"))


def apply_store_sync(cells: DataFrame, sync: DataFrame, metric: str = "store_conversion") -> DataFrame:
    """The sheet after the sync: ``updated`` days get their new value, nothing else changes.

    Update-only: days the sheet lacks are never added (they stay in the
    ``missing_date`` report).
    """
    updates = (sync.filter(F.col("action") == "updated")
               .select("account_id", "date", F.lit(metric).alias("metric"), F.col("new_value").alias("value")))
    return upsert_cells(cells, updates).drop("action")


def store_conversion_weekly(daily: DataFrame) -> DataFrame:
    """Weekly visitors, installs, days and pooled conversion (halves away from zero)."""
    rows = daily.withColumn("week_start", week_start("date"))
    rep = rows.groupBy("account_id", "week_start").agg(
        F.sum("visitors").cast("long").alias("visitors"),
        F.sum("installs").cast("long").alias("installs"),
        F.count(F.lit(1)).alias("days"))
    # 100 * installs / visitors rounded half up at two places, in exact integers:
    # floor((20000 * installs + visitors) / (2 * visitors)) hundredths.
    hundredths = F.floor((F.col("installs") * 20000 + F.col("visitors")) / (F.col("visitors") * 2))
    conversion = F.when(F.col("visitors") != 0,
                        (hundredths.cast("decimal(38,0)") / 100).cast("decimal(9,2)"))
    return rep.select("account_id", "week_start", "visitors", "installs", "days", conversion.alias("conversion"))


def organic_share_daily(kpi: DataFrame, daily: DataFrame) -> DataFrame:
    """Organic share of installs and visitors per KPI day, with that day's store conversion."""
    j = kpi.join(daily.select("account_id", "date", F.col("conversion").alias("store_conversion")),
                 ["account_id", "date"], "left")
    apps = F.col("app_organic") + F.col("app_non_organic")
    visits = F.col("ym_organic") + F.col("ym_non_organic")
    return j.select("account_id", "date",
                    F.when(apps != 0, F.col("app_organic") / apps).alias("install_share"),
                    F.when(visits != 0, F.col("ym_organic") / visits).alias("visitor_share"),
                    "store_conversion")


def run_store_conversion_sync(spark: SparkSession, root: str) -> DataFrame:
    """Sync, write the updated sheet to a new location, and return the per-day report."""
    cells = read_table(spark, root, "metric_cells")
    out = session.run_dir(spark, "store_conversion_sync")
    report = write_table(store_conversion_sync(store_performance(read_table(spark, root, "store_pages")), cells),
                         f"{out}/report")
    write_table(apply_store_sync(cells, report), f"{out}/metric_cells")
    return report


def run_store_conversion_weekly(spark: SparkSession, root: str) -> DataFrame:
    return store_conversion_weekly(store_performance(read_table(spark, root, "store_pages")))


def run_organic_share_daily(spark: SparkSession, root: str) -> DataFrame:
    return organic_share_daily(daily_kpi(read_table(spark, root, "api_responses")),
                               store_performance(read_table(spark, root, "store_pages")))

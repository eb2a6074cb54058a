"""The metric-by-date sheet: brought up to date in one run, and laid out as people read it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight import session
from subsight.operators.merge import metric_matrix, one_per_key
from subsight.plans.marketing import kpi_metric_cells_upsert
from subsight.plans.store import apply_store_sync, store_conversion_sync
from subsight.sources.analytics import fetch_status
from subsight.sources.sinks import write_table
from subsight.sources.store import store_performance, store_quarantine
from subsight.tables import read_table

CELL = ("account_id", "date", "metric")

#: Last day and number of days that the sheet view shows.
VIEW_LAST, VIEW_DAYS = dt.date(2025, 5, 20), 14


def cell_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The cells of ``after`` with what happened to each since ``before``: added, changed (any character) or unchanged."""
    old = one_per_key(before.select(*CELL, "value"), CELL).select(*CELL, F.col("value").alias("_old"), F.lit(True).alias("_known"))
    action = (F.when(F.col("_known").isNull(), "added").when(F.col("value").eqNullSafe(F.col("_old")), "unchanged").otherwise("changed"))
    return one_per_key(after.select(*CELL, "value"), CELL).join(old, list(CELL), "left").select(*CELL, "value", action.alias("action"))


def marketing_sheet_run(responses: DataFrame, pages: DataFrame, cells: DataFrame, out_dir: str) -> DataFrame:
    """Bring the sheet ``cells`` up to date and return every cell of it with what happened to it.

    The daily KPI rows are written first, which may append days. Store-page
    conversion follows, on the sheet as it then is. Under ``out_dir`` are
    written the finished sheet (``metric_cells``), the store days that it lacks
    (``missing_days``), store lines without a readable date (``quarantine``)
    and the state of all fetches (``fetch_status``), of which failed ones are
    not used. A run over the finished sheet changes nothing.
    """
    write_table(fetch_status(responses), f"{out_dir}/fetch_status")
    write_table(store_quarantine(pages), f"{out_dir}/quarantine")
    with_kpi = write_table(kpi_metric_cells_upsert(responses, cells).drop("action"), f"{out_dir}/with_kpi")
    sync = write_table(store_conversion_sync(store_performance(pages), with_kpi), f"{out_dir}/store_sync")
    write_table(sync.where("action = 'missing_date'").select("account_id", "date", "conversion"), f"{out_dir}/missing_days")
    finished = write_table(one_per_key(apply_store_sync(with_kpi, sync), CELL), f"{out_dir}/metric_cells")
    return cell_changes(cells, finished)


def metric_sheet_view(cells: DataFrame, last: dt.date = VIEW_LAST, days: int = VIEW_DAYS) -> DataFrame:
    """The sheet as people read it: a row for each account and metric, a column for each of ``days`` days up to ``last``.

    A column is named by its date; a cell that the sheet lacks is null. Metrics
    without a cell in these days have no row.
    """
    dates: Sequence[dt.date] = [last - dt.timedelta(days=back) for back in reversed(range(days))]
    return metric_matrix(cells, dates)


def run_marketing_sheet_run(spark: SparkSession, root: str) -> DataFrame:
    return marketing_sheet_run(read_table(spark, root, "api_responses"), read_table(spark, root, "store_pages"),
                               read_table(spark, root, "metric_cells"), session.run_dir(spark, "marketing_sheet_run"))


def run_metric_sheet_view(spark: SparkSession, root: str) -> DataFrame:
    return metric_sheet_view(read_table(spark, root, "metric_cells"))

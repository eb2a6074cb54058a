"""Marketing KPIs from landed analytics responses.

Daily jobs split app installs and site visitors into organic and non-organic,
take new users and goal conversion rates from the report totals, and combine
them into one KPI row per account and day. Weekly jobs collect campaign
figures and replace the impressions of the push campaign by the pushes
received over all push apps. Results are merged into the stored KPI table,
the metric-by-date sheet and the campaign table.

Run dates are explicit parameters; nothing reads the wall clock except the
``updated_at`` stamp of rows a merge writes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.dates import as_date, previous_week, week_start
from subsight.functions.numbers import comma_decimal_short, sheet_number
from subsight.functions.text import norm
from subsight.operators.dedup import keep_last
from subsight.operators.merge import merge_changes, upsert, upsert_cells
from subsight import session
from subsight.sources.analytics import REQUEST, fetch_status, is_success, latest_responses, report_rows, report_totals
from subsight.sources.sinks import write_table
from subsight.streaming.state import VersionedTable
from subsight.tables import read_table

#: Publisher names (stripped, lower-cased) that count as organic installs.
ORGANIC_PUBLISHERS = ("органика", "organic", "(organic)", "(not set)", "none", "")

#: Traffic source ids (lower-cased) that count as organic visitors.
ORGANIC_SOURCES = ("direct", "organic", "internal")

KPI_MEASURES = ("app_organic", "app_non_organic", "ym_organic", "ym_non_organic",
                "new_users", "vod_conversion", "simple_conversion")
KPI_COUNTS = KPI_MEASURES[:5]
KPI_RATES = KPI_MEASURES[5:]

CAMPAIGN_MEASURES = ("impressions", "clicks", "installations")

#: Exact sums for rounding: metrics are decimals written as doubles.
EXACT = "decimal(38,9)"


def _respond_days(responses: DataFrame, report: str) -> DataFrame:
    return latest_responses(responses, report).select("account_id", F.col("date_from").alias("date")).distinct()


def _split(responses: DataFrame, report: str, is_organic, value, names) -> DataFrame:
    rows = report_rows(responses, report).withColumn("date", F.col("date_from"))
    v = value.cast(EXACT)
    sums = rows.groupBy("account_id", "date").agg(
        F.sum(F.when(is_organic, v)).alias("_org"), F.sum(v).alias("_all"))
    days = _respond_days(responses, report)
    j = days.join(sums, ["account_id", "date"], "left")
    org = F.coalesce(F.col("_org"), F.lit(0))
    total = F.coalesce(F.col("_all"), F.lit(0))
    return j.select("account_id", "date",
                    F.bround(org, 0).cast("long").alias(names[0]),
                    F.bround(total - org, 0).cast("long").alias(names[1]))


def install_split(responses: DataFrame) -> DataFrame:
    """Organic and non-organic installs per account and day (acquisition reports)."""
    publisher = F.get(F.col("dim_names"), 0)
    organic = publisher.isNull() | norm(publisher).isin(*ORGANIC_PUBLISHERS)
    return _split(responses, "acquisition", organic, F.get(F.col("metrics"), 0),
                  ("app_organic", "app_non_organic"))


def visitor_split(responses: DataFrame) -> DataFrame:
    """Organic and non-organic visitors per account and day (traffic-source reports)."""
    source = F.lower(F.get(F.col("dim_ids"), 0))
    organic = F.coalesce(source.isin(*ORGANIC_SOURCES), F.lit(False))
    return _split(responses, "traffic", organic, F.get(F.col("metrics"), 0),
                  ("ym_organic", "ym_non_organic"))


def _app_sums(users, new_users, vod, simple) -> list:
    """Sums over an account's apps from which :func:`_site_measures` gives the day's figures."""
    return [F.count(users).alias("_apps"), F.sum(users).alias("_users"), F.sum(new_users.cast(EXACT)).alias("_new"),
            F.max(vod).alias("_vod"), F.max(simple).alias("_simple"),
            F.sum(vod * users).alias("_vod_users"), F.sum(simple * users).alias("_simple_users")]


def _site_measures() -> list:
    """New users and both rates; the rates of several apps are averaged by their users."""
    def rate(name):
        mean = F.when(F.col("_users") == 0, 0.0).otherwise(F.try_divide(F.col(f"_{name}_users"), F.col("_users")))
        value = F.when(F.col("_apps") > 1, mean).otherwise(F.col(f"_{name}"))
        return F.bround(F.coalesce(value, F.lit(0.0)).cast(EXACT), 2).cast("decimal(9,2)").alias(f"{name}_conversion")

    return [F.bround(F.coalesce("_new", F.lit(0)), 0).cast("long").alias("new_users"), rate("vod"), rate("simple")]


def site_totals(responses: DataFrame) -> DataFrame:
    """New users and goal conversion rates per account and day, over all its apps, from report totals."""
    sums = report_totals(responses).groupBy("account_id", "date").agg(
        *_app_sums(*map(F.col, ("users", "new_users", "vod_conversion", "simple_conversion"))))
    return sums.select("account_id", "date", *_site_measures())


DAILY_REPORTS = ("acquisition", "traffic", "traffic_totals")


def kpi_sums(responses: DataFrame, keys: Sequence[str] = ("account_id", "date_from")) -> DataFrame:
    """Per ``keys``, the sums behind the seven measures, from usable responses of the daily reports.

    Their data rows are exploded (an empty response still yields its key) and
    aggregated once. Sums of several keys can be added up, see :func:`add_kpi_sums`.
    """
    rows = responses.select("report", *keys, "body.totals", F.posexplode_outer("body.data").alias("row_index", "e"))
    report = F.col("report")
    value = F.get(F.col("e.metrics"), 0).cast(EXACT)
    publisher = F.get(F.col("e.dimensions.name"), 0)
    source = F.lower(F.get(F.col("e.dimensions.id"), 0))
    acq, trf = report == "acquisition", report == "traffic"
    app_org = acq & (publisher.isNull() | norm(publisher).isin(*ORGANIC_PUBLISHERS))
    ym_org = trf & F.coalesce(source.isin(*ORGANIC_SOURCES), F.lit(False))
    # A response's totals count once, whatever its number of data rows.
    totals = (report == "traffic_totals") & (F.coalesce("row_index", F.lit(0)) == 0)
    return rows.groupBy(*keys).agg(
        F.sum(F.when(app_org, value)).alias("_app_org"), F.sum(F.when(acq, value)).alias("_app_all"),
        F.sum(F.when(ym_org, value)).alias("_ym_org"), F.sum(F.when(trf, value)).alias("_ym_all"),
        *_app_sums(*(F.when(totals, F.coalesce(F.get(F.col("totals"), i), F.lit(0.0))) for i in range(4))))


def add_kpi_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of :func:`kpi_sums` added up by other ``keys``."""
    return sums.groupBy(*keys).agg(*((F.max if c in ("_vod", "_simple") else F.sum)(c).alias(c) for c in sums.columns if c.startswith("_")))


def kpi_measures() -> list[Column]:
    """The seven measures as columns over :func:`kpi_sums`."""
    def rounded(c):
        return F.bround(F.coalesce(c, F.lit(0)).cast(EXACT), 0).cast("long")

    z = F.lit(0)
    return [
        rounded(F.col("_app_org")).alias("app_organic"),
        rounded(F.coalesce(F.col("_app_all"), z) - F.coalesce(F.col("_app_org"), z)).alias("app_non_organic"),
        rounded(F.col("_ym_org")).alias("ym_organic"),
        rounded(F.coalesce(F.col("_ym_all"), z) - F.coalesce(F.col("_ym_org"), z)).alias("ym_non_organic"),
        *_site_measures(),
    ]


def daily_kpi(responses: DataFrame) -> DataFrame:
    """One seven-measure KPI row per account and day; a source without the day gives 0.

    One pass: the usable response of every daily request (acquisition,
    traffic, traffic totals) is found once, and a single aggregation per
    (account, day) gives all measures. They are the same as those of
    :func:`install_split`, :func:`visitor_split` and :func:`site_totals`.
    """
    latest = latest_responses(responses.filter(F.col("report").isin(*DAILY_REPORTS)))
    return kpi_sums(latest).select("account_id", F.col("date_from").alias("date"), *kpi_measures())


def kpi_history(responses: DataFrame) -> DataFrame:
    """The KPI rows as they were known at any time: each account and day with the spans in which its figures stood.

    A successful fetch of a request is valid from its fetched_at until that of
    the next one. At every moment at which one of a day's reports changed, the
    fetches valid then give the figures; moments that changed nothing are
    dropped. ``known_to`` is null in the rows that still hold, which equal
    :func:`daily_kpi`.
    """
    fetched = responses.filter(F.col("report").isin(*DAILY_REPORTS) & is_success())
    day = ["account_id", "date_from"]
    # Of two fetches at one moment the later response counts; the other was never valid.
    valid = keep_last(fetched.select(*REQUEST, "fetched_at", "response_id", "body"), [*REQUEST, "fetched_at"], ["response_id"])
    request = F.struct(*REQUEST).alias("request")
    valid = _in_turn(kpi_sums(valid.select("*", request), [*day, "request", "fetched_at"]), [*day, "request"], "fetched_at", "valid_to")
    valid = session.materialize(valid.drop("request"), "kpi_fetches")
    moments = valid.select(*day, F.col("fetched_at").alias("known_from")).distinct()
    known = moments.join(valid, day).where("fetched_at <= known_from AND (valid_to IS NULL OR known_from < valid_to)")
    rows = add_kpi_sums(known, [*day, "known_from"]).select("account_id", F.col("date_from").alias("date"), "known_from", *kpi_measures())
    spans = _in_turn(rows, ["account_id", "date"], "known_from", "known_to", changed=KPI_MEASURES)
    return spans.select("account_id", "date", "known_from", "known_to", *KPI_MEASURES)


def _in_turn(rows: DataFrame, keys: Sequence[str], start: str, end: str, changed: Sequence[str] = ()) -> DataFrame:
    """Rows that follow each other within ``keys``, each with the next one's ``start`` as its ``end``.

    With ``changed``, rows that equal the one before in these columns are left
    out first. A key's rows are its fetches, or the moments of these: a short list.
    """
    rest = [c for c in rows.columns if c not in keys and c != start]
    turns = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(start, *rest))).alias("_turns"))
    if changed:
        def differs(row, i):
            before = F.get("_turns", i - 1)
            return (i == 0) | (F.struct(*[row[c] for c in changed]) != F.struct(*[before[c] for c in changed]))

        turns = turns.withColumn("_turns", F.filter("_turns", differs))
    each = turns.select(*keys, "_turns", F.posexplode("_turns").alias("_i", "_row"))
    return each.select(*keys, f"_row.{start}", F.get("_turns", F.col("_i") + 1)[start].alias(end), *[f"_row.{c}" for c in rest])


def kpi_ratios(kpi: DataFrame, cells: DataFrame, numerator: str = "row_11",
               denominator: str = "row_07") -> DataFrame:
    """Per KPI day: numerator per non-organic install, and per a denominator with a zero fallback."""
    picked = (cells.filter(F.col("metric").isin(numerator, denominator))
              .groupBy("account_id", "date")
              .agg(F.max(F.when(F.col("metric") == numerator, F.col("value"))).alias("_num"),
                   F.max(F.when(F.col("metric") == denominator, F.col("value"))).alias("_den")))
    j = kpi.select("account_id", "date", "app_non_organic").join(picked, ["account_id", "date"], "left")
    num = sheet_number("_num")
    den = F.coalesce(sheet_number("_den"), F.lit(0.0))
    per_install = F.when((F.col("app_non_organic") != 0) & num.isNotNull(), num / F.col("app_non_organic"))
    per_row = F.when(num.isNull(), F.lit(None).cast("double")).when(den == 0, num).otherwise(num / den)
    return j.select("account_id", "date", per_install.alias("ratio_per_install"),
                    per_row.alias("ratio_per_row_07"))


def kpi_cells(kpi: DataFrame) -> DataFrame:
    """KPI rows as sheet cells: counts as digits, rates in shortest comma form."""
    texts = [F.col(m).cast("string").alias(m) for m in KPI_COUNTS]
    texts += [comma_decimal_short(m).alias(m) for m in KPI_RATES]
    wide = kpi.select("account_id", "date", *texts)
    return wide.unpivot(["account_id", "date"], list(KPI_MEASURES), "metric", "value")


def campaign_daily(responses: DataFrame) -> DataFrame:
    """Impressions, clicks and installs per account, date and campaign.

    When a key occurs in several weekly requests, the request with the latest
    ``date_from`` wins.
    """
    rows = report_rows(responses, "campaign")
    m = F.col("metrics")
    typed = rows.select(
        "account_id", "date_from", "response_id", "row_index",
        F.try_to_date(F.get(F.col("dim_names"), 0), "yyyy-MM-dd").alias("date"),
        F.get(F.col("dim_names"), 1).alias("campaign"),
        *[F.get(m, i).try_cast("long").alias(n) for i, n in enumerate(CAMPAIGN_MEASURES)],
    ).filter(F.col("campaign").isNotNull())
    last = keep_last(typed, ["account_id", "date", "campaign"], ["date_from", "response_id", "row_index"])
    return last.select("account_id", "date", "campaign", *CAMPAIGN_MEASURES)


def push_impressions(responses: DataFrame, needle: str = "lumo") -> DataFrame:
    """Received pushes per account and date, over all push apps, for matching campaigns."""
    rows = report_rows(responses, "push")
    name = F.get(F.col("dim_names"), 1)
    matched = rows.filter(F.coalesce(F.lower(name).contains(needle.lower()), F.lit(False)))
    return (matched
            .withColumn("date", F.try_to_date(F.get(F.col("dim_names"), 0), "yyyy-MM-dd"))
            .groupBy("account_id", "date")
            .agg(F.sum(F.get(F.col("metrics"), 0).try_cast("long")).alias("received")))


def campaign_stats(campaigns: DataFrame, pushes: DataFrame, name: str = "Lumo Android push") -> DataFrame:
    """Campaign rows where the named campaign's impressions are the pushes received that day.

    The push row replaces the campaign row of the same key (impressions are
    not added); clicks and installs come from that row, else 0.
    """
    named = campaigns.filter(F.col("campaign") == name).select("account_id", "date", "clicks", "installations")
    push_rows = pushes.join(named, ["account_id", "date"], "left").select(
        "account_id", "date", F.lit(name).alias("campaign"),
        F.col("received").alias("impressions"),
        F.coalesce(F.col("clicks"), F.lit(0)).alias("clicks"),
        F.coalesce(F.col("installations"), F.lit(0)).alias("installations"))
    replaced = pushes.select("account_id", "date", F.lit(name).alias("campaign"))
    rest = campaigns.join(replaced, ["account_id", "date", "campaign"], "left_anti")
    return rest.unionByName(push_rows)


def campaign_weekly_totals(merged: DataFrame) -> DataFrame:
    """Weekly sums and click-through per campaign from the merged campaign table."""
    rows = merged.withColumn("week_start", week_start("date"))
    rep = rows.groupBy("account_id", "week_start", "campaign").agg(
        *[F.sum(m).cast("long").alias(m) for m in CAMPAIGN_MEASURES])
    ctr = F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions"))
    return rep.withColumn("ctr", ctr)


# --------------------------------------------------------------------------- runs over a folder of tables

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def run_install_split(spark: SparkSession, root: str) -> DataFrame:
    return install_split(_responses(spark, root))


def run_visitor_split(spark: SparkSession, root: str) -> DataFrame:
    return visitor_split(_responses(spark, root))


def run_site_totals(spark: SparkSession, root: str) -> DataFrame:
    return site_totals(_responses(spark, root))


def run_daily_kpi(spark: SparkSession, root: str) -> DataFrame:
    return daily_kpi(_responses(spark, root))


def run_kpi_history(spark: SparkSession, root: str) -> DataFrame:
    return kpi_history(_responses(spark, root))


def run_kpi_ratios(spark: SparkSession, root: str) -> DataFrame:
    return kpi_ratios(daily_kpi(_responses(spark, root)), read_table(spark, root, "metric_cells"))


def run_campaign_daily(spark: SparkSession, root: str) -> DataFrame:
    return campaign_daily(_responses(spark, root))


def run_push_impressions(spark: SparkSession, root: str, needle: str = "lumo") -> DataFrame:
    return push_impressions(_responses(spark, root), needle)


def run_campaign_stats(spark: SparkSession, root: str, name: str = "Lumo Android push",
                       needle: str = "lumo") -> DataFrame:
    r = _responses(spark, root)
    return campaign_stats(campaign_daily(r), push_impressions(r, needle), name)


def campaign_stats_merge(responses: DataFrame, stored: DataFrame, name: str = "Lumo Android push",
                         needle: str = "lumo") -> DataFrame:
    """The stored campaign table after merging the campaign rows, with an action per row."""
    source = campaign_stats(campaign_daily(responses), push_impressions(responses, needle), name)
    return merge_changes(stored, source, ["account_id", "date", "campaign"], CAMPAIGN_MEASURES)


def run_campaign_stats_merge(spark: SparkSession, root: str) -> DataFrame:
    merged = campaign_stats_merge(_responses(spark, root), read_table(spark, root, "campaign_days"))
    return write_table(merged, f"{session.run_dir(spark, 'campaign_stats_merge')}/campaign_days")


def run_campaign_weekly_totals(spark: SparkSession, root: str) -> DataFrame:
    return campaign_weekly_totals(run_campaign_stats_merge(spark, root))


def campaign_week_job(responses: DataFrame, stored: DataFrame, as_of: dt.date,
                      name: str = "Lumo Android push", needle: str = "lumo") -> DataFrame:
    """Merge the previous Monday-to-Sunday week's campaign rows into the stored table.

    Returns the whole merged table; rows outside the week are ``kept``. A
    failed fetch gives no source rows for its days, never zeros. The push
    campaign's figures combine several requests, so on the days covered by a
    campaign or push request without a usable response, the account's stored
    push rows stay as they are.
    """
    start, end = previous_week(as_of)
    week = responses.filter((F.col("date_from") <= F.lit(end)) & (F.col("date_to") >= F.lit(start)))
    source = campaign_stats(campaign_daily(week), push_impressions(week, needle), name)
    source = source.filter(F.col("date").between(F.lit(start), F.lit(end)))
    failed = fetch_status(week.filter(F.col("report").isin("campaign", "push"))).filter(~F.col("usable"))
    days = F.sequence(F.greatest("date_from", F.lit(start)), F.least("date_to", F.lit(end)))
    incomplete = failed.select("account_id", F.explode(days).alias("date"), F.lit(name).alias("campaign")).distinct()
    source = source.join(incomplete, ["account_id", "date", "campaign"], "left_anti")
    return merge_changes(stored, source, ["account_id", "date", "campaign"], CAMPAIGN_MEASURES)


def run_campaign_week_job(spark: SparkSession, root: str, as_of="2025-01-08") -> DataFrame:
    """Merge last week's campaign rows; write the merged table and the week's fetch report."""
    responses = _responses(spark, root)
    out = session.run_dir(spark, "campaign_week_job")
    start, end = previous_week(as_of_date(as_of))
    week = responses.filter(F.col("report").isin("campaign", "push")
                            & (F.col("date_from") <= F.lit(end)) & (F.col("date_to") >= F.lit(start)))
    write_table(fetch_status(week), f"{out}/fetch_status")
    merged = campaign_week_job(responses, read_table(spark, root, "campaign_days"), as_of_date(as_of))
    stored = write_table(merged, f"{out}/campaign_days")
    return stored.filter(F.col("date").between(F.lit(start), F.lit(end)) & (F.col("action") != "kept"))


def as_of_date(value) -> dt.date:
    return as_date(value)


def _run_stamp() -> F.Column:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return F.lit(now).cast("timestamp_ntz")


def daily_kpi_upsert(responses: DataFrame, stored: DataFrame, run_at=None) -> DataFrame:
    """The stored KPI table after upserting the computed KPI rows, with an action per row."""
    return upsert(stored, daily_kpi(responses), ["account_id", "date"], KPI_MEASURES,
                  stamp_col="updated_at", run_at=run_at if run_at is not None else _run_stamp())


def run_daily_kpi_upsert(spark: SparkSession, root: str, run_at: str = "2025-06-30 00:00:00") -> DataFrame:
    """Upsert all KPI days; rows written by the run are stamped ``run_at``."""
    merged = daily_kpi_upsert(_responses(spark, root), read_table(spark, root, "kpi_days"),
                              F.lit(run_at).cast("timestamp_ntz"))
    return write_table(merged, f"{session.run_dir(spark, 'daily_kpi_upsert')}/kpi_days")


def kpi_metric_cells_upsert(responses: DataFrame, cells: DataFrame) -> DataFrame:
    """The metric sheet after writing each KPI day's cells, with an action per cell."""
    return upsert_cells(cells, kpi_cells(daily_kpi(responses)))


def run_kpi_metric_cells_upsert(spark: SparkSession, root: str) -> DataFrame:
    merged = kpi_metric_cells_upsert(_responses(spark, root), read_table(spark, root, "metric_cells"))
    return write_table(merged, f"{session.run_dir(spark, 'kpi_metric_cells_upsert')}/metric_cells")


def daily_kpi_job(spark: SparkSession, responses: DataFrame, stored_kpi: DataFrame, stored_cells: DataFrame,
                  as_of, out_dir: str) -> DataFrame:
    """Compute the day before ``as_of`` and merge it into the KPI table and the sheet.

    The merged KPI table and sheet are written under ``out_dir``; the day's
    KPI rows are returned with ``inserted`` or ``overwritten``.
    """
    day = as_of_date(as_of) - dt.timedelta(days=1)
    todays = responses.filter(F.col("date_from") == F.lit(day))
    kpi = daily_kpi(todays)
    merged = upsert(stored_kpi, kpi, ["account_id", "date"], KPI_MEASURES,
                    stamp_col="updated_at", run_at=_run_stamp())
    stored = write_table(merged, f"{out_dir}/kpi_days")
    write_table(upsert_cells(stored_cells, kpi_cells(kpi)), f"{out_dir}/metric_cells")
    return (stored.filter((F.col("date") == F.lit(day)) & (F.col("action") != "kept"))
            .select("account_id", "date", *KPI_MEASURES, "action"))


def run_daily_kpi_job(spark: SparkSession, root: str, as_of="2025-03-15") -> DataFrame:
    return daily_kpi_job(spark, _responses(spark, root), read_table(spark, root, "kpi_days"),
                         read_table(spark, root, "metric_cells"), as_of, session.run_dir(spark, "daily_kpi_job"))


def kpi_backfill(responses: DataFrame, stored: DataFrame, start, end) -> DataFrame:
    """Recompute the KPI rows of ``start``..``end`` (inclusive) and upsert them in one run."""
    start, end = as_of_date(start), as_of_date(end)
    window = responses.filter(F.col("date_from").between(F.lit(start), F.lit(end)))
    kpi = daily_kpi(window).filter(F.col("date").between(F.lit(start), F.lit(end)))
    return upsert(stored, kpi, ["account_id", "date"], KPI_MEASURES, stamp_col="updated_at", run_at=_run_stamp())


def resume_kpi_backfill(responses: DataFrame, stored: DataFrame, start, end, table_dir: str,
                        days_per_step: int = 31, run_at=None, max_steps: int | None = None) -> DataFrame:
    """The backfill in steps of ``days_per_step`` days, resumable after a stop.

    Each step upserts its days into the previous version and commits a new
    version of the table; a restarted run continues with the first step not
    committed, so no day is written twice. ``action`` stays relative to the
    stored table the backfill started from. ``max_steps`` bounds the work of
    one run; the next run picks up where it stopped.
    """
    start, end = as_of_date(start), as_of_date(end)
    spark = responses.sparkSession
    table = VersionedTable(spark, table_dir)
    stamp = run_at if run_at is not None else _run_stamp()
    done = table.latest_version()
    current = table.read() if done is not None else stored.withColumn("action", F.lit("kept"))
    steps = (end - start).days // days_per_step + 1
    keys = ["account_id", "date"]
    todo = range(0 if done is None else done + 1, steps)
    if max_steps is not None:
        todo = todo[:max_steps]
    for step in todo:
        lo = start + dt.timedelta(days=step * days_per_step)
        hi = min(end, lo + dt.timedelta(days=days_per_step - 1))
        merged = kpi_backfill(responses, current.drop("action"), lo, hi)
        if stamp is not None:
            merged = merged.withColumn("updated_at", F.when(F.col("action") == "kept", F.col("updated_at"))
                                       .otherwise(stamp))
        before = current.select(*keys, F.col("action").alias("_before"))
        merged = (merged.join(before, keys, "left")
                  .withColumn("action", F.when(F.col("action") == "kept", F.coalesce("_before", F.lit("kept")))
                              .otherwise(F.col("action")))
                  .drop("_before"))
        current = table.write(merged, step)
    return current


def run_kpi_backfill(spark: SparkSession, root: str, start="2024-07-01", end="2025-06-29") -> DataFrame:
    merged = resume_kpi_backfill(_responses(spark, root), read_table(spark, root, "kpi_days"), start, end,
                                 f"{session.run_dir(spark, 'kpi_backfill')}/kpi_days", days_per_step=182)
    return merged.select("account_id", "date", *KPI_MEASURES, "action")

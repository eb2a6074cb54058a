"""Landed analytics responses.

Each row of ``api_responses`` is one fetch of one request
``(report, account_id, app_id, date_from, date_to)``. Fetches fail (non-200
status or no body), are repeated with revised values, or land twice. A
request's *usable* response is its latest successful fetch: status 200 with a
body, greatest ``fetched_at``, then greatest ``response_id``.

The response body has an explicit nested schema; readers of raw JSON files use
it instead of inferring one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subsight.operators.dedup import keep_last
from subsight import session
from subsight.tables import read_table

REQUEST = ("report", "account_id", "app_id", "date_from", "date_to")

#: Shape of a report response: rows of dimensions and metrics, plus totals.
BODY_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("dimensions", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
        ]))),
        T.StructField("metrics", T.ArrayType(T.DoubleType())),
    ]))),
    T.StructField("totals", T.ArrayType(T.DoubleType())),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("report", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("app_id", T.LongType()),
    T.StructField("date_from", T.DateType()),
    T.StructField("date_to", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", BODY_SCHEMA),
])


def read_response_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses stored as JSON lines, read with the explicit schema."""
    return spark.read.schema(RESPONSE_SCHEMA).json(path)


def is_success():
    return (F.col("http_status") == 200) & F.col("body").isNotNull()


def latest_responses(responses: DataFrame, report: str | None = None, keys=REQUEST) -> DataFrame:
    """The usable response of each request, or of each value of ``keys`` (those without one are absent)."""
    rows = responses if report is None else responses.filter(F.col("report") == report)
    ok = rows.filter(is_success())
    return keep_last(ok.select(*REQUEST, "fetched_at", "response_id", "body"),
                     list(keys), ["fetched_at", "response_id"])


def report_rows(responses: DataFrame, report: str | None = None) -> DataFrame:
    """One row per data element of each usable response, with its 0-based position."""
    latest = latest_responses(responses, report)
    exploded = latest.select(*REQUEST, "response_id", F.posexplode("body.data").alias("row_index", "e"))
    return exploded.select(
        *REQUEST, "response_id", F.col("row_index").cast("int").alias("row_index"),
        F.transform("e.dimensions", lambda d: d["id"]).alias("dim_ids"),
        F.transform("e.dimensions", lambda d: d["name"]).alias("dim_names"),
        F.col("e.metrics").alias("metrics"),
    )


TOTALS = ("users", "new_users", "vod_conversion", "simple_conversion")


def report_totals(responses: DataFrame, report: str = "traffic_totals", names=TOTALS) -> DataFrame:
    """Named positions of the usable response's totals; absent values are 0."""
    latest = latest_responses(responses, report, ("account_id", "app_id", "date_from"))
    cols = [F.coalesce(F.get(F.col("body.totals"), i), F.lit(0.0)).alias(n) for i, n in enumerate(names)]
    return latest.select("account_id", "app_id", F.col("date_from").alias("date"), *cols)


def fetch_status(responses: DataFrame) -> DataFrame:
    """Per request: fetches, failures, successes, whether usable and whether revised.

    Two successful bodies differ exactly when the smallest and the largest
    successful body differ, so one plain aggregation decides it without a
    distinct count over the nested bodies.
    """
    ok = is_success()
    body = F.when(ok, F.col("body"))
    rep = responses.groupBy(*REQUEST).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(~ok, F.lit(1))).alias("failures"),
        F.count(F.when(ok, F.lit(1))).alias("successes"),
        F.min(body).alias("_lo"), F.max(body).alias("_hi"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("latest_fetch"),
    )
    return rep.select(*REQUEST, "responses", "failures", "successes", (F.col("successes") > 0).alias("usable"),
                      F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)).alias("revised"), "latest_fetch")


def run_analytics_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the usable responses; the status of every fetch is written to the shared folder."""
    responses = read_table(spark, root, "api_responses")
    fetch_status(responses).write.parquet(f"{session.run_dir(spark, 'analytics_report_rows')}/fetch_status")
    return report_rows(responses)


def run_analytics_report_totals(spark: SparkSession, root: str) -> DataFrame:
    return report_totals(read_table(spark, root, "api_responses"))


def run_fetch_status_report(spark: SparkSession, root: str) -> DataFrame:
    return fetch_status(read_table(spark, root, "api_responses"))

"""Store-listing exports: Russian-locale dates, spaced numbers and percent texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.dates import russian_date
from subsight.functions.numbers import percent, spaced_integer
from subsight.functions.text import landed_file_name
from subsight.operators.dedup import keep_first
from subsight.session import run_dir
from subsight.tables import read_table

TEXT_COLUMNS = ("date_text", "visitors_text", "installs_text", "conversion_text",
                "peer_median_text", "peer_p25_text", "peer_p75_text", "notes")


def parse_store_pages(pages: DataFrame) -> DataFrame:
    """Every distinct landed line with its typed values (``date`` null when unparseable)."""
    lines = pages.select("account_id", "file_name", *TEXT_COLUMNS).distinct()
    return lines.select(
        "account_id", "file_name", *TEXT_COLUMNS[:-1],
        russian_date("date_text").alias("date"),
        spaced_integer("visitors_text").alias("visitors"),
        spaced_integer("installs_text").alias("installs"),
        percent("conversion_text").alias("conversion"),
        percent("peer_median_text").alias("peer_median"),
        percent("peer_p25_text").alias("peer_p25"),
        percent("peer_p75_text").alias("peer_p75"),
    )


def store_performance(pages: DataFrame) -> DataFrame:
    """Typed daily rows, one per account and date.

    Of several lines that name one day, the smallest by file name and then by
    its texts in column order counts.
    """
    parsed = parse_store_pages(pages).filter(F.col("date").isNotNull())
    daily = keep_first(parsed, ["account_id", "date"], ["file_name", *TEXT_COLUMNS[:-1]])
    return daily.select("account_id", "date", "visitors", "installs", "conversion",
                        "peer_median", "peer_p25", "peer_p75")


def store_quarantine(pages: DataFrame) -> DataFrame:
    """Lines whose date cannot be parsed (unknown month token or impossible day)."""
    parsed = parse_store_pages(pages)
    return (parsed.filter(F.col("date").isNull())
            .select("account_id", "file_name", "date_text", F.lit("unparseable date").alias("reason")))


def read_store_csv(spark: SparkSession, path: str, account_id: int) -> DataFrame:
    """A landed store-listing CSV (quoted, comma-separated, header row) as text columns."""
    raw = spark.read.option("header", True).option("quote", '"').csv(path)
    names = list(TEXT_COLUMNS[:-1])
    cols = [F.col(f"`{c}`").alias(n) for c, n in zip(raw.columns, names)]
    notes = F.col(f"`{raw.columns[7]}`") if len(raw.columns) > 7 else F.lit(None).cast("string")
    return raw.select(F.lit(account_id).cast("long").alias("account_id"),
                      landed_file_name().alias("file_name"), *cols, notes.alias("notes"))


def run_store_performance_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily store figures; lines without a readable date are written to the quarantine beside them."""
    pages, out = read_table(spark, root, "store_pages"), run_dir(spark, "store_performance_daily")
    store_quarantine(pages).write.parquet(f"{out}/quarantine")
    store_performance(pages).write.parquet(f"{out}/daily")
    return spark.read.parquet(f"{out}/daily")

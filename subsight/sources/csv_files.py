"""Readers for landed CSV files: plain payment reports and install exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.text import NULL_TOKENS, landed_file_name, null_tokens
from subsight.sources.exports import EXPORT_COLUMNS, typed_field

#: Russian export headers and the column names used throughout the library.
HEADER_NAMES = {
    "ID платежа": "payment_id", "Сумма": "amount", "Статус": "status", "Дата": "paid_at",
    "ID пакета": "package_id", "Пакет": "package", "ID пользователя": "user_id",
    "E-mail оплаты": "email", "Девайс оплаты": "device_id", "Причина отказа": "decline_reason",
    "Возврат": "refund", "Сумма возврата": "refund_amount", "ID подписки": "subscription_id",
    "Платформа": "platform", "Приложение": "app", "Тип платежа": "payment_type", "Промо": "promo",
}


def normalize_header(name: str) -> str:
    """A header as a column name: stripped, lower-cased, spaces to ``_`` (the hyphen stays)."""
    return "_".join(name.strip().lower().split(" "))


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """A plain ``;`` payment report with a header row, typed and renamed to English.

    Columns are matched by header text, so an extra leading row-number column
    (``№``) or a different column order is harmless.
    """
    raw = spark.read.option("header", True).option("sep", ";").option("inferSchema", False).csv(path)
    by_norm = {normalize_header(k): v for k, v in HEADER_NAMES.items()}
    names = {normalize_header(c): c for c in raw.columns}
    types = dict(EXPORT_COLUMNS)
    cols = []
    for norm_name, english in by_norm.items():
        source = names.get(norm_name)
        value = F.col(f"`{source}`") if source else F.lit(None).cast("string")
        cols.append(typed_field(value, types[english]).alias(english))
    return raw.select(*cols, landed_file_name().alias("export_file"))


def read_installs_csv(spark: SparkSession, path: str, null_texts=NULL_TOKENS) -> DataFrame:
    """An install export (``tracker_name, profile_id``) with its file order kept in ``row_no``.

    The texts in ``null_texts`` become nulls. ``row_no`` is captured at the scan,
    before any shuffle, as (file name, start of the file block, increasing id
    within the task); ordering by it is file order, and no step gathers the
    rows in one place to number them.
    """
    raw = spark.read.option("header", True).csv(path)
    order = F.struct(landed_file_name().alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("id"))
    return raw.select(order.alias("row_no"), null_tokens("tracker_name", null_texts).alias("tracker_name"),
                      F.col("profile_id"))

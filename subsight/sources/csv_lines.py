"""Landed CSV reports, given line by line, as typed payment and install rows.

Lines come as ``(file_name, line_no, line)``, so one file may be read by many
tasks. Line 1 is the header, and each file may have columns of its own in an
order of its own: the header's column names are joined to the file's other
lines. Fields may stand in double quotes; inside these the separator is text
and ``""`` is one quote. Lines that cannot be placed go to a quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight import session
from subsight.functions.text import norm, null_tokens
from subsight.sources.csv_files import HEADER_NAMES, normalize_header
from subsight.sources.exports import EXPORT_COLUMNS, typed_field
from subsight.sources.sinks import write_table
from subsight.tables import read_table


def split_quoted(line: Column, sep: str) -> Column:
    """The fields of a CSV line without their quotes; null for a line with an unclosed or misplaced quote."""
    field = f'"[^"]*+(?:""[^"]*+)*+"|(?:[^"{sep}][^{sep}]*+)?+'
    closed = F.concat(line, F.lit(sep))
    raw = F.regexp_extract_all(closed, F.lit(f"({field}){sep}"), F.lit(1))
    quoted = lambda x: F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.when(closed.rlike(f"\\A(?:(?:{field}){sep})++\\z"),
                  F.transform(raw, lambda x: F.when(x.startswith('"'), quoted(x)).otherwise(x)))


def read_by_header(lines: DataFrame, sep: str, columns: Mapping[str, str],
                   required: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Text columns of all files, found by the names in their headers, and the quarantine.

    ``columns`` maps a normalised header name to a column of the result. Files
    may lack columns (null), but not a ``required`` one. Every non-empty line
    below a header gives a row if it has as many fields as the header. All
    others, and all lines of a file without a usable header, are quarantined.
    Repeats of a line number within a file are copies and count once.
    """
    lines = (lines.where("line <> ''").select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
             .withColumn("fields", split_quoted(F.col("line"), sep)))
    names = F.transform("fields", lambda x: F.replace(norm(x), F.lit(" "), F.lit("_")))
    headers = lines.where("line_no = 1").select("file_name", names.alias("names"))
    usable = F.lit(True)
    for name in required:
        usable = usable & F.array_contains("names", name)
    headers = headers.where(usable)
    placed = lines.join(headers, "file_name", "left")
    below = placed.where("names IS NULL OR line_no > 1")
    good = F.coalesce(F.size("fields") == F.size("names"), F.lit(False)) & F.col("names").isNotNull() & F.col("fields").isNotNull()
    rows = below.where(good).select("file_name", "line_no", *(
        F.get("fields", F.array_position("names", name).cast("int") - 1).alias(column) for name, column in columns.items()))
    reason = (F.when(F.col("names").isNull(), "no usable header").when(F.col("fields").isNull(), "misplaced quote")
              .otherwise("field count"))
    return rows, below.where(~good).select("file_name", "line_no", "line", reason.alias("reason"))


def parse_payment_reports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed payment rows of the ``ReportPayments.`` files, and the quarantine."""
    columns = {normalize_header(russian): name for russian, name in HEADER_NAMES.items()}
    rows, bad = read_by_header(lines.where(F.col("file_name").startswith("ReportPayments.")), ";", columns,
                               (normalize_header("ID платежа"),))
    return rows.select("file_name", "line_no", *(typed_field(F.col(n), t).alias(n) for n, t in EXPORT_COLUMNS)), bad


def parse_install_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Install rows of the ``installations.`` files, one for each line, and the quarantine."""
    names = ("tracker_name", "profile_id")
    rows, bad = read_by_header(lines.where(F.col("file_name").startswith("installations.")), ",", dict(zip(names, names)), names)
    return rows.select("file_name", "line_no", *(null_tokens(F.nullif(F.col(n), F.lit(""))).alias(n) for n in names)), bad


def _ingest(spark: SparkSession, parsed: tuple[DataFrame, DataFrame], job: str) -> DataFrame:
    rows, bad = parsed
    out = session.run_dir(spark, job)
    write_table(bad, f"{out}/quarantine")
    return write_table(rows, f"{out}/rows")


def run_payments_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed payment rows and, beside them, the quarantine."""
    return _ingest(spark, parse_payment_reports(read_table(spark, root, "csv_lines")), "payments_csv_ingest")


def run_install_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the install rows and, beside them, the quarantine."""
    return _ingest(spark, parse_install_exports(read_table(spark, root, "csv_lines")), "install_export_ingest")

"""Landed payment export files.

Two layouts exist, both ``;``-separated:

* plain: the header on line 1 and a leading ``№`` row-number column;
* export: a 10-line summary preamble (``total;N``, ``sum;S`` ...), the header
  on the line starting ``ID платежа`` (line 11) and trailing blank lines.

Files arrive as rows ``(file_name, line_no, line)`` - from a table, or from
text files through :func:`read_export_text`, which keeps each line's file and
position. Layout is decided per file by an aggregation over its lines, so
the parse stays line-parallel; it needs no quoted fields spanning lines.
A body line is valid with exactly 17 fields (after a plain file's leading
number); other lines go to the quarantine with their file and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subsight import session
from subsight.functions.text import landed_file_name
from subsight.sources.sinks import write_table
from subsight.tables import read_table

#: The 17 export columns in header order, with their types.
EXPORT_COLUMNS = (
    ("payment_id", "string"), ("amount", "decimal(18,2)"), ("status", "string"),
    ("paid_at", "timestamp_ntz"), ("package_id", "bigint"), ("package", "string"),
    ("user_id", "bigint"), ("email", "string"), ("device_id", "string"),
    ("decline_reason", "string"), ("refund", "string"), ("refund_amount", "decimal(18,2)"),
    ("subscription_id", "bigint"), ("platform", "string"), ("app", "string"),
    ("payment_type", "string"), ("promo", "int"),
)

_TYPES = {"string": T.StringType(), "decimal(18,2)": T.DecimalType(18, 2), "timestamp_ntz": T.TimestampNTZType(),
          "bigint": T.LongType(), "int": T.IntegerType()}

EXPORT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(n, _TYPES[t]) for n, t in EXPORT_COLUMNS])

#: Text that starts the header line of an export-layout file.
HEADER_START = "ID платежа"
#: First character of a plain file's header (the row-number column).
PLAIN_MARK = "№"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Export files as ``(file_name, line_no, line)`` rows, read line by line in splits.

    Files are split like any text input. Each line keeps the start of its
    file block and an id that increases within its task; the lines of one
    block are consecutive in one task, so counting lines per block gives,
    after a running sum over the (few) blocks of each file, the number of
    lines before every block. ``line_no`` is that offset plus the line's
    position in its block. No file is gathered into one row or one task.
    """
    lines = spark.read.text(path).select(
        landed_file_name().alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line"))
    blocks = lines.groupBy("file_name", "block").agg(F.min("seq").alias("first_seq"),
                                                     F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = lines.join(offsets, ["file_name", "block"])
    line_no = (F.col("offset") + F.col("seq") - F.col("first_seq") + 1).cast("int")
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def file_layouts(lines: DataFrame) -> DataFrame:
    """Per file: whether it is plain and the line number of its header."""
    line, no = F.col("line"), F.col("line_no")
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(no == 1, line.startswith(PLAIN_MARK))).alias("_plain"),
        F.min(F.when(line.startswith(HEADER_START), no)).alias("_header"))
    plain = F.coalesce(F.col("_plain"), F.lit(False))
    return per_file.select("file_name", plain.alias("plain"),
                           F.when(plain, F.lit(1)).otherwise(F.col("_header")).alias("header_no"))


def body_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after each file's header, split into fields.

    A file without a header gives all its lines, marked by ``no_header``.
    """
    distinct = lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    j = distinct.join(file_layouts(distinct), "file_name")
    no_header = F.col("header_no").isNull()
    body = j.filter((no_header | (F.col("line_no") > F.col("header_no"))) & (F.col("line") != ""))
    parts = F.split(F.col("line"), ";", -1)
    fields = F.when(F.col("plain"), F.slice(parts, 2, F.size(parts))).otherwise(parts)
    return body.select("file_name", "line_no", "line", "plain", fields.alias("fields"), no_header.alias("no_header"))


def typed_field(field: Column, kind: str) -> Column:
    """One export text field as its column type; empty text is null."""
    value = F.nullif(field, F.lit(""))
    if kind == "string":
        return value
    if kind.startswith("decimal"):
        return F.translate(value, ",", ".").try_cast(kind)
    if kind == "timestamp_ntz":
        return F.when(value.rlike(TIMESTAMP_TEXT), value.try_cast("timestamp_ntz"))
    return value.try_cast(kind)


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed payment rows and the quarantine of malformed lines and of files without a header.

    Every non-empty body line ends up in exactly one of the two.
    """
    body = body_lines(lines)
    valid = ~F.col("no_header") & (F.size("fields") == len(EXPORT_COLUMNS))
    rows = body.filter(valid).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"),
        *[typed_field(F.col("fields")[i], t).alias(n) for i, (n, t) in enumerate(EXPORT_COLUMNS)])
    quarantine = body.filter(~valid).select(
        "file_name", "line_no", "line", F.size("fields").alias("fields"),
        F.when(F.col("no_header"), "no header").otherwise("field count").alias("reason"))
    return rows, quarantine


def export_control_totals(lines: DataFrame) -> DataFrame:
    """Stated count and sum of each export-layout file against its body lines."""
    distinct = lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    layouts = file_layouts(distinct).filter(~F.col("plain"))
    j = distinct.join(layouts, "file_name")
    line = F.col("line")
    stated_count = F.regexp_extract(line, r"^total;(.*)$", 1)
    stated_sum = F.regexp_extract(line, r"^sum;(.*)$", 1)
    is_body = (F.col("line_no") > F.col("header_no")) & (line != "")
    amount = F.translate(F.get(F.split(line, ";", -1), 1), ",", ".").try_cast("decimal(28,2)")
    rep = j.groupBy("file_name").agg(
        F.max(F.when(line.startswith("total;"), stated_count)).alias("_count"),
        F.max(F.when(line.startswith("sum;"), stated_sum)).alias("_sum"),
        F.count(F.when(is_body, F.lit(1))).alias("body_count"),
        F.coalesce(F.sum(F.when(is_body, amount)), F.lit(0)).cast("decimal(28,2)").alias("body_sum"))
    out = rep.select(
        "file_name",
        F.translate(F.trim("_count"), ",", ".").try_cast("decimal(28,2)").cast("long").alias("stated_count"),
        F.translate(F.trim("_sum"), ",", ".").try_cast("decimal(28,2)").cast("long").alias("stated_sum"),
        "body_count", "body_sum")
    matches = F.coalesce((F.col("stated_count") == F.col("body_count"))
                         & (F.col("stated_sum") == F.col("body_sum").cast("long")), F.lit(False))
    return out.withColumn("matches", matches)


def payment_export_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse export lines, write typed rows and the quarantine as tables, return the rows."""
    rows, quarantine = parse_export_lines(lines)
    write_table(quarantine, f"{out_dir}/quarantine")
    return write_table(rows, f"{out_dir}/payments")


def run_payment_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    return payment_export_ingest(spark, read_table(spark, root, "export_lines"),
                                 session.run_dir(spark, "payment_export_ingest"))


def run_export_control_totals(spark: SparkSession, root: str) -> DataFrame:
    return export_control_totals(read_table(spark, root, "export_lines"))

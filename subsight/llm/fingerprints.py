"""SimHash fingerprints of documents, and the search for all within a Hamming radius.

A text's terms are its runs of five words, each weighted by how often it occurs.
The 64 bits of every term's hash vote with that weight, for a one or a zero, and
the majority gives the fingerprint. Texts that share most of their terms differ
in few bits, unrelated ones in about half.

To find fingerprints that differ in at most ``radius`` bits, they are cut into
``radius + 2`` blocks, of which two at least must then be equal. There is one
table for each pair of blocks, in which these two lead, and fingerprints with an
equal lead are compared.

Everything is built from column functions, without Python workers.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight.session import materialize
from subsight.tables import read_table

BITS = 64
TERM_WORDS = 5
#: Characters between words.
GAPS = "\t\n\x0b\f\r "
#: Terms counted at once: a byte must hold their number, the highest one without its sign bit.
AT_ONCE = 127
#: The lowest bit of each byte of a long.
EIGHT_BITS = 0x0101010101010101
RADIUS = 3
#: A search asks for the neighbours of documents whose id this divides.
QUERY_EVERY = 50


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often and in whatever loops it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _terms(words: Column) -> Column:
    """Hashes of all runs of TERM_WORDS words; fewer words are one term, none are none."""
    runs = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - (TERM_WORDS - 1), F.lit(0))),
                       lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, TERM_WORDS))))
    return F.when(F.size(words).between(1, TERM_WORDS - 1), F.array(F.xxhash64(words))).otherwise(runs)


def _count_votes(terms: Column) -> Column:
    """For bits 0, 8, ... 56, then 1, 9, ... and so on: the number of terms whose hash has a one there.

    One long counts eight of the bits, a byte for each, over AT_ONCE terms at a
    time; the sums of these are then added up bit by bit.
    """
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.greatest(F.size(terms), F.lit(1)) - 1) / AT_ONCE).cast("int")),
                        lambda part: F.slice(terms, part * AT_ONCE + 1, F.lit(AT_ONCE)))
    zero, eight = F.lit(0).cast("long"), F.sequence(F.lit(0), F.lit(7))

    def sums(shift: Column) -> Callable[[Column], Column]:
        return lambda part: F.aggregate(part, zero, lambda total, term: total + F.call_function(
            "shiftrightunsigned", term, shift).bitwiseAND(F.lit(EIGHT_BITS)))

    def bits(packed: Column) -> Column:
        return F.transform(eight, lambda byte: F.aggregate(packed, zero, lambda total, x: total + F.call_function(
            "shiftrightunsigned", x, byte * 8).bitwiseAND(F.lit(255))))

    return _bind(parts, lambda cut: F.flatten(F.transform(F.transform(eight, lambda shift: F.transform(cut, sums(shift))), bits)))


def fingerprint(text: Column) -> Column:
    """The fingerprint (long) of a text that is not null.

    Texts without words have the fingerprint 0, so they are copies of each other.
    """
    trimmed = F.btrim(text, F.lit(GAPS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    one = F.lit(1).cast("long")
    return _bind(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: _bind(_terms(hashes), lambda terms: F.aggregate(
        F.transform(_count_votes(terms), lambda votes, i: F.when(votes * 2 > F.size(terms), F.call_function(
            "shiftleft", one, i % 8 * 8 + F.floor(i / 8).cast("int"))).otherwise(F.lit(0).cast("long"))),
        F.lit(0).cast("long"), lambda bits, bit: bits.bitwiseOR(bit))))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(float(BITS))


def _block_masks(radius: int) -> list[int]:
    """Bits of every pair of blocks, as signed longs."""
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(low, high)) for low, high in zip(edges, edges[1:])]
    return [value - (1 << BITS) if value >> (BITS - 1) else value for value in (a | b for a, b in combinations(masks, 2))]


def within_radius(queries: DataFrame, stored: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs (fingerprint, near) of a query and a stored fingerprint that differ in at most ``radius`` bits.

    Both inputs have a column ``fingerprint``; repeated values and nulls in it
    are ignored. A fingerprint is near itself. Each pair is found once, in the
    first table in which it meets.
    """
    masks = _block_masks(radius)
    tables = F.explode(F.array(*(F.struct(F.lit(t).alias("table"), F.expr(f"value & {mask}L").alias("lead"))
                                 for t, mask in enumerate(masks)))).alias("in")

    def leads(rows: DataFrame, name: str) -> DataFrame:
        values = rows.select(F.col("fingerprint").alias("value")).where("value IS NOT NULL").distinct()
        return values.select(F.col("value").alias(name), tables).select(name, "in.*")

    met = leads(queries, "fingerprint").join(leads(stored, "near"), ["table", "lead"])
    first = f"array_position(transform(array({', '.join(f'{m}L' for m in masks)}), m -> m & (fingerprint ^ near) = 0L), true) = table + 1"
    return met.where(f"bit_count(fingerprint ^ near) <= {radius} AND {first}").select("fingerprint", "near")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add next_text and next_fingerprint, those of the next document in ascending doc_id; the first follows the last.

    ``docs`` has doc_id (long), text (not null) and fingerprint. Rows without a
    doc_id come first, and rows that repeat one are ordered by text. Documents
    are sorted in ranges of doc_id, each of which also gets the first document
    of the range after it.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    shares = F.array(*(F.lit(i / ranges) for i in range(1, ranges + 1)))
    low, cuts = docs.select(key.alias("key")).agg(F.min("key"), F.percentile_approx("key", shares, F.lit(100 * ranges))).first()
    if low is None:
        return docs.withColumns({"next_text": F.lit(""), "next_fingerprint": F.lit(0).cast("long")})
    starts = sorted({low, *cuts})
    place = F.size(F.filter(F.lit(starts).cast("array<bigint>"), lambda start: start <= key)) - 1
    rows = docs.withColumns({"_range": place, "_guest": F.lit(False)})
    heads = (docs.where(key.isin(starts)).withColumn("_range", (place + F.lit(len(starts) - 1)) % F.lit(len(starts)))
             .groupBy("_range", "doc_id").agg(F.min(F.struct("text", "fingerprint")).alias("_first"))
             .select("_range", "doc_id", "_first.*", F.lit(True).alias("_guest")))
    order = Window.partitionBy("_range").orderBy("_guest", F.col("doc_id").asc_nulls_first(), "text")
    rows = rows.unionByName(heads, allowMissingColumns=True).withColumn("_next", F.lead(F.struct("text", "fingerprint")).over(order))
    return rows.where("NOT _guest").select(*(f"`{c}`" for c in docs.columns), F.col("_next.text").alias("next_text"),
                                           F.col("_next.fingerprint").alias("next_fingerprint"))


def fingerprint_documents(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Fingerprints of all documents, and how they follow an edit of the text.

    In the edited text, the last quarter of the characters is replaced by as
    many from the start of the next document. near_edited and near_next are the
    likeness to the edited text and to the next document. n_near tells, for
    documents whose id is divisible by 50, how many other documents have a
    fingerprint within ``radius`` bits; it is null for the rest.

    One row for each input row. A null text is an empty one. Other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "fingerprint", fingerprint(F.col("text")))
    rows = with_next_text(texts).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr("concat(left(text, int(n_chars - n_chars div 4)), left(next_text, int(n_chars div 4)))")
    rows = rows.withColumn("edited", edited).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    found = materialize(rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                                    "edited_fingerprint", "next_fingerprint"), "fingerprints")
    asked = F.coalesce(F.col("doc_id") % QUERY_EVERY == 0, F.lit(False))
    copies = found.groupBy("fingerprint").count()
    near = (within_radius(found.where(asked), copies, radius).join(copies.withColumnRenamed("fingerprint", "near"), "near")
            .groupBy("fingerprint").agg((F.sum("count") - 1).alias("n_near")))
    rows = found.withColumn("_asked", F.when(asked, F.col("fingerprint"))).join(
        near.withColumnRenamed("fingerprint", "_asked"), "_asked", "left")
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text("fingerprint").alias("fingerprint"),
                       as_text("edited_fingerprint").alias("edited_fingerprint"),
                       likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                       likeness("fingerprint", "next_fingerprint").alias("near_next"), "n_near")


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents table."""
    return fingerprint_documents(read_table(spark, folder, "documents"))

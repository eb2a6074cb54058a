"""Quality rules for texts, run as a short-circuit cascade of SQL expressions.

Rules are tried one after another and a text leaves at the first that rejects
it. Which rule goes first is measured: each is run alone on a sample to learn
its cost and the share it rejects, and the rules are ordered by rejections per
unit of cost. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.session import materialize
from subsight.tables import read_table

#: Characters that separate words.
GAPS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: What each rule rejects, over the text and the measures of text_measures().
RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > length(text) - length(replace(text, '\\n', '')) + 1",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "digits": "5 * (length(text) - length(translate(text, '0123456789', ''))) > length(text)",
    "character_runs": "text RLIKE '([^\\\\s])\\\\1{19}'",
    "links": "20 * regexp_count(text, 'https?://') > n_words",
    "unfinished_lines": "10 * regexp_count(text, '(?m)(\\\\.\\\\.\\\\.|…)[ \\t]*$') > 3 * (length(text) - length(replace(text, '\\n', '')) + 1)",
    "words_without_letters": "5 * regexp_count(text, '(?<![^ \\t\\n\\\\x0B\\f\\r])[^\\\\p{L} \\t\\n\\\\x0B\\f\\r]+(?![^ \\t\\n\\\\x0B\\f\\r])') > n_words",
}


def text_measures(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, from the whole text (null: empty).

    n_dup_lines counts the lines with a word that equal an earlier line.
    n_repeat_words counts the words in three-word windows that the text holds
    twice or more. It sorts hashes of the windows with their positions in their
    low bits, so equal windows become neighbours, and then adds up the words
    that the positions found cover.
    """
    other = [c for c in docs.columns if c != "text"]
    text = docs.select(*(f"`{c}`" for c in other), F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(GAPS))
    words = text.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, r"[\x20\x09-\x0D]+")),
        "_lines": F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(GAPS)) != ""),
        "word_chars": F.length(F.translate("text", GAPS, "")),
        "n_symbols": F.length("text") - F.length(F.translate("text", SYMBOLS, "")),
    })
    keyed = words.withColumns({"_n": F.size("_words"), "_bits": F.length(F.bin(F.size("_words")))}).withColumn(
        "_keys", F.expr("""sort_array(slice(transform(_words, (w, i) ->
            shiftleft(shiftright(xxhash64(w, get(_words, i + 1), get(_words, i + 2)), _bits), _bits) + i),
            1, greatest(_n - 2, 0)))"""))
    found = keyed.withColumn("_found", F.expr("""sort_array(transform(filter(_keys, (x, i) ->
        coalesce(shiftright(x, _bits) = shiftright(get(_keys, i + 1), _bits), false)
        OR coalesce(shiftright(x, _bits) = shiftright(get(_keys, i - 1), _bits), false)),
        x -> x - shiftleft(shiftright(x, _bits), _bits)))"""))
    return found.select(
        *(f"`{c}`" for c in other), "text", F.col("_n").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"), F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(transform(_found, (x, i) -> least(3L, coalesce(get(_found, i + 1) - x, 3L))),
                  0L, (a, b) -> a + b)""").alias("n_repeat_words"))


def order_rules(docs: DataFrame, rules: dict[str, str], sample_rows: int = 2000) -> list[str]:
    """Names of the rules, the one with most rejections per second first, as measured on ``sample_rows`` rows."""
    share = min(1.0, 2.0 * sample_rows / max(1, docs.count()))
    sample = materialize(docs.sample(share, seed=7).limit(sample_rows), "rule-sample")

    def run(rule: Column) -> tuple[float, int]:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        return time.perf_counter() - start, rejected

    run(F.length("text") > 0)
    idle, _ = run(F.length("text") > 0)
    gain = {}
    for name, rule in rules.items():
        cost, rejected = run(F.expr(rule))
        gain[name] = rejected / max(cost - idle, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def apply_rules(docs: DataFrame, rules: dict[str, str], order: list[str]) -> Column:
    """Whether a row passes all rules; later ones are only evaluated for rows that passed the earlier."""
    verdict = F.when(F.lit(False), F.lit(False))
    for name in order:
        verdict = verdict.when(F.expr(rules[name]), F.lit(False))
    return verdict.otherwise(F.lit(True))


def filter_quality(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Measures and verdict of every document.

    A text fails outright (base_failed) with fewer than 50 words or with over
    half of its words in repeated windows; ``kept`` is false then, and else
    what the cascade says. A null or empty text has no words and fails.
    """
    docs = docs.select("doc_id", "text")
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    order = order_rules(text_measures(docs.sample(min(1.0, 4000 / max(1, docs.count())), seed=7)), rules)
    measured = text_measures(docs).withColumn("base_failed", failed)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                           F.when(F.col("base_failed"), F.lit(False)).otherwise(apply_rules(measured, rules, order)).alias("kept"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of the documents table."""
    return filter_quality(read_table(spark, folder, "documents"))

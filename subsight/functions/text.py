"""Text expressions: normalisation, null tokens, labels and app names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts an install export writes where a tracker is missing.
NULL_TOKENS = ("null", "None", "N/A")

#: The separator of payment labels: an em dash (U+2014) with one space each side.
LABEL_SEP = " — "

#: Shown in labels and reports where a part is missing.
UNKNOWN = "unknown"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """The value, or null where it is one of the null tokens (exact text)."""
    c = col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def ustrip(c: str | Column) -> Column:
    """Remove Unicode white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def norm(c: str | Column) -> Column:
    """Strip Unicode white space and lower-case."""
    return F.lower(ustrip(c))


def app_suffix(app: str | Column) -> Column:
    """Text after the first vertical bar with leading white space removed; null without a bar."""
    app = col(app)
    after = F.regexp_extract(app, r"(?s)^[^|]*\|(.*)$", 1)
    return F.when(F.instr(app, "|") > 0, F.regexp_replace(after, r"(?U)^\s+", ""))


def amount_text(amount: str | Column) -> Column:
    """A decimal amount printed with two decimals and a dot."""
    return col(amount).cast("decimal(18,2)").cast("string")


def user_label(email: str | Column, device: str | Column) -> Column:
    """``email — device``; a missing part shows ``unknown``."""
    return F.concat(F.coalesce(col(email), F.lit(UNKNOWN)), F.lit(LABEL_SEP),
                    F.coalesce(col(device), F.lit(UNKNOWN)))


def payment_label(email, device, tracker, amount) -> Column:
    """``email — device — [tracker] — amount₽``; a missing part shows ``unknown``."""
    return F.concat(
        F.coalesce(col(email), F.lit(UNKNOWN)), F.lit(LABEL_SEP),
        F.coalesce(col(device), F.lit(UNKNOWN)), F.lit(LABEL_SEP + "["),
        F.coalesce(col(tracker), F.lit(UNKNOWN)), F.lit("]" + LABEL_SEP),
        F.coalesce(amount_text(amount), F.lit(UNKNOWN)), F.lit("₽"),
    )


def pair_pattern(domain: str) -> str:
    """Regex of one ``email — device`` pair for a mail domain.

    A run of non-white-space characters ending in ``@domain``, white space, an
    em dash, white space, then a run of lower-case hex digits.
    """
    return r"(?U)(\S+@" + re.escape(domain) + r")\s+—\s+([0-9a-f]+)"


def landed_file_name() -> Column:
    """Name of the file a row was read from (decoded; a literal '+' is kept)."""
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))

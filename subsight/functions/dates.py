"""Date expressions: ISO weeks, months, run periods and Russian-locale dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from subsight.functions.text import col

#: Month tokens of Russian-locale store exports, short and genitive forms,
#: mapped to the month number.
RUSSIAN_MONTHS = {
    "янв.": 1, "фев.": 2, "февр.": 2, "мар.": 3, "апр.": 4, "мая": 5, "май.": 5,
    "июн.": 6, "июл.": 7, "авг.": 8, "сен.": 9, "сент.": 9, "окт.": 10,
    "ноя.": 11, "нояб.": 11, "дек.": 12,
    "января": 1, "февраля": 2, "марта": 3, "апреля": 4, "июня": 6, "июля": 7,
    "августа": 8, "сентября": 9, "октября": 10, "ноября": 11, "декабря": 12,
}


def iso_year(ts: str | Column) -> Column:
    """ISO week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), col(ts)).cast("int")


def iso_week(ts: str | Column) -> Column:
    return F.weekofyear(col(ts)).cast("int")


def week_start(ts: str | Column) -> Column:
    """The Monday of the date's week."""
    return F.trunc(F.to_date(col(ts)), "week")


def week_end(ts: str | Column) -> Column:
    """The Sunday of the date's week."""
    return F.date_add(week_start(ts), 6)


def year(ts: str | Column) -> Column:
    return F.year(col(ts)).cast("int")


def month(ts: str | Column) -> Column:
    return F.month(col(ts)).cast("int")


def previous_week(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the week before the week of ``as_of``."""
    start = as_of - dt.timedelta(days=as_of.weekday() + 7)
    return start, start + dt.timedelta(days=6)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def russian_date(text: str | Column) -> Column:
    """Parse ``3 мая 2025 г.`` (U+202F or a space before ``г.``) to a date.

    Unknown month tokens and impossible days give null.
    """
    t = col(text)
    pattern = r"(?U)^\s*(\d{1,2})\s+(\S+)\s+(\d{4})[\s\u202F]+г\.\s*$"
    day = F.regexp_extract(t, pattern, 1)
    token = F.regexp_extract(t, pattern, 2)
    yr = F.regexp_extract(t, pattern, 3)
    months = F.create_map(*[x for k, v in RUSSIAN_MONTHS.items() for x in (F.lit(k), F.lit(v))])
    mon = F.try_element_at(months, token)
    iso = F.concat_ws("-", yr, F.lpad(mon.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when((day != "") & mon.isNotNull(), F.try_to_date(iso, "yyyy-MM-dd"))

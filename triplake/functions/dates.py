"""Parsing of the month bounds that landing requests carry as text."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a month bound: a calendar day (the day is then ignored) or a month.
DAY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def parse_month_bound(text: Column) -> Column:
    """First day of the month named by ``DD/MM/YYYY`` or ``YYYY-MM`` text, else NULL.

    Surrounding spaces are ignored. A ``DD/MM/YYYY`` value must be a real
    calendar date. Empty, NULL or other text gives NULL, never an error.
    """
    s = F.trim(text)
    as_day = F.try_to_date(s, "dd/MM/yyyy")
    as_month = F.try_to_date(F.concat(s, F.lit("-01")), "yyyy-MM-dd")
    day = (
        F.when(s.rlike(DAY_PATTERN), as_day)
        .when(s.rlike(MONTH_PATTERN), as_month)
    )
    # Year 0 parses in Spark's proleptic calendar but is not a real calendar year.
    return F.when(F.year(day) >= 1, F.trunc(day, "month"))


def parse_month_bound_value(text: str | None) -> dt.date | None:
    """The same rule as :func:`parse_month_bound` for one Python value (job parameters)."""
    if text is None:
        return None
    s = text.strip()
    if re.match(DAY_PATTERN, s):
        try:
            day = dt.datetime.strptime(s, "%d/%m/%Y").date()
        except ValueError:
            return None
        return day.replace(day=1)
    if re.match(MONTH_PATTERN, s) and int(s[:4]) >= 1:
        return dt.date(int(s[:4]), int(s[5:7]), 1)
    return None


def month_range(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every first-of-month from ``first`` to ``last`` inclusive, year ends crossed freely."""
    out = []
    index, end = first.year * 12 + first.month - 1, last.year * 12 + last.month - 1
    while index <= end:
        out.append(dt.date(index // 12, index % 12 + 1, 1))
        index += 1
    return out

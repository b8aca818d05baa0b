"""Day-month-year dates as written by the gates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# dd?MM?yy or dd?MM?yyyy: two digits, any one character, two digits, any one
# character, then two or four digits. Nothing is trimmed, so the whole text
# must match (\A ... \z, with "." also matching line breaks).
DAY_MONTH_YEAR_SHAPE = r"(?s)\A[0-9]{2}.[0-9]{2}.(?:[0-9]{2}|[0-9]{4})\z"


def parse_day_month_year(text: Column | str) -> Column:
    """Parse ``dd?MM?yy`` / ``dd?MM?yyyy`` text to a date; null if not a real date.

    A two-digit year ``yy`` means ``20yy`` (``05.06.98`` is 2098-06-05). Any
    single character separates the parts. Text of another length or shape,
    an impossible day (``30-02-17``), month 0 or 13, or year 0 gives null.
    The parse never raises, so it is safe under ANSI mode.

    Once the shape test has passed, the parts are plain ASCII digits, so
    they are rearranged as ``yyyy-MM-dd`` and cast; the cast checks the
    calendar (month length, leap years). The expression is small on
    purpose: when a date filter is pushed below the projection that parses
    the column, the optimizer repeats the whole expression inside the
    filter, where common parts are not shared.
    """
    text = F.col(text) if isinstance(text, str) else text
    shaped = F.coalesce(text.rlike(DAY_MONTH_YEAR_SHAPE), F.lit(False))
    year = F.when(F.length(text) == 8, F.concat(F.lit("20"), F.substring(text, 7, 2))) \
        .otherwise(F.substring(text, 7, 4))
    iso = F.concat(year, F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2))
    return F.when(shaped & (year != F.lit("0000")), iso.try_cast("date"))

"""What the load makes of each raw row, and which attractions are known.

These expose, as tables, the per-row parsing the loader applies (day-month-
year dates to calendar dates, product text to pass type) so a data team can
audit a delivery before loading it, plus the set of attraction names seen
in any year, which the zero-counting questions use as their candidates.
All are narrow projections or one partial aggregate; none shuffles rows
other than the distinct names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import parse_day_month_year
from turnstile.functions.products import pass_hours
from turnstile.plans.load import SWIPES_FROM_ROWS_SQL


def normalize_dates(rows: DataFrame) -> DataFrame:
    """Every raw row's swipe and activation text with the date each parses to.

    (line_no, file_year, swipe_date, swipe_day, card_activation,
    activation_day); a day is null where the text is not a real
    ``dd?MM?yy``/``dd?MM?yyyy`` date.
    """
    return rows.select(
        "line_no", F.col("file_year").cast("int").alias("file_year"),
        "swipe_date", parse_day_month_year(F.col("swipe_date")).alias("swipe_day"),
        "card_activation",
        parse_day_month_year(F.col("card_activation")).alias("activation_day"))


def classify_card_type(rows: DataFrame) -> DataFrame:
    """Every raw row's product text with the pass type it names.

    (line_no, file_year, card_type, pass_type); pass_type is the first of
    '24', '48', '72' found in the text, null when none is (or the row is
    short).
    """
    return rows.select(
        "line_no", F.col("file_year").cast("int").alias("file_year"),
        "card_type", pass_hours(F.col("card_type")).alias("pass_type"))


def known_attractions(swipes: DataFrame) -> DataFrame:
    """Distinct attraction names over all file years (exact text)."""
    return swipes.select("poi_name").distinct()


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs ---

NORMALIZE_DATES_SQL = SWIPES_FROM_ROWS_SQL + """
SELECT line_no, CAST(file_year AS INTEGER) AS file_year, swipe_date, swipe_day,
       card_activation, activation_day
FROM judged"""

CLASSIFY_CARD_TYPE_SQL = SWIPES_FROM_ROWS_SQL + """
SELECT line_no, CAST(file_year AS INTEGER) AS file_year, card_type, pass_type FROM judged"""

KNOWN_ATTRACTIONS_SQL = SWIPES_FROM_ROWS_SQL + """
SELECT DISTINCT poi_name FROM swipes"""

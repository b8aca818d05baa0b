"""Judging raw swipe rows: parse, classify and give the reason a row is refused."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.functions.dates import parse_day_month_year
from turnstile.functions.products import pass_hours
from turnstile.operators.dedupe import keep_latest

# Reasons a row is refused, in the order they are tested.
REASONS = ["short_row", "bad_swipe_date", "bad_activation_date", "unknown_card_type"]


def judge_rows(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The rows with parsed swipe columns plus ``reason`` (null for a good row).

    Output: ``line_no``, ``file_year``, the swipes table columns (dates
    parsed, pass type classified; null where a test failed) and ``reason``.
    A row is short when its ninth field (``card_type``) is missing; its dates
    must be real ``dd?MM?yy``/``dd?MM?yyyy`` dates; its product text must
    name a 24, 48 or 72 hour pass. The first failing test gives the reason.
    Text fields are kept verbatim. Columns named in ``keep`` are passed on.
    """
    swipe_day = parse_day_month_year(F.col("swipe_date"))
    activation_day = parse_day_month_year(F.col("card_activation"))
    judged = rows.select(
        "line_no", F.col("file_year").cast("int").alias("file_year"),
        F.col("file_year").cast("int").alias("source_year"),
        "card_id",
        pass_hours(F.col("card_type")).alias("card_type"),
        activation_day.alias("card_activation"),
        "poi_name", "poi_device",
        swipe_day.alias("swipe_date"),
        "swipe_time",
        F.col("card_type").isNull().alias("_short"), *keep,
    )
    reason = (F.when(F.col("_short"), F.lit(REASONS[0]))
              .when(F.col("swipe_date").isNull(), F.lit(REASONS[1]))
              .when(F.col("card_activation").isNull(), F.lit(REASONS[2]))
              .when(F.col("card_type").isNull(), F.lit(REASONS[3])))
    return judged.withColumn("reason", reason).drop("_short")


def is_good() -> Column:
    """True for a judged row that passed every test."""
    return F.col("reason").isNull()


def latest_good_rows(judged: DataFrame) -> DataFrame:
    """Good rows, one per swipe key (the latest line), swipe columns plus ``line_no``.

    Good and refused rows are ranked together, good first, so the good-row
    test is applied after the ranking. A filter on the judged columns placed
    before it would be pushed under the projection by the optimizer and
    re-evaluate every parse inside the filter.
    """
    latest = keep_latest(judged, schemas.SWIPE_KEY, "line_no", prefer=is_good())
    return latest.select("line_no", *schemas.SWIPE_COLUMNS)


def refused_rows(judged: DataFrame) -> DataFrame:
    """The quarantine: one row per refused input row with its reason."""
    return judged.where(F.col("reason").isNotNull()).select("line_no", "file_year", "reason")


def swipe_columns(df: DataFrame) -> DataFrame:
    """Project to the swipes table's columns, in order."""
    return df.select(*schemas.SWIPE_COLUMNS)

"""Visitors behind the swipes: validity, distinct passes, moves between attractions, name spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.plans.load import SWIPES_FROM_ROWS_SQL


def pass_validity_audit(swipes: DataFrame) -> DataFrame:
    """Per file year and attraction: swipes, and those outside their pass's validity.

    A pass of 24, 48 or 72 hours is valid on one, two or three calendar days,
    the first being its activation day.
    """
    day = F.date_diff("swipe_date", "card_activation")
    outside = (day < 0) | (day >= F.col("card_type").cast("int") / 24)
    return swipes.groupBy("source_year", "poi_name").agg(
        F.count(F.lit(1)).alias("access_count"), F.count_if(outside).alias("outside_count"))


def daily_distinct_passes(swipes: DataFrame) -> DataFrame:
    """Per day and attraction: swipes, and different passes among them (a null pass id is none).

    Swipes are counted per pass first, so that a busy attraction's passes are
    spread over tasks.
    """
    by_pass = swipes.groupBy("swipe_date", "poi_name", "card_id").agg(F.count(F.lit(1)).alias("n"))
    return by_pass.groupBy("swipe_date", "poi_name").agg(
        F.sum("n").alias("access_count"), F.count("card_id").alias("pass_count"))


def poi_transitions(swipes: DataFrame) -> DataFrame:
    """Per ordered pair of attractions: moves of a pass from one to the other on one day.

    A move leads from every swipe of an instant to every swipe of the pass's next
    instant. Swipes without a pass, an attraction or a real time of day are left out.
    """
    part = lambda i: F.try_element_at(F.split("swipe_time", ":"), F.lit(i)).cast("int")
    timed = (swipes.where("card_id is not null and poi_name is not null")
             .where(F.col("swipe_time").rlike(r"\A([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"))
             .select("card_id", "swipe_date", "poi_name", (part(1) * 3600 + part(2) * 60 + part(3)).alias("second")))
    instants = timed.groupBy("card_id", "swipe_date", "second").agg(F.collect_set("poi_name").alias("here"))
    day = Window.partitionBy("card_id", "swipe_date").orderBy("second")
    moves = (instants.select("here", (F.lead("second").over(day) - F.col("second")).alias("seconds"), F.lead("here").over(day).alias("there"))
             .where("seconds is not null").select(F.explode("here").alias("from_poi"), "seconds", "there")
             .select("from_poi", F.explode("there").alias("to_poi"), "seconds"))
    return moves.groupBy("from_poi", "to_poi").agg(
        F.count(F.lit(1)).alias("move_count"), (F.sum("seconds") / F.count(F.lit(1)) / 60).alias("mean_minutes"))


def poi_name_spellings(swipes: DataFrame) -> DataFrame:
    """Every spelling with its swipes, and the most used spelling of the same name (ties: least by code point).

    Only the distinct spellings are compared; swipes are counted before.
    """

    @F.pandas_udf("string")
    def same_name(names: pd.Series) -> pd.Series:
        # Case, white space and composed accents levelled.
        return names.map(lambda n: unicodedata.normalize("NFC", unicodedata.normalize("NFD", " ".join(n.split())).casefold()))

    counts = swipes.where("poi_name is not null").groupBy("poi_name").agg(F.count(F.lit(1)).alias("access_count"))
    same = Window.partitionBy("same").orderBy(F.desc("access_count"), "poi_name")
    return counts.withColumn("same", same_name("poi_name")).select(
        "poi_name", F.first("poi_name").over(same).alias("main_name"), "access_count")


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs ---

PASS_VALIDITY_AUDIT_SQL = SWIPES_FROM_ROWS_SQL + """
SELECT source_year, poi_name, count(*) AS access_count,
       count(*) FILTER (WHERE swipe_date < card_activation
                        OR swipe_date >= card_activation + CAST(card_type AS INTEGER) // 24) AS outside_count
FROM swipes GROUP BY ALL"""

DAILY_DISTINCT_PASSES_SQL = SWIPES_FROM_ROWS_SQL + """
SELECT swipe_date, poi_name, count(*) AS access_count, count(DISTINCT card_id) AS pass_count
FROM swipes GROUP BY ALL"""

POI_TRANSITIONS_SQL = SWIPES_FROM_ROWS_SQL + """
, timed AS (
  SELECT DISTINCT card_id, swipe_date, poi_name, CAST(lpad(swipe_time, 8, '0') AS TIME) AS t FROM swipes
  WHERE card_id IS NOT NULL AND poi_name IS NOT NULL
    AND regexp_full_match(swipe_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY card_id, swipe_date ORDER BY t) AS i FROM timed)
SELECT a.poi_name AS from_poi, b.poi_name AS to_poi, count(*) AS move_count,
       avg(date_diff('second', a.t, b.t)) / 60 AS mean_minutes
FROM ranked a JOIN ranked b ON a.card_id = b.card_id AND a.swipe_date = b.swipe_date AND b.i = a.i + 1
GROUP BY ALL"""

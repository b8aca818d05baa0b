"""The visit questions: daily counts, least-visited attractions, passes seen at two.

Every function takes the swipes table (any source years together) and
typed arguments, and returns a lazy DataFrame. The count questions (daily
counts and least-visited, in every form) also accept the stored per-day
counts (``daily_poi_counts``) in place of the swipes: every swipe is in
exactly one count, so they give the same answers from a table whose size
is days times attractions. Names are compared exactly:
case, spaces and Unicode form matter. Counts are swipes, not passes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.calendar import (CALENDAR_END, CALENDAR_START, build_calendar,
                                          days_of_month, month_bounds)
from turnstile.operators.covisits import (card_histories, card_poi_spans, cards_at_both,
                                          cards_listed_at_both, histories_per_question)
from turnstile.operators.nesting import last_write_swipes
from turnstile.operators.ties import keep_min_ties
from turnstile.plans.load import SWIPES_FROM_ROWS_SQL as _SW


def daily_poi_counts(swipes: DataFrame) -> DataFrame:
    """Swipes per (swipe_date, poi_name); only pairs with at least one swipe.

    This is the shared pre-aggregate of the count questions. Its size is
    bounded by days times attractions, however many swipes there are, and it
    is built with map-side partial aggregation. Given the stored counts
    themselves (a table with ``access_count``), they are used as they are.
    """
    if "access_count" in swipes.columns:
        return swipes.select("swipe_date", "poi_name", "access_count")
    return swipes.groupBy("swipe_date", "poi_name").agg(
        F.count(F.lit(1)).alias("access_count"))


def _session(df: DataFrame) -> SparkSession:
    return df.sparkSession


def daily_accesses(swipes: DataFrame, poi: str, year: int, month: int) -> DataFrame:
    """Swipes of ``poi`` on each day of the month, zero days included (date, access_count).

    The filter is a plain date range plus name equality, so both reach the
    Parquet scan of a stored table. The counts have at most one row per day
    of the month, which bounds the broadcast side of the join.
    """
    first, last = month_bounds(year, month)
    counts = _poi_days(swipes, poi, first, last)
    days = build_calendar(_session(swipes), first, last)
    return (days.join(F.broadcast(counts), "date", "left")
            .select("date", F.coalesce("access_count", F.lit(0)).cast("bigint")
                    .alias("access_count")))


def _poi_days(swipes: DataFrame, poi: str, first: dt.date, last: dt.date) -> DataFrame:
    """(date, access_count) of one attraction's days in [first, last] with swipes.

    The name and date tests are on the grouping keys of the counts, so the
    optimizer applies them before the aggregation (and the date range
    before the deduplication of raw swipes).
    """
    return (daily_poi_counts(swipes)
            .where((F.col("poi_name") == F.lit(poi))
                   & F.col("swipe_date").between(F.lit(first), F.lit(last)))
            .select(F.col("swipe_date").alias("date"), "access_count"))


def daily_accesses_full_calendar(swipes: DataFrame, poi: str, year: int, month: int,
                                 start: dt.date = CALENDAR_START,
                                 end: dt.date = CALENDAR_END) -> DataFrame:
    """The month's daily counts laid over every calendar day; 0 on all other days."""
    first, last = month_bounds(year, month)
    counts = _poi_days(swipes, poi, first, last)
    days = build_calendar(_session(swipes), start, end)
    return (days.join(F.broadcast(counts), "date", "left")
            .select("date", F.coalesce("access_count", F.lit(0)).cast("bigint")
                    .alias("access_count")))


def poi_day_maps(swipes: DataFrame, keep_day: Column | None = None) -> DataFrame:
    """Every known attraction with a map from day to its swipes that day.

    One row per distinct poi_name of ``swipes`` (any day, any year), so the
    attraction list and the counts come from one aggregation of one pass
    over the swipes. ``keep_day`` (a condition on ``swipe_date``) limits
    which days enter the maps; an attraction with no kept day still gets a
    row, with an empty map. A map holds at most one entry per kept day, so
    its size is bounded by the calendar, not by the number of swipes.
    """
    counts = daily_poi_counts(swipes)
    entry = F.struct("swipe_date", "access_count")
    if keep_day is not None:
        entry = F.when(keep_day, entry)
    return counts.groupBy("poi_name").agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_day"))


def _count_on(day: Column) -> Column:
    return F.coalesce(F.try_element_at(F.col("by_day"), day), F.lit(0)).cast("bigint")


def daily_accesses_grid(swipes: DataFrame, start: dt.date = CALENDAR_START,
                        end: dt.date = CALENDAR_END) -> DataFrame:
    """Swipes of every attraction on every calendar day, zeros included.

    Each attraction row carries its day counts; it is expanded into the
    calendar's days inside the task that holds it (no join, no second pass
    over the swipes).
    """
    first, last = F.lit(start), F.lit(end)
    maps = poi_day_maps(swipes, F.col("swipe_date").between(first, last))
    grid = maps.select("poi_name", "by_day", F.explode(F.sequence(first, last)).alias("date"))
    return grid.select("poi_name", "date", _count_on(F.col("date")).alias("access_count"))


def least_visited(swipes: DataFrame, day: dt.date) -> DataFrame:
    """Attractions tied at the fewest swipes on ``day``, among those swiped that day."""
    counts = daily_poi_counts(swipes).where(F.col("swipe_date") == F.lit(day)) \
        .select("poi_name", "access_count")
    return keep_min_ties(counts, "access_count")


def least_visited_with_zeros(swipes: DataFrame, day: dt.date) -> DataFrame:
    """Attractions tied at the fewest swipes on ``day``, every known attraction counted.

    One aggregation gives both the list of attractions (from all swipes) and
    each one's count that day, 0 when it was not swiped.
    """
    on_day = F.when(F.col("swipe_date") == F.lit(day), F.col("access_count"))
    counts = daily_poi_counts(swipes).groupBy("poi_name").agg(
        F.coalesce(F.sum(on_day), F.lit(0)).cast("bigint").alias("access_count"))
    return keep_min_ties(counts, "access_count")


def least_visited_every_day(swipes: DataFrame, start: dt.date = CALENDAR_START,
                            end: dt.date = CALENDAR_END) -> DataFrame:
    """For each calendar day, the attractions tied at the fewest swipes that day."""
    counts = daily_poi_counts(swipes).where(
        F.col("swipe_date").between(F.lit(start), F.lit(end)))
    return keep_min_ties(counts.withColumnRenamed("swipe_date", "date"), "access_count",
                         by=["date"]).select("date", "poi_name", "access_count")


def least_visited_with_zeros_every_day(swipes: DataFrame, start: dt.date = CALENDAR_START,
                                       end: dt.date = CALENDAR_END) -> DataFrame:
    """For each calendar day, the fewest-swiped attractions, unswiped ones counting 0."""
    grid = daily_accesses_grid(swipes, start, end)
    return keep_min_ties(grid, "access_count", by=["date"]).select(
        "date", "poi_name", "access_count")


def passes_at_both(swipes: DataFrame, poi_a: str, poi_b: str,
                   lookup: DataFrame | None = None) -> DataFrame:
    """``card_id`` of the passes swiped at both attractions at different instants.

    With ``lookup``, the stored attraction-to-pass table, only swipes of
    passes that it lists at both attractions are compared.
    """
    if lookup is not None:
        listed = cards_listed_at_both(lookup, poi_a, poi_b)
        swipes = swipes.join(listed, swipes["card_id"].eqNullSafe(listed["card_id"]), "left_semi")
    return cards_at_both(card_poi_spans(swipes), poi_a, poi_b)


def cards_visiting_both(swipes: DataFrame, poi_a: str, poi_b: str,
                        lookup: DataFrame | None = None) -> DataFrame:
    """Passes swiped at both attractions at different instants, with all their swipes.

    (card_id, swipes): swipes is the pass's whole sorted history, from every
    year and attraction. Order of visits does not matter; with poi_a equal
    to poi_b the pass needs two swipes there at different instants.
    ``lookup`` is as for ``passes_at_both``; the answer is the same without it.
    """
    return card_histories(swipes, passes_at_both(swipes, poi_a, poi_b, lookup))


def cards_visiting_both_last_write(swipes: DataFrame, poi_a: str, poi_b: str) -> DataFrame:
    """The two-attraction question over pass records left by per-year overwrites."""
    return cards_visiting_both(last_write_swipes(swipes), poi_a, poi_b)


# --- batches of questions -------------------------------------------------

def _questions_of(questions: DataFrame, kind: str) -> DataFrame:
    return questions.where(F.col("kind") == F.lit(kind))


def _month_number(day: Column) -> Column:
    return F.year(day) * 100 + F.month(day)


def _on_asked(swipes: DataFrame, asked: DataFrame, key: Column) -> DataFrame:
    """The swipes whose ``key`` is one of ``asked``'s values.

    ``asked`` is a one-column DataFrame of the wanted values. They become a
    scalar subquery (an array bounded by the question batch), and the test
    is a plain filter. When ``key`` depends only on the swipe date, which is
    part of the deduplication key, the optimizer pushes the filter below
    the deduplication, and only rows of asked days are shuffled.
    """
    values = asked.agg(F.collect_set(asked.columns[0])).scalar()
    return swipes.where(F.array_contains(values, key))


def daily_accesses_batch(swipes: DataFrame, questions: DataFrame) -> DataFrame:
    """(question_id, date, access_count) for every 'daily' question.

    Each question expands to the days of its month; only swipes of asked
    days are counted, and the days are matched to the per-day,
    per-attraction pre-aggregate, so no swipe is joined to a question
    directly.
    """
    asked = _questions_of(questions, "daily").where(
        F.col("poi_a").isNotNull() & F.col("year").between(1, 9999)
        & F.col("month").between(1, 12))
    days = asked.select("question_id", "poi_a",
                        F.explode(days_of_month(F.make_date("year", "month", F.lit(1))))
                        .alias("date"))
    months = asked.select(_month_number(F.make_date("year", "month", F.lit(1))))
    counts = daily_poi_counts(_on_asked(swipes, months, _month_number(F.col("swipe_date"))))
    joined = days.join(counts, (days["poi_a"] == counts["poi_name"])
                       & (days["date"] == counts["swipe_date"]), "left")
    return joined.select("question_id", "date",
                         F.coalesce(counts["access_count"], F.lit(0)).alias("access_count"))


def least_visited_batch(swipes: DataFrame, questions: DataFrame) -> DataFrame:
    """(question_id, poi_name, access_count) for every 'least' question.

    Only swipes of the asked days are deduplicated and counted.
    """
    asked = _questions_of(questions, "least").where(F.col("day").isNotNull()) \
        .select("question_id", "day")
    counts = daily_poi_counts(_on_asked(swipes, asked.select("day"), F.col("swipe_date")))
    joined = asked.join(counts, asked["day"] == counts["swipe_date"], "inner") \
        .select("question_id", "poi_name", "access_count")
    return keep_min_ties(joined, "access_count", by=["question_id"])


def least_visited_with_zeros_batch(swipes: DataFrame, questions: DataFrame) -> DataFrame:
    """(question_id, poi_name, access_count) for every 'least_zero' question.

    Every known attraction is a candidate for every question. The distinct
    asked days (bounded by the question batch) form a scalar subquery;
    each attraction row keeps its counts on those days only and is expanded
    into them, so the candidate grid is built without a join.
    """
    asked = _questions_of(questions, "least_zero").where(F.col("day").isNotNull()) \
        .select("question_id", "day")
    asked_days = asked.agg(F.array_sort(F.collect_set("day"))).scalar()
    maps = poi_day_maps(swipes, F.array_contains(asked_days, F.col("swipe_date")))
    grid = maps.select("poi_name", "by_day", F.explode(asked_days).alias("day")) \
        .select("day", "poi_name", _count_on(F.col("day")).alias("access_count"))
    least = keep_min_ties(grid, "access_count", by=["day"])
    return asked.join(least, "day", "inner").select("question_id", "poi_name", "access_count")


def cards_visiting_both_batch(swipes: DataFrame, questions: DataFrame) -> DataFrame:
    """(question_id, card_id, swipes) for every 'both' question.

    Qualifying passes are found on the per-(pass, attraction) spans. Each one's
    history is built once from all its swipes, however many questions it answers,
    and then attached to its questions.
    """
    asked = _questions_of(questions, "both").where(
        F.col("poi_a").isNotNull() & F.col("poi_b").isNotNull())
    return histories_per_question(swipes, asked)


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs ---
# Each statement starts from the swipes computed from the raw rows and uses
# the example arguments of the jobs module.


_CALENDAR = """
calendar AS (SELECT CAST(d AS DATE) AS date
             FROM range(DATE '2014-01-01', DATE '2021-01-01', INTERVAL 1 DAY) t(d))"""

_DISTINCT_INSTANT = """(s1.swipe_date IS DISTINCT FROM s2.swipe_date
       OR s1.swipe_time IS DISTINCT FROM s2.swipe_time)"""

_HISTORY = """list(struct_pack(swipe_date := swipe_date, swipe_time := swipe_time,
                    poi_name := poi_name) ORDER BY swipe_date, swipe_time, poi_name)"""

DAILY_ACCESSES_SQL = _SW + """
, days AS (SELECT CAST(d AS DATE) AS date
           FROM range(DATE '2015-07-01', DATE '2015-08-01', INTERVAL 1 DAY) t(d))
, c AS (SELECT swipe_date, count(*) AS n FROM swipes
        WHERE poi_name = 'Anfiteatro Maggiore' GROUP BY swipe_date)
SELECT days.date, coalesce(c.n, 0) AS access_count
FROM days LEFT JOIN c ON c.swipe_date = days.date"""

DAILY_ACCESSES_FULL_CALENDAR_SQL = _SW + ", " + _CALENDAR + """
, c AS (SELECT swipe_date, count(*) AS n FROM swipes
        WHERE poi_name = 'Anfiteatro Maggiore'
          AND swipe_date BETWEEN DATE '2015-07-01' AND DATE '2015-07-31'
        GROUP BY swipe_date)
SELECT calendar.date, coalesce(c.n, 0) AS access_count
FROM calendar LEFT JOIN c ON c.swipe_date = calendar.date"""

DAILY_ACCESSES_GRID_SQL = _SW + ", " + _CALENDAR + """
, names AS (SELECT DISTINCT poi_name FROM swipes)
, c AS (SELECT poi_name, swipe_date, count(*) AS n FROM swipes GROUP BY poi_name, swipe_date)
SELECT names.poi_name, calendar.date, coalesce(c.n, 0) AS access_count
FROM names CROSS JOIN calendar
LEFT JOIN c ON c.poi_name IS NOT DISTINCT FROM names.poi_name AND c.swipe_date = calendar.date"""

LEAST_VISITED_SQL = _SW + """
, c AS (SELECT poi_name, count(*) AS access_count FROM swipes
        WHERE swipe_date = DATE '2016-08-09' GROUP BY poi_name)
SELECT poi_name, access_count FROM c WHERE access_count = (SELECT min(access_count) FROM c)"""

LEAST_VISITED_WITH_ZEROS_SQL = _SW + """
, names AS (SELECT DISTINCT poi_name FROM swipes)
, c AS (SELECT poi_name, count(*) AS n FROM swipes
        WHERE swipe_date = DATE '2016-08-09' GROUP BY poi_name)
, z AS (SELECT names.poi_name, coalesce(c.n, 0) AS access_count
        FROM names LEFT JOIN c ON c.poi_name IS NOT DISTINCT FROM names.poi_name)
SELECT poi_name, access_count FROM z WHERE access_count = (SELECT min(access_count) FROM z)"""

LEAST_VISITED_EVERY_DAY_SQL = _SW + """
, c AS (SELECT swipe_date AS date, poi_name, count(*) AS access_count FROM swipes
        WHERE swipe_date BETWEEN DATE '2014-01-01' AND DATE '2020-12-31'
        GROUP BY swipe_date, poi_name)
SELECT date, poi_name, access_count FROM c
QUALIFY access_count = min(access_count) OVER (PARTITION BY date)"""

LEAST_VISITED_WITH_ZEROS_EVERY_DAY_SQL = _SW + ", " + _CALENDAR + """
, names AS (SELECT DISTINCT poi_name FROM swipes)
, c AS (SELECT poi_name, swipe_date, count(*) AS n FROM swipes GROUP BY poi_name, swipe_date)
, z AS (SELECT calendar.date, names.poi_name, coalesce(c.n, 0) AS access_count
        FROM names CROSS JOIN calendar
        LEFT JOIN c ON c.poi_name IS NOT DISTINCT FROM names.poi_name
                   AND c.swipe_date = calendar.date)
SELECT date, poi_name, access_count FROM z
QUALIFY access_count = min(access_count) OVER (PARTITION BY date)"""

CARDS_VISITING_BOTH_SQL = _SW + """
, eligible AS (
  SELECT DISTINCT s1.card_id FROM swipes s1 JOIN swipes s2
    ON s1.card_id IS NOT DISTINCT FROM s2.card_id
  WHERE s1.poi_name = 'Tour in Bus Panoramico' AND s2.poi_name = 'Chiesa di San Lauro'
    AND """ + _DISTINCT_INSTANT + """)
SELECT card_id, """ + _HISTORY + """ AS swipes
FROM swipes s
WHERE EXISTS (SELECT 1 FROM eligible e WHERE e.card_id IS NOT DISTINCT FROM s.card_id)
GROUP BY card_id"""

CARDS_VISITING_BOTH_LAST_WRITE_SQL = _SW + """
, kept AS (
  SELECT * FROM swipes
  QUALIFY dense_rank() OVER (PARTITION BY card_id
            ORDER BY source_year DESC, card_activation DESC, card_type DESC) = 1)
, eligible AS (
  SELECT DISTINCT s1.card_id FROM kept s1 JOIN kept s2
    ON s1.card_id IS NOT DISTINCT FROM s2.card_id
  WHERE s1.poi_name = 'Tour in Bus Panoramico' AND s2.poi_name = 'Chiesa di San Lauro'
    AND """ + _DISTINCT_INSTANT + """)
SELECT card_id, """ + _HISTORY + """ AS swipes
FROM kept s
WHERE EXISTS (SELECT 1 FROM eligible e WHERE e.card_id IS NOT DISTINCT FROM s.card_id)
GROUP BY card_id"""

POI_PAIR_COVISITS_SQL = _SW + """
SELECT poi_a, poi_b, count(*) AS card_count FROM (
  SELECT DISTINCT s1.poi_name AS poi_a, s2.poi_name AS poi_b, s1.card_id
  FROM swipes s1 JOIN swipes s2 ON s1.card_id IS NOT DISTINCT FROM s2.card_id
  WHERE s1.poi_name <= s2.poi_name AND """ + _DISTINCT_INSTANT + """)
GROUP BY poi_a, poi_b"""

DAILY_ACCESSES_BATCH_SQL = _SW + """
, q AS (SELECT question_id, poi_a, make_date(year, month, 1) AS first_day FROM visit_questions
        WHERE kind = 'daily' AND poi_a IS NOT NULL AND year IS NOT NULL
          AND month BETWEEN 1 AND 12)
, qd AS (SELECT question_id, poi_a,
                CAST(unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY)) AS DATE)
                  AS date
         FROM q)
, c AS (SELECT poi_name, swipe_date, count(*) AS n FROM swipes GROUP BY poi_name, swipe_date)
SELECT qd.question_id, qd.date, coalesce(c.n, 0) AS access_count
FROM qd LEFT JOIN c ON c.poi_name = qd.poi_a AND c.swipe_date = qd.date"""

LEAST_VISITED_BATCH_SQL = _SW + """
, q AS (SELECT question_id, day FROM visit_questions WHERE kind = 'least' AND day IS NOT NULL)
, c AS (SELECT poi_name, swipe_date, count(*) AS n FROM swipes GROUP BY poi_name, swipe_date)
SELECT q.question_id, c.poi_name, c.n AS access_count
FROM q JOIN c ON c.swipe_date = q.day
QUALIFY c.n = min(c.n) OVER (PARTITION BY q.question_id)"""

LEAST_VISITED_WITH_ZEROS_BATCH_SQL = _SW + """
, q AS (SELECT question_id, day FROM visit_questions
        WHERE kind = 'least_zero' AND day IS NOT NULL)
, names AS (SELECT DISTINCT poi_name FROM swipes)
, c AS (SELECT poi_name, swipe_date, count(*) AS n FROM swipes GROUP BY poi_name, swipe_date)
, z AS (SELECT q.question_id, names.poi_name, coalesce(c.n, 0) AS access_count
        FROM q CROSS JOIN names
        LEFT JOIN c ON c.poi_name IS NOT DISTINCT FROM names.poi_name AND c.swipe_date = q.day)
SELECT question_id, poi_name, access_count FROM z
QUALIFY access_count = min(access_count) OVER (PARTITION BY question_id)"""

CARDS_VISITING_BOTH_BATCH_SQL = _SW + """
, q AS (SELECT question_id, poi_a, poi_b FROM visit_questions
        WHERE kind = 'both' AND poi_a IS NOT NULL AND poi_b IS NOT NULL)
, eligible AS (
  SELECT DISTINCT q.question_id, s1.card_id
  FROM q JOIN swipes s1 ON s1.poi_name = q.poi_a
         JOIN swipes s2 ON s2.poi_name = q.poi_b AND s2.card_id IS NOT DISTINCT FROM s1.card_id
  WHERE """ + _DISTINCT_INSTANT + """)
, h AS (SELECT card_id, """ + _HISTORY + """ AS swipes FROM swipes s
        WHERE EXISTS (SELECT 1 FROM eligible e WHERE e.card_id IS NOT DISTINCT FROM s.card_id)
        GROUP BY card_id)
SELECT e.question_id, e.card_id, h.swipes
FROM eligible e JOIN h ON h.card_id IS NOT DISTINCT FROM e.card_id"""

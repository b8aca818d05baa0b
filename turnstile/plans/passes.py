"""Passes over time: how many are valid and used, how many differ in a span, and how their data changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.products import PASS_TYPES
from turnstile.operators.calendar import CALENDAR_END, CALENDAR_START, build_calendar
from turnstile.plans.load import SWIPES_FROM_ROWS_SQL
from turnstile.sources.warehouse import Warehouse

#: Sketches have 2^14 registers: a standard error of 0.8 %, in at most 16 KB for a day and attraction.
SKETCH_LOG2_REGISTERS = 14


def active_passes_per_day(swipes: DataFrame) -> DataFrame:
    """For every calendar day and pass type: valid passes, and those of them swiped that day.

    A pass is valid from its activation day on, for one, two or three days. Its type
    and activation are those of its record (``nest_by_card``). No pass is expanded into days:
    it adds one on its first valid day and takes it back after its last, and a running sum
    over the days counts. Days on which a pass was swiped are gathered as a set, so a
    pass used all year round stays small.
    """
    version = F.max(F.struct("source_year", "card_activation", "card_type")).alias("v")
    passes = swipes.where("card_id is not null").groupBy("card_id").agg(version, F.collect_set("swipe_date").alias("days"))
    first = F.lit(CALENDAR_START)
    after = F.date_add("v.card_activation", (F.col("v.card_type").cast("int") / 24).cast("int"))
    event = lambda day, change, used: F.struct(day.alias("date"), F.lit(change).alias("change"), F.lit(used).alias("used"))
    valid_days = F.filter("days", lambda day: (day >= F.col("v.card_activation")) & (day < after))
    events = passes.select(F.col("v.card_type").alias("card_type"), F.inline(F.concat(
        F.array(event(F.greatest("v.card_activation", first), 1, 0), event(F.greatest(after, first), -1, 0)),
        F.transform(valid_days, lambda day: event(day, 0, 1)))))
    types = F.array(*map(F.lit, PASS_TYPES))
    grid = build_calendar(swipes.sparkSession).select("date", F.explode(types).alias("card_type"), F.lit(0).alias("change"), F.lit(0).alias("used"))
    daily = events.where(F.col("date") <= F.lit(CALENDAR_END)).unionByName(grid).groupBy("date", "card_type").agg(
        F.sum("change").alias("change"), F.sum("used").alias("used_count"))
    so_far = Window.partitionBy("card_type").orderBy("date")
    return daily.select("date", "card_type", F.sum("change").over(so_far).alias("active_count"), "used_count") \
        .where(F.col("date") >= first)


def pass_versions(swipes: DataFrame) -> DataFrame:
    """The periods in which a pass's swipes give the same type and activation, in order.

    Swipes are cut into runs within each day first, and the days' runs are then joined
    where they continue. So the swipes of a busy pass are spread over its days.
    """
    values = F.struct("card_type", "card_activation")
    runs = _runs(swipes.where("card_id is not null").withColumn("values", values), ["card_id", "swipe_date"], ["swipe_time", "source_year"])
    daily = runs.groupBy("card_id", "swipe_date", "run").agg(F.first("values").alias("values"), F.count(F.lit(1)).alias("n"))
    return _runs(daily.withColumnRenamed("run", "part"), ["card_id"], ["swipe_date", "part"]).groupBy("card_id", F.col("run").cast("int").alias("version_no")).agg(
        F.first("values").alias("values"), F.min("swipe_date").alias("first_date"), F.max("swipe_date").alias("last_date"), F.sum("n").alias("swipe_count")) \
        .select("card_id", "version_no", "values.*", "first_date", "last_date", "swipe_count")


def _runs(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Adds ``run``: 1 for the first rows of a group, one more wherever ``values`` changes."""
    rows = Window.partitionBy(*group).orderBy(*order)
    changed = df.withColumn("changed", (~F.lag("values").over(rows).eqNullSafe(F.col("values"))).cast("int"))
    return changed.withColumn("run", F.sum("changed").over(rows)).drop("changed")


def daily_pass_sketches(swipes: DataFrame) -> DataFrame:
    """Per day and attraction a sketch of its passes: (swipe_date, poi_name, passes).

    Sketches of several days or attractions can be merged, and estimate how many
    different passes they saw together. They are built in part before the shuffle.
    """
    return swipes.where("card_id is not null and poi_name is not null").groupBy("swipe_date", "poi_name").agg(
        F.hll_sketch_agg("card_id", SKETCH_LOG2_REGISTERS).alias("passes"))


def store_pass_sketches(swipes: DataFrame, warehouse: Warehouse, table: str = "daily_pass_sketches") -> DataFrame:
    """Store the daily sketches, sorted by day for range look-ups."""
    warehouse.replace(daily_pass_sketches(swipes).repartitionByRange("swipe_date", "poi_name").sortWithinPartitions("swipe_date"), table)
    return warehouse.read(table)


def distinct_passes_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """About how many different passes each attraction saw from ``first`` to ``last``."""
    days = sketches.where(F.col("swipe_date").between(F.lit(first), F.lit(last)))
    return days.groupBy("poi_name").agg(F.hll_sketch_estimate(F.hll_union_agg("passes")).cast("double").alias("pass_count"))


def distinct_passes_by_month_range(sketches: DataFrame) -> DataFrame:
    """About how many different passes each attraction saw in every range of calendar months.

    (poi_name, first_month, last_month, pass_count); ranges without a swipe have no row. Each attraction's
    monthly sketches are gathered, at most one for each month of the calendar. From every first
    month on, they are merged one after the other, and each merge answers one range.
    """
    month = F.trunc("swipe_date", "month")
    monthly = sketches.where(F.col("swipe_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))) \
        .groupBy("poi_name", month.alias("month")).agg(F.hll_union_agg("passes").alias("passes"))
    by_month = monthly.groupBy("poi_name").agg(F.map_from_entries(F.collect_list(F.struct("month", "passes"))).alias("by_month"))
    months = lambda first: F.sequence(first, F.trunc(F.lit(CALENDAR_END), "month"), F.expr("interval 1 month"))
    starts = by_month.select("poi_name", "by_month", F.explode(months(F.lit(CALENDAR_START))).alias("first_month"))

    def merged(state: Column, month: Column) -> Column:
        own = F.element_at("by_month", month)
        union = F.when(own.isNull(), state["union"]).when(state["union"].isNull(), own).otherwise(F.hll_union(state["union"], own))
        return F.struct(union.alias("union"), F.concat(state["found"], F.array(F.struct(month.alias("last_month"), F.hll_sketch_estimate(union).cast("double").alias("pass_count")))).alias("found"))

    nothing = F.struct(F.lit(None).cast("binary").alias("union"), F.array().cast("array<struct<last_month:date,pass_count:double>>").alias("found"))
    ranges = starts.select("poi_name", "first_month", F.inline(F.aggregate(months(F.col("first_month")), nothing, merged)["found"]))
    return ranges.where("pass_count is not null")


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs ---

ACTIVE_PASSES_PER_DAY_SQL = SWIPES_FROM_ROWS_SQL + """
, passes AS (
  SELECT card_id, max(row(source_year, card_activation, card_type)) AS v FROM swipes WHERE card_id IS NOT NULL GROUP BY card_id),
valid AS (
  SELECT card_id, v[3] AS card_type, unnest(generate_series(v[2], v[2] + CAST(v[3] AS INTEGER) // 24 - 1, INTERVAL 1 DAY))::DATE AS date
  FROM passes),
used AS (SELECT DISTINCT card_id, swipe_date AS date FROM swipes),
grid AS (SELECT d::DATE AS date, t AS card_type
         FROM generate_series(DATE '2014-01-01', DATE '2020-12-31', INTERVAL 1 DAY) days(d), (VALUES ('24'), ('48'), ('72')) types(t))
SELECT g.date, g.card_type, count(v.card_id) AS active_count, count(u.card_id) AS used_count
FROM grid g LEFT JOIN valid v USING (date, card_type) LEFT JOIN used u ON u.card_id = v.card_id AND u.date = v.date
GROUP BY ALL"""

PASS_VERSIONS_SQL = SWIPES_FROM_ROWS_SQL + """
, marked AS (
  SELECT *, row_number() OVER o AS place,
         CASE WHEN row(card_type, card_activation) IS DISTINCT FROM lag(row(card_type, card_activation)) OVER o THEN 1 ELSE 0 END AS changed
  FROM swipes WHERE card_id IS NOT NULL
  WINDOW o AS (PARTITION BY card_id ORDER BY swipe_date, swipe_time NULLS FIRST, source_year)),
numbered AS (SELECT *, CAST(sum(changed) OVER (PARTITION BY card_id ORDER BY place) AS INTEGER) AS version_no FROM marked)
SELECT card_id, version_no, any_value(card_type) AS card_type, any_value(card_activation) AS card_activation,
       min(swipe_date) AS first_date, max(swipe_date) AS last_date, count(*) AS swipe_count
FROM numbered GROUP BY card_id, version_no"""

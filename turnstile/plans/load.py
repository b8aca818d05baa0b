"""Ingest of the yearly swipe files into the swipes table and its quarantine.

Every row is judged (dates, product text, completeness). Refused rows go to
the quarantine with the first reason that applies. Good rows are keyed by
(file year, card, swipe day, swipe time); among rows sharing a key only the
latest line of the file is kept, even when its attraction or gate differs.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.operators.sampling import first_rows_per_group
from turnstile.operators.validation import (judge_rows, latest_good_rows, refused_rows,
                                            swipe_columns)
from turnstile.sources.warehouse import Warehouse

# Rows per file year in the small test tier.
MINI_ROWS_PER_YEAR = 3000


@dataclass
class Loaded:
    """Result of judging and deduplicating a set of raw rows."""

    swipes: DataFrame      # swipes table columns, one row per swipe key
    rejected: DataFrame    # line_no, file_year, reason


def latest_rows(rows: DataFrame) -> DataFrame:
    """Good rows, deduplicated per swipe key, with ``line_no`` still attached."""
    return latest_good_rows(judge_rows(rows))


def load(rows: DataFrame) -> Loaded:
    """Judge and deduplicate raw rows (lazy; nothing is written)."""
    judged = judge_rows(rows)
    swipes = swipe_columns(latest_good_rows(judged))
    return Loaded(swipes=swipes, rejected=refused_rows(judged))


def clean_swipes(rows: DataFrame) -> DataFrame:
    """The swipes table computed from raw rows."""
    return load(rows).swipes


def rejected_rows(rows: DataFrame) -> DataFrame:
    """The quarantine computed from raw rows."""
    return load(rows).rejected


def mini_rows(rows: DataFrame, per_year: int = MINI_ROWS_PER_YEAR) -> DataFrame:
    """The first ``per_year`` rows of each file year, before any judging.

    Bad rows and re-sent copies use up places: the cut counts file rows.
    """
    return first_rows_per_group(rows, "file_year", "line_no", per_year)


def load_summary(rows: DataFrame) -> DataFrame:
    """Per file year: rows read, rows refused, swipes kept.

    The difference is the number of good rows dropped as older copies of a
    swipe key. One pass: rows are counted per swipe key (a hash aggregate
    with map-side partial counts, so re-sent copies of a hot key collapse
    before the shuffle); a key is kept when it has at least one good row.
    Refused rows with an unreadable date group under a null date, which
    only merges their counts. The per-year totals are a second, tiny
    aggregate.
    """
    judged = judge_rows(rows)
    per_key = judged.groupBy(*[F.col(c) for c in ("file_year", "card_id", "swipe_date",
                                                    "swipe_time")]).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("reason").isNotNull()).alias("bad"),
        F.bool_or(F.col("reason").isNull()).alias("good"))
    return per_key.groupBy(F.col("file_year").cast("int").alias("source_year")).agg(
        F.sum("n").cast("bigint").alias("rows_read"),
        F.sum("bad").cast("bigint").alias("rows_rejected"),
        F.count_if("good").alias("swipes_kept"))


def store_load(rows: DataFrame, warehouse: Warehouse,
               years: Iterable[int] | None = None) -> Loaded:
    """Load raw rows and store them: swipes by source_year, quarantine by file_year.

    Each loaded year is replaced whole in both tables, also where its rows are
    now all good or all refused; years not loaded keep their files. With
    ``years`` only those file years are read, and a listed year without rows is
    emptied. Rerunning after a stop
    recomputes the same rows and rewrites the same partitions.
    """
    if years is not None:
        years = sorted({int(y) for y in years})
        rows = rows.where(F.col("file_year").isin(years))
    else:
        years = replaced_years(rows, "file_year", warehouse)
    return store_loaded(load(rows), warehouse, years)


def replaced_years(rows: DataFrame, column: str, warehouse: Warehouse) -> list[int] | None:
    """The file years among ``rows``, or None while nothing is stored that they could replace."""
    if warehouse.exists("swipes") or warehouse.exists("rejected"):
        return [row[0] for row in rows.select(column).distinct().collect()]
    return None


def store_loaded(loaded: Loaded, warehouse: Warehouse, years: Iterable[int] | None) -> Loaded:
    """Store judged and deduplicated rows as ``store_load`` does; ``years`` are replaced whole."""
    # Sorting inside each task by year then day means one open file per task
    # at a time and files whose date statistics are narrow (no extra shuffle).
    swipes = loaded.swipes.sortWithinPartitions("source_year", "swipe_date", "poi_name")
    warehouse.replace_partitions(swipes, "swipes", "source_year", years)
    warehouse.replace_partitions(loaded.rejected, "rejected", "file_year", years)
    return Loaded(swipes=stored_swipes(warehouse), rejected=stored_rejected(warehouse))


def store_rejected(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store only the quarantine of the raw rows; no swipe is deduplicated or written."""
    years = [row.file_year for row in rows.select("file_year").distinct().collect()] if warehouse.exists("rejected") else None
    warehouse.replace_partitions(rejected_rows(rows), "rejected", "file_year", years)
    return stored_rejected(warehouse)


def first_refused_rows(rows: DataFrame) -> DataFrame:
    """Per file year with a bad row, the first one (``line_no``) and the reason to refuse it."""
    bad = refused_rows(judge_rows(rows)).groupBy(F.col("file_year").cast("int").alias("source_year"))
    return bad.agg(F.min(F.struct("line_no", "reason")).alias("first")).select("source_year", "first.*")


class RefusedRows(ValueError):
    """A strict load met bad rows; nothing was written."""


def store_strict_load(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the load only if every row is good; returns the stored swipes.

    All rows are judged before anything is written. Otherwise ``RefusedRows``
    names the first bad row of each year, and the stored tables stay as they were.
    """
    bad = sorted(first_refused_rows(rows).collect())
    if bad:
        raise RefusedRows("; ".join(f"{year}: line {line} ({reason})" for year, line, reason in bad))
    return store_load(rows, warehouse).swipes


def stored_swipes(warehouse: Warehouse) -> DataFrame:
    """The stored swipes table, columns in table order."""
    df = warehouse.read("swipes", schemas.SWIPES)
    return swipe_columns(df.withColumn("source_year", F.col("source_year").cast("int")))


def stored_rejected(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("rejected", schemas.REJECTED_ROWS).select(
        "line_no", F.col("file_year").cast("int").alias("file_year"), "reason")


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs ---

# Common table expressions ending in ``swipes``: judged rows (``judged``)
# and the deduplicated swipes, computed from the row source ``{rows}``.
SWIPES_SQL_CTES = r"""
WITH shaped AS (
  SELECT *,
    regexp_full_match(swipe_date, '(?s)[0-9]{{2}}.[0-9]{{2}}.([0-9]{{2}}|[0-9]{{4}})') AS s_ok,
    regexp_full_match(card_activation, '(?s)[0-9]{{2}}.[0-9]{{2}}.([0-9]{{2}}|[0-9]{{4}})') AS a_ok
  FROM {rows}),
years AS (
  SELECT *,
    CASE WHEN s_ok THEN CASE WHEN length(swipe_date) = 8
      THEN 2000 + CAST(substr(swipe_date, 7, 2) AS INTEGER)
      ELSE CAST(substr(swipe_date, 7, 4) AS INTEGER) END END AS s_y,
    CASE WHEN a_ok THEN CASE WHEN length(card_activation) = 8
      THEN 2000 + CAST(substr(card_activation, 7, 2) AS INTEGER)
      ELSE CAST(substr(card_activation, 7, 4) AS INTEGER) END END AS a_y
  FROM shaped),
dated AS (
  SELECT *,
    CASE WHEN s_ok AND s_y >= 1 THEN TRY_CAST(printf('%04d-%s-%s', s_y, substr(swipe_date, 4, 2),
      substr(swipe_date, 1, 2)) AS DATE) END AS swipe_day,
    CASE WHEN a_ok AND a_y >= 1 THEN TRY_CAST(printf('%04d-%s-%s', a_y, substr(card_activation, 4, 2),
      substr(card_activation, 1, 2)) AS DATE) END AS activation_day,
    CASE WHEN contains(card_type, '24') THEN '24' WHEN contains(card_type, '48') THEN '48'
         WHEN contains(card_type, '72') THEN '72' END AS pass_type
  FROM years),
judged AS (
  SELECT *,
    CASE WHEN card_type IS NULL THEN 'short_row'
         WHEN swipe_day IS NULL THEN 'bad_swipe_date'
         WHEN activation_day IS NULL THEN 'bad_activation_date'
         WHEN pass_type IS NULL THEN 'unknown_card_type' END AS reason
  FROM dated),
swipes AS (
  SELECT CAST(file_year AS INTEGER) AS source_year, card_id, pass_type AS card_type,
         activation_day AS card_activation, poi_name, poi_device, swipe_day AS swipe_date, swipe_time
  FROM judged WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY file_year, card_id, swipe_day, swipe_time
                             ORDER BY line_no DESC) = 1)
"""

SWIPES_FROM_ROWS_SQL = SWIPES_SQL_CTES.format(rows="swipe_rows")

LOAD_SWIPES_SQL = SWIPES_FROM_ROWS_SQL + "SELECT * FROM swipes"

REJECTED_ROWS_SQL = SWIPES_FROM_ROWS_SQL + """
SELECT line_no, CAST(file_year AS INTEGER) AS file_year, reason FROM judged WHERE reason IS NOT NULL"""

STRICT_LOAD_SQL = SWIPES_FROM_ROWS_SQL + """
SELECT CAST(file_year AS INTEGER) AS source_year, min(line_no) AS line_no, arg_min(reason, line_no) AS reason
FROM judged WHERE reason IS NOT NULL GROUP BY file_year"""

LOAD_SUMMARY_SQL = SWIPES_FROM_ROWS_SQL + """
, kept AS (SELECT source_year, count(*) AS swipes_kept FROM swipes GROUP BY source_year)
SELECT CAST(j.file_year AS INTEGER) AS source_year, count(*) AS rows_read,
       count(*) FILTER (WHERE j.reason IS NOT NULL) AS rows_rejected,
       coalesce(max(k.swipes_kept), 0) AS swipes_kept
FROM judged j LEFT JOIN kept k ON k.source_year = j.file_year
GROUP BY j.file_year"""

LOAD_SWIPES_MINI_SQL = SWIPES_SQL_CTES.format(rows="""(
  SELECT * FROM swipe_rows
  QUALIFY row_number() OVER (PARTITION BY file_year ORDER BY line_no) <= 3000)""") \
    + "SELECT * FROM swipes"

LOAD_SELECTED_YEARS_SQL = SWIPES_SQL_CTES.format(
    rows="(SELECT * FROM swipe_rows WHERE file_year IN (2020, 2021))") + "SELECT * FROM swipes"

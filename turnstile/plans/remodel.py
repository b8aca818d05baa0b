"""Remodelling the swipes: record keys, summaries and nested records, and storing them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.functions.keys import card_key, poi_key, swipe_key
from turnstile.operators import nesting
from turnstile.plans.load import SWIPES_FROM_ROWS_SQL
from turnstile.plans.questions import daily_poi_counts
from turnstile.sources.warehouse import Warehouse


def document_keys(swipes: DataFrame) -> DataFrame:
    """Each swipe with its document-store keys (swipe_key, card_key)."""
    return swipes.select(
        "source_year", "card_id", "swipe_date", "swipe_time",
        swipe_key("card_id", "swipe_date", "swipe_time").alias("swipe_key"),
        card_key("card_id").alias("card_key"))


def poi_keys(swipes: DataFrame) -> DataFrame:
    """Each (source_year, poi_name) with its document-store key and whether that key collides.

    Names that differ only in plain spaces share a key but stay separate
    rows; ``collides`` marks them.
    """
    names = swipes.select("source_year", "poi_name").distinct() \
        .withColumn("poi_key", poi_key("poi_name"))
    same_key = Window.partitionBy("source_year", "poi_key")
    return names.withColumn("collides", F.count(F.lit(1)).over(same_key) > 1) \
        .select("source_year", "poi_name", "poi_key", "collides")


def poi_card_lookup(swipes: DataFrame) -> DataFrame:
    """Distinct (poi_name, card_id) pairs, any year."""
    return swipes.select("poi_name", "card_id").distinct()


def by_pass(rows: DataFrame) -> DataFrame:
    """Swipes or records in ranges of card_id.

    Pass records nested from swipes in this order keep it: the ranges hold
    whole passes, so the grouping needs no shuffle of its own.
    """
    return rows.repartitionByRange("card_id")


def store_cards(cards: DataFrame, warehouse: Warehouse, table: str = "cards") -> DataFrame:
    """Store per-pass records that are in ranges of card_id (see ``by_pass``), sorted, so a
    lookup by pass reads few row groups; returns the stored table."""
    warehouse.replace(cards.sortWithinPartitions("card_id"), table)
    return warehouse.read(table, cards.schema)


def store_pois(pois: DataFrame, warehouse: Warehouse, table: str = "pois") -> DataFrame:
    """Store per-attraction records partitioned by source_year."""
    warehouse.replace(pois, table, ["source_year"])
    return _stored_pois(warehouse, table)


def refresh_pois(swipes: DataFrame, warehouse: Warehouse, years: Iterable[int],
                 table: str = "pois") -> DataFrame:
    """Rebuild the stored per-attraction records of some file years from the swipes.

    Other years keep their files; a listed year without swipes is emptied.
    """
    years = sorted({int(y) for y in years})
    pois = nesting.nest_by_poi(swipes.where(F.col("source_year").isin(years)))
    warehouse.replace_partitions(pois, table, "source_year", years)
    return _stored_pois(warehouse, table)


def _stored_pois(warehouse: Warehouse, table: str) -> DataFrame:
    stored = warehouse.read(table, schemas.POIS)
    return stored.select(F.col("source_year").cast("int").alias("source_year"),
                         "poi_name", "swipes")


def store_daily_poi_counts(swipes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the per-day, per-attraction counts, sorted by day for range lookups."""
    warehouse.replace(daily_poi_counts(swipes).sortWithinPartitions("swipe_date", "poi_name"),
                      "daily_poi_counts")
    return warehouse.read("daily_poi_counts")


def store_poi_card_lookup(swipes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the attraction-to-pass lookup, sorted by attraction."""
    warehouse.replace(poi_card_lookup(swipes).sortWithinPartitions("poi_name", "card_id"),
                      "poi_card_lookup")
    return warehouse.read("poi_card_lookup")


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs ---

DOCUMENT_KEYS_SQL = SWIPES_FROM_ROWS_SQL + """
SELECT source_year, card_id, swipe_date, swipe_time,
       'swipe_' || card_id || '_' || strftime(swipe_date, '%Y%m%d') || '_'
         || replace(swipe_time, ':', '') AS swipe_key,
       'card_' || card_id AS card_key
FROM swipes"""

POI_KEYS_SQL = SWIPES_FROM_ROWS_SQL + """
, names AS (SELECT DISTINCT source_year, poi_name FROM swipes)
SELECT source_year, poi_name, 'POI_' || replace(poi_name, ' ', '') AS poi_key,
       count(*) OVER (PARTITION BY source_year, 'POI_' || replace(poi_name, ' ', '')) > 1
         AS collides
FROM names"""

DAILY_POI_COUNTS_SQL = SWIPES_FROM_ROWS_SQL + """
SELECT swipe_date, poi_name, count(*) AS access_count FROM swipes GROUP BY swipe_date, poi_name"""

POI_CARD_LOOKUP_SQL = SWIPES_FROM_ROWS_SQL + """
SELECT DISTINCT poi_name, card_id FROM swipes"""

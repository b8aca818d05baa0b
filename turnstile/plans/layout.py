"""Clustered storage of the swipes and passes for selective lookups.

Swipes are stored partitioned by source_year and, inside, range-clustered
by (swipe_date, poi_name): each file covers a narrow date range, so the
Parquet min/max statistics let a lookup by day or month skip almost every
row group. Passes are range-clustered by card_id for lookups by pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.operators.nesting import nest_by_card
from turnstile.operators.validation import swipe_columns
from turnstile.plans.remodel import by_pass, store_cards
from turnstile.sources.warehouse import Warehouse


def cluster_swipes(swipes: DataFrame) -> DataFrame:
    """Swipes range-partitioned and sorted by (swipe_date, poi_name).

    The range key ends in card_id and swipe_time so that one very busy
    (day, attraction) can be cut across several partitions instead of
    landing whole in one task; files still cover narrow date ranges.
    """
    return (swipes.repartitionByRange("swipe_date", "poi_name", "card_id", "swipe_time")
            .sortWithinPartitions("swipe_date", "poi_name", "card_id"))


#: Days and passes are each cut into 2^6 slices with about as many swipes.
SLICE_BITS = 6


def _slice_bits(column: str, cuts: list[int]) -> Column:
    """The slice of a value (how many of the ascending ``cuts`` lie below it), a zero bit before each of its bits.

    Halving the cuts takes six comparisons a row.
    """
    def among(low: int, high: int) -> Column:
        if low == high:
            return F.lit(sum((low >> i & 1) << 2 * i for i in range(SLICE_BITS)))
        middle = (low + high) // 2
        return F.when(F.col(column) > cuts[middle], among(middle + 1, high)).otherwise(among(low, middle))

    return among(0, len(cuts))


def by_day_and_pass(swipes: DataFrame, files: int | None = None) -> DataFrame:
    """Swipes in an order that keeps both near days and near pass ids together.

    Days and pass ids are cut into slices of about equal weight, and the bits of both slice numbers
    are interleaved. Each range of the resulting key is a block of neighbouring days and passes,
    so a look-up by either skips most files. Trailing keys let a busy block be cut further.
    The swipes are read three times: for the cuts, for the ranges, and to be moved.
    """
    # The first seven bytes of a pass id, as a number that sorts like the text.
    start = F.rpad(F.substring(F.hex(F.encode(F.coalesce("card_id", F.lit("")), "UTF-8")), 1, 14), 14, "0")
    placed = swipes.withColumns({"day": F.unix_date("swipe_date").cast("long"), "pass": F.conv(start, 16, 10).cast("long")})
    shares = [i / (1 << SLICE_BITS) for i in range(1, 1 << SLICE_BITS)]
    cuts = placed.agg(*(F.percentile_approx(c, shares, 10_000).alias(c) for c in ("day", "pass"))).first()
    ranged = placed.withColumn("key", F.shiftleft(_slice_bits("day", cuts["day"] or []), 1) + _slice_bits("pass", cuts["pass"] or []))
    order = ["key", "card_id", "swipe_date", "swipe_time"]
    ranged = ranged.repartitionByRange(files, *order) if files else ranged.repartitionByRange(*order)
    return swipe_columns(ranged.sortWithinPartitions(*order))


def store_by_day_and_pass(swipes: DataFrame, warehouse: Warehouse, files: int | None = None,
                          table: str = "swipes_by_day_and_pass") -> DataFrame:
    """One stored table that serves look-ups by day and by pass; returns it.

    The swipes are staged first, so they are cleaned only once.
    """
    with warehouse.staged(swipes, "by-day-and-pass") as staged:
        warehouse.replace(by_day_and_pass(staged, files), table)
    return warehouse.read(table, schemas.SWIPES)


def store_clustered(swipes: DataFrame, warehouse: Warehouse,
                    swipes_table: str = "swipes_clustered",
                    cards_table: str = "cards_clustered") -> DataFrame:
    """Write the clustered swipes and pass tables; return the stored swipes.

    The pass table is built from the swipes just written, so the swipes are
    computed once and the second job starts from storage.
    """
    warehouse.replace(cluster_swipes(swipes), swipes_table, ["source_year"])
    stored = swipe_columns(warehouse.read(swipes_table, schemas.SWIPES)
                           .withColumn("source_year", F.col("source_year").cast("int")))
    store_cards(nest_by_card(by_pass(stored)), warehouse, cards_table)
    return stored

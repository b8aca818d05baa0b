"""Per-pass and per-attraction records and their flattening back to swipes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Fields of the elements of a pass's and an attraction's swipes, in sort
# order: date and time lead so that sorting is chronological.
CARD_ELEMENT = ("swipe_date", "swipe_time", "poi_name")
POI_ELEMENT = ("swipe_date", "swipe_time", "card_id", "poi_device")


def _sort_key(values: list[Column]) -> Column:
    # A null flag before each field makes nulls sort after every value.
    return F.struct(*[c for i, v in enumerate(values)
                      for c in (v.isNull().alias(f"n{i}"), v.alias(f"v{i}"))])


def _from_sort_key(e: Column, fields: tuple[str, ...]) -> Column:
    return F.struct(*[e[f"v{i}"].alias(f) for i, f in enumerate(fields)])


def sorted_list(fields: tuple[str, ...]) -> Column:
    """All elements of a group as structs of ``fields``, duplicates kept, sorted.

    Ascending field by field, a null field after every value, strings by
    their UTF-8 bytes (i.e. by code point). The sort key carries a null flag
    before each field; the flags are dropped after sorting. Everything stays
    in native, code-generated expressions.
    """
    keyed = _sort_key([F.col(f) for f in fields])
    ordered = F.sort_array(F.collect_list(keyed))
    return F.transform(ordered, lambda e: _from_sort_key(e, fields))


def _card_version() -> Column:
    # Which swipe decides a pass's type and activation: the greatest
    # (source_year, card_activation, card_type).
    return F.struct("source_year", "card_activation", "card_type")


def nest_by_card(swipes: DataFrame) -> DataFrame:
    """One record per pass with all its swipes from every year and attraction.

    One aggregation, after a single shuffle on ``card_id``, or none if the
    swipes are already partitioned by it.
    """
    return (swipes.groupBy("card_id")
            .agg(F.max(_card_version()).alias("_v"), sorted_list(CARD_ELEMENT).alias("swipes"))
            .select("card_id", F.col("_v.card_type").alias("card_type"),
                    F.col("_v.card_activation").alias("card_activation"), "swipes"))


def nest_by_card_month(swipes: DataFrame, whole_pass: bool = False) -> DataFrame:
    """One record per pass and swipe month, so no record grows with a pass's whole history.

    (card_id, swipe_year, swipe_month, card_type, card_activation, swipes):
    elements and their order are as in ``nest_by_card``, restricted to the
    month; card_type and card_activation come from the month's swipe with
    the greatest (source_year, card_activation, card_type). A pass used
    all year round gets one bounded record per month instead of one record
    holding everything.

    With ``whole_pass`` each record has the type and activation that the pass has in
    ``nest_by_card``. The swipes are then moved once, by pass, for both the months and that.
    """
    if whole_pass:
        swipes = swipes.repartition("card_id")
    records = (swipes.groupBy("card_id", F.year("swipe_date").alias("swipe_year"),
                              F.month("swipe_date").alias("swipe_month"))
               .agg(F.max(_card_version()).alias("_v"), sorted_list(CARD_ELEMENT).alias("swipes")))
    if whole_pass:
        records = records.withColumn("_v", F.max("_v").over(Window.partitionBy("card_id")))
    return (records
            .select("card_id", "swipe_year", "swipe_month",
                    F.col("_v.card_type").alias("card_type"),
                    F.col("_v.card_activation").alias("card_activation"), "swipes"))


def last_write_swipes(swipes: DataFrame) -> DataFrame:
    """The swipes a per-year overwrite of pass records keeps for each pass.

    Swipes are grouped by (source_year, card_id, card_type, card_activation);
    per pass only the group with the greatest (source_year, card_activation,
    card_type) survives, as later groups replace earlier ones. The window
    leaves the swipes partitioned by pass, so nesting what it keeps
    (``nest_by_card``) moves nothing again.
    """
    newest = F.max(_card_version()).over(Window.partitionBy("card_id"))
    return (swipes.withColumn("_newest", newest)
            .where(_card_version().eqNullSafe(F.col("_newest"))).drop("_newest"))


def nest_by_card_last_write(swipes: DataFrame) -> DataFrame:
    """Per-pass records as per-year overwrites leave them."""
    return nest_by_card(last_write_swipes(swipes))


def nest_by_poi(swipes: DataFrame) -> DataFrame:
    """One record per file year and attraction (exact name) with its swipes."""
    return (swipes.groupBy("source_year", "poi_name")
            .agg(sorted_list(POI_ELEMENT).alias("swipes")))


def nest_by_poi_swipe_year(swipes: DataFrame) -> DataFrame:
    """As ``nest_by_poi`` but keyed by the swipe date's own four-digit year."""
    return (swipes.groupBy(F.date_format("swipe_date", "yyyy").alias("poi_year"), "poi_name")
            .agg(sorted_list(POI_ELEMENT).alias("swipes")))


def nest_by_poi_month(swipes: DataFrame) -> DataFrame:
    """Per-attraction records bounded to one month of one file year."""
    return (swipes.groupBy("source_year",
                           F.month("swipe_date").cast("int").alias("swipe_month"), "poi_name")
            .agg(sorted_list(POI_ELEMENT).alias("swipes")))


def unnest_cards(cards: DataFrame) -> DataFrame:
    """One row per element of each pass record (empty records give none)."""
    return cards.select("card_id", "card_type", "card_activation", F.inline("swipes")) \
        .select("card_id", "card_type", "card_activation", "swipe_date", "swipe_time", "poi_name")


def unnest_pois(pois: DataFrame) -> DataFrame:
    """One row per element of each attraction record (empty records give none)."""
    return pois.select("source_year", "poi_name", F.inline("swipes")) \
        .select("source_year", "poi_name", "swipe_date", "swipe_time", "card_id", "poi_device")


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs ---
# The SQL starts from the swipes computed from the raw rows.

def _sql(body: str) -> str:
    from turnstile.plans.load import SWIPES_FROM_ROWS_SQL
    return SWIPES_FROM_ROWS_SQL + body


_CARD_LIST = """list(struct_pack(swipe_date := swipe_date, swipe_time := swipe_time,
                    poi_name := poi_name) ORDER BY swipe_date, swipe_time, poi_name)"""
_POI_LIST = """list(struct_pack(swipe_date := swipe_date, swipe_time := swipe_time,
                    card_id := card_id, poi_device := poi_device)
               ORDER BY swipe_date, swipe_time, card_id, poi_device)"""
_VERSION_ORDER = "ORDER BY source_year DESC, card_activation DESC, card_type DESC"

NEST_BY_CARD_SQL = _sql(f"""
SELECT card_id, first(card_type {_VERSION_ORDER}) AS card_type,
       first(card_activation {_VERSION_ORDER}) AS card_activation,
       {_CARD_LIST} AS swipes
FROM swipes GROUP BY card_id""")

NEST_BY_CARD_MONTH_SQL = _sql(f"""
SELECT card_id, CAST(year(swipe_date) AS INTEGER) AS swipe_year,
       CAST(month(swipe_date) AS INTEGER) AS swipe_month,
       first(card_type {_VERSION_ORDER}) AS card_type,
       first(card_activation {_VERSION_ORDER}) AS card_activation,
       {_CARD_LIST} AS swipes
FROM swipes GROUP BY card_id, year(swipe_date), month(swipe_date)""")

NEST_BY_CARD_LAST_WRITE_SQL = _sql(f"""
, kept AS (SELECT * FROM swipes
           QUALIFY dense_rank() OVER (PARTITION BY card_id {_VERSION_ORDER}) = 1)
SELECT card_id, first(card_type) AS card_type, first(card_activation) AS card_activation,
       {_CARD_LIST} AS swipes
FROM kept GROUP BY card_id""")

NEST_BY_POI_SQL = _sql(f"""
SELECT source_year, poi_name, {_POI_LIST} AS swipes FROM swipes GROUP BY source_year, poi_name""")

NEST_BY_POI_SWIPE_YEAR_SQL = _sql(f"""
SELECT strftime(swipe_date, '%Y') AS poi_year, poi_name, {_POI_LIST} AS swipes
FROM swipes GROUP BY strftime(swipe_date, '%Y'), poi_name""")

NEST_BY_POI_MONTH_SQL = _sql(f"""
SELECT source_year, CAST(month(swipe_date) AS INTEGER) AS swipe_month, poi_name,
       {_POI_LIST} AS swipes
FROM swipes GROUP BY source_year, month(swipe_date), poi_name""")

UNNEST_CARDS_SQL = _sql(f"""
SELECT card_id,
       first_value(card_type) OVER (PARTITION BY card_id {_VERSION_ORDER}) AS card_type,
       first_value(card_activation) OVER (PARTITION BY card_id {_VERSION_ORDER})
         AS card_activation,
       swipe_date, swipe_time, poi_name
FROM swipes""")

UNNEST_POIS_SQL = _sql("""
SELECT source_year, poi_name, swipe_date, swipe_time, card_id, poi_device FROM swipes""")

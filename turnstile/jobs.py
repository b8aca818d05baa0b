"""Runnable jobs: each reads the raw tables from a data folder and returns a DataFrame.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds
``swipe_rows.parquet`` (rows of the yearly files), ``swipe_lines.parquet``
(the re-delivered file) and ``visit_questions.parquet`` (question batches).
Query parameters have keyword defaults. Jobs whose purpose is a stored
table write it under a fresh folder in the cluster's checkpoint folder
(``spark.checkpoint.dir``) and return the table as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import nesting
from turnstile.operators.covisits import card_histories, card_poi_spans, pair_covisits
from turnstile.plans import (audit, exports, layout, ledger, load, passes, questions, redelivery, remodel, routes,
                             trends, visits)
from turnstile.session import new_run_folder
from turnstile.sources.files import (lines_to_fields, read_swipe_arrivals, read_swipe_lines, read_swipe_rows,
                                     read_visit_questions, table_path)
from turnstile.sources.warehouse import Warehouse

# Default arguments of the single questions.
EXAMPLE_POI = "Anfiteatro Maggiore"
EXAMPLE_YEAR, EXAMPLE_MONTH = 2015, 7
EXAMPLE_DAY = dt.date(2016, 8, 9)
EXAMPLE_POI_A, EXAMPLE_POI_B = "Tour in Bus Panoramico", "Chiesa di San Lauro"
REDELIVERED_YEAR = 2019
SELECTED_YEARS = (2020, 2021)


# --- inputs ------------------------------------------------------------------

def swipe_rows(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    return read_swipe_rows(spark, table_path(data_dir, "swipe_rows"), years)


def swipe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_swipe_lines(spark, table_path(data_dir, "swipe_lines"))


def visit_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_visit_questions(spark, table_path(data_dir, "visit_questions"))


def swipe_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_swipe_arrivals(spark, table_path(data_dir, "swipe_arrivals"))


def swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned swipes, computed from the raw rows."""
    return load.clean_swipes(swipe_rows(spark, data_dir))


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, label))


# --- ingest ------------------------------------------------------------------

def load_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every yearly file into a stored swipes table (partitioned by year)."""
    return load.store_load(swipe_rows(spark, data_dir), _warehouse(spark, "load")).swipes


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored quarantine of refused rows, with reasons."""
    return load.store_rejected(swipe_rows(spark, data_dir), _warehouse(spark, "load"))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, refused and kept per file year."""
    return load.load_summary(swipe_rows(spark, data_dir))


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to load all files with no bad row allowed; returns each year's first bad row, if any."""
    rows = swipe_rows(spark, data_dir)
    try:
        load.store_strict_load(rows, _warehouse(spark, "strict"))
    except load.RefusedRows:
        pass  # The report says the same, as a table.
    return load.first_refused_rows(rows)


def load_swipes_mini(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mini tier: the first 3,000 rows of each yearly file, loaded."""
    wh = _warehouse(spark, "load").with_tier("mini")
    return load.store_load(load.mini_rows(swipe_rows(spark, data_dir)), wh).swipes


def load_selected_years(spark: SparkSession, data_dir: str, years=SELECTED_YEARS,
                        warehouse_root: str | None = None) -> DataFrame:
    """Reload chosen file years into a stored swipes table; returns those years' swipes.

    Only rows of the chosen file years are read. With ``warehouse_root`` the
    years are replaced inside that existing warehouse and every other
    year's partition keeps its files; without it a fresh warehouse is used.
    """
    wh = Warehouse(spark, warehouse_root) if warehouse_root else _warehouse(spark, "load")
    stored = load.store_load(swipe_rows(spark, data_dir, years), wh, years).swipes
    return stored.where(F.col("source_year").isin([int(y) for y in years]))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional fields of every non-blank line of the re-delivered file."""
    return lines_to_fields(swipe_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the re-delivered file that the load refuses."""
    return redelivery.rejected_lines(swipe_lines(spark, data_dir))


def reload_year(spark: SparkSession, data_dir: str, year: int = REDELIVERED_YEAR) -> DataFrame:
    """Stored swipes after replacing one file year with its re-delivered file."""
    wh = _warehouse(spark, "reload")
    load.store_load(swipe_rows(spark, data_dir), wh)
    return redelivery.store_reload_year(swipe_lines(spark, data_dir), wh, year).swipes


def redelivery_changes(spark: SparkSession, data_dir: str, year: int = REDELIVERED_YEAR) -> DataFrame:
    """Every swipe that the re-delivered file adds to its year, removes or changes."""
    old = load.clean_swipes(swipe_rows(spark, data_dir, [year]))
    return redelivery.redelivery_changes(old, redelivery.redelivered_swipes(swipe_lines(spark, data_dir), year))


def redelivery_corrections(spark: SparkSession, data_dir: str, year: int = REDELIVERED_YEAR) -> DataFrame:
    """Removed swipes of the re-delivered year with the added ones that correct their time."""
    return redelivery.redelivery_corrections(redelivery_changes(spark, data_dir, year))


def upsert_redelivery(spark: SparkSession, data_dir: str,
                      year: int = REDELIVERED_YEAR) -> DataFrame:
    """Stored swipes after merging the re-delivered file by swipe key."""
    wh = _warehouse(spark, "upsert")
    load.store_load(swipe_rows(spark, data_dir), wh)
    return redelivery.store_upsert(swipe_lines(spark, data_dir), wh, year).swipes


def refresh_cards(spark: SparkSession, data_dir: str, year: int = REDELIVERED_YEAR) -> DataFrame:
    """Stored pass records brought up to date after the re-delivery is merged.

    The new records are written once, as a table of their own beside the old one.
    """
    wh = _warehouse(spark, "refresh")
    stored = load.store_load(swipe_rows(spark, data_dir), wh).swipes
    cards = remodel.store_cards(nesting.nest_by_card(remodel.by_pass(stored)), wh)
    lines = swipe_lines(spark, data_dir)
    # The re-delivered swipes feed both the merge and the choice of passes to rebuild.
    with wh.staged(redelivery.redelivered_swipes(lines, year), "redelivered") as new:
        merged = redelivery.store_upsert(lines, wh, year, new).swipes
        refreshed = redelivery.refresh_cards(cards, merged, new)
        return remodel.store_cards(refreshed, wh, f"cards_after_{year}")


# --- remodelling ---------------------------------------------------------------

def nest_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-pass records holding all swipes of every year."""
    return remodel.store_cards(nesting.nest_by_card(remodel.by_pass(swipes(spark, data_dir))),
                               _warehouse(spark, "cards"))


def nest_by_card_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-pass records bounded to one swipe month each."""
    return remodel.store_cards(remodel.by_pass(nesting.nest_by_card_month(swipes(spark, data_dir))),
                               _warehouse(spark, "cards"), "cards_by_month")


def nest_by_card_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-pass records as a per-year overwrite leaves them."""
    return remodel.store_cards(nesting.nest_by_card_last_write(remodel.by_pass(swipes(spark, data_dir))),
                               _warehouse(spark, "cards"))


def nest_by_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-(file year, attraction) records."""
    return remodel.store_pois(nesting.nest_by_poi(swipes(spark, data_dir)),
                              _warehouse(spark, "pois"))


def refresh_pois(spark: SparkSession, data_dir: str, year: int = REDELIVERED_YEAR) -> DataFrame:
    """Stored per-attraction records after one file year is delivered anew; other years keep their files."""
    wh = _warehouse(spark, "pois")
    remodel.store_pois(nesting.nest_by_poi(load.store_load(swipe_rows(spark, data_dir), wh).swipes), wh)
    return remodel.refresh_pois(redelivery.store_reload_year(swipe_lines(spark, data_dir), wh, year).swipes, wh, [year])


def nest_by_poi_swipe_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-attraction records keyed by the swipe's own year."""
    return nesting.nest_by_poi_swipe_year(swipes(spark, data_dir))


def nest_by_poi_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-attraction records bounded to one month."""
    return nesting.nest_by_poi_month(swipes(spark, data_dir))


def unnest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pass records, bounded to a month each, flattened back to one row per swipe."""
    return nesting.unnest_cards(nesting.nest_by_card_month(swipes(spark, data_dir), whole_pass=True))


def unnest_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-attraction records, bounded to a month each, flattened back to one row per swipe."""
    return nesting.unnest_pois(nesting.nest_by_poi_month(swipes(spark, data_dir)))


def daily_poi_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-day, per-attraction swipe counts."""
    return remodel.store_daily_poi_counts(swipes(spark, data_dir), _warehouse(spark, "summary"))


def poi_card_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored attraction-to-pass lookup."""
    return remodel.store_poi_card_lookup(swipes(spark, data_dir), _warehouse(spark, "summary"))


def clustered_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swipes and passes stored clustered for lookups; returns the stored swipes."""
    return layout.store_clustered(swipes(spark, data_dir), _warehouse(spark, "clustered"))


def swipes_by_day_and_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swipes stored so that look-ups by day and by pass both read few files."""
    return layout.store_by_day_and_pass(swipes(spark, data_dir), _warehouse(spark, "clustered"))


def upload_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each upload changed in the stored swipes."""
    return ledger.store_uploads(swipe_rows(spark, data_dir), swipe_arrivals(spark, data_dir), _warehouse(spark, "uploads"))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's date texts with the dates they parse to."""
    return audit.normalize_dates(swipe_rows(spark, data_dir))


def classify_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's product text with the pass type it names."""
    return audit.classify_card_type(swipe_rows(spark, data_dir))


def known_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attraction names seen in any file year."""
    return audit.known_attractions(swipes(spark, data_dir))


def document_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every swipe with its document-store keys."""
    return remodel.document_keys(swipes(spark, data_dir))


def poi_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (file year, attraction) with its document-store key and collisions."""
    return remodel.poi_keys(swipes(spark, data_dir))


# --- questions -------------------------------------------------------------------

def daily_accesses(spark: SparkSession, data_dir: str, poi: str = EXAMPLE_POI,
                   year: int = EXAMPLE_YEAR, month: int = EXAMPLE_MONTH) -> DataFrame:
    return questions.daily_accesses(swipes(spark, data_dir), poi, year, month)


def daily_accesses_full_calendar(spark: SparkSession, data_dir: str, poi: str = EXAMPLE_POI,
                                 year: int = EXAMPLE_YEAR,
                                 month: int = EXAMPLE_MONTH) -> DataFrame:
    return questions.daily_accesses_full_calendar(swipes(spark, data_dir), poi, year, month)


def daily_accesses_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.daily_accesses_grid(swipes(spark, data_dir))


def least_visited(spark: SparkSession, data_dir: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    return questions.least_visited(swipes(spark, data_dir), day)


def least_visited_with_zeros(spark: SparkSession, data_dir: str,
                             day: dt.date = EXAMPLE_DAY) -> DataFrame:
    return questions.least_visited_with_zeros(swipes(spark, data_dir), day)


def least_visited_every_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.least_visited_every_day(swipes(spark, data_dir))


def least_visited_with_zeros_every_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.least_visited_with_zeros_every_day(swipes(spark, data_dir))


def cards_visiting_both(spark: SparkSession, data_dir: str, poi_a: str = EXAMPLE_POI_A,
                        poi_b: str = EXAMPLE_POI_B) -> DataFrame:
    return questions.cards_visiting_both(swipes(spark, data_dir), poi_a, poi_b)


def cards_visiting_both_last_write(spark: SparkSession, data_dir: str,
                                   poi_a: str = EXAMPLE_POI_A,
                                   poi_b: str = EXAMPLE_POI_B) -> DataFrame:
    return questions.cards_visiting_both_last_write(swipes(spark, data_dir), poi_a, poi_b)


def poi_pair_covisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes qualifying for every pair of attractions."""
    return pair_covisits(card_poi_spans(swipes(spark, data_dir)))


def daily_accesses_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.daily_accesses_batch(swipes(spark, data_dir),
                                          visit_questions(spark, data_dir))


def least_visited_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.least_visited_batch(swipes(spark, data_dir),
                                         visit_questions(spark, data_dir))


def least_visited_with_zeros_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.least_visited_with_zeros_batch(swipes(spark, data_dir),
                                                    visit_questions(spark, data_dir))


def cards_visiting_both_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.cards_visiting_both_batch(swipes(spark, data_dir),
                                               visit_questions(spark, data_dir))


# --- output ------------------------------------------------------------------------

def result_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten passes of the two-attraction question; only their histories are built."""
    every = swipes(spark, data_dir)
    first = exports.preview(questions.passes_at_both(every, EXAMPLE_POI_A, EXAMPLE_POI_B), "card_id", 10)
    return card_histories(every, first).orderBy("card_id")


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the two-attraction result as JSON lines; returns the written documents."""
    path = new_run_folder(spark, "json") + "/cards_visiting_both"
    exports.write_json_lines(exports.pass_documents(cards_visiting_both(spark, data_dir)), path)
    written = spark.read.text(path)
    return written.select(F.get_json_object("value", "$.id").alias("card_id"),
                          F.col("value").alias("doc"))


# --- visitors ---------------------------------------------------------------

def pass_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swipes outside their pass's validity window, per file year and attraction."""
    return visits.pass_validity_audit(swipes(spark, data_dir))


def daily_distinct_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct passes beside the swipes, per day and attraction."""
    return visits.daily_distinct_passes(swipes(spark, data_dir))


def poi_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often passes moved from one attraction to another within a day."""
    return visits.poi_transitions(swipes(spark, data_dir))


def poi_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored mapping of every spelling of an attraction's name to its main one."""
    wh = _warehouse(spark, "spellings")
    wh.replace(visits.poi_name_spellings(swipes(spark, data_dir)), "poi_name_spellings")
    return wh.read("poi_name_spellings")


def active_passes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid passes, and those of them in use, per day and pass type."""
    return passes.active_passes_per_day(swipes(spark, data_dir))


def pass_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of each pass's type and activation."""
    return passes.pass_versions(swipes(spark, data_dir))


def distinct_passes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different passes per attraction and range of months, from the stored daily sketches."""
    return passes.distinct_passes_by_month_range(passes.store_pass_sketches(swipes(spark, data_dir), _warehouse(spark, "sketches")))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of attractions that at least one in 200 passes visit in that order."""
    return routes.frequent_routes(swipes(spark, data_dir), _warehouse(spark, "routes"))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with far more or fewer swipes at an attraction than usual."""
    return trends.unusual_days(swipes(spark, data_dir))


def daily_count_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon after each day its swipes were known."""
    return trends.daily_count_completeness(swipe_rows(spark, data_dir), swipe_arrivals(spark, data_dir))


def visit_forecast(spark: SparkSession, data_dir: str, year: int = REDELIVERED_YEAR) -> DataFrame:
    """Swipes expected per attraction and day of a year, beside the true ones."""
    return trends.visit_forecast(swipes(spark, data_dir), year)


# --- streaming ---------------------------------------------------------------

def _stream_store(spark: SparkSession, data_dir: str, keep_counts: bool):
    from turnstile.streaming.ingest import SwipeStreamStore, run_swipe_stream
    store = SwipeStreamStore(new_run_folder(spark, "stream"), keep_counts)
    # The raw rows file is the stream's source; every file under the path
    # (or matching the pattern) is one unit of arrival.
    run_swipe_stream(spark, table_path(data_dir, "swipe_rows") + "*", store)
    return store


def load_swipes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swipes stored by the streaming ingest after all available rows."""
    return _stream_store(spark, data_dir, False).swipes(spark)


def daily_poi_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day, per-attraction counts kept by the streaming ingest."""
    return _stream_store(spark, data_dir, True).daily_poi_counts(spark)

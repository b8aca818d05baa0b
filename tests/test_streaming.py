"""Streaming ingest: any order and batching, stops, restarts and replays."""

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

import compare
from turnstile import jobs, schemas
from turnstile.plans import load
from turnstile.plans.questions import daily_poi_counts
from turnstile.streaming import SwipeStreamStore, run_swipe_stream


@pytest.fixture(scope="module")
def rows(spark, data_root):
    return spark.read.schema(schemas.SWIPE_ROWS).parquet(f"{data_root}/sf0.001/swipe_rows.parquet")


def _write_parts(rows, folder, parts):
    # Arrival units in scrambled order: later lines of a key may come first.
    for i, part in enumerate(parts):
        rows.where(F.pmod(F.xxhash64("line_no"), F.lit(len(parts))) == part) \
            .coalesce(1).write.parquet(f"{folder}/part{i}")


def test_restart_and_replay(spark, rows, scratch):
    source = f"{scratch}/incoming"
    store = SwipeStreamStore(f"{scratch}/store")
    _write_parts(rows, f"{source}/a", [3, 0, 5])
    run_swipe_stream(spark, f"{source}/*/*", store, max_files_per_trigger=1)
    between = store.swipes(spark).count()
    assert 0 < between
    # Restart after more files arrived: only the new ones are processed.
    _write_parts(rows, f"{source}/b", [1, 4, 2])
    run_swipe_stream(spark, f"{source}/*/*", store, max_files_per_trigger=1)
    want_swipes = compare.spark_rows(load.clean_swipes(rows))
    want_counts = compare.spark_rows(daily_poi_counts(load.clean_swipes(rows)))
    assert compare.spark_rows(store.swipes(spark)) == want_swipes
    assert compare.spark_rows(store.rejected(spark)) == compare.spark_rows(load.rejected_rows(rows))
    assert compare.spark_rows(store.daily_poi_counts(spark)) == want_counts
    # Replaying the last batch (as after a crash before its commit) changes nothing.
    last_epoch = spark.read.parquet(store.swipe_log).agg(F.max("epoch")).first()[0]
    last_part = spark.read.parquet(f"{source}/b/part2")
    store.process_batch(last_part, last_epoch)
    assert compare.spark_rows(store.swipes(spark)) == want_swipes
    assert compare.spark_rows(store.daily_poi_counts(spark)) == want_counts


def test_late_rows_and_replacements(spark, scratch):
    # Rows made up for the test: one key re-sent from another attraction,
    # its older copy arriving late, and a second key that moves day.
    def row(line_no, day, poi, time="10:00:00"):
        return (line_no, 2015, day, time, poi, "1", "C1", "01-07-15", "1", "", "24 Ore", None)

    store = SwipeStreamStore(f"{scratch}/store")

    def spark_rows(data):
        return spark.createDataFrame(data, schemas.SWIPE_ROWS)

    store.process_batch(spark_rows([row(5, "01-07-15", "B")]), 0)
    store.process_batch(spark_rows([row(2, "01-07-15", "A"), row(9, "02-07-15", "C")]), 1)
    store.process_batch(spark_rows([row(7, "01-07-15", "D")]), 2)
    swipes = {(r.poi_name, str(r.swipe_date)) for r in store.swipes(spark).collect()}
    assert swipes == {("D", "2015-07-01"), ("C", "2015-07-02")}
    counts = {(r.poi_name, str(r.swipe_date)): r.access_count
              for r in store.daily_poi_counts(spark).collect()}
    assert counts == {("D", "2015-07-01"): 1, ("C", "2015-07-02"): 1}


def test_log_takes_good_rows_as_they_come(spark, scratch):
    # Rows made up for the test: one swipe sent three times in a batch, the last copy refused.
    rows = [(i, 2015, "01-07-15", "10:00:00", f"P{i}", "1", "C1", "01-07-15", "", "", kind, None) for i, kind in enumerate(["24 Ore", "24 Ore", "card"])]
    store = SwipeStreamStore(scratch)
    store.process_batch(spark.createDataFrame(rows, schemas.SWIPE_ROWS), 0)
    assert spark.read.parquet(store.swipe_log).count() == 2
    assert [r.poi_name for r in store.swipes(spark).collect()] == ["P1"]
    assert [tuple(r)[1:] for r in store.daily_poi_counts(spark).collect()] == [("P1", 1)]


def test_stream_jobs_read_the_rows(spark, data_root):
    tables = f"{data_root}/sf0.001"
    want = compare.spark_rows(jobs.swipes(spark, tables))
    assert compare.spark_rows(jobs.load_swipes_stream(spark, tables)) == want


def test_earlier_winners_read_only_touched_months(spark, scratch):
    # Rows made up for the test: two batches in different swipe months.
    def row(line_no, day):
        return (line_no, 2015, day, "10:00:00", "A", "1", "C1", "01-07-15", "1", "", "24 Ore",
                None)

    store = SwipeStreamStore(f"{scratch}/store")
    store.process_batch(spark.createDataFrame([row(1, "01-07-15")], schemas.SWIPE_ROWS), 0)
    store.process_batch(spark.createDataFrame([row(2, "01-08-15")], schemas.SWIPE_ROWS), 1)
    earlier = store._previous_log(spark, 2, F.array(F.lit(201508)))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        earlier.explain("formatted")
    filters = [ln for ln in out.getvalue().splitlines() if "PartitionFilters" in ln]
    assert filters and "swipe_month" in filters[0] and "201508" in filters[0]
    assert [r.swipe_date.month for r in earlier.collect()] == [8]

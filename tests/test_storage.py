"""Stored tables: partition replacement, tiers, reruns, layout and export."""

import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

import compare
from turnstile import jobs
from turnstile.operators.nesting import nest_by_card
from turnstile.plans import exports, layout, load
from turnstile.sources.warehouse import Warehouse


@pytest.fixture()
def tables(data_root):
    return f"{data_root}/sf0.001"


def _files(folder):
    out = {}
    for base, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(base, n)
                with open(p, "rb") as fh:
                    out[os.path.relpath(p, folder)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_load_partitions_and_rerun(spark, tables, scratch):
    wh = Warehouse(spark, scratch)
    rows = jobs.swipe_rows(spark, tables)
    first = compare.spark_rows(load.store_load(rows, wh).swipes)
    years = sorted(d for d in os.listdir(f"{scratch}/full/swipes") if d.startswith("source_year="))
    assert years == [f"source_year={y}" for y in range(2014, 2021)]
    again = compare.spark_rows(load.store_load(rows, wh).swipes)
    assert first == again
    assert first == compare.spark_rows(load.clean_swipes(rows))


def test_selected_years_reload(spark, tables, scratch):
    wh = Warehouse(spark, scratch)
    load.store_load(jobs.swipe_rows(spark, tables), wh)
    before = _files(f"{scratch}/full/swipes")
    stored = load.store_load(jobs.swipe_rows(spark, tables, [2020, 2021]), wh, [2020, 2021]).swipes
    after = _files(f"{scratch}/full/swipes")
    assert {k: v for k, v in after.items() if not k.startswith("source_year=2020")} == \
        {k: v for k, v in before.items() if not k.startswith("source_year=2020")}
    assert compare.spark_rows(stored) == compare.spark_rows(
        load.clean_swipes(jobs.swipe_rows(spark, tables)))


def test_selected_years_job_in_an_existing_warehouse(spark, tables, scratch):
    wh = Warehouse(spark, scratch)
    load.store_load(jobs.swipe_rows(spark, tables), wh)
    before = _files(f"{scratch}/full/swipes")
    got = jobs.load_selected_years(spark, tables, years=(2019, 2021), warehouse_root=scratch)
    after = _files(f"{scratch}/full/swipes")
    assert {k: v for k, v in after.items() if not k.startswith("source_year=2019")} == \
        {k: v for k, v in before.items() if not k.startswith("source_year=2019")}
    want = load.clean_swipes(jobs.swipe_rows(spark, tables)).where("source_year IN (2019, 2021)")
    assert compare.spark_rows(got) == compare.spark_rows(want)


def test_mini_tier_is_separate(spark, tables, scratch):
    wh = Warehouse(spark, scratch)
    load.store_load(jobs.swipe_rows(spark, tables), wh)
    before = _files(f"{scratch}/full")
    mini = load.store_load(load.mini_rows(jobs.swipe_rows(spark, tables), 500),
                           wh.with_tier("mini")).swipes
    assert _files(f"{scratch}/full") == before
    assert mini.groupBy("source_year").count().agg(F.max("count")).first()[0] <= 500


def test_clustered_layout(spark, tables, scratch):
    wh = Warehouse(spark, scratch)
    swipes = jobs.swipes(spark, tables)
    stored = layout.store_clustered(swipes, wh)
    assert compare.spark_rows(stored) == compare.spark_rows(swipes)
    per_file = (spark.read.parquet(f"{scratch}/full/swipes_clustered")
                .withColumn("f", F.input_file_name())
                .groupBy("f").agg(F.min("swipe_date").alias("lo"), F.max("swipe_date").alias("hi"))
                .orderBy("lo").collect())
    assert len(per_file) > 1
    # Files of one year cover disjoint, increasing date ranges.
    by_year = {}
    for r in per_file:
        by_year.setdefault(r.f.split("source_year=")[1][:4], []).append((r.lo, r.hi))
    for ranges in by_year.values():
        for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
            assert hi1 <= lo2
    cards = spark.read.parquet(f"{scratch}/full/cards_clustered")
    assert compare.spark_rows(cards) == compare.spark_rows(nest_by_card(swipes))


def test_json_export_round_trip(spark, tables, scratch):
    result = jobs.cards_visiting_both(spark, tables)
    path = f"{scratch}/docs"
    exports.write_json_lines(exports.pass_documents(result), path)
    docs = [json.loads(r.value) for r in spark.read.text(path).collect()]
    want = {r.card_id: [(s.poi_name, s.swipe_date.isoformat(), s.swipe_time) for s in r.swipes]
            for r in result.collect()}
    got = {d["id"]: [(s["POI_name"], s["swipe_date"], s["swipe_time"]) for s in d["swipes"]]
           for d in docs}
    assert all(set(d) == {"id", "swipes"} for d in docs)
    assert got == want


def test_preview_is_subset(spark, tables):
    full = compare.spark_rows(jobs.cards_visiting_both(spark, tables))
    preview = compare.spark_rows(jobs.result_preview(spark, tables))
    assert sum(preview.values()) == min(10, sum(full.values()))
    assert not preview - full


def test_a_year_stays_readable_until_its_new_rows_are_written(spark, scratch):
    wh = Warehouse(spark, scratch)
    years = lambda *rows: spark.createDataFrame(list(rows), "n int, y int")
    wh.replace_partitions(years((1, 2015), (2, 2016)), "t", "y")
    stored = lambda: sorted(tuple(r) for r in wh.read("t", years((1, 1)).schema).collect())
    with pytest.raises(Exception, match="stopped on the way"):
        wh.replace_partitions(years((3, 2015)).withColumn("n", F.raise_error(F.lit("stopped on the way")).cast("int")), "t", "y", [2015, 2016])
    assert stored() == [(1, 2015), (2, 2016)]
    wh.replace_partitions(years((3, 2015)), "t", "y", [2015, 2016])
    assert stored() == [(3, 2015)]


def test_lookups_by_day_and_by_pass_skip_most_files(spark, data_root, scratch):
    stored = layout.store_by_day_and_pass(jobs.swipes(spark, f"{data_root}/sf0.01"), Warehouse(spark, scratch), files=64)
    spans = stored.groupBy(F.input_file_name()).agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("swipe_date", "card_id") for f in (F.min, F.max))).cache()
    assert spans.count() > 50
    for column in ("swipe_date", "card_id"):
        values = [r[0] for r in stored.where("card_id not like 'GRP%'").select(column).distinct().orderBy(F.xxhash64(column)).limit(20).collect()]
        read = sum(spans.where(F.lit(v).between(F.col(f"min_{column}"), F.col(f"max_{column}"))).count() for v in values)
        assert read / len(values) < 16


def test_layout_by_day_and_pass_cleans_the_swipes_once(spark, tables, scratch, counted):
    swipes = jobs.swipes(spark, tables)
    watched, computed = counted(swipes)
    stored = layout.store_by_day_and_pass(watched, Warehouse(spark, scratch))
    assert computed.value == swipes.count()
    assert compare.spark_rows(stored) == compare.spark_rows(swipes)

"""Physical plans: filters reach the scan, no Python in the hot path, partial work before shuffles."""

import contextlib
import datetime as dt
import io

import pytest

from turnstile import jobs
from turnstile.operators.validation import judge_rows, latest_good_rows
from turnstile.plans import load, questions
from turnstile.sources.warehouse import Warehouse


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def stored(spark, data_root, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    load.store_load(jobs.swipe_rows(spark, f"{data_root}/sf0.001"), wh)
    return load.stored_swipes(wh)


def test_month_question_pushes_date_range_and_name(stored):
    plan = _plan(questions.daily_accesses(stored, "Anfiteatro Maggiore", 2015, 7))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(swipe_date,2015-07-01)" in plan
    assert "LessThanOrEqual(swipe_date,2015-07-31)" in plan
    assert "EqualTo(poi_name,Anfiteatro Maggiore)" in plan


def test_day_question_prunes_columns(stored):
    plan = _plan(questions.least_visited(stored, dt.date(2016, 8, 9)))
    assert "EqualTo(swipe_date,2016-08-09)" in plan
    assert "ReadSchema: struct<poi_name:string,swipe_date:date>" in plan


def test_year_filter_prunes_partitions(stored):
    plan = _plan(stored.where("source_year = 2016"))
    assert "PartitionFilters: [isnotnull(source_year" in plan.replace("#", "")


def test_dedupe_limits_before_the_shuffle(spark, data_root):
    rows = jobs.swipe_rows(spark, f"{data_root}/sf0.001")
    deduped = latest_good_rows(judge_rows(rows))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(deduped)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["load_swipes", "daily_accesses_batch", "cards_visiting_both",
                                  "poi_pair_covisits", "least_visited_with_zeros_every_day",
                                  "csv_scan", "nest_by_card"])
def test_no_python_in_plans(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in plan


@pytest.mark.parametrize("name", [
    "daily_accesses_grid", "least_visited_with_zeros_every_day",
    "least_visited_with_zeros", "least_visited", "load_summary", "cards_visiting_both",
    "poi_pair_covisits", "unnest_cards"])
def test_swipe_rows_are_read_once(spark, data_root, name):
    # After the run, the adaptive plan shows every scan that executed; a
    # second use of the same shuffle appears as a reused exchange instead.
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [ln for ln in final.splitlines() if "FileScan" in ln and "swipe_rows" in ln]
    assert len(scans) == 1, final


@pytest.mark.parametrize("name", ["least_visited_batch", "daily_accesses_batch"])
def test_batch_questions_filter_days_before_the_shuffle(spark, data_root, name):
    import re
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    sections = re.split(r"\n(?=\(\d+\) )", plan)
    ids = {}
    for sec in sections:
        m = re.match(r"\((\d+)\) (\w+)", sec)
        if m:
            ids.setdefault(m.group(2), []).append((int(m.group(1)), sec))
    asked = [i for i, sec in ids.get("Filter", []) if "array_contains(Subquery" in sec]
    dedupe = [i for i, sec in ids.get("Exchange", []) if "hashpartitioning(source_year" in sec]
    assert asked and dedupe and max(asked) < min(dedupe)


def test_mini_tier_leaves_rows_beyond_the_cut_where_they_are(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        plan = _plan(load.mini_rows(jobs.swipe_rows(spark, f"{data_root}/sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

"""Stored records: one shuffle to build them, rebuilds of single years, and the attraction lookup."""

import datetime as dt
import os
import re

import pytest

import compare
from turnstile import jobs
from turnstile.operators import nesting
from turnstile.operators.covisits import card_histories
from turnstile.plans import load, questions, remodel
from turnstile.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def stored(spark, data_root, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("records")))
    return wh, load.store_load(jobs.swipe_rows(spark, f"{data_root}/sf0.001"), wh).swipes


def _shuffles(spark, df) -> list[str]:
    """The shuffles of the plan without runtime changes or broadcasts."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # A new query on the same plan, as a plan is made once for each.
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return re.findall(r"Exchange (\w+\([^\n]*)", plan)


def test_pass_records_take_one_shuffle(spark, stored):
    swipes = remodel.by_pass(stored[1])
    for records in (nesting.nest_by_card(swipes), nesting.nest_by_card_last_write(swipes)):
        shuffles = _shuffles(spark, records.sortWithinPartitions("card_id"))
        assert len(shuffles) == 1 and shuffles[0].startswith("rangepartitioning(card_id"), shuffles


def test_histories_shuffle_the_swipes_once(spark, stored):
    ids = stored[1].select("card_id").limit(5)
    by_pass = [s for s in _shuffles(spark, card_histories(stored[1], ids)) if s.startswith("hashpartitioning(pass")]
    assert len(by_pass) == 2, by_pass  # the swipes, and the distinct ids


def test_refresh_of_one_year_of_attractions(spark, stored, scratch):
    wh, swipes = Warehouse(spark, scratch), stored[1]
    remodel.store_pois(nesting.nest_by_poi(swipes), wh)
    fewer = swipes.where("source_year <> 2015 and not (source_year = 2016 and month(swipe_date) = 8)")
    got = remodel.refresh_pois(fewer, wh, [2015, 2016])
    assert compare.spark_rows(got) == compare.spark_rows(nesting.nest_by_poi(fewer))


@pytest.mark.parametrize("pair", [(jobs.EXAMPLE_POI_A, jobs.EXAMPLE_POI_B), (jobs.EXAMPLE_POI, jobs.EXAMPLE_POI),
                                  (jobs.EXAMPLE_POI, "no such place")])
def test_lookup_does_not_change_the_answer(spark, stored, pair):
    lookup = remodel.store_poi_card_lookup(stored[1], stored[0])
    assert compare.spark_rows(questions.cards_visiting_both(stored[1], *pair, lookup)) \
        == compare.spark_rows(questions.cards_visiting_both(stored[1], *pair))


def test_question_batch_moves_the_swipes_once(spark, stored, data_root):
    asked = jobs.visit_questions(spark, f"{data_root}/sf0.001")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        plan = questions.cards_visiting_both_batch(stored[1], asked)._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    moved = [line for line in plan.splitlines() if re.search(r"[-+ ] Exchange hashpartitioning", line) and "poi_a" not in line]
    assert len(moved) == 1 and "hashpartitioning(pass" in moved[0], plan


def test_question_batch_with_a_repeated_question_and_a_swipe_without_pass(spark):
    swipes = spark.createDataFrame(
        [(card, dt.date(2016, 8, day), "10:00:00", poi) for card, day, poi in
         [("a", 1, "X"), ("a", 2, "Y"), ("b", 1, "X"), ("b", 1, "Y"), (None, 1, "Y"), (None, 3, "X"), ("c", 1, "X"), ("c", 2, None)]],
        "card_id string, swipe_date date, swipe_time string, poi_name string")
    asked = spark.createDataFrame([(1, "both", "X", "Y"), (2, "both", "X", "Y"), (3, "both", "Y", "X"), (4, "both", "X", "X"), (5, "both", "X", None)],
                                  "question_id long, kind string, poi_a string, poi_b string")
    got = {(row.question_id, row.card_id): [s.poi_name for s in row.swipes] for row in questions.cards_visiting_both_batch(swipes, asked).collect()}
    assert got == {(q, card): visits for q in (1, 2, 3) for card, visits in (("a", ["X", "Y"]), (None, ["Y", "X"]))}


def test_records_are_sorted_without_a_comparing_expression(stored):
    plan = nesting.nest_by_poi_month(stored[1])._jdf.queryExecution().optimizedPlan().toString()
    assert "sort_array(" in plan and "array_sort(" not in plan, plan

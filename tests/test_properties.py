"""Properties: round trips, symmetry, sums, and agreement with pairwise brute force."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import compare
from turnstile import jobs, schemas
from turnstile.operators import nesting
from turnstile.operators.covisits import card_poi_spans, pair_covisits
from turnstile.operators.dedupe import keep_latest
from turnstile.plans import load, questions


@pytest.fixture(scope="module")
def swipes(spark, data_root):
    return jobs.swipes(spark, f"{data_root}/sf0.001").cache()


def test_nest_then_unnest_returns_the_swipes(swipes):
    flat = compare.spark_rows(swipes.select("card_id", "swipe_date", "swipe_time", "poi_name"))
    back = nesting.unnest_cards(nesting.nest_by_card(swipes)) \
        .select("card_id", "swipe_date", "swipe_time", "poi_name")
    assert compare.spark_rows(back) == flat
    cols = ["source_year", "poi_name", "swipe_date", "swipe_time", "card_id", "poi_device"]
    back = nesting.unnest_pois(nesting.nest_by_poi(swipes))
    assert compare.spark_rows(back.select(*cols)) == compare.spark_rows(swipes.select(*cols))


def test_month_records_partition_the_year_records(swipes):
    months = nesting.nest_by_poi_month(swipes)
    merged = (months.select("source_year", "poi_name", F.inline("swipes"))
              .groupBy("source_year", "poi_name").agg(nesting.sorted_list(nesting.POI_ELEMENT)
                                                      .alias("swipes")))
    assert compare.spark_rows(merged) == compare.spark_rows(nesting.nest_by_poi(swipes))


def test_month_records_partition_the_pass_records(swipes):
    months = nesting.nest_by_card_month(swipes).collect()
    whole = {r.card_id: r for r in nesting.nest_by_card(swipes).collect()}
    joined = {}
    for r in sorted(months, key=lambda r: (r.card_id, r.swipe_year, r.swipe_month)):
        assert all(s.swipe_date.year == r.swipe_year and s.swipe_date.month == r.swipe_month
                   for s in r.swipes)
        joined.setdefault(r.card_id, []).extend(r.swipes)
    assert joined.keys() == whole.keys()
    assert all(joined[c] == list(whole[c].swipes) for c in whole)


def test_count_questions_answer_the_same_from_the_stored_counts(spark, data_root, swipes):
    counts = questions.daily_poi_counts(swipes).cache()
    asked = jobs.visit_questions(spark, f"{data_root}/sf0.001")
    day = dt.date(2016, 8, 9)
    for build in (lambda t: questions.daily_accesses(t, "Anfiteatro Maggiore", 2015, 7),
                  lambda t: questions.daily_accesses(t, "no such place", 2013, 2),
                  lambda t: questions.daily_accesses_full_calendar(t, "Anfiteatro Maggiore",
                                                                   2015, 7),
                  lambda t: questions.daily_accesses_grid(t),
                  lambda t: questions.least_visited(t, day),
                  lambda t: questions.least_visited_with_zeros(t, day),
                  lambda t: questions.least_visited_with_zeros(t, dt.date(2020, 12, 25)),
                  lambda t: questions.least_visited_every_day(t),
                  lambda t: questions.least_visited_with_zeros_every_day(t),
                  lambda t: questions.daily_accesses_batch(t, asked),
                  lambda t: questions.least_visited_batch(t, asked),
                  lambda t: questions.least_visited_with_zeros_batch(t, asked)):
        assert compare.spark_rows(build(counts)) == compare.spark_rows(build(swipes))


def test_dedupe_is_idempotent(spark, data_root):
    good = load.latest_rows(jobs.swipe_rows(spark, f"{data_root}/sf0.001"))
    assert compare.spark_rows(keep_latest(good, schemas.SWIPE_KEY)) == compare.spark_rows(good)


def test_results_do_not_depend_on_partitioning(spark, swipes):
    reshuffled = swipes.repartition(13, "poi_name")
    for build in (lambda s: questions.least_visited_with_zeros_every_day(s),
                  lambda s: questions.cards_visiting_both(s, "Teatro Antico", "Museo del Sale"),
                  lambda s: pair_covisits(card_poi_spans(s))):
        assert compare.spark_rows(build(swipes)) == compare.spark_rows(build(reshuffled))


def test_daily_counts_sum_to_the_month(swipes):
    got = questions.daily_accesses(swipes, "Anfiteatro Maggiore", 2016, 8)
    total = swipes.where((F.col("poi_name") == "Anfiteatro Maggiore")
                         & F.col("swipe_date").between(dt.date(2016, 8, 1), dt.date(2016, 8, 31)))
    assert got.count() == 31
    assert got.agg(F.sum("access_count")).first()[0] == total.count()


def test_two_attraction_question_is_symmetric(swipes):
    a = compare.spark_rows(questions.cards_visiting_both(swipes, "Teatro Antico", "Duomo Vecchio"))
    b = compare.spark_rows(questions.cards_visiting_both(swipes, "Duomo Vecchio", "Teatro Antico"))
    assert a == b and sum(a.values()) > 0


def _random_swipes(seed):
    # Small random swipe sets made up for the test, with repeated instants,
    # same-second swipes at two attractions, and null times.
    rnd = random.Random(seed)
    pois = ["A", "B", "C", "D"]
    rows = []
    for card in ["c1", "c2", "c3", "c4", "c5", None]:
        for _ in range(rnd.randint(0, 6)):
            day = dt.date(2016, 1, rnd.randint(1, 2))
            time = rnd.choice(["09:00:00", "10:00:00", None])
            rows.append((2016, card, "24", dt.date(2016, 1, 1), rnd.choice(pois), "1", day, time))
    return rows


def _pairwise(rows, a, b):
    ids = set()
    for s1, s2 in itertools.product(rows, rows):
        if s1[1] == s2[1] and s1[4] == a and s2[4] == b and (s1[6], s1[7]) != (s2[6], s2[7]):
            ids.add(s1[1])
    return ids


@pytest.mark.parametrize("seed", range(12))
def test_qualifying_passes_match_pairwise_brute_force(spark, seed):
    rows = _random_swipes(seed)
    df = spark.createDataFrame(rows, schemas.SWIPES)
    spans = card_poi_spans(df)
    want_pairs = Counter()
    for a, b in itertools.combinations_with_replacement(["A", "B", "C", "D"], 2):
        want = _pairwise(rows, a, b)
        got = {r.card_id for r in questions.cards_visiting_both(df, a, b).collect()}
        assert got == want, (a, b)
        if want:
            want_pairs[(a, b)] = len(want)
    got_pairs = {(r.poi_a, r.poi_b): r.card_count for r in pair_covisits(spans).collect()}
    assert got_pairs == dict(want_pairs)

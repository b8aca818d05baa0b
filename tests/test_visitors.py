"""Jobs on passes, routes and trends, against answers worked out by hand or by brute force. All rows are made up for the test."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from turnstile import jobs, schemas
from turnstile.operators.matching import closest_pairs
from turnstile.plans import load, passes, routes
from turnstile.sources.warehouse import Warehouse

D = dt.date


def swipes(spark, rows):
    """Swipes from (card_id, day, time, attraction[, type, activation, file year])."""
    full = [(*r, *("24", r[1], r[1].year)[len(r) - 4:]) for r in rows]
    return spark.createDataFrame([(y, c, k, a, p, "1", d, t) for c, d, t, p, k, a, y in full], schemas.SWIPES)


def test_times_are_matched_as_exhaustive_search_does():
    draw = random.Random(3)

    def exhaustive(old, new):
        few, many = (old, new) if len(old) <= len(new) else (new, old)
        pairings = ([(a, b) if few is old else (b, a) for a, b in zip(few, pick)] for pick in itertools.permutations(many, len(few)))
        return min((sum(abs(a[0] - b[0]) for a, b in pairs), sorted(pairs)) for pairs in pairings)[1]

    for _ in range(1500):
        span = draw.choice([4, 8, 30])
        old, new = (sorted({(s := draw.randrange(span), draw.choice([f"0{s}", f"{s}"])) for _ in range(draw.randrange(1, 6))}) for _ in "ab")
        assert closest_pairs(old, new) == exhaustive(old, new)


def test_active_passes_across_new_year(spark):
    eve = D(2015, 12, 31)
    rows = [("C1", eve, "10:00:00", "A", "72", eve, 2015), ("C1", D(2016, 1, 2), "9:00:00", "B", "72", eve, 2016),
            ("C1", D(2016, 1, 5), "9:00:00", "B", "72", eve, 2016), ("C2", eve, "10:00:00", "A"), (None, eve, "10:00:00", "A"),
            ("C3", D(2014, 1, 1), "10:00:00", "A", "48", D(2013, 12, 31), 2014), ("C4", D(2020, 12, 31), "10:00:00", "A", "72", D(2020, 12, 31), 2020)]
    out = passes.active_passes_per_day(swipes(spark, rows))
    assert out.count() == 7671
    assert {(r.date, r.card_type): (r.active_count, r.used_count) for r in out.where("active_count > 0").collect()} == {
        (eve, "24"): (1, 1), (eve, "72"): (1, 1), (D(2016, 1, 1), "72"): (1, 0), (D(2016, 1, 2), "72"): (1, 1),
        (D(2014, 1, 1), "48"): (1, 1), (D(2020, 12, 31), "72"): (1, 1)}


def test_versions_that_return(spark):
    day, other = D(2016, 5, 1), D(2016, 4, 30)
    rows = [("C1", day, None, "A"), ("C1", day, "09:00:00", "A", "24", other, 2016), ("C1", day, "10:00:00", "B"), ("C1", D(2016, 5, 3), "10:00:00", "B", "24", day, 2016),
            ("C1", D(2016, 5, 4), "10:00:00", "B", "48", day, 2016), ("C2", day, "10:00:00", "B"), (None, day, "10:00:00", "B")]
    out = passes.pass_versions(swipes(spark, rows)).orderBy("card_id", "version_no").collect()
    assert [tuple(r) for r in out] == [
        ("C1", 1, "24", day, day, day, 1), ("C1", 2, "24", other, day, day, 1), ("C1", 3, "24", day, day, D(2016, 5, 3), 2),
        ("C1", 4, "48", day, D(2016, 5, 4), D(2016, 5, 4), 1), ("C2", 1, "24", day, day, day, 1)]


def test_distinct_passes_of_ranges_are_close_to_the_exact_numbers(spark, data_root, scratch):
    rows = jobs.swipes(spark, f"{data_root}/sf0.01").where("card_id is not null and poi_name is not null").cache()
    sketches = passes.store_pass_sketches(rows, Warehouse(spark, scratch))
    seen = defaultdict(set)
    for card, poi, month in rows.select("card_id", "poi_name", F.trunc("swipe_date", "month")).distinct().collect():
        seen[poi, month].add(card)
    found = {tuple(r[:3]): r.pass_count for r in passes.distinct_passes_by_month_range(sketches).collect()}
    assert all(first <= last for _, first, last in found)
    months = [D(y, m, 1) for y in range(2014, 2021) for m in range(1, 13)]
    expected = 0
    for poi in {p for p, _ in seen}:
        for i, first in enumerate(months):
            cards = set()
            for last in months[i:]:
                cards |= seen.get((poi, last), set())
                if cards:
                    expected += 1
                    assert abs(found[poi, first, last] - len(cards)) <= 0.05 * len(cards)
    assert len(found) == expected
    span = D(2016, 3, 5), D(2016, 3, 20)
    exact = {r.poi_name: r.n for r in rows.where(F.col("swipe_date").between(*span)).groupBy("poi_name").agg(F.countDistinct("card_id").alias("n")).collect()}
    got = {r.poi_name: r.pass_count for r in passes.distinct_passes_between(sketches, *span).collect()}
    assert got.keys() == exact.keys() and all(abs(got[p] - n) <= 0.05 * n for p, n in exact.items())


def takes(route, visits):
    """Whether a pass's visits, (instant, attraction) in order, hold the route at strictly later instants."""
    last = None
    for stop in route:
        last = next((at for at, poi in visits if poi == stop and (last is None or at > last)), None)
        if last is None:
            return False
    return True


def test_routes_against_brute_force(spark, scratch):
    draw, rows = random.Random(8), []
    for card in range(60):
        for _ in range(draw.randrange(1, 7) if card else 40):
            rows.append((f"C{card}", D(2016, 5, draw.randrange(1, 4)), f"{draw.randrange(9, 13)}:00:00", draw.choice("AABCDE")))
    rows += [("C70", D(2016, 5, 1), "noon", "A"), (None, D(2016, 5, 1), "10:00:00", "A"), ("C71", D(2016, 5, 1), "10:00:00", None)]
    rows = [r for r in {r[:3]: r for r in rows}.values()] + [("C1", D(2016, 6, 1), "9:00:00", "A"), ("C1", D(2016, 6, 1), "09:00:00", "B")]
    visits = defaultdict(list)
    for card, day, time, poi in rows:
        if card and poi and time != "noon":
            visits[card].append(((day, time.zfill(8)), poi))
    visits = {card: sorted(v) for card, v in visits.items()}
    expected, level = {}, [()]
    while level:
        counts = {(*r, stop): sum(takes((*r, stop), v) for v in visits.values()) for r in level for stop in "ABCDE"}
        level = [r for r, n in counts.items() if n * 20 >= len(visits)]
        expected |= {r: counts[r] for r in level if len(r) > 1}
    found = routes.frequent_routes(swipes(spark, rows), Warehouse(spark, scratch), one_in=20).collect()
    assert {tuple(r.route): r.pass_count for r in found} == expected and len(found) == len(expected)
    assert max(map(len, expected)) > 2
    # The same with histories cut into short blocks: no row holds more of a history than a block.
    cut = Warehouse(spark, f"{scratch}/cut")
    found = routes.frequent_routes(swipes(spark, rows), cut, one_in=20, block=3).collect()
    assert {tuple(r.route): r.pass_count for r in found} == expected and len(found) == len(expected)
    assert max(cut.read(f"routes/{name}").selectExpr(f"max(size({column}))").first()[0] for name, column in (("sequences", "visits"), ("options_1", "rest"))) <= 3
    assert routes.frequent_routes(swipes(spark, rows[:0] + [(None, D(2016, 5, 1), "1:00:00", "A")]), Warehouse(spark, scratch)).count() == 0

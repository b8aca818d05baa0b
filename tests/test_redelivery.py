"""Re-delivered file jobs against a plain-Python statement of the same rules."""

from collections import Counter

import pytest

import brute
import compare
from turnstile import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def expected(spark, tables):
    rows = [r.asDict() for r in spark.read.parquet(f"{tables}/swipe_rows.parquet").collect()]
    lines = [(r.line_no, r.file_year, r.line)
             for r in spark.read.parquet(f"{tables}/swipe_lines.parquet").collect()]
    old, _ = brute.load(rows)
    scanned = brute.scan_lines(lines)
    new_rows = brute.rows_from_scan(scanned, 2019)
    new, _ = brute.load(new_rows)
    rejected = [(r["line_no"], brute.reason(r)) for r in new_rows if brute.reason(r)]
    new_keys = {(s[0], s[1], s[6], s[7]) for s in new}
    upserted = [s for s in old if (s[0], s[1], s[6], s[7]) not in new_keys] + new
    reloaded = [s for s in old if s[0] != 2019] + new
    return {"old": old, "new": new, "rejected": rejected, "upserted": upserted,
            "reloaded": reloaded, "scanned": scanned}


def _norm(rows):
    return Counter(compare._norm(tuple(r)) for r in rows)


def test_csv_scan(spark, tables, expected):
    assert compare.spark_rows(jobs.csv_scan(spark, tables)) == _norm(expected["scanned"])


def test_rejected_lines(spark, tables, expected):
    assert compare.spark_rows(jobs.rejected_lines(spark, tables)) == _norm(expected["rejected"])


def test_reload_year(spark, tables, expected):
    got = compare.spark_rows(jobs.reload_year(spark, tables))
    assert got == _norm(expected["reloaded"])


def test_upsert_redelivery(spark, tables, expected):
    got = compare.spark_rows(jobs.upsert_redelivery(spark, tables))
    assert got == _norm(expected["upserted"])


def test_refresh_cards(spark, tables, expected):
    cards = {}
    for s in expected["upserted"]:
        version = (s[0], s[3], s[2])
        card = cards.setdefault(s[1], {"v": version, "swipes": []})
        card["v"] = max(card["v"], version)
        card["swipes"].append((s[6], s[7], s[4]))

    def order(e):
        return tuple((v is None, v) for v in e)

    want = Counter((cid, c["v"][2], c["v"][1], tuple(sorted(c["swipes"], key=order)))
                   for cid, c in cards.items())
    assert compare.spark_rows(jobs.refresh_cards(spark, tables)) == want

"""A third of all rows are copies of one swipe key: results stay exact.

The rows are made up for the test: one pass re-sends the same swipe 30,000
times from changing attractions, every seventh row has an unreadable
product text, and 60,000 other rows are ordinary single swipes.
"""

import pytest
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.operators import nesting
from turnstile.plans import load

HOT, N_HOT, N = "HOT-PASS", 30_000, 90_000


@pytest.fixture(scope="module")
def rows(spark):
    i = F.col("id")
    hot = i < N_HOT
    day = F.date_format(F.date_add(F.lit("2016-01-01").cast("date"), (i % 300).cast("int")),
                        "dd-MM-yy")
    df = spark.range(N).select(
        i.alias("line_no"), F.lit(2016).alias("file_year"),
        F.when(hot, F.lit("01-07-16")).otherwise(day).alias("swipe_date"),
        F.when(hot, F.lit("10:00:00")).otherwise(
            F.format_string("%02d:%02d:00", (i % 24).cast("int"), (i % 60).cast("int")))
        .alias("swipe_time"),
        F.when(hot, F.concat(F.lit("P"), (i % 5).cast("string"))).otherwise(F.lit("Q"))
        .alias("poi_name"),
        F.lit("1").alias("poi_device"),
        F.when(hot, F.lit(HOT)).otherwise(F.concat(F.lit("C"), i.cast("string"))).alias("card_id"),
        F.lit("01-01-16").alias("card_activation"), F.lit("").alias("extra_6"),
        F.lit("").alias("extra_7"),
        F.when(i % 7 == 0, F.lit("weekly")).otherwise(F.lit("24 Ore")).alias("card_type"),
        F.lit(None).cast("array<string>").alias("more_fields"))
    assert [(f.name, f.dataType) for f in df.schema] == \
        [(f.name, f.dataType) for f in schemas.SWIPE_ROWS]
    return df.repartition(12)


def _latest_good_hot():
    return max(i for i in range(N_HOT) if i % 7 != 0)


def test_hot_key_keeps_its_latest_good_copy(rows):
    swipes = load.clean_swipes(rows)
    hot = swipes.where(F.col("card_id") == HOT).collect()
    assert len(hot) == 1
    assert hot[0].poi_name == f"P{_latest_good_hot() % 5}"
    others = N - N_HOT - sum(1 for i in range(N_HOT, N) if i % 7 == 0)
    assert swipes.count() == 1 + others


def test_summary_and_quarantine_add_up(rows):
    summary = load.load_summary(rows).collect()
    bad = sum(1 for i in range(N) if i % 7 == 0)
    assert [(r.rows_read, r.rows_rejected) for r in summary] == [(N, bad)]
    assert load.rejected_rows(rows).count() == bad
    assert summary[0].swipes_kept == load.clean_swipes(rows).count()


def test_hot_pass_record_holds_every_swipe(rows):
    rows_of_hot_day = rows.where(F.col("card_id") != HOT)
    cards = nesting.nest_by_card(load.clean_swipes(rows_of_hot_day.unionByName(
        rows.where(F.col("card_id") == HOT).withColumn("swipe_time", F.format_string(
            "%05d", F.col("line_no").cast("int"))))))
    hot = cards.where(F.col("card_id") == HOT).first()
    assert len(hot.swipes) == sum(1 for i in range(N_HOT) if i % 7 != 0)
    times = [s.swipe_time for s in hot.swipes]
    assert times == sorted(times)

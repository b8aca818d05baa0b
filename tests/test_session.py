"""Sessions sized for their tables: tasks stay small, results stay the same."""

import pytest

from turnstile import jobs, schemas, session


def test_large_tables_get_more_tasks(spark):
    sized = session.sized_session(spark, 100 * session.STORED_TASK_BYTES)
    assert sized.conf.get("spark.sql.shuffle.partitions") == sized.conf.get("spark.sql.files.minPartitionNum") == "100"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    merged = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    assert sized.conf.get(merged) == str(session.MERGED_TASK_BYTES) != spark.conf.get(merged)
    assert sized.sparkContext is spark.sparkContext


def test_settings_of_the_given_session_are_kept(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12345")
    try:
        sized = session.sized_session(spark, 100 * session.STORED_TASK_BYTES)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sized.conf.get("spark.sql.autoBroadcastJoinThreshold") == "12345"
    assert sized.conf.get("spark.sql.session.timeZone") == "UTC"


def test_small_tables_keep_the_session(spark):
    assert session.sized_session(spark, session.STORED_TASK_BYTES) is spark


@pytest.mark.parametrize("name", ["load_summary", "refresh_cards", "daily_poi_counts_stream"])
def test_a_sized_job_gives_the_same_rows(spark, scratch, monkeypatch, name):
    rows = [(i, 2018 + i % 2, f"{i % 28 + 1:02d}-03-{18 + i % 2}", f"10:{i % 7:02d}:00", f"P{i % 3}", "1", f"C{i % 40}",
             f"{i % 28 + 1:02d}-03-18", "", "", "weekly" if i % 9 == 0 else "24 Ore", None) for i in range(600)]
    spark.createDataFrame(rows, schemas.SWIPE_ROWS).write.parquet(f"{scratch}/swipe_rows.parquet")
    lines = [(i, 2019, f"{i % 28 + 1:02d}-03-19,11:00:00,P1,1,C{i % 50},01-03-19,,,48 Ore") for i in range(100)]
    spark.createDataFrame(lines, schemas.SWIPE_LINES).write.parquet(f"{scratch}/swipe_lines.parquet")
    sessions = []

    def job(own, data_dir):
        sessions.append(own)
        return getattr(jobs, name)(own, data_dir)

    monkeypatch.setattr(session, "STORED_TASK_BYTES", 500)
    found = session.sized_job(job)(spark, scratch).collect()
    assert int(sessions[0].conf.get("spark.sql.shuffle.partitions")) > 8
    assert found and sorted(map(str, found)) == sorted(map(str, getattr(jobs, name)(spark, scratch).collect()))

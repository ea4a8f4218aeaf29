"""Streaming jobs on small archives written by the tests, restarted between two arrivals."""

import pytest
from pyspark.sql import functions as F

from eventmart.operators.latest import latest_entity
from eventmart.plans.reports import event_timeline_by_type
from eventmart.sources.raw import land_lines
from eventmart.streaming import jobs as S
from tests.test_pipeline import records


def _lines(rec):
    line = F.to_json(F.struct("id", "type", "actor", "repo", "public", "created_at", "org"))
    return rec.select(F.col("archive_file").alias("file_name"),
                      F.monotonically_increasing_id().alias("line_no"), line.alias("line"))


def _in_two_arrivals(spark, scratch, start, extra=None):
    rec = records(spark) if extra is None else records(spark).unionByName(extra)
    lines = _lines(rec)
    day = F.substring("file_name", 1, 10)
    for part in (lines.where(day == "2024-03-09"), lines.where(day != "2024-03-09")):
        land_lines(part, f"{scratch}/raw").collect()
        for q in start():
            q.awaitTermination()
    return rec


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_counts_equal_batch(spark, scratch):
    rec = _in_two_arrivals(spark, scratch, lambda: [S.start_event_counts(
        spark, f"{scratch}/raw", f"{scratch}/out", f"{scratch}/cp", max_files_per_trigger=1)])
    got = S.read_updates(spark, f"{scratch}/out", ["event_date", "event_type"])
    assert _rows(got.select("event_date", "event_type", "events")) == _rows(event_timeline_by_type(rec))


def test_stream_latest_actors_equal_batch(spark, scratch):
    rec = _in_two_arrivals(spark, scratch, lambda: [S.start_latest_actors(
        spark, f"{scratch}/raw", f"{scratch}/out", f"{scratch}/cp", max_files_per_trigger=1)])
    got = S.read_updates(spark, f"{scratch}/out", ["id"]).select("id", "login", "url")
    assert _rows(got) == _rows(latest_entity(rec, "actor"))


@pytest.mark.parametrize("buckets", [None, 2])
def test_stream_repo_dim_keeps_newest(spark, scratch, buckets):
    from decimal import Decimal
    base = spark.createDataFrame([(Decimal(10), "old", "r/old"), (Decimal(99), "kept", "r/kept")],
                                 "repo_id decimal(20,0), repo_name string, repo_url string")
    rec = _in_two_arrivals(spark, scratch, lambda: [S.start_repo_dim_upsert(
        spark, f"{scratch}/raw", base, f"{scratch}/out", f"{scratch}/cp", max_files_per_trigger=1,
        buckets=buckets)])
    got = {int(r.repo_id): r.repo_name for r in S.read_repo_dim(spark, f"{scratch}/out").collect()}
    assert got == {10: "x/c", 20: "b/b", 21: "b/b", 99: "kept"}


def test_stream_dedup_emits_each_id_once(spark, scratch):
    # Event 6 delivered again in the next day's first file, a batch later.
    again = records(spark).where(F.col("id") == "36000000006").withColumn(
        "archive_file", F.lit("2024-03-10-0.json.gz"))
    rec = _in_two_arrivals(spark, scratch, lambda: [S.start_dedup(
        spark, f"{scratch}/raw", f"{scratch}/out", f"{scratch}/cp", max_files_per_trigger=1)],
        extra=again)
    assert rec.count() == 11
    got = S.read_dedup(spark, f"{scratch}/out")
    assert got.count() == rec.select("id").distinct().count()
    assert got.select("id").distinct().count() == got.count()


def test_stream_ingest_quarantines_and_restarts(spark, scratch):
    rec = records(spark)
    lines = _lines(rec)
    # A deliberately truncated line, made up for the test.
    bad = spark.createDataFrame([("2024-03-10-0.json.gz", 10 ** 12, '{"id":"1"')],
                                "file_name string, line_no bigint, line string")
    day = F.substring("file_name", 1, 10)
    for part in (lines.where(day == "2024-03-09"), lines.where(day != "2024-03-09").unionByName(bad)):
        land_lines(part, f"{scratch}/raw").collect()
        for q in S.start_ingest(spark, f"{scratch}/raw", f"{scratch}/stage", f"{scratch}/q",
                                f"{scratch}/cp", max_files_per_trigger=1):
            q.awaitTermination()
    events = spark.read.parquet(f"{scratch}/stage/events")
    assert events.count() == rec.count()
    assert sorted(r.day for r in events.select("day").distinct().collect()) == [9, 10]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/q").collect()] == ["malformed"]

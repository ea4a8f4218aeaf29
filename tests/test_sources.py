"""File sources and sinks: landing a file tree, fetching by URL, compacted and clustered writes."""

import datetime as dt
import gzip
import os
import urllib.error

from pyspark.sql import functions as F

from eventmart.sources.mart import write_clustered
from eventmart.sources.raw import fetch_files, hourly_manifest, land_raw_files, shared_source
from eventmart.sources.stage import write_compacted


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_land_raw_files_copies_tree_and_keeps_others(spark, scratch):
    src = _local(f"{scratch}/download")
    os.makedirs(f"{src}/sub", exist_ok=True)
    for name, body in (("2024-03-09-0.json.gz", b'{"id":"1"}\n'), ("sub/2024-03-09-1.json.gz", b"")):
        with gzip.open(f"{src}/{name}", "wb") as out:
            out.write(body)
    raw = _local(f"{scratch}/raw")
    os.makedirs(f"{raw}/2024/03/09", exist_ok=True)
    with open(f"{raw}/2024/03/09/other.json.gz", "wb") as out:
        out.write(b"keep")
    rows = land_raw_files(spark, src, raw, dt.date(2024, 3, 9)).collect()
    assert sorted(r.raw_path for r in rows) == ["2024/03/09/2024-03-09-0.json.gz",
                                                "2024/03/09/sub/2024-03-09-1.json.gz"]
    with gzip.open(f"{raw}/2024/03/09/2024-03-09-0.json.gz") as got:
        assert got.read() == b'{"id":"1"}\n'
    assert open(f"{raw}/2024/03/09/other.json.gz", "rb").read() == b"keep"


def test_fetch_reports_every_hour(spark, scratch):
    days = spark.createDataFrame([(dt.date(2024, 3, 9),)], "load_date date")
    manifest = hourly_manifest(days, base_url="https://archive.example.test/")
    src = _local(f"{scratch}/remote")
    os.makedirs(src, exist_ok=True)

    def opener(url):
        name = url.rsplit("/", 1)[1]
        hour = int(name.split("-")[3].split(".")[0])
        if hour == 5:
            raise urllib.error.HTTPError(url, 404, "not found", None, None)
        if hour == 6:
            raise urllib.error.URLError("connection refused")
        path = f"{src}/{name}"
        with open(path, "wb") as out:
            out.write(b"x" * hour)
        return open(path, "rb")

    rows = {r.file_name: r for r in fetch_files(manifest, _local(f"{scratch}/landing"),
                                                partitions=4, opener=opener).collect()}
    assert len(rows) == 24
    assert rows["2024-03-09-5.json.gz"].status == "missing"
    assert rows["2024-03-09-6.json.gz"].status == "error"
    assert rows["2024-03-09-7.json.gz"].status == "ok" and rows["2024-03-09-7.json.gz"].bytes == 7
    assert os.path.exists(_local(f"{scratch}/landing/2024/03/09/2024-03-09-7.json.gz"))
    assert rows["2024-03-09-7.json.gz"].raw_path == "2024/03/09/2024-03-09-7.json.gz"


def test_compacted_and_clustered_writes(spark, scratch):
    df = spark.range(1000).withColumn("k", (F.col("id") * 7919) % 1000)
    write_compacted(df, f"{scratch}/two", files=2)
    assert len([f for f in os.listdir(_local(f"{scratch}/two")) if f.endswith(".parquet")]) == 2
    write_clustered(df, f"{scratch}/clustered", "k")
    back = spark.read.parquet(f"{scratch}/clustered")
    ranges = back.groupBy(F.spark_partition_id().alias("p")).agg(F.min("k").alias("lo"), F.max("k").alias("hi")).collect()
    spans = sorted((r.lo, r.hi) for r in ranges)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert back.count() == 1000


def test_shared_source_is_named(spark):
    shared = shared_source(spark.range(5), "five_rows")
    assert spark.sql("SELECT COUNT(*) AS n FROM five_rows").first().n == 5
    shared.unpersist()


def test_semi_join_days_and_top_range(spark):
    from eventmart.operators.facts import semi_join_days
    from eventmart.plans.mart_queries import top_repositories_from_daily
    daily = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "a", "u/a", 5), (dt.date(2024, 3, 2), "b", "u/b", 3),
         (dt.date(2024, 3, 3), "b", "u/b", 4)],
        "event_date date, repo_name string, repo_url string, count int")
    assert semi_join_days(daily, spark.createDataFrame([(dt.date(2024, 3, 2),)] * 2, "d date")).count() == 1
    top = top_repositories_from_daily(daily, k=1, start="2024-03-02").collect()
    assert [(r.rank, r.repo_name, r.events) for r in top] == [(1, "b", 7)]

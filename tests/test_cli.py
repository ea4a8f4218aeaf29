"""The command line over raw archive files written by the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.cli import main, resolve_day
from eventmart.sources.mart import Mart
from eventmart.sources.raw import land_lines, local_path
from eventmart.sources.stage import read_stage
from tests.test_pipeline import records


def test_resolve_day():
    assert resolve_day("2024-03-09") == dt.date(2024, 3, 9)
    assert resolve_day("", today=dt.date(2024, 3, 1)) == dt.date(2024, 2, 29)
    assert resolve_day(None, today=dt.date(2024, 1, 1)) == dt.date(2023, 12, 31)


def test_raw_to_stage_and_backfill_from_files(spark, scratch):
    rec = records(spark)
    line = F.to_json(F.struct("id", "type", "actor", "repo", "public", "created_at", "org"))
    lines = rec.select(F.col("archive_file").alias("file_name"),
                       F.monotonically_increasing_id().alias("line_no"), line.alias("line"))
    # A deliberately broken line, made up for the test.
    broken = spark.createDataFrame([("2024-03-09-23.json.gz", 10 ** 12, "{broken")],
                                   "file_name string, line_no bigint, line string")
    land_lines(lines.unionByName(broken), f"{scratch}/raw").collect()

    main(["raw-to-stage", "--input_path", f"{scratch}/raw", "--output_path", f"{scratch}/s1",
          "--load_date", "2024-03-09"], spark=spark)
    assert read_stage(spark, f"{scratch}/s1", "events").count() == 7
    assert spark.read.parquet(f"{scratch}/s1/_quarantine/2024-03-09").count() == 1

    main(["backfill", "--raw_root", f"{scratch}/raw", "--stage_root", f"{scratch}/s2",
          "--mart_root", f"{scratch}/mart", "--start", "2024-03-09", "--end", "2024-03-10",
          "--buckets", "2"], spark=spark)
    mart = Mart(spark, f"{scratch}/mart")
    assert mart.completed_loads() == {dt.date(2024, 3, 9), dt.date(2024, 3, 10)}
    assert mart.fact().count() == 10
    assert mart.daily().agg(F.sum("count")).first()[0] == 9


def test_daily_load_starts_from_existing_tables(spark, scratch, sf0001):
    from eventmart.sources.tables import read_table
    lines = read_table(spark, sf0001, "archive_lines")
    land_lines(lines, f"{scratch}/raw").collect()
    main(["daily-load", "--raw_root", f"{scratch}/raw", "--stage_root", f"{scratch}/stage",
          "--mart_root", f"{scratch}/mart", "--load_date", "2024-03-15",
          "--start_from", sf0001, "--database", "cli_mart"], spark=spark)
    mart = Mart(spark, f"{scratch}/mart")
    day = dt.date(2024, 3, 15)
    assert mart.completed_loads() == {day}
    loaded = mart.fact().where(F.col("load_date") == F.lit(day)).count()
    staged = read_stage(spark, f"{scratch}/stage", "events").count()
    assert loaded == staged > 0
    history = read_table(spark, sf0001, "fact_history").count()
    assert mart.fact().count() == history + loaded
    assert spark.table("cli_mart.fct_events").count() == mart.fact().count()


def test_fetch_from_file_addresses_to_the_aggregate(spark, scratch):
    rec = records(spark)
    line = F.to_json(F.struct("id", "type", "actor", "repo", "public", "created_at", "org"))
    lines = rec.select(F.col("archive_file").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), line.alias("line"))
    land_lines(lines, f"{scratch}/remote").collect()
    source = local_path(f"{scratch}/remote/2024/03/09")
    fetch = ["fetch", "--raw_root", f"file:{local_path(scratch)}/raw", "--base_url", f"file://{source}/", "--load_date", "2024-03-09"]
    main(fetch, spark=spark)
    with pytest.raises(RuntimeError, match="2024-03-09-1.json.gz .missing."):
        main(fetch + ["--strict"], spark=spark)
    main(["daily-load", "--raw_root", f"{scratch}/raw", "--stage_root", f"{scratch}/stage", "--mart_root", f"{scratch}/mart",
          "--load_date", "2024-03-09", "--database", "fetched_mart"], spark=spark)
    assert Mart(spark, f"{scratch}/mart").daily().agg(F.sum("count")).first()[0] == 7
    described = {row.col_name: row.comment for row in spark.sql("DESCRIBE fetched_mart.fct_events").collect()}
    assert described["event_ts"] == "Event timestamp"

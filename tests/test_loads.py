"""What readers see of failed loads, and the scheduled run from source addresses to the mart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.cli import main
from eventmart.plans import jobs
from eventmart.plans.mart_queries import run_reload_fact_day
from eventmart.sources.mart import Mart
from eventmart.sources.raw import land_lines, local_path
from tests.test_pipeline import records

DAYS = [dt.date(2024, 3, day) for day in (9, 10, 11)]


def _dated(spark, day):
    """The test's records as if they had been delivered on another day."""
    return records(spark).withColumn("load_date", F.lit(day))


def _mart(spark, root):
    from eventmart.schemas import DIM_ACTOR, DIM_ORG, DIM_REPO
    return jobs.start_mart(spark, root, *[spark.createDataFrame([], s) for s in (DIM_REPO, DIM_ACTOR, DIM_ORG)], None)


def test_a_failed_load_stays_hidden_after_a_good_one(spark, scratch, monkeypatch):
    mart = _mart(spark, f"{scratch}/mart")
    with monkeypatch.context() as patched:
        patched.setattr(Mart, "commit", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.daily_load(spark, _dated(spark, DAYS[0]), mart, f"{scratch}/stage", DAYS[0])
    jobs.daily_load(spark, _dated(spark, DAYS[1]), Mart(spark, mart.root), f"{scratch}/stage", DAYS[1])
    reader = Mart(spark, mart.root)
    assert reader.unfinished() == {DAYS[0]} and reader.completed_loads() == {DAYS[1]}
    assert {row.load_date for row in reader.fact().select("load_date").distinct().collect()} == {DAYS[1]}
    assert spark.table(reader.register("hidden_loads")["fct_events"]).where(F.col("load_date") == F.lit(DAYS[0])).count() == 0
    jobs.backfill(spark, _dated(spark, DAYS[0]), reader, f"{scratch}/stage", DAYS[0], DAYS[1])
    assert Mart(spark, mart.root).fact().count() == 2 * records(spark).count()


def test_a_day_after_the_history_is_reloaded(spark, scratch, sf0001):
    """The reloaded day shows although no earlier load reached it."""
    from eventmart.sources.tables import event_records, read_table
    for name in ("repo_dim", "actor_dim", "org_dim"):
        read_table(spark, sf0001, name).write.parquet(f"{scratch}/{name}.parquet")
    read_table(spark, sf0001, "fact_history").where("load_date < '2024-03-01'").write.parquet(f"{scratch}/fact_history.parquet")
    event_records(spark, sf0001).write.parquet(f"{scratch}/event_records.parquet")
    day = event_records(spark, sf0001).where("archive_file like '2024-03-01-%'").count()
    assert run_reload_fact_day(spark, scratch).where("load_date = '2024-03-01'").count() == day > 0


def test_run_loads_until_a_file_is_missing(spark, scratch):
    line = F.to_json(F.struct("id", "type", "actor", "repo", "public", "created_at", "org"))
    rows = records(spark).select(F.monotonically_increasing_id().alias("line_no"), line.alias("line")).limit(2)
    missing = F.concat_ws("-", "day", "hour") == "2024-03-10-7"
    hours = spark.createDataFrame([(str(day), hour) for day in DAYS for hour in range(24)], "day string, hour int").where(~missing)
    lines = rows.crossJoin(hours).select(F.format_string("%s-%d.json.gz", "day", "hour").alias("file_name"), "line_no", "line")
    # Made-up lines with a bad id and a bad time, and an empty one.
    bad = spark.createDataFrame([("2024-03-09-0.json.gz", 10 ** 12 + i, text) for i, text in enumerate(
        ['{"id": "x1", "created_at": "2024-03-09T00:00:00Z"}', '{"id": "1", "created_at": "today"}', ""])], "file_name string, line_no long, line string")
    land_lines(lines.unionByName(bad), f"{scratch}/remote", F.lit("all")).collect()
    main(["run", "--base_url", f"file://{local_path(scratch)}/remote/all/", "--raw_root", f"{scratch}/raw", "--stage_root", f"{scratch}/stage",
          "--mart_root", f"{scratch}/mart", "--start", "2024-03-09", "--end", "2024-03-11"], spark=spark)
    mart = Mart(spark, f"{scratch}/mart")
    assert mart.completed_loads() == {DAYS[0]} and mart.fact().count() == 48
    reasons = spark.read.parquet(f"{scratch}/stage/_quarantine/2024-03-09").select("reason").collect()
    assert sorted(row.reason for row in reasons) == ["bad_created_at", "bad_id", "empty"]


def test_facts_of_days_in_a_table_prune_folders_while_running(spark, scratch):
    from eventmart.operators.facts import semi_join_days
    spark.range(40).selectExpr("id", "date_add(date'2024-03-01', cast(id % 10 as int)) as event_date").write.partitionBy("event_date").parquet(f"{scratch}/fact")
    spark.createDataFrame([(DAYS[0], "late"), (DAYS[1], "fine")], "day date, state string").write.parquet(f"{scratch}/days")
    found = semi_join_days(spark.read.parquet(f"{scratch}/fact"), spark.read.parquet(f"{scratch}/days").where("state = 'late'"))
    assert found.count() == 4
    assert "dynamicpruning" in found._jdf.queryExecution().toString()

"""Physical plan checks: pushdown, pruning, top-k shape, no Python in the row path."""

import datetime as dt

import pytest

from eventmart.plans import mart_queries, reports
from eventmart.plans.jobs import folder_day_records
from eventmart.sources.tables import event_records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_folder_day_filter_reaches_the_scan(spark, sf001):
    df = folder_day_records(event_records(spark, sf001), dt.date(2024, 3, 9)).select("id")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(archive_file), StringStartsWith(archive_file,2024-03-09)" in text


def test_reports_read_only_needed_columns(spark, sf001):
    text = plan(reports.run_top_repositories(spark, sf001))
    assert "payload" not in text
    assert "ReadSchema: struct<id:string,repo:struct<id:bigint,name:string,url:string>,created_at:string>" in text


def test_top_k_is_a_bounded_sort(spark, sf001):
    for df in (reports.run_top_repositories(spark, sf001), reports.run_top_actors(spark, sf001)):
        assert "TakeOrderedAndProject" in plan(df)


@pytest.mark.parametrize("name", ["top_repositories", "repo_daily_activity", "hourly_event_counts",
                                  "dedup_event_records", "validate_event_records"])
def test_reports_stay_in_the_jvm(spark, sf001, name):
    text = plan(getattr(reports, "run_" + name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_daily_counts_aggregate_before_joining(spark, sf001):
    text = plan(mart_queries.run_daily_event_counts_all_days(spark, sf001))
    first_join = min(text.find("Join"), text.find("BroadcastHashJoin") if "BroadcastHashJoin" in text else 10**9)
    assert "HashAggregate" in text[first_join:]


def test_stage_day_read_lists_only_its_folder(spark, scratch, sf001):
    from eventmart.plans.jobs import stage_day
    from eventmart.sources.stage import read_stage_day
    for day in (8, 9):
        stage_day(event_records(spark, sf001), f"{scratch}/stage", dt.date(2024, 3, day))
    staged = read_stage_day(spark, f"{scratch}/stage", "events", dt.date(2024, 3, 9))
    assert staged.inputFiles() and all("/year=2024/month=3/day=9/" in name for name in staged.inputFiles())
    assert {(row.month, row.day) for row in staged.select("month", "day").distinct().collect()} == {(3, 9)}


def test_bucketed_dimension_is_not_shuffled_by_the_upsert(spark, scratch, sf001):
    from eventmart.operators.dimensions import stage_to_source, upsert_entity
    from eventmart.operators.latest import latest_entity
    from eventmart.plans.jobs import start_mart
    from eventmart.sources.tables import read_table
    t = lambda n: read_table(spark, sf001, n)
    mart = start_mart(spark, f"{scratch}/mart", t("repo_dim"), t("actor_dim"), t("org_dim"),
                      None, buckets=4)
    day = folder_day_records(event_records(spark, sf001), dt.date(2024, 3, 1))
    new = upsert_entity(mart.dim("repo"), stage_to_source(latest_entity(day, "repo"), "repo"), "repo")
    text = new._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in text
    join = text[text.find("SortMergeJoin"):]
    dim_scan = join.find("dim_repo_v")
    assert dim_scan != -1
    # the only exchanges below the join belong to the day's source side
    assert join[:dim_scan].count("Exchange") == 0

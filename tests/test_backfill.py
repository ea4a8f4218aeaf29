"""The fourteen-day backfill, its replay and restart, against the same loads stated in SQL."""

import pytest

from eventmart.plans import mart_queries as M
from tests.compare import assert_same, duck

QUERIES = ["backfill_days", "top_repositories_from_aggregate", "event_timeline_from_aggregate",
           "aggregate_reconciliation", "backfill_dimensions", "dimension_changes_per_day",
           "dimension_change_log",
           "replay_day", "replay_range", "refresh_late_event_days", "resume_backfill_after_stop"]


@pytest.fixture(scope="module")
def small(data_root):
    folder = f"{data_root}/sf0.001"
    return folder, duck(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_backfill_query_matches_sql(spark, small, name):
    folder, con = small
    assert_same(getattr(M, "run_" + name)(spark, folder), con, getattr(M, name.upper() + "_SQL"))


def test_backfill_keeps_every_fact_row_once(spark, small):
    from pyspark.sql import functions as F
    folder, con = small
    mart = M.backfilled_mart(spark, folder)
    want = con.sql(f"SELECT COUNT(*) FROM ({M._FINAL_FACT_SQL})").fetchall()[0][0]
    assert mart.fact().count() == want
    loads = {r.load_date for r in mart.fact().select("load_date").distinct().collect()}
    assert M.FIRST_DAY in loads and M.LAST_DAY in loads
    per_day = mart.daily().groupBy("event_date").agg(F.sum("count").alias("n"))
    facts = mart.fact().groupBy("event_date").agg(F.count(F.lit(1)).alias("f"))
    assert per_day.join(facts, "event_date").where(F.col("n") > F.col("f")).count() == 0

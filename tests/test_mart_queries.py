import pytest

from eventmart.plans import mart_queries as M
from tests.compare import assert_same

WITH_SQL = ["classify_dimension_changes", "upsert_dim_repo", "upsert_dim_actor", "upsert_dim_org",
            "upsert_dim_actor_null_safe", "upsert_dim_org_insert_null_keys", "dimension_key_check",
            "orphan_fact_keys", "fact_load_matrix", "to_fact_rows", "reload_fact_day",
            "reload_fact_by_event_day_original", "delete_fact_day", "flatten_events",
            "raw_to_stage_day", "enriched_events", "daily_event_counts_all_days",
            "reload_daily_counts", "single_batch_daily_counts", "daily_load",
            "stage_entities_all_days", "register_stage_tables"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_mart_query_matches_sql(spark, sf001, duck_sf001, odd, duck_odd, name):
    sql = getattr(M, name.upper() + "_SQL")
    run = getattr(M, "run_" + name)
    assert_same(run(spark, sf001), duck_sf001, sql)
    assert_same(run(spark, odd), duck_odd, sql)

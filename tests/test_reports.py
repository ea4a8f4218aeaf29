import pytest
from pyspark.sql import functions as F

from eventmart.plans import archive, reports, sketches
from tests.compare import assert_same

REPORTS = ["actor_retention", "trending_repositories", "event_timeline", "event_timeline_by_type", "hourly_event_counts", "visibility_by_day",
           "repo_daily_activity", "new_actors_per_day", "new_repos_per_day", "top_repositories",
           "top_repositories_by_distinct_actors", "top_repositories_per_type", "event_type_mix_by_repo",
           "top_actors",
           "top_orgs", "latest_repo", "latest_actor", "latest_org", "repo_name_history",
           "shared_repo_names", "validate_event_records", "late_event_report", "late_arrival_profile",
           "duplicate_event_report", "dedup_event_records"]
ARCHIVE = ["quarantined_lines", "hourly_manifest", "archive_hour_status", "land_archive_files",
           "ingest_archive_lines"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, duck_sf001, odd, duck_odd, name):
    sql = getattr(reports, name.upper() + "_SQL")
    run = getattr(reports, "run_" + name)
    assert_same(run(spark, sf001), duck_sf001, sql)
    assert_same(run(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("name", ARCHIVE)
def test_archive_job_matches_sql(spark, sf001, duck_sf001, odd, duck_odd, name):
    sql = getattr(archive, name.upper() + "_SQL")
    run = getattr(archive, "run_" + name)
    assert_same(run(spark, sf001), duck_sf001, sql)
    assert_same(run(spark, odd), duck_odd, sql)


def test_top_repositories_counts_all_records(spark, sf001):
    from eventmart.sources.tables import event_records
    rec = event_records(spark, sf001)
    top = reports.top_repositories(rec, k=10 ** 6)
    assert top.agg({"events": "sum"}).first()[0] == rec.count()


def test_sketch_bounds(spark, sf001, duck_sf001):
    exact = {(r[0], r[1]): r[2] for r in duck_sf001.sql(
        "SELECT CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE), repo.id, "
        "COUNT(DISTINCT actor.id) FROM event_records GROUP BY 1, 2").fetchall()}
    rows = sketches.run_approx_distinct_actors_per_repo_day(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        c = exact[(r.event_date, r.repo_id)]
        assert r.approx_actors == c if c <= 10 else abs(r.approx_actors - c) <= 0.15 * c
    hours = {r[0]: r[1] for r in duck_sf001.sql(
        "SELECT date_trunc('hour', strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')), COUNT(DISTINCT id) "
        "FROM event_records GROUP BY 1").fetchall()}
    for r in sketches.run_approx_event_timeline_by_hour(spark, sf001).collect():
        assert abs(r.approx_events - hours[r.hour_start]) <= 0.03 * hours[r.hour_start]


def test_heavy_hitters_bounds(spark, sf001, duck_sf001):
    n = duck_sf001.sql("SELECT COUNT(*) FROM event_records").fetchall()[0][0]
    counts = dict(duck_sf001.sql("SELECT repo.id, COUNT(*) FROM event_records GROUP BY 1").fetchall())
    got = {r.repo_id: r.approx_events for r in sketches.run_approx_top_repositories(spark, sf001).collect()}
    for repo, c in counts.items():
        if c >= n / 100:
            assert repo in got
        if c < n / 200:
            assert repo not in got
    for repo, c in got.items():
        assert abs(c - counts[repo]) <= n / 1000


def test_days_are_utc_whatever_the_session_zone(spark, sf001, duck_sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = reports.run_event_timeline(spark, sf001)
        assert_same(df, duck_sf001, reports.EVENT_TIMELINE_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_daily_load_from_archive_files_matches_sql(spark, sf001, duck_sf001):
    from eventmart.plans import mart_queries
    assert_same(archive.run_daily_load_from_archive_files(spark, sf001), duck_sf001,
                mart_queries.DAILY_LOAD_FROM_ARCHIVE_FILES_SQL)


def test_validation_names_each_problem(spark):
    from eventmart.plans.reports import validate_event_records
    from tests.test_pipeline import ROWS, records
    good = records(spark, ROWS[:1])
    # Made-up faults, one for each rule.
    faults = {"bad_id": ("id", F.lit("12\n")), "bad_created_at": ("created_at", F.lit("2024-03-09")), "null_actor_id": ("actor", F.lit(None)),
              "null_repo_id": ("repo", F.lit(None)), "bad_archive_file": ("archive_file", F.lit("2024-03-09-05.json.gz"))}
    assert validate_event_records(good).count() == 0
    for problem, (name, value) in faults.items():
        changed = good.withColumn(name, value.cast(good.schema[name].dataType))
        assert [row.problem for row in validate_event_records(changed).collect()] == [problem]

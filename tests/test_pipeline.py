"""Daily loads on small hand-built archives: renames, ties, NULLs, late events, replays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.plans.jobs import backfill, daily_load, start_mart
from eventmart.schemas import DIM_ACTOR, DIM_ORG, DIM_REPO

RECORD_SCHEMA = ("id string, type string, actor struct<id:bigint,login:string,url:string>, "
                 "repo struct<id:bigint,name:string,url:string>, payload string, public boolean, "
                 "created_at string, org struct<id:bigint,login:string,url:string>, "
                 "archive_file string")

D09, D10 = dt.date(2024, 3, 9), dt.date(2024, 3, 10)

# Made-up archive records: (folder day, hour, n, created_at, type, public, actor, repo, org).
ROWS = [
    (9, 0, 1, "09T00:00:00", "Push", True, (1, "ann"), (10, "x/a"), (100, "x")),
    (9, 10, 2, "09T10:00:00", "Push", True, (1, "ann2"), (10, "x/a"), (100, "x")),
    (9, 10, 2, "09T10:00:00", "Push", True, (1, "ann2"), (10, "x/a"), (100, "x")),
    (9, 10, 3, "09T10:30:00", "Fork", True, (2, None), (20, "b/b"), None),
    (9, 10, 4, "09T10:45:00", "Fork", True, (2, None), (21, "b/b"), None),
    (9, 23, 5, "09T23:59:59", "Push", False, (3, "cy"), (10, "x/a"), (100, "x")),
    (9, 23, 6, "09T23:59:59", "Delete", True, (3, "cy2"), (10, "x/a"), (100, "x")),
    (10, 0, 7, "10T00:00:00", "Push", True, (1, "ann3"), (10, "x/c"), (100, "x")),
    (10, 0, 8, "10T00:10:00", "Push", True, (2, "bo"), (20, "b/b"), None),
    (10, 0, 9, "09T23:59:58", "Push", True, (1, "ann2"), (10, "x/a"), (100, "x")),
]


def records(spark, rows=ROWS):
    data = []
    for day, hour, n, created, typ, public, actor, repo, org in rows:
        data.append((str(36000000000 + n), typ,
                     (actor[0], actor[1], f"a/{actor[0]}"), (repo[0], repo[1], f"r/{repo[1]}"),
                     "{}", public, f"2024-03-{created}Z",
                     None if org is None else (org[0], org[1], f"o/{org[0]}"),
                     f"2024-03-{day:02d}-{hour}.json.gz"))
    return spark.createDataFrame(data, RECORD_SCHEMA)


def empty_mart(spark, scratch, buckets=None):
    empty = lambda schema: spark.createDataFrame([], schema)
    return start_mart(spark, f"{scratch}/mart", empty(DIM_REPO), empty(DIM_ACTOR), empty(DIM_ORG),
                      None, buckets=buckets)


def dim(mart, entity):
    key, name = {"repo": ("repo_id", "repo_name"), "actor": ("actor_id", "actor_login"),
                 "org": ("org_id", "org_login")}[entity]
    rows = [((None if r[0] is None else int(r[0])), r[1])
            for r in mart.dim(entity).select(key, name).collect()]
    return sorted(rows, key=lambda t: (t[0] is not None, t[0] or 0, str(t[1])))


def day_totals(mart, day):
    rows = mart.daily().where(F.col("event_date") == F.lit(day)).collect()
    return len(rows), sum(int(r["count"]) for r in rows)


@pytest.mark.parametrize("buckets", [None, 4])
def test_load_rename_replay(spark, scratch, buckets):
    mart = empty_mart(spark, scratch, buckets)
    rec, stage = records(spark), f"{scratch}/stage"
    daily_load(spark, rec, mart, stage, D09)
    assert dim(mart, "actor") == [(1, "ann2"), (2, None), (3, "cy2")]
    assert dim(mart, "repo") == [(10, "x/a"), (20, "b/b"), (21, "b/b")]
    assert dim(mart, "org") == [(100, "x")]
    assert mart.fact().count() == 7
    assert day_totals(mart, D09) == (4, 7)
    got = {(r.actor_login, r.org_login, r.repo_name, r.public, r.event_type): int(r["count"])
           for r in mart.daily().collect()}
    assert got == {("ann2", "x", "x/a", True, "Push"): 3, (None, None, "b/b", True, "Fork"): 2,
                   ("cy2", "x", "x/a", False, "Push"): 1, ("cy2", "x", "x/a", True, "Delete"): 1}

    daily_load(spark, rec, mart, stage, D10)
    assert dim(mart, "actor") == [(1, "ann3"), (2, None), (3, "cy2")]
    assert dim(mart, "repo") == [(10, "x/c"), (20, "b/b"), (21, "b/b")]
    assert mart.fact().count() == 10
    assert day_totals(mart, D09) == (4, 7)
    assert day_totals(mart, D10) == (2, 2)

    daily_load(spark, rec, mart, stage, D09)
    assert dim(mart, "actor") == [(1, "ann2"), (2, None), (3, "cy2")]
    assert dim(mart, "repo") == [(10, "x/a"), (20, "b/b"), (21, "b/b")]
    assert mart.fact().count() == 10
    assert day_totals(mart, D09) == (4, 8)
    assert day_totals(mart, D10) == (2, 2)


def test_null_safe_and_null_key_variants(spark, scratch):
    mart = empty_mart(spark, scratch)
    rec, stage = records(spark), f"{scratch}/stage"
    for day in (D09, D10):
        daily_load(spark, rec, mart, stage, day, null_safe=True, null_keys="insert")
    assert dim(mart, "actor") == [(1, "ann3"), (2, "bo"), (3, "cy2")]
    assert dim(mart, "org") == [(None, None), (None, None), (100, "x")]


def test_rerun_changes_nothing(spark, scratch):
    mart = empty_mart(spark, scratch)
    rec, stage = records(spark), f"{scratch}/stage"
    daily_load(spark, rec, mart, stage, D09)
    first = (sorted(map(tuple, mart.fact().collect()), key=repr), sorted(map(tuple, mart.daily().collect()), key=repr),
             dim(mart, "repo"), dim(mart, "actor"), dim(mart, "org"))
    daily_load(spark, rec, mart, stage, D09)
    again = (sorted(map(tuple, mart.fact().collect()), key=repr), sorted(map(tuple, mart.daily().collect()), key=repr),
             dim(mart, "repo"), dim(mart, "actor"), dim(mart, "org"))
    assert first == again


def test_empty_day_clears_its_load(spark, scratch):
    mart = empty_mart(spark, scratch)
    stage = f"{scratch}/stage"
    daily_load(spark, records(spark), mart, stage, D10)
    assert mart.fact().where(F.col("load_date") == F.lit(D10)).count() == 3
    no_day10 = records(spark, [r for r in ROWS if r[0] == 9])
    daily_load(spark, no_day10, mart, stage, D10)
    assert mart.fact().where(F.col("load_date") == F.lit(D10)).count() == 0
    assert day_totals(mart, D10) == (0, 0)


def test_day_without_any_org_loads(spark, scratch):
    mart = empty_mart(spark, scratch)
    only = records(spark, [r for r in ROWS if r[2] in (3, 4)])
    daily_load(spark, only, mart, f"{scratch}/stage", D09)
    assert dim(mart, "org") == []
    assert day_totals(mart, D09) == (1, 2)


def test_backfill_resumes_and_matches_one_pass_fold(spark, scratch):
    from eventmart.operators.dimensions import day_source, fold_history
    mart = empty_mart(spark, scratch)
    rec, stage = records(spark), f"{scratch}/stage"
    backfill(spark, rec, mart, stage, D09, D09)
    backfill(spark, rec, mart, stage, D09, D10)
    assert mart.completed_loads() == {D09, D10}
    for entity in ("repo", "actor", "org"):
        folded = fold_history(spark.createDataFrame([], mart.dim(entity).schema),
                              day_source(rec, entity), entity)
        key = folded.columns[0]
        want = sorted(((int(r[0]), r[1]) for r in folded.select(key, folded.columns[1]).collect()),
                      key=lambda t: (t[0], str(t[1])))
        assert dim(mart, entity) == want


def test_lines_round_trip_and_quarantine(spark, scratch):
    from eventmart.sources.raw import good_records, land_lines, parse_lines, quarantine, read_raw_day
    rec = records(spark)
    line = F.to_json(F.struct("id", "type", "actor", "repo", "public", "created_at", "org"))
    lines = rec.select(F.col("archive_file").alias("file_name"),
                       F.monotonically_increasing_id().alias("line_no"), line.alias("line"))
    # A deliberately broken line, made up for the test.
    broken = spark.createDataFrame([("2024-03-09-23.json.gz", 10 ** 12, "{broken")],
                                   "file_name string, line_no bigint, line string")
    written = {r.raw_path: r.lines for r in land_lines(lines.unionByName(broken), f"{scratch}/raw").collect()}
    assert written["2024/03/09/2024-03-09-23.json.gz"] == 3
    assert sum(written.values()) == len(ROWS) + 1
    parsed = parse_lines(read_raw_day(spark, f"{scratch}/raw", D09))
    assert [r.line for r in quarantine(parsed).collect()] == ["{broken"]
    got = sorted(tuple(r) for r in good_records(parsed).select("id", "created_at", "archive_file").collect())
    want = sorted(tuple(r) for r in rec.where(F.col("archive_file").startswith("2024-03-09"))
                  .select("id", "created_at", "archive_file").collect())
    assert got == want


def test_stopped_backfill_restarts_to_the_same_mart(spark, scratch, monkeypatch):
    """The second day's commit fails; nothing of that day is seen, and the restart ends as if nothing had."""
    from eventmart.sources.mart import Mart
    rec = records(spark)
    whole = backfill(spark, rec, empty_mart(spark, f"{scratch}/whole"), f"{scratch}/whole/stage", D09, D10)
    stopped = empty_mart(spark, f"{scratch}/stopped")
    commit = Mart.commit

    def failing(self, load_date, *args, **options):
        if load_date == D10:
            raise RuntimeError("stopped")
        return commit(self, load_date, *args, **options)
    monkeypatch.setattr(Mart, "commit", failing)
    with pytest.raises(RuntimeError):
        backfill(spark, rec, stopped, f"{scratch}/stopped/stage", D09, D10)
    seen = Mart(spark, stopped.root)
    assert seen.fact().where(F.col("load_date") > F.lit(D09)).count() == 0
    assert seen.daily().where(F.col("event_date") > F.lit(D09)).count() == 0
    monkeypatch.setattr(Mart, "commit", commit)
    backfill(spark, rec, seen, f"{scratch}/stopped/stage", D09, D10)
    for read in (Mart.fact, Mart.daily):
        assert sorted(map(tuple, read(seen).collect()), key=repr) == sorted(map(tuple, read(whole).collect()), key=repr)


def test_day_that_lost_its_records_is_loaded_empty(spark, scratch):
    stage = f"{scratch}/stage"
    backfill(spark, records(spark), empty_mart(spark, f"{scratch}/a"), stage, D09, D10)
    mart = empty_mart(spark, f"{scratch}/b")
    backfill(spark, records(spark, [row for row in ROWS if row[0] == 9]), mart, stage, D09, D10)
    assert mart.fact().where(F.col("load_date") == F.lit(D10)).count() == 0


def test_no_file_is_left_out_for_its_name(spark, scratch):
    from eventmart.sources.raw import good_records, land_lines, parse_lines, quarantine
    # Made-up lines under odd names; two have a form that JSON does not allow.
    rows = [("2024-03-09-05.json.gz", 1, '{"id":"1"}'), ("late.json.gz", 1, '{"id":"2"}'), (None, 1, '{"id":"3"}'),
            ("2024-03-09-6.json.gz", 1, "{'id':'4'}"), ("2024-03-09-6.json.gz", 2, '{"a":NaN}')]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    landed = {row.raw_path: row.lines for row in land_lines(lines, f"{scratch}/raw").collect()}
    assert landed == {"2024/03/09/2024-03-09-05.json.gz": 1, "2024/03/09/2024-03-09-6.json.gz": 2,
                      "undated/late.json.gz": 1, "undated/unnamed.json.gz": 1}
    parsed = parse_lines(lines)
    assert [row.id for row in good_records(parsed).collect()] == ["1"]
    assert sorted(row.reason for row in quarantine(parsed).collect()) == ["malformed", "malformed", "undated", "undated"]

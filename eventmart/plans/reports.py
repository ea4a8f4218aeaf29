"""Reports over the raw archive records: timelines, rankings, data-quality checks.

Each report is a pure function of DataFrames plus a ``run_*`` entry point that reads the
tables from a folder.  The ``*_SQL`` constants state the same results in plain SQL over
tables of the same names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.functions.expressions import (ARCHIVE_FILE_RE, archive_hour, event_date,
                                             event_ts, folder_day, is_event_id, try_event_ts)
from eventmart.operators.latest import latest_per_key, latest_repo, record_order
from eventmart.sources.tables import event_records
from eventmart.session import entry_point


def _day(records_col: str = "created_at") -> Column:
    return event_date(event_ts(F.col(records_col)))


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a top-k per task and one merge of k rows per task, so
    ranking never sorts or windows the whole input in one task.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# ------------------------------------------------------------------ timelines
def event_timeline(records: DataFrame) -> DataFrame:
    """Records per UTC event day; repeated records count each time."""
    return records.groupBy(_day().alias("event_date")).agg(F.count(F.lit(1)).alias("events"))


EVENT_TIMELINE_SQL = """
SELECT CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS event_date,
       COUNT(*) AS events
FROM event_records GROUP BY 1
"""


def event_timeline_by_type(records: DataFrame) -> DataFrame:
    """Records per UTC event day and event type (case-sensitive)."""
    return (records.groupBy(_day().alias("event_date"), F.col("type").alias("event_type"))
            .agg(F.count(F.lit(1)).alias("events")))


EVENT_TIMELINE_BY_TYPE_SQL = """
SELECT CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS event_date,
       type AS event_type, COUNT(*) AS events
FROM event_records GROUP BY 1, 2
"""


def hourly_event_counts(records: DataFrame) -> DataFrame:
    """Records and distinct actors per UTC hour."""
    hour = F.date_trunc("hour", event_ts(F.col("created_at")))
    return (records.groupBy(hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("actor.id").alias("actors")))


HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')) AS hour_start,
       COUNT(*) AS events, COUNT(DISTINCT actor.id) AS actors
FROM event_records GROUP BY 1
"""


def visibility_by_day(records: DataFrame) -> DataFrame:
    """Public, not public and unknown-visibility records per UTC day."""
    p = F.col("public")
    return records.groupBy(_day().alias("event_date")).agg(
        F.count(F.when(p, 1)).alias("public_events"),
        F.count(F.when(~p, 1)).alias("private_events"),
        F.count(F.when(p.isNull(), 1)).alias("unknown_events"))


VISIBILITY_BY_DAY_SQL = """
SELECT CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS event_date,
       COUNT(*) FILTER (WHERE public) AS public_events,
       COUNT(*) FILTER (WHERE NOT public) AS private_events,
       COUNT(*) FILTER (WHERE public IS NULL) AS unknown_events
FROM event_records GROUP BY 1
"""


def repo_daily_activity(records: DataFrame) -> DataFrame:
    """Per repository and UTC day: records, distinct actors and push events."""
    return records.groupBy(_day().alias("event_date"), F.col("repo.id").alias("repo_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("actor.id").alias("actors"),
        F.count(F.when(F.col("type") == "PushEvent", 1)).alias("pushes"))


REPO_DAILY_ACTIVITY_SQL = """
SELECT CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS event_date,
       repo.id AS repo_id, COUNT(*) AS events, COUNT(DISTINCT actor.id) AS actors,
       COUNT(*) FILTER (WHERE type = 'PushEvent') AS pushes
FROM event_records GROUP BY 1, 2
"""


def first_seen_per_day(records: DataFrame, key: Column, label: str) -> DataFrame:
    """Ids first seen on each UTC day (``new_<label>``) beside all ids active that day.

    Both counts come from one table of distinct (id, day) pairs, at most one row per id and
    day however active the id: it is shuffled once by id to find first days and once by
    day to count.  Days on which no id is new have no row.
    """
    pairs = (records.where(key.isNotNull())
             .groupBy(key.alias("_id"), _day().alias("event_date"))
             .agg(F.lit(1).alias("_one")))
    first = pairs.withColumn("_first", F.min("event_date").over(Window.partitionBy("_id")))
    per_day = first.groupBy("event_date").agg(
        F.count(F.when(F.col("event_date") == F.col("_first"), 1)).alias(f"new_{label}"),
        F.count(F.lit(1)).alias(f"active_{label}"))
    return per_day.where(F.col(f"new_{label}") > 0).select(
        "event_date", f"new_{label}", f"active_{label}")


def new_actors_per_day(records: DataFrame) -> DataFrame:
    """Actors first seen on each UTC day of the span, beside all actors active that day."""
    return first_seen_per_day(records, F.col("actor.id"), "actors")


def new_repos_per_day(records: DataFrame) -> DataFrame:
    """Repositories first seen on each UTC day of the span, beside all active that day."""
    return first_seen_per_day(records, F.col("repo.id"), "repos")


def _first_seen_sql(key: str, label: str) -> str:
    return f"""
WITH firsts AS (
  SELECT {key} AS k,
         CAST(strptime(MIN(created_at), '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS event_date
  FROM event_records WHERE {key} IS NOT NULL GROUP BY 1),
active AS (
  SELECT CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS event_date,
         COUNT(DISTINCT {key}) AS active_{label}
  FROM event_records GROUP BY 1)
SELECT f.event_date, COUNT(*) AS new_{label}, any_value(a.active_{label}) AS active_{label}
FROM firsts f JOIN active a USING (event_date) GROUP BY f.event_date
"""


NEW_ACTORS_PER_DAY_SQL = _first_seen_sql("actor.id", "actors")


NEW_REPOS_PER_DAY_SQL = _first_seen_sql("repo.id", "repos")


# ------------------------------------------------------------------ rankings
def _per_repo(records: DataFrame) -> DataFrame:
    """Per repo id: records and its latest name and url, in one aggregate."""
    return latest_per_key(records, [F.col("repo.id").alias("repo_id")],
                          {"repo_name": F.col("repo.name"), "repo_url": F.col("repo.url")},
                          record_order(), extra={"events": F.count(F.lit(1))})


def top_repositories(records: DataFrame, k: int = 10) -> DataFrame:
    """The k most active repositories, each record credited to its repo's latest name.

    Records are counted per repo id together with the latest name (one shuffle, map-side
    combined, so a hot repo is one row per task); ids sharing a name and url then merge.
    """
    per_name = (_per_repo(records).groupBy("repo_name", "repo_url")
                .agg(F.sum("events").alias("events")))
    order = [F.col("events").desc(), F.col("repo_name").asc_nulls_last(),
             F.col("repo_url").asc_nulls_last()]
    return ranked(per_name, order, k).select("rank", "repo_name", "repo_url", "events")


_LATEST_REPO_CTE = """
latest AS (
  SELECT repo.id AS repo_id, repo.name AS repo_name, repo.url AS repo_url
  FROM event_records
  QUALIFY row_number() OVER (PARTITION BY repo.id
          ORDER BY created_at DESC, TRY_CAST(id AS DECIMAL(20,0)) DESC, id DESC) = 1)"""

TOP_REPOSITORIES_SQL = f"""
WITH {_LATEST_REPO_CTE},
counts AS (SELECT repo.id AS repo_id, COUNT(*) AS n FROM event_records GROUP BY 1),
named AS (SELECT repo_name, repo_url, SUM(n) AS events
          FROM counts JOIN latest USING (repo_id) GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY events DESC, repo_name ASC NULLS LAST,
                                repo_url ASC NULLS LAST) AS INTEGER) AS rank,
       repo_name, repo_url, CAST(events AS BIGINT) AS events
FROM named ORDER BY events DESC, repo_name ASC NULLS LAST, repo_url ASC NULLS LAST LIMIT 10
"""


def top_repositories_by_distinct_actors(records: DataFrame, k: int = 10) -> DataFrame:
    """The k repositories with the most distinct actors, with their latest names."""
    per_repo = latest_per_key(records, [F.col("repo.id").alias("repo_id")],
                              {"repo_name": F.col("repo.name")}, record_order(),
                              extra={"actors": F.countDistinct("actor.id")})
    order = [F.col("actors").desc(), F.col("repo_id").asc_nulls_last()]
    return ranked(per_repo, order, k).select("rank", "repo_id", "repo_name", "actors")


TOP_REPOSITORIES_BY_DISTINCT_ACTORS_SQL = f"""
WITH {_LATEST_REPO_CTE},
counts AS (SELECT repo.id AS repo_id, COUNT(DISTINCT actor.id) AS actors
           FROM event_records GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY actors DESC, repo_id ASC NULLS LAST) AS INTEGER) AS rank,
       repo_id, repo_name, actors
FROM counts JOIN latest USING (repo_id)
ORDER BY actors DESC, repo_id ASC NULLS LAST LIMIT 10
"""


def event_type_mix_by_repo(records: DataFrame) -> DataFrame:
    """Per repository and event type: records, and their share of the repository's records.

    Records are counted per (repository, type) first, so the window that totals each
    repository sees at most one row per type, however hot the repository.
    """
    counts = (records.groupBy(F.col("repo.id").alias("repo_id"), F.col("type").alias("event_type"))
              .agg(F.count(F.lit(1)).alias("events")))
    total = F.sum("events").over(Window.partitionBy("repo_id"))
    return counts.withColumn("share", F.col("events") / total)


EVENT_TYPE_MIX_BY_REPO_SQL = """
SELECT repo.id AS repo_id, type AS event_type, COUNT(*) AS events,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY repo.id) AS share
FROM event_records GROUP BY repo.id, type
"""


def top_repositories_per_type(records: DataFrame, k: int = 3) -> DataFrame:
    """Per event type, the k repositories with the most records of that type.

    The ranking window keeps k rows per type in each task before its shuffle.
    """
    counts = (records.groupBy("type", F.col("repo.id").alias("repo_id"))
              .agg(F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("type").orderBy(F.col("events").desc(),
                                           F.col("repo_id").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("type", "rank", "repo_id", "events"))


TOP_REPOSITORIES_PER_TYPE_SQL = """
SELECT type, CAST(rank AS INTEGER) AS rank, repo_id, events FROM (
  SELECT type, repo.id AS repo_id, COUNT(*) AS events,
         row_number() OVER (PARTITION BY type ORDER BY COUNT(*) DESC, repo.id ASC NULLS LAST) AS rank
  FROM event_records GROUP BY type, repo.id) WHERE rank <= 3
"""


def top_actors(records: DataFrame, k: int = 10) -> DataFrame:
    """The k most active actors with the login of their latest record."""
    per_actor = latest_per_key(records, [F.col("actor.id").alias("actor_id")],
                               {"actor_login": F.col("actor.login")}, record_order(),
                               extra={"events": F.count(F.lit(1))})
    order = [F.col("events").desc(), F.col("actor_id").asc_nulls_last()]
    return ranked(per_actor, order, k).select("rank", "actor_id", "actor_login", "events")


TOP_ACTORS_SQL = """
WITH latest AS (
  SELECT actor.id AS actor_id, actor.login AS actor_login FROM event_records
  QUALIFY row_number() OVER (PARTITION BY actor.id
          ORDER BY created_at DESC, TRY_CAST(id AS DECIMAL(20,0)) DESC, id DESC) = 1),
counts AS (SELECT actor.id AS actor_id, COUNT(*) AS events FROM event_records GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, actor_id ASC NULLS LAST) AS INTEGER) AS rank,
       actor_id, actor_login, events
FROM counts JOIN latest USING (actor_id)
ORDER BY events DESC, actor_id ASC NULLS LAST LIMIT 10
"""


def top_orgs(records: DataFrame, k: int = 10) -> DataFrame:
    """The k organizations whose repositories saw the most records."""
    per_org = latest_per_key(records.where(F.col("org").isNotNull()),
                             [F.col("org.id").alias("org_id")],
                             {"org_login": F.col("org.login")}, record_order(),
                             extra={"events": F.count(F.lit(1)),
                                    "repos": F.countDistinct("repo.id")})
    order = [F.col("events").desc(), F.col("org_id").asc_nulls_last()]
    return ranked(per_org, order, k).select("rank", "org_id", "org_login", "events", "repos")


TOP_ORGS_SQL = """
WITH o AS (SELECT * FROM event_records WHERE org IS NOT NULL),
latest AS (
  SELECT org.id AS org_id, org.login AS org_login FROM o
  QUALIFY row_number() OVER (PARTITION BY org.id
          ORDER BY created_at DESC, TRY_CAST(id AS DECIMAL(20,0)) DESC, id DESC) = 1),
counts AS (SELECT org.id AS org_id, COUNT(*) AS events, COUNT(DISTINCT repo.id) AS repos
           FROM o GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, org_id ASC NULLS LAST) AS INTEGER) AS rank,
       org_id, org_login, events, repos
FROM counts JOIN latest USING (org_id)
ORDER BY events DESC, org_id ASC NULLS LAST LIMIT 10
"""


# ------------------------------------------------------------------ latest entities
def latest_entity_rows(records: DataFrame, entity: str) -> DataFrame:
    """Newest (id, name|login, url) per entity over all records taken as one batch."""
    from eventmart.operators.latest import latest_entity
    return latest_entity(records, entity)


def _latest_sql(struct: str, name: str, where: str = "") -> str:
    return f"""
SELECT {struct}.id AS id, {struct}.{name} AS {name}, {struct}.url AS url
FROM event_records {where}
QUALIFY row_number() OVER (PARTITION BY {struct}.id
        ORDER BY created_at DESC, TRY_CAST(id AS DECIMAL(20,0)) DESC, id DESC) = 1
"""


LATEST_REPO_SQL = _latest_sql("repo", "name")
LATEST_ACTOR_SQL = _latest_sql("actor", "login")
LATEST_ORG_SQL = _latest_sql("org", "login")


def repo_name_history(records: DataFrame) -> DataFrame:
    """Every (repo id, name) pair with first and last time seen and its record count."""
    ts = event_ts(F.col("created_at"))
    return (records.groupBy(F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("repo_name"))
            .agg(F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"),
                 F.count(F.lit(1)).alias("records")))


REPO_NAME_HISTORY_SQL = """
SELECT repo.id AS repo_id, repo.name AS repo_name,
       MIN(strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')) AS first_seen,
       MAX(strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')) AS last_seen, COUNT(*) AS records
FROM event_records GROUP BY 1, 2
"""


def shared_repo_names(records: DataFrame) -> DataFrame:
    """Latest repository names held by two or more repository ids, with the ids."""
    latest = latest_per_key(records, [F.col("repo.id").alias("repo_id")],
                            {"repo_name": F.col("repo.name")}, record_order())
    return (latest.where(F.col("repo_name").isNotNull()).groupBy("repo_name")
            .agg(F.count(F.lit(1)).alias("ids"),
                 F.array_sort(F.collect_list("repo_id")).alias("repo_ids"))
            .where(F.col("ids") >= 2))


SHARED_REPO_NAMES_SQL = f"""
WITH {_LATEST_REPO_CTE}
SELECT repo_name, COUNT(*) AS ids, list_sort(list(repo_id)) AS repo_ids
FROM latest WHERE repo_name IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""


# ------------------------------------------------------------------ data quality
def validate_event_records(records: DataFrame) -> DataFrame:
    """Records that would fail the casts to mart types or lose a key, one row per problem."""
    checks = [
        ("bad_id", ~is_event_id(F.col("id"))),
        ("bad_created_at", try_event_ts(F.col("created_at")).isNull()),
        ("null_actor_id", F.col("actor.id").isNull()),
        ("null_repo_id", F.col("repo.id").isNull()),
        ("bad_archive_file", folder_day(F.col("archive_file")).isNull()
         | ~F.coalesce(F.col("archive_file").rlike(ARCHIVE_FILE_RE), F.lit(False))),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                        lambda p: p.isNotNull())
    return (records.select("id", "archive_file", F.explode(problems).alias("problem"))
            .distinct())


VALIDATE_EVENT_RECORDS_SQL = f"""
WITH checks AS (
  SELECT id, archive_file,
    [CASE WHEN id IS NULL OR NOT regexp_full_match(id, '[0-9]{{1,20}}') THEN 'bad_id' END,
     CASE WHEN created_at IS NULL OR NOT regexp_full_match(created_at,
               '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
            OR try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') IS NULL THEN 'bad_created_at' END,
     CASE WHEN actor.id IS NULL THEN 'null_actor_id' END,
     CASE WHEN repo.id IS NULL THEN 'null_repo_id' END,
     CASE WHEN archive_file IS NULL
            OR NOT regexp_full_match(archive_file, '{ARCHIVE_FILE_RE[1:-2]}')
            OR try_strptime(regexp_extract(archive_file, '{ARCHIVE_FILE_RE[1:-2]}', 1), '%Y-%m-%d') IS NULL
          THEN 'bad_archive_file' END] AS ps
  FROM event_records)
SELECT DISTINCT id, archive_file, p AS problem
FROM (SELECT id, archive_file, unnest(ps) AS p FROM checks) WHERE p IS NOT NULL
"""


def late_event_report(records: DataFrame) -> DataFrame:
    """Distinct (id, file) records whose UTC event day differs from their folder day."""
    fday = folder_day(F.col("archive_file"))
    eday = _day()
    late = records.select("id", "archive_file", "created_at", fday.alias("folder_day"),
                          eday.alias("event_day")).where(F.col("folder_day") != F.col("event_day"))
    # Copies within one file are identical, so one per (id, file) is kept.
    return (late.dropDuplicates(["id", "archive_file"])
            .withColumn("days_late", F.datediff("folder_day", "event_day")))


LATE_EVENT_REPORT_SQL = """
SELECT DISTINCT id, archive_file, created_at,
       CAST(substr(archive_file, 1, 10) AS DATE) AS folder_day,
       CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS event_day,
       CAST(CAST(substr(archive_file, 1, 10) AS DATE)
            - CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS INTEGER) AS days_late
FROM event_records
WHERE CAST(substr(archive_file, 1, 10) AS DATE)
      <> CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE)
"""


def late_arrival_profile(records: DataFrame) -> DataFrame:
    """Per folder (load) day: records whose UTC event day is that day, one, two, or three
    or more days earlier, or later; shows how far back a reload must reach."""
    late = F.datediff(folder_day(F.col("archive_file")), _day())
    return (records.groupBy(folder_day(F.col("archive_file")).alias("load_date"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(late == 0, 1)).alias("same_day"),
                 F.count(F.when(late == 1, 1)).alias("one_day_late"),
                 F.count(F.when(late == 2, 1)).alias("two_days_late"),
                 F.count(F.when(late >= 3, 1)).alias("three_plus_days_late"),
                 F.count(F.when(late < 0, 1)).alias("early")))


LATE_ARRIVAL_PROFILE_SQL = """
WITH r AS (SELECT CAST(substr(archive_file, 1, 10) AS DATE) AS load_date,
                  CAST(substr(archive_file, 1, 10) AS DATE)
                  - CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS late
           FROM event_records)
SELECT load_date, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE late = 0) AS same_day,
       COUNT(*) FILTER (WHERE late = 1) AS one_day_late,
       COUNT(*) FILTER (WHERE late = 2) AS two_days_late,
       COUNT(*) FILTER (WHERE late >= 3) AS three_plus_days_late,
       COUNT(*) FILTER (WHERE late < 0) AS early
FROM r GROUP BY load_date
"""


def _delivery_order() -> Column:
    # Folder day, then the hour as a number (hour 10 comes after hour 9).
    return F.struct(folder_day(F.col("archive_file")).alias("d"),
                    archive_hour(F.col("archive_file")).alias("h"),
                    F.col("archive_file").alias("f"))


def duplicate_event_report(records: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, files, first and last file."""
    order = _delivery_order()
    return (records.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("archive_file").alias("files"),
        F.min_by("archive_file", order).alias("first_file"),
        F.max_by("archive_file", order).alias("last_file"))
        .where(F.col("records") >= 2))


DUPLICATE_EVENT_REPORT_SQL = """
WITH r AS (SELECT id, archive_file, CAST(substr(archive_file, 1, 10) AS DATE) AS d,
                  CAST(regexp_extract(archive_file, '-([0-9]+)\\.json\\.gz$', 1) AS INTEGER) AS h
           FROM event_records)
SELECT id, COUNT(*) AS records, COUNT(DISTINCT archive_file) AS files,
       arg_min(archive_file, (d, h, archive_file)) AS first_file,
       arg_max(archive_file, (d, h, archive_file)) AS last_file
FROM r GROUP BY id HAVING COUNT(*) >= 2
"""


def dedup_event_records(records: DataFrame) -> DataFrame:
    """One record per event id: the copy from the earliest delivered file."""
    cols = records.columns
    first = records.groupBy("id").agg(F.min_by(F.struct(*cols), _delivery_order()).alias("_r"))
    return first.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


DEDUP_EVENT_RECORDS_SQL = """
SELECT id, type, actor, repo, payload, public, created_at, org, archive_file
FROM event_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(substr(archive_file, 1, 10) AS DATE),
        CAST(regexp_extract(archive_file, '-([0-9]+)\\.json\\.gz$', 1) AS INTEGER), archive_file) = 1
"""


# ------------------------------------------------------------------ entry points
def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_records(spark, tables_dir)


@entry_point
def run_event_timeline(spark, tables_dir):
    return event_timeline(_records(spark, tables_dir))


@entry_point
def run_event_timeline_by_type(spark, tables_dir):
    return event_timeline_by_type(_records(spark, tables_dir))


@entry_point
def run_hourly_event_counts(spark, tables_dir):
    return hourly_event_counts(_records(spark, tables_dir))


@entry_point
def run_visibility_by_day(spark, tables_dir):
    return visibility_by_day(_records(spark, tables_dir))


@entry_point
def run_repo_daily_activity(spark, tables_dir):
    return repo_daily_activity(_records(spark, tables_dir))


@entry_point
def run_new_actors_per_day(spark, tables_dir):
    return new_actors_per_day(_records(spark, tables_dir))


@entry_point
def run_new_repos_per_day(spark, tables_dir):
    return new_repos_per_day(_records(spark, tables_dir))


@entry_point
def run_top_repositories(spark, tables_dir):
    return top_repositories(_records(spark, tables_dir))


@entry_point
def run_top_repositories_by_distinct_actors(spark, tables_dir):
    return top_repositories_by_distinct_actors(_records(spark, tables_dir))


@entry_point
def run_top_repositories_per_type(spark, tables_dir):
    return top_repositories_per_type(_records(spark, tables_dir))


@entry_point
def run_event_type_mix_by_repo(spark, tables_dir):
    return event_type_mix_by_repo(_records(spark, tables_dir))


@entry_point
def run_top_actors(spark, tables_dir):
    return top_actors(_records(spark, tables_dir))


@entry_point
def run_top_orgs(spark, tables_dir):
    return top_orgs(_records(spark, tables_dir))


@entry_point
def run_latest_repo(spark, tables_dir):
    return latest_entity_rows(_records(spark, tables_dir), "repo")


@entry_point
def run_latest_actor(spark, tables_dir):
    return latest_entity_rows(_records(spark, tables_dir), "actor")


@entry_point
def run_latest_org(spark, tables_dir):
    return latest_entity_rows(_records(spark, tables_dir), "org")


@entry_point
def run_repo_name_history(spark, tables_dir):
    return repo_name_history(_records(spark, tables_dir))


@entry_point
def run_shared_repo_names(spark, tables_dir):
    return shared_repo_names(_records(spark, tables_dir))


@entry_point
def run_validate_event_records(spark, tables_dir):
    return validate_event_records(_records(spark, tables_dir))


@entry_point
def run_late_arrival_profile(spark, tables_dir):
    return late_arrival_profile(_records(spark, tables_dir))


@entry_point
def run_late_event_report(spark, tables_dir):
    return late_event_report(_records(spark, tables_dir))


@entry_point
def run_duplicate_event_report(spark, tables_dir):
    return duplicate_event_report(_records(spark, tables_dir))


@entry_point
def run_dedup_event_records(spark, tables_dir):
    return dedup_event_records(_records(spark, tables_dir))


# ------------------------------------------------------------------ people over time
def actor_retention(records: DataFrame) -> DataFrame:
    """Of the actors first seen on each day, how many are active again days later.

    A busy actor is one row per day before anything is joined or windowed.
    """
    active = records.select(F.col("actor.id").alias("actor_id"), _day().alias("day")).where(
        F.col("actor_id").isNotNull()).distinct()
    first = active.withColumn("first_day", F.min("day").over(Window.partitionBy("actor_id")))
    later = first.groupBy("first_day", F.datediff("day", "first_day").alias("days_since")).agg(
        F.count(F.lit(1)).alias("actors"))
    cohort = F.max(F.when(F.col("days_since") == 0, F.col("actors"))).over(Window.partitionBy("first_day"))
    return later.withColumn("cohort", cohort).select(
        "first_day", "days_since", "cohort", "actors", (F.col("actors") / F.col("cohort")).alias("share"))


ACTOR_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT actor.id AS a, CAST(substr(created_at, 1, 10) AS DATE) AS d
  FROM event_records WHERE actor.id IS NOT NULL),
first AS (SELECT a, MIN(d) AS f FROM active GROUP BY a),
sizes AS (SELECT f, COUNT(*) AS cohort FROM first GROUP BY f)
SELECT f AS first_day, CAST(d - f AS INTEGER) AS days_since, ANY_VALUE(cohort) AS cohort, COUNT(*) AS actors,
       COUNT(*) / ANY_VALUE(cohort) AS share
FROM active JOIN first USING (a) JOIN sizes USING (f) GROUP BY 1, 2
"""


@entry_point
def run_actor_retention(spark, tables_dir):
    return actor_retention(event_records(spark, tables_dir))


def trending_repositories(records: DataFrame, recent: dt.date, days: int = 7, k: int = 10) -> DataFrame:
    """The repositories that gained the most active people in the ``days`` from ``recent`` on.

    The gain is over as many days before.  Repositories are told apart by id and carry their
    latest name.
    """
    start = recent - dt.timedelta(days=days)
    week = F.floor(F.datediff(_day(), F.lit(start)) / days)
    people = records.select(F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"), week.alias("week")).where(
        F.col("repo_id").isNotNull() & F.col("week").isin(0, 1)).distinct()
    counts = people.groupBy("repo_id").agg(*[
        F.count(F.when(F.col("week") == n, F.col("actor_id"))).alias(name)
        for n, name in enumerate(("previous_actors", "recent_actors"))])
    gained = counts.withColumn("gain", F.col("recent_actors") - F.col("previous_actors"))
    top = ranked(gained, [F.desc("gain"), F.desc("recent_actors"), F.asc("repo_id")], k)
    names = latest_repo(records).select(F.col("id").alias("repo_id"), F.col("name").alias("repo_name"))
    return top.join(names, "repo_id", "left").select(
        "rank", "repo_id", "repo_name", "previous_actors", "recent_actors", "gain")


TRENDING_REPOSITORIES_SQL = f"""
WITH {_LATEST_REPO_CTE},
people AS (
  SELECT repo.id AS repo_id,
         COUNT(DISTINCT actor.id) FILTER (WHERE substr(created_at, 1, 10) BETWEEN '2024-03-01' AND '2024-03-07') AS p,
         COUNT(DISTINCT actor.id) FILTER (WHERE substr(created_at, 1, 10) BETWEEN '2024-03-08' AND '2024-03-14') AS r
  FROM event_records
  WHERE repo.id IS NOT NULL AND substr(created_at, 1, 10) BETWEEN '2024-03-01' AND '2024-03-14' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY r - p DESC, r DESC, people.repo_id) AS INTEGER) AS rank, people.repo_id, repo_name,
       p AS previous_actors, r AS recent_actors, r - p AS gain
FROM people LEFT JOIN latest ON latest.repo_id = people.repo_id ORDER BY rank LIMIT 10
"""


@entry_point
def run_trending_repositories(spark, tables_dir):
    """The ten repositories that gained the most people from 2024-03-01..07 to 2024-03-08..14."""
    return trending_repositories(event_records(spark, tables_dir), dt.date(2024, 3, 8))

"""Entry points over the stage area and the mart, each taking (spark, tables_dir).

Jobs that write do so under a new folder of the shared checkpoint root and return what
they read back.  Single-day examples use the days of the given archive: 2024-03-01 is
the first folder day after the existing mart, 2024-02-28 a day already in the fact.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.expressions import as_date, day_range, folder_day
from eventmart.operators.dimensions import (DIMENSIONS, classify_changes, day_source,
                                            fold_history, key_check, orphan_keys,
                                            upsert_entity)
from eventmart.operators.facts import daily_event_counts, star_join
from eventmart.operators.latest import ENTITY_FIELDS, latest_entity
from eventmart.operators.normalize import flatten_events, records_to_fact_rows
from eventmart.plans.jobs import (backfill, daily_load, erase_actors, folder_day_records, recompute_daily,
                                  reload_fact, stage_day, stage_days, start_mart,
                                  upsert_dimensions)
from eventmart.plans.reports import ranked
from eventmart.session import entry_point, run_folder
from eventmart.sources.mart import Mart, write_clustered
from eventmart.sources.stage import read_stage, read_stage_day, register_stage_tables
from eventmart.sources.tables import event_records, read_table

# Days of the given archive: folder days 2024-03-01 to 2024-03-14 follow the mart's
# earlier loads (through 2024-02-29).
FIRST_DAY = dt.date(2024, 3, 1)
LAST_DAY = dt.date(2024, 3, 14)
REPLAY_DAY = dt.date(2024, 3, 9)
STAGE_EXAMPLE_DAY = dt.date(2024, 3, 9)
FACT_EXAMPLE_DAY = dt.date(2024, 2, 28)

STAGE_EVENT_ORDER = ["created_at", "id", "actor_id", "org_id", "repo_id", "public", "type",
                     "year", "month", "day"]


def _dims(spark, tables_dir):
    return (read_table(spark, tables_dir, "repo_dim"), read_table(spark, tables_dir, "actor_dim"),
            read_table(spark, tables_dir, "org_dim"))


def _database(root: str) -> str:
    return "mart_" + hashlib.sha1(root.encode()).hexdigest()[:12]


# Buckets of the example marts' dimensions.  A deployment sizes this to the dimension,
# about 128-256 MB of Parquet per bucket.
DIM_BUCKETS = 8


def new_mart(spark: SparkSession, tables_dir: str, name: str, with_fact: bool = True) -> tuple[Mart, str]:
    """A new mart started from the given dimensions and fact, and its stage root."""
    root = run_folder(spark, name)
    repo, actor, org = _dims(spark, tables_dir)
    fact = read_table(spark, tables_dir, "fact_history") if with_fact else None
    return (start_mart(spark, f"{root}/mart", repo, actor, org, fact, buckets=DIM_BUCKETS),
            f"{root}/stage")


def backfilled_mart(spark: SparkSession, tables_dir: str) -> Mart:
    """A new mart after loading folder days 2024-03-01 to 2024-03-14; dashboards read such a mart."""
    mart, stage_root = new_mart(spark, tables_dir, "backfill")
    return backfill(spark, event_records(spark, tables_dir), mart, stage_root, FIRST_DAY, LAST_DAY,
                    database=_database(mart.root))


# ------------------------------------------------------------------ stage
@entry_point
def run_raw_to_stage_day(spark, tables_dir, day=STAGE_EXAMPLE_DAY):
    """Stage folder day 2024-03-09 and read back its stage events."""
    stage_root = f"{run_folder(spark, 'stage')}/stage"
    stage_day(event_records(spark, tables_dir), stage_root, day)
    return read_stage_day(spark, stage_root, "events", day).select(*STAGE_EVENT_ORDER)


def stage_all_days(records: DataFrame, stage_root: str, entities=("events", "repo", "actor", "org")):
    """Stage every folder day of ``records`` in one job per entity."""
    stage_days(records, stage_root, entities)


@entry_point
def run_stage_entities_all_days(spark, tables_dir):
    """Latest repo, actor and org rows per folder day, as written to the stage area."""
    stage_root = f"{run_folder(spark, 'stage-all')}/stage"
    stage_all_days(event_records(spark, tables_dir), stage_root, ("repo", "actor", "org"))
    parts = []
    for entity in ("repo", "actor", "org"):
        name = ENTITY_FIELDS[entity][1]
        parts.append(read_stage(spark, stage_root, entity).select(
            F.lit(entity).alias("entity"), "year", "month", "day", "id",
            F.col(name).alias("value"), "url"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


@entry_point
def run_register_stage_tables(spark, tables_dir):
    """Stage all days, register the four stage tables and count rows per partition."""
    root = run_folder(spark, "stage-tables")
    stage_root = f"{root}/stage"
    stage_all_days(event_records(spark, tables_dir), stage_root)
    names = register_stage_tables(spark, stage_root, database=_database(root))
    names = register_stage_tables(spark, stage_root, database=_database(root))
    parts = [spark.table(t).groupBy("year", "month", "day")
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(e).alias("entity"), "*")
             for e, t in names.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ dimensions
@entry_point
def run_classify_dimension_changes(spark, tables_dir, day=FIRST_DAY):
    """Each dimension id as new, changed, unchanged or target-only for load day D."""
    records = folder_day_records(event_records(spark, tables_dir), day)
    repo, actor, org = _dims(spark, tables_dir)
    out = None
    for entity, target in (("repo", repo), ("actor", actor), ("org", org)):
        key, name_col, url_col = DIMENSIONS[entity]
        c = classify_changes(target, day_source(records, entity, day), key, [name_col, url_col])
        c = c.select(F.lit(entity).alias("entity"), F.col(key).alias("id"), "status")
        out = c if out is None else out.unionByName(c)
    return out


def upsert_dimension_day(spark: SparkSession, mart: Mart, records: DataFrame, entity: str,
                         day, **options) -> DataFrame:
    """Apply one folder day's latest rows to one stored dimension and commit it."""
    source = day_source(folder_day_records(records, day), entity, day)
    new = upsert_entity(mart.dim(entity), source, entity, **options)
    seq = mart.next_seq()
    versions = {e: mart.head()[f"dim_{e}"] for e in ("repo", "actor", "org")}
    versions[entity] = mart.write_dim(entity, new, seq)
    mart.commit(day, versions)
    return mart.dim(entity)


def _upsert_query(entity, **options):
    def run(spark, tables_dir, day=FIRST_DAY):
        mart, _ = new_mart(spark, tables_dir, f"upsert-{entity}", with_fact=False)
        return upsert_dimension_day(spark, mart, event_records(spark, tables_dir), entity, day,
                                    **options)
    return run


@entry_point
def run_upsert_dim_repo(spark, tables_dir):
    """Repo dimension after applying load day 2024-03-01."""
    return _upsert_query("repo")(spark, tables_dir)


@entry_point
def run_upsert_dim_actor(spark, tables_dir):
    """Actor dimension after applying load day 2024-03-01."""
    return _upsert_query("actor")(spark, tables_dir)


@entry_point
def run_upsert_dim_org(spark, tables_dir):
    """Org dimension after applying load day 2024-03-01, NULL-id source row skipped."""
    return _upsert_query("org")(spark, tables_dir)


@entry_point
def run_upsert_dim_actor_null_safe(spark, tables_dir):
    """Actor upsert where a change to or from NULL counts as a change."""
    return _upsert_query("actor", null_safe=True)(spark, tables_dir)


@entry_point
def run_upsert_dim_org_insert_null_keys(spark, tables_dir):
    """Org upsert inserting the NULL-id source row on every load, as a SQL MERGE does."""
    return _upsert_query("org", null_keys="insert")(spark, tables_dir)


def dimension_history(spark, tables_dir, start=FIRST_DAY, end=LAST_DAY) -> dict[str, DataFrame]:
    """Per entity, the day-by-day upsert of folder days start..end folded in one pass."""
    records = event_records(spark, tables_dir)
    fday = folder_day(F.col("archive_file"))
    records = records.where((fday >= F.lit(start)) & (fday <= F.lit(end)))
    repo, actor, org = _dims(spark, tables_dir)
    return {entity: fold_history(target, day_source(records, entity), entity)
            for entity, target in (("repo", repo), ("actor", actor), ("org", org))}


@entry_point
def run_backfill_dimensions(spark, tables_dir):
    """All three dimensions after upserting folder days 2024-03-01..14 in date order."""
    out = None
    for entity, folded in dimension_history(spark, tables_dir).items():
        key, name_col, url_col = DIMENSIONS[entity]
        part = folded.select(F.lit(entity).alias("entity"), F.col(key).alias("id"),
                             F.col(name_col).alias("value"), F.col(url_col).alias("url"))
        out = part if out is None else out.unionByName(part)
    return out


@entry_point
def run_dimension_changes_per_day(spark, tables_dir):
    """Ids inserted, updated and left unchanged per load day and entity."""
    counts = None
    for entity, folded in dimension_history(spark, tables_dir).items():
        steps = folded.select(F.explode("log").alias("s")).groupBy(
            F.col("s.d").alias("load_date")).agg(
            F.count(F.when(F.col("s.s") == "inserted", 1)).alias("inserted"),
            F.count(F.when(F.col("s.s") == "updated", 1)).alias("updated"),
            F.count(F.when(F.col("s.s") == "unchanged", 1)).alias("unchanged"))
        steps = steps.withColumn("entity", F.lit(entity))
        counts = steps if counts is None else counts.unionByName(steps)
    grid = spark.createDataFrame([(d, e) for d in day_range(FIRST_DAY, LAST_DAY)
                                  for e in ("repo", "actor", "org")], "load_date date, entity string")
    j = grid.join(counts, ["load_date", "entity"], "left")
    return j.select("load_date", "entity",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("inserted", "updated", "unchanged")])


@entry_point
def run_dimension_change_log(spark, tables_dir):
    """Every insert and update of the day-by-day upsert of 2024-03-01..14, with the values
    the id took that day: a change history of the type-1 dimensions."""
    out = None
    for entity, folded in dimension_history(spark, tables_dir).items():
        key = DIMENSIONS[entity][0]
        part = (folded.select(F.col(key).alias("id"), F.explode("log").alias("e"))
                .where(F.col("e.s") != "unchanged")
                .select(F.lit(entity).alias("entity"), F.col("e.d").alias("load_date"), "id",
                        F.col("e.s").alias("change"), F.col("e.n").alias("value"),
                        F.col("e.u").alias("url")))
        out = part if out is None else out.unionByName(part)
    return out


@entry_point
def run_dimension_key_check(spark, tables_dir):
    """Dimension ids that are NULL or appear more than once."""
    repo, actor, org = _dims(spark, tables_dir)
    out = None
    for entity, dim in (("repo", repo), ("actor", actor), ("org", org)):
        key = DIMENSIONS[entity][0]
        part = key_check(dim, key).select(F.lit(entity).alias("entity"),
                                          F.col(key).alias("id"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------ fact
@entry_point
def run_fact_load_matrix(spark, tables_dir):
    """Fact rows per (load day, event day), distinct events, and days late."""
    fact = read_table(spark, tables_dir, "fact_history")
    return (fact.groupBy("load_date", "event_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("event_id").alias("distinct_events"))
            .withColumn("days_late", F.datediff("load_date", "event_date")))


@entry_point
def run_orphan_fact_keys(spark, tables_dir):
    """Fact ids without a dimension row, with the fact rows using each."""
    fact = read_table(spark, tables_dir, "fact_history")
    repo, actor, org = _dims(spark, tables_dir)
    out = None
    for entity, dim in (("actor", actor), ("org", org), ("repo", repo)):
        key = DIMENSIONS[entity][0]
        part = orphan_keys(fact, dim, key, key).select(
            F.lit(entity).alias("entity"), F.col(key).alias("id"), "fact_rows")
        out = part if out is None else out.unionByName(part)
    return out


@entry_point
def run_enriched_events(spark, tables_dir):
    """Every fact row with actor, org and repo names; unknown or NULL ids give NULLs."""
    fact = read_table(spark, tables_dir, "fact_history")
    repo, actor, org = _dims(spark, tables_dir)
    return star_join(fact, actor, org, repo).select(
        "event_id", "event_date", "actor_login", "actor_url", "org_login", "org_url",
        "repo_name", "repo_url", "public", "type")


@entry_point
def run_daily_event_counts_all_days(spark, tables_dir):
    """The daily aggregate of the existing fact over all its event days."""
    fact = read_table(spark, tables_dir, "fact_history").where(F.col("event_date").isNotNull())
    repo, actor, org = _dims(spark, tables_dir)
    return daily_event_counts(fact, actor, org, repo)


@entry_point
def run_single_batch_daily_counts(spark, tables_dir):
    """All raw records as one batch: latest names per id, star join, daily counts."""
    records = event_records(spark, tables_dir)
    names = {}
    for entity in ("actor", "org", "repo"):
        key, name_col, url_col = DIMENSIONS[entity]
        name = ENTITY_FIELDS[entity][1]
        names[entity] = latest_entity(records, entity).select(
            F.col("id").cast("decimal(20,0)").alias(key), F.col(name).alias(name_col),
            F.col("url").alias(url_col))
    return daily_event_counts(records_to_fact_rows(records), names["actor"], names["org"],
                              names["repo"])


@entry_point
def run_to_fact_rows(spark, tables_dir):
    """All raw records cast to fact types with load day and event day."""
    return records_to_fact_rows(event_records(spark, tables_dir))


@entry_point
def run_flatten_events(spark, tables_dir):
    """Every raw record as a stage event row with its folder day's year, month, day."""
    return flatten_events(event_records(spark, tables_dir))


@entry_point
def run_reload_fact_day(spark, tables_dir, day=FIRST_DAY):
    """The fact after replacing load day 2024-03-01 with that folder day's records."""
    mart, _ = new_mart(spark, tables_dir, "reload-fact")
    rows = records_to_fact_rows(folder_day_records(event_records(spark, tables_dir), day))
    mart.write_fact_load(rows, day)
    return mart.fact()


@entry_point
def run_reload_fact_by_event_day_original(spark, tables_dir, day=FIRST_DAY):
    """The original reload: delete event day D, then append folder day D's rows."""
    mart, _ = new_mart(spark, tables_dir, "reload-original")
    mart.clear_fact_event_day(day)
    rows = records_to_fact_rows(folder_day_records(event_records(spark, tables_dir), day))
    mart.append_fact_load(rows, day)
    return mart.fact()


@entry_point
def run_delete_fact_day(spark, tables_dir, day=FACT_EXAMPLE_DAY):
    """The fact after deleting event day 2024-02-28 from every load."""
    mart, _ = new_mart(spark, tables_dir, "delete-day")
    mart.clear_fact_event_day(day)
    return mart.fact()


@entry_point
def run_reload_daily_counts(spark, tables_dir, day=FACT_EXAMPLE_DAY):
    """Recompute and store the aggregate of event day 2024-02-28; read it back."""
    mart, _ = new_mart(spark, tables_dir, "reload-daily")
    recompute_daily(spark, mart, day)
    return mart.daily().where(F.col("event_date") == F.lit(as_date(day)))


# ------------------------------------------------------------------ daily load and backfill
@entry_point
def run_daily_load(spark, tables_dir, day=FIRST_DAY):
    """Load folder day 2024-03-01 into the mart; return that event day's aggregate."""
    mart, stage_root = new_mart(spark, tables_dir, "daily-load")
    daily_load(spark, event_records(spark, tables_dir), mart, stage_root, day,
               database=_database(mart.root))
    return mart.daily().where(F.col("event_date") == F.lit(as_date(day)))


@entry_point
def run_backfill_days(spark, tables_dir):
    """The whole daily aggregate after loading 2024-03-01..14 in date order."""
    return backfilled_mart(spark, tables_dir).daily()


@entry_point
def run_replay_day(spark, tables_dir):
    """Backfill, then reload 2024-03-09 again; the repo dimension it leaves."""
    mart = backfilled_mart(spark, tables_dir)
    daily_load(spark, event_records(spark, tables_dir), mart, f"{run_folder(spark, 'replay')}/stage", REPLAY_DAY,
               database=_database(mart.root))
    return mart.dim("repo")


@entry_point
def run_replay_range(spark, tables_dir, start=dt.date(2024, 3, 4), end=dt.date(2024, 3, 8)):
    """Backfill, then reload 2024-03-04 to 08 in date order; the whole aggregate afterwards.

    Only the reloaded days are counted again, from all fact rows of each.
    """
    mart = backfilled_mart(spark, tables_dir)
    stage_root = f"{run_folder(spark, 'replay-range')}/stage"
    for day in day_range(start, end):
        daily_load(spark, event_records(spark, tables_dir), mart, stage_root, day)
    return mart.daily()


@entry_point
def run_resume_backfill_after_stop(spark, tables_dir, stop_day=dt.date(2024, 3, 7)):
    """A backfill stopped in the middle of a day and restarted; the final aggregate.

    The first run loads the days before ``stop_day`` and then stops after writing that
    day's stage, new dimension versions and part of its fact, before its commit.  The
    restart repeats the last completed day and carries on to the end.
    """
    mart, stage_root = new_mart(spark, tables_dir, "resume")
    records = event_records(spark, tables_dir)
    backfill(spark, records, mart, stage_root, FIRST_DAY, stop_day - dt.timedelta(days=1))
    mart.begin([stop_day])
    stage_day(records, stage_root, stop_day)
    upsert_dimensions(spark, mart, stage_root, stop_day)
    reload_fact(spark, mart, stage_root, stop_day)
    restarted = Mart(spark, mart.root, buckets=DIM_BUCKETS)
    backfill(spark, records, restarted, stage_root, FIRST_DAY, LAST_DAY, repeat_last=True)
    return restarted.daily()


@entry_point
def run_refresh_late_event_days(spark, tables_dir):
    """The backfill, with the aggregate of every event day that a load's rows belong to counted anew."""
    mart, stage_root = new_mart(spark, tables_dir, "refresh-late")
    backfill(spark, event_records(spark, tables_dir), mart, stage_root, FIRST_DAY, LAST_DAY,
             database=_database(mart.root), refresh_late=True)
    return mart.daily()


@entry_point
def run_erase_actors(spark, tables_dir):
    """Erase every actor whose id is divisible by 20 from the mart; the whole aggregate afterwards."""
    mart, _ = new_mart(spark, tables_dir, "erase")
    mart.write_daily_days(daily_event_counts(mart.fact().where("event_date is not null"), *mart.dims()))
    asked = mart.dim("actor").select("actor_id").union(mart.fact().select("actor_id")).where("actor_id % 20 = 0")
    erase_actors(spark, mart, asked)
    return mart.daily()


def find_events(fact: DataFrame, ids: DataFrame) -> DataFrame:
    """Fact rows of the asked event ids, equal rows once with their number of ``copies``.

    ``ids`` has one column. An id without a row has one with no copies. On a fact written by
    ``sources.mart.write_clustered`` a lookup of few ids reads few row groups.
    """
    asked = ids.select(F.col(ids.columns[0]).cast("decimal(20,0)").alias("event_id")).where("event_id is not null").distinct()
    found = fact.join(asked, "event_id", "left_semi").groupBy(*fact.columns).agg(F.count("*").alias("copies"))
    return asked.join(found, "event_id", "left").fillna(0, ["copies"]).select(*fact.columns, "copies")


@entry_point
def run_find_events(spark, tables_dir):
    """Look up every event id divisible by 50 in a fact stored by event id."""
    path = f"{run_folder(spark, 'find-events')}/fct_events"
    records = event_records(spark, tables_dir)
    write_clustered(records_to_fact_rows(records), path, "event_id")
    ids = records.select(F.col("id").cast("decimal(20,0)").alias("id")).union(read_table(spark, tables_dir, "fact_history").select("event_id"))
    return find_events(spark.read.parquet(path), ids.where("id % 50 = 0"))


def top_repositories_from_daily(daily: DataFrame, k: int = 10, start=None, end=None) -> DataFrame:
    """The k repositories with the largest total count in the daily aggregate.

    ``start`` and ``end`` limit the event days (inclusive); on a stored aggregate they
    prune its day partitions.  A renamed repository appears under each name it had.
    """
    if start is not None:
        daily = daily.where(F.col("event_date") >= F.lit(as_date(start)))
    if end is not None:
        daily = daily.where(F.col("event_date") <= F.lit(as_date(end)))
    totals = daily.groupBy("repo_name", "repo_url").agg(
        F.sum("count").cast("bigint").alias("events"))
    order = [F.col("events").desc(), F.col("repo_name").asc_nulls_last(),
             F.col("repo_url").asc_nulls_last()]
    return ranked(totals, order, k).select("rank", "repo_name", "repo_url", "events")


@entry_point
def run_top_repositories_from_aggregate(spark, tables_dir, k=10):
    """Dashboard ranking: repositories by total count in the backfilled aggregate."""
    return top_repositories_from_daily(backfilled_mart(spark, tables_dir).daily(), k)


def event_timeline_from_daily(daily: DataFrame, by_type: bool = True) -> DataFrame:
    """Total aggregated count per event day, optionally split by event type."""
    keys = ["event_date"] + (["event_type"] if by_type else [])
    return daily.groupBy(*keys).agg(F.sum("count").cast("bigint").alias("events"))


@entry_point
def run_event_timeline_from_aggregate(spark, tables_dir):
    """Dashboard timeline: aggregated count per event day and type."""
    return event_timeline_from_daily(backfilled_mart(spark, tables_dir).daily())


@entry_point
def run_aggregate_reconciliation(spark, tables_dir):
    """Fact rows against aggregated counts per event day after the backfill."""
    mart = backfilled_mart(spark, tables_dir)
    facts = mart.fact().groupBy("event_date").agg(F.count(F.lit(1)).alias("fact_rows"))
    agg = mart.daily().groupBy("event_date").agg(F.sum("count").cast("bigint").alias("aggregated"))
    j = facts.join(agg, "event_date", "left")
    aggregated = F.coalesce(F.col("aggregated"), F.lit(0)).cast("bigint")
    return j.select("event_date", "fact_rows", aggregated.alias("aggregated"),
                    (F.col("fact_rows") - aggregated).alias("missing"))


# ------------------------------------------------------------------ results stated in SQL
_TS = "strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')"
_VALID_FILE = r"regexp_full_match(archive_file, '(\d{4}-\d{2}-\d{2})-(0|[1-9]|1[0-9]|2[0-3])\.json\.gz')"
_SQL_FIELDS = {"repo": ("repo", "name"), "actor": ("actor", "login"), "org": ("org", "login")}


def _day_records_sql(day, records: str = "event_records") -> str:
    return (f"SELECT * FROM {records} WHERE archive_file LIKE '{as_date(day).isoformat()}-%'"
            f" AND {_VALID_FILE}")


def _source_sql(entity: str, day, records: str = "event_records") -> str:
    """Latest (k, n, u) per entity id among one folder day's records."""
    struct, name = _SQL_FIELDS[entity]
    return (f"SELECT CAST({struct}.id AS DECIMAL(20,0)) AS k, {struct}.{name} AS n, {struct}.url AS u "
            f"FROM ({_day_records_sql(day, records)}) "
            f"QUALIFY row_number() OVER (PARTITION BY {struct}.id ORDER BY created_at DESC, "
            f"TRY_CAST(id AS DECIMAL(20,0)) DESC, id DESC) = 1")


def _upsert_sql(entity: str, day, null_safe: bool = False, null_keys: str = "skip",
                records: str = "event_records") -> str:
    key, name_col, url_col = DIMENSIONS[entity]
    if null_safe:
        diff = "(t.n IS DISTINCT FROM s.n OR t.u IS DISTINCT FROM s.u)"
    else:
        diff = "(COALESCE(t.n <> s.n, false) OR COALESCE(t.u <> s.u, false))"
    take = f"(s.k IS NOT NULL AND (t.k IS NULL OR {diff}))"
    sql = (f"SELECT COALESCE(t.k, s.k) AS {key}, "
           f"CASE WHEN {take} THEN s.n ELSE t.n END AS {name_col}, "
           f"CASE WHEN {take} THEN s.u ELSE t.u END AS {url_col} "
           f"FROM (SELECT {key} AS k, {name_col} AS n, {url_col} AS u FROM {entity}_dim) t "
           f"FULL OUTER JOIN (SELECT * FROM ({_source_sql(entity, day, records)}) WHERE k IS NOT NULL) s "
           f"ON t.k = s.k")
    if null_keys == "insert":
        sql += f" UNION ALL SELECT k, n, u FROM ({_source_sql(entity, day, records)}) WHERE k IS NULL"
    return sql


UPSERT_DIM_REPO_SQL = _upsert_sql("repo", FIRST_DAY)
UPSERT_DIM_ACTOR_SQL = _upsert_sql("actor", FIRST_DAY)
UPSERT_DIM_ORG_SQL = _upsert_sql("org", FIRST_DAY)
UPSERT_DIM_ACTOR_NULL_SAFE_SQL = _upsert_sql("actor", FIRST_DAY, null_safe=True)
UPSERT_DIM_ORG_INSERT_NULL_KEYS_SQL = _upsert_sql("org", FIRST_DAY, null_keys="insert")


def _classify_sql(entity: str, day) -> str:
    key, name_col, url_col = DIMENSIONS[entity]
    return (f"SELECT '{entity}' AS entity, COALESCE(t.k, s.k) AS id, CASE "
            f"WHEN t.k IS NULL THEN 'new' WHEN s.k IS NULL THEN 'target_only' "
            f"WHEN COALESCE(t.n <> s.n, false) OR COALESCE(t.u <> s.u, false) THEN 'changed' "
            f"ELSE 'unchanged' END AS status "
            f"FROM (SELECT {key} AS k, {name_col} AS n, {url_col} AS u FROM {entity}_dim "
            f"WHERE {key} IS NOT NULL) t "
            f"FULL OUTER JOIN (SELECT * FROM ({_source_sql(entity, day)}) WHERE k IS NOT NULL) s "
            f"ON t.k = s.k")


CLASSIFY_DIMENSION_CHANGES_SQL = " UNION ALL ".join(
    _classify_sql(e, FIRST_DAY) for e in ("repo", "actor", "org"))

DIMENSION_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, {k} AS id, COUNT(*) AS row_count FROM {e}_dim GROUP BY {k} "
    f"HAVING {k} IS NULL OR COUNT(*) > 1"
    for e, k in (("repo", "repo_id"), ("actor", "actor_id"), ("org", "org_id")))

ORPHAN_FACT_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, f.{k} AS id, COUNT(*) AS fact_rows FROM fact_history f "
    f"WHERE f.{k} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {e}_dim d WHERE d.{k} = f.{k}) "
    f"GROUP BY f.{k}"
    for e, k in (("actor", "actor_id"), ("org", "org_id"), ("repo", "repo_id")))

FACT_LOAD_MATRIX_SQL = """
SELECT load_date, event_date, COUNT(*) AS rows, COUNT(DISTINCT event_id) AS distinct_events,
       CAST(load_date - event_date AS INTEGER) AS days_late
FROM fact_history GROUP BY 1, 2
"""

_FACT_COLS = ("event_id, event_ts, actor_id, org_id, repo_id, public, type, load_date, event_date")
# fact_history's event_ts is an instant; state it as a UTC wall-clock timestamp.
_FH_COLS = _FACT_COLS.replace("event_ts,", "timezone('UTC', event_ts) AS event_ts,")


def _new_fact_sql(day=None, records: str = "event_records") -> str:
    source = records if day is None else f"({_day_records_sql(day, records)})"
    return (f"SELECT CAST(id AS DECIMAL(20,0)) AS event_id, {_TS} AS event_ts, "
            f"CAST(actor.id AS DECIMAL(20,0)) AS actor_id, CAST(org.id AS DECIMAL(20,0)) AS org_id, "
            f"CAST(repo.id AS DECIMAL(20,0)) AS repo_id, public, type, "
            f"CAST(substr(archive_file, 1, 10) AS DATE) AS load_date, "
            f"CAST({_TS} AS DATE) AS event_date FROM {source}")


TO_FACT_ROWS_SQL = _new_fact_sql()

RELOAD_FACT_DAY_SQL = (f"SELECT {_FH_COLS} FROM fact_history WHERE load_date IS DISTINCT FROM "
                       f"DATE '{FIRST_DAY}' UNION ALL {_new_fact_sql(FIRST_DAY)}")

RELOAD_FACT_BY_EVENT_DAY_ORIGINAL_SQL = (
    f"SELECT {_FH_COLS} FROM fact_history WHERE event_date IS DISTINCT FROM "
    f"DATE '{FIRST_DAY}' UNION ALL {_new_fact_sql(FIRST_DAY)}")

DELETE_FACT_DAY_SQL = (f"SELECT {_FH_COLS} FROM fact_history WHERE event_date IS DISTINCT FROM "
                       f"DATE '{FACT_EXAMPLE_DAY}'")

FLATTEN_EVENTS_SQL = """
SELECT created_at, id, actor.id AS actor_id, org.id AS org_id, repo.id AS repo_id, public, type,
       CAST(substr(archive_file, 1, 4) AS BIGINT) AS year,
       CAST(substr(archive_file, 6, 2) AS BIGINT) AS month,
       CAST(substr(archive_file, 9, 2) AS BIGINT) AS day
FROM event_records
"""

RAW_TO_STAGE_DAY_SQL = FLATTEN_EVENTS_SQL.replace(
    "FROM event_records", f"FROM ({_day_records_sql(STAGE_EXAMPLE_DAY)})")


def _star_counts_sql(fact: str, actor: str, org: str, repo: str, event_date: str = "f.event_date") -> str:
    return (f"SELECT {event_date} AS event_date, a.actor_login, a.actor_url, o.org_login, o.org_url, "
            f"r.repo_name, r.repo_url, f.public, f.type AS event_type, "
            f"CAST(COUNT(*) AS DECIMAL(20,0)) AS count FROM ({fact}) f "
            f"LEFT JOIN ({actor}) a ON f.actor_id = a.actor_id "
            f"LEFT JOIN (SELECT * FROM ({org}) WHERE org_id IS NOT NULL) o ON f.org_id = o.org_id "
            f"LEFT JOIN ({repo}) r ON f.repo_id = r.repo_id "
            f"GROUP BY ALL")


ENRICHED_EVENTS_SQL = """
SELECT f.event_id, f.event_date, a.actor_login, a.actor_url, o.org_login, o.org_url,
       r.repo_name, r.repo_url, f.public, f.type
FROM fact_history f
LEFT JOIN actor_dim a ON f.actor_id = a.actor_id
LEFT JOIN (SELECT * FROM org_dim WHERE org_id IS NOT NULL) o ON f.org_id = o.org_id
LEFT JOIN repo_dim r ON f.repo_id = r.repo_id
"""

DAILY_EVENT_COUNTS_ALL_DAYS_SQL = _star_counts_sql(
    "SELECT * FROM fact_history WHERE event_date IS NOT NULL", "SELECT * FROM actor_dim",
    "SELECT * FROM org_dim", "SELECT * FROM repo_dim")

RELOAD_DAILY_COUNTS_SQL = _star_counts_sql(
    f"SELECT * FROM fact_history WHERE event_date = DATE '{FACT_EXAMPLE_DAY}'",
    "SELECT * FROM actor_dim", "SELECT * FROM org_dim", "SELECT * FROM repo_dim")


def _latest_all_sql(entity: str) -> str:
    key, name_col, url_col = DIMENSIONS[entity]
    struct, name = _SQL_FIELDS[entity]
    return (f"SELECT CAST({struct}.id AS DECIMAL(20,0)) AS {key}, {struct}.{name} AS {name_col}, "
            f"{struct}.url AS {url_col} FROM event_records "
            f"QUALIFY row_number() OVER (PARTITION BY {struct}.id ORDER BY created_at DESC, "
            f"TRY_CAST(id AS DECIMAL(20,0)) DESC, id DESC) = 1")


SINGLE_BATCH_DAILY_COUNTS_SQL = _star_counts_sql(
    _new_fact_sql(), _latest_all_sql("actor"), _latest_all_sql("org"), _latest_all_sql("repo"))

DAILY_LOAD_SQL = _star_counts_sql(
    f"SELECT * FROM (SELECT {_FH_COLS} FROM fact_history WHERE load_date IS DISTINCT FROM "
    f"DATE '{FIRST_DAY}' UNION ALL {_new_fact_sql(FIRST_DAY)}) WHERE event_date = DATE '{FIRST_DAY}'",
    _upsert_sql("actor", FIRST_DAY), _upsert_sql("org", FIRST_DAY), _upsert_sql("repo", FIRST_DAY))


def _stage_entity_sql(entity: str) -> str:
    struct, name = _SQL_FIELDS[entity]
    return (f"SELECT '{entity}' AS entity, CAST(substr(archive_file, 1, 4) AS BIGINT) AS year, "
            f"CAST(substr(archive_file, 6, 2) AS BIGINT) AS month, "
            f"CAST(substr(archive_file, 9, 2) AS BIGINT) AS day, {struct}.id AS id, "
            f"{struct}.{name} AS value, {struct}.url AS url FROM event_records "
            f"QUALIFY row_number() OVER (PARTITION BY substr(archive_file, 1, 10), {struct}.id "
            f"ORDER BY created_at DESC, TRY_CAST(id AS DECIMAL(20,0)) DESC, id DESC) = 1")


STAGE_ENTITIES_ALL_DAYS_SQL = " UNION ALL ".join(_stage_entity_sql(e) for e in ("repo", "actor", "org"))

REGISTER_STAGE_TABLES_SQL = (
    "SELECT 'events' AS entity, CAST(substr(archive_file, 1, 4) AS BIGINT) AS year, "
    "CAST(substr(archive_file, 6, 2) AS BIGINT) AS month, "
    "CAST(substr(archive_file, 9, 2) AS BIGINT) AS day, COUNT(*) AS rows "
    "FROM event_records GROUP BY 1, 2, 3, 4 UNION ALL "
    "SELECT entity, year, month, day, COUNT(*) AS rows FROM (" + STAGE_ENTITIES_ALL_DAYS_SQL +
    ") GROUP BY 1, 2, 3, 4")


def _step_sql(prev: str, source: str) -> str:
    """One day's plain-inequality upsert of (k, n, u) rows, NULL source keys skipped."""
    take = ("(s.k IS NOT NULL AND (t.k IS NULL OR COALESCE(t.n <> s.n, false) "
            "OR COALESCE(t.u <> s.u, false)))")
    return (f"SELECT COALESCE(t.k, s.k) AS k, CASE WHEN {take} THEN s.n ELSE t.n END AS n, "
            f"CASE WHEN {take} THEN s.u ELSE t.u END AS u FROM {prev} t "
            f"FULL OUTER JOIN (SELECT * FROM ({source}) WHERE k IS NOT NULL) s ON t.k = s.k")


def _history_ctes(days) -> list[str]:
    """CTEs ``<entity>_<i>``: each dimension after the first i days, in date order."""
    ctes = []
    for entity in ("repo", "actor", "org"):
        key, name_col, url_col = DIMENSIONS[entity]
        ctes.append(f"{entity}_0 AS (SELECT {key} AS k, {name_col} AS n, {url_col} AS u "
                    f"FROM {entity}_dim)")
        for i, d in enumerate(days, 1):
            ctes.append(f"{entity}_{i} AS ({_step_sql(f'{entity}_{i - 1}', _source_sql(entity, d))})")
    return ctes


def _named(entity: str, cte: str) -> str:
    key, name_col, url_col = DIMENSIONS[entity]
    return f"SELECT k AS {key}, n AS {name_col}, u AS {url_col} FROM {cte}"


def _backfill_sql(days) -> str:
    first = days[0]
    ctes = _history_ctes(days)
    parts = []
    for i, d in enumerate(days, 1):
        fact = (f"SELECT * FROM (SELECT {_FH_COLS} FROM fact_history WHERE load_date IS NULL OR "
                f"load_date NOT BETWEEN DATE '{first}' AND DATE '{d}' UNION ALL "
                f"SELECT * FROM ({_new_fact_sql()}) WHERE load_date BETWEEN DATE '{first}' AND "
                f"DATE '{d}') WHERE event_date = DATE '{d}'")
        parts.append(_star_counts_sql(fact, _named("actor", f"actor_{i}"),
                                      _named("org", f"org_{i}"), _named("repo", f"repo_{i}")))
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


_BACKFILL_DAYS = day_range(FIRST_DAY, LAST_DAY)
BACKFILL_DAYS_SQL = _backfill_sql(_BACKFILL_DAYS)
RESUME_BACKFILL_AFTER_STOP_SQL = BACKFILL_DAYS_SQL

TOP_REPOSITORIES_FROM_AGGREGATE_SQL = (
    f"WITH agg AS ({BACKFILL_DAYS_SQL}), totals AS (SELECT repo_name, repo_url, "
    f"CAST(SUM(count) AS BIGINT) AS events FROM agg GROUP BY 1, 2) "
    f"SELECT CAST(row_number() OVER (ORDER BY events DESC, repo_name ASC NULLS LAST, "
    f"repo_url ASC NULLS LAST) AS INTEGER) AS rank, repo_name, repo_url, events FROM totals "
    f"ORDER BY events DESC, repo_name ASC NULLS LAST, repo_url ASC NULLS LAST LIMIT 10")

EVENT_TIMELINE_FROM_AGGREGATE_SQL = (
    f"WITH agg AS ({BACKFILL_DAYS_SQL}) SELECT event_date, event_type, "
    f"CAST(SUM(count) AS BIGINT) AS events FROM agg GROUP BY 1, 2")

_FINAL_FACT_SQL = (
    f"SELECT {_FH_COLS} FROM fact_history WHERE load_date IS NULL OR load_date NOT BETWEEN "
    f"DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}' UNION ALL SELECT * FROM ({_new_fact_sql()}) "
    f"WHERE load_date BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'")

AGGREGATE_RECONCILIATION_SQL = (
    f"WITH agg AS ({BACKFILL_DAYS_SQL}), f AS (SELECT event_date, COUNT(*) AS fact_rows "
    f"FROM ({_FINAL_FACT_SQL}) GROUP BY 1), a AS (SELECT event_date, "
    f"CAST(SUM(count) AS BIGINT) AS aggregated FROM agg GROUP BY 1) "
    f"SELECT f.event_date, f.fact_rows, COALESCE(a.aggregated, 0) AS aggregated, "
    f"f.fact_rows - COALESCE(a.aggregated, 0) AS missing FROM f LEFT JOIN a USING (event_date)")

_N = len(_BACKFILL_DAYS)
BACKFILL_DIMENSIONS_SQL = "WITH " + ",\n".join(_history_ctes(_BACKFILL_DAYS)) + "\n" + \
    "\nUNION ALL\n".join(f"SELECT '{e}' AS entity, k AS id, n AS value, u AS url FROM {e}_{_N}"
                         for e in ("repo", "actor", "org"))

REPLAY_DAY_SQL = ("WITH " + ",\n".join(_history_ctes(_BACKFILL_DAYS)) +
                  f",\nreplayed AS ({_step_sql(f'repo_{_N}', _source_sql('repo', REPLAY_DAY))})\n"
                  "SELECT k AS repo_id, n AS repo_name, u AS repo_url FROM replayed")


def _replay_range_sql(first, last) -> str:
    """The backfilled aggregate with the days of the range counted again after all loads."""
    reloaded = day_range(first, last)
    parts = [f"SELECT * FROM ({BACKFILL_DAYS_SQL}) WHERE event_date NOT BETWEEN DATE '{first}' AND DATE '{last}'"]
    for i, d in enumerate(reloaded, _N + 1):
        parts.append(_star_counts_sql(f"SELECT * FROM ({_FINAL_FACT_SQL}) WHERE event_date = DATE '{d}'", _named("actor", f"actor_{i}"),
                                      _named("org", f"org_{i}"), _named("repo", f"repo_{i}")))
    return "WITH " + ",\n".join(_history_ctes(_BACKFILL_DAYS + reloaded)) + "\n" + "\nUNION ALL\n".join(parts)


REPLAY_RANGE_SQL = _replay_range_sql(dt.date(2024, 3, 4), dt.date(2024, 3, 8))


def _changes_sql(days) -> str:
    parts = []
    for i, d in enumerate(days, 1):
        for e in ("repo", "actor", "org"):
            parts.append(
                f"SELECT DATE '{d}' AS load_date, '{e}' AS entity, "
                f"COUNT(*) FILTER (WHERE t.k IS NULL) AS inserted, "
                f"COUNT(*) FILTER (WHERE t.k IS NOT NULL AND (COALESCE(t.n <> s.n, false) "
                f"OR COALESCE(t.u <> s.u, false))) AS updated, "
                f"COUNT(*) FILTER (WHERE t.k IS NOT NULL AND NOT (COALESCE(t.n <> s.n, false) "
                f"OR COALESCE(t.u <> s.u, false))) AS unchanged "
                f"FROM (SELECT * FROM ({_source_sql(e, d)}) WHERE k IS NOT NULL) s "
                f"LEFT JOIN (SELECT * FROM {e}_{i - 1} WHERE k IS NOT NULL) t ON t.k = s.k")
    return "WITH " + ",\n".join(_history_ctes(days)) + "\n" + "\nUNION ALL\n".join(parts)


DIMENSION_CHANGES_PER_DAY_SQL = _changes_sql(_BACKFILL_DAYS)


# Raw lines of archive_lines parsed into records of the event_records shape.
ARCHIVE_RECORDS_SQL = """
SELECT json_extract_string(line, '$.id') AS id, json_extract_string(line, '$.type') AS type,
       {'id': TRY_CAST(json_extract(line, '$.actor.id') AS BIGINT),
        'login': json_extract_string(line, '$.actor.login'),
        'url': json_extract_string(line, '$.actor.url')} AS actor,
       {'id': TRY_CAST(json_extract(line, '$.repo.id') AS BIGINT),
        'name': json_extract_string(line, '$.repo.name'),
        'url': json_extract_string(line, '$.repo.url')} AS repo,
       TRY_CAST(json_extract(line, '$.public') AS BOOLEAN) AS public,
       json_extract_string(line, '$.created_at') AS created_at,
       CASE WHEN json_type(line, '$.org') IS NULL OR json_type(line, '$.org') = 'NULL' THEN NULL
            ELSE {'id': TRY_CAST(json_extract(line, '$.org.id') AS BIGINT),
                  'login': json_extract_string(line, '$.org.login'),
                  'url': json_extract_string(line, '$.org.url')} END AS org,
       file_name AS archive_file
FROM archive_lines
WHERE CASE WHEN regexp_full_match(line, '\\s*') THEN false WHEN NOT json_valid(line) THEN false
           ELSE json_type(line) = 'OBJECT' END
"""

ARCHIVE_LOAD_DAY = dt.date(2024, 3, 15)

DAILY_LOAD_FROM_ARCHIVE_FILES_SQL = (
    f"WITH archive_records AS ({ARCHIVE_RECORDS_SQL}) " + _star_counts_sql(
        f"SELECT * FROM (SELECT {_FH_COLS} FROM fact_history WHERE load_date IS DISTINCT FROM "
        f"DATE '{ARCHIVE_LOAD_DAY}' UNION ALL {_new_fact_sql(ARCHIVE_LOAD_DAY, 'archive_records')}) "
        f"WHERE event_date = DATE '{ARCHIVE_LOAD_DAY}'",
        *[_upsert_sql(e, ARCHIVE_LOAD_DAY, records="archive_records")
          for e in ("actor", "org", "repo")]))


def _change_log_sql(days) -> str:
    parts = []
    for i, d in enumerate(days, 1):
        for e in ("repo", "actor", "org"):
            changed = "(COALESCE(t.n <> s.n, false) OR COALESCE(t.u <> s.u, false))"
            parts.append(
                f"SELECT '{e}' AS entity, DATE '{d}' AS load_date, s.k AS id, "
                f"CASE WHEN t.k IS NULL THEN 'inserted' ELSE 'updated' END AS change, "
                f"s.n AS value, s.u AS url "
                f"FROM (SELECT * FROM ({_source_sql(e, d)}) WHERE k IS NOT NULL) s "
                f"LEFT JOIN (SELECT * FROM {e}_{i - 1} WHERE k IS NOT NULL) t ON t.k = s.k "
                f"WHERE t.k IS NULL OR {changed}")
    return "WITH " + ",\n".join(_history_ctes(days)) + "\n" + "\nUNION ALL\n".join(parts)


DIMENSION_CHANGE_LOG_SQL = _change_log_sql(_BACKFILL_DAYS)


def _refresh_late_sql(days) -> str:
    """Each event day counted from the final fact, with the names after the last load that touched it."""
    first, last = days[0], days[-1]
    touched = (f"touched AS (SELECT event_date, MAX(load_date) AS load FROM (SELECT event_date, load_date FROM ({_new_fact_sql()}) "
               f"UNION ALL SELECT event_date, load_date FROM fact_history) WHERE load_date BETWEEN DATE '{first}' AND DATE '{last}' GROUP BY 1)")
    parts = [_star_counts_sql(f"SELECT * FROM ({_FINAL_FACT_SQL}) WHERE event_date IN (SELECT event_date FROM touched WHERE load = DATE '{d}')",
                              _named("actor", f"actor_{i}"), _named("org", f"org_{i}"), _named("repo", f"repo_{i}"))
             for i, d in enumerate(days, 1)]
    return "WITH " + ",\n".join(_history_ctes(days) + [touched]) + "\n" + "\nUNION ALL\n".join(parts)


REFRESH_LATE_EVENT_DAYS_SQL = _refresh_late_sql(_BACKFILL_DAYS)

ERASE_ACTORS_SQL = _star_counts_sql(
    "SELECT * REPLACE (CASE WHEN actor_id % 20 <> 0 THEN actor_id END AS actor_id) FROM fact_history WHERE event_date IS NOT NULL",
    "SELECT * FROM actor_dim WHERE actor_id % 20 <> 0", "SELECT * FROM org_dim WHERE org_id IS NOT NULL", "SELECT * FROM repo_dim")

FIND_EVENTS_SQL = f"""
WITH fact AS ({_new_fact_sql()}),
asked AS (SELECT CAST(id AS DECIMAL(20,0)) AS id FROM event_records UNION SELECT event_id FROM fact_history),
found AS (SELECT {_FACT_COLS}, COUNT(*) AS copies FROM fact GROUP BY ALL)
SELECT a.id AS event_id, f.* EXCLUDE (event_id, copies), COALESCE(copies, 0) AS copies
FROM (SELECT id FROM asked WHERE id % 50 = 0) a LEFT JOIN found f ON f.event_id = a.id
"""

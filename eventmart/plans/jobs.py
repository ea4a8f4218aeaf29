"""The daily load: raw records of one folder day to stage, dimensions, fact and aggregate.

``daily_load`` runs the steps in order and commits the day last:

1. ``stage_day`` - the day's records become stage events plus the latest repo, actor and
   org row per id, each written to its own day folder.
2. ``upsert_dimensions`` - each dimension gets the day's latest rows (SCD type 1) and is
   written as a new version.
3. ``reload_fact`` - the fact rows of load day D are replaced by the day's stage events.
4. ``recompute_daily`` - the aggregate of event day D is rebuilt from the fact and the
   new dimensions.
5. the commit records the day and the dimension versions.

A load stopped at any point leaves the last commit untouched; running the day again
redoes every step and replaces the same folders, so a restart or a repeat gives the state
an uninterrupted run gives.  ``backfill`` loads days in date order and skips days that
already have a commit, so it resumes where a stopped run ended.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.expressions import as_date, day_range, record_day
from eventmart.operators.dimensions import stage_to_source, upsert_entity
from eventmart.operators.facts import daily_event_counts, semi_join_days
from eventmart.operators.latest import latest_entity
from eventmart.operators.normalize import flatten_events, to_fact_rows
from eventmart.session import checkpoint_root
from eventmart.sources.mart import Mart
from eventmart.schemas import DAILY_COUNTS, STAGE
from eventmart.sources.raw import fetch_files, good_records, parse_lines, quarantine, read_raw_days
from eventmart.sources.stage import ENTITIES, read_stage_day, write_stage_day, write_stage_days

DIM_ENTITIES = ("repo", "actor", "org")


def folder_day_records(records: DataFrame, day) -> DataFrame:
    """Raw records delivered in the hourly files of one folder day.

    The file-name prefix filter is pushed into the Parquet scan; for archive files on
    disk, read the day's folder instead (``sources.raw.read_raw_day``).
    """
    d = as_date(day)
    if "load_date" not in records.columns:
        records = records.where(F.col("archive_file").startswith(d.isoformat()))
    return records.where(record_day(records) == F.lit(d))


@contextmanager
def raw_records(spark: SparkSession, raw_root: str, days: list, quarantine_root: str) -> Iterator[DataFrame]:
    """Records of the raw day folders, parsed once and kept at hand while the context lasts.

    Every line is either among them or, with the reason, in its day's folder of the quarantine, which
    is replaced when the day is read again.
    """
    parsed = parse_lines(read_raw_days(spark, raw_root, days), for_mart=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = quarantine(parsed)
        run_together([lambda d=as_date(d): bad.where(F.col("load_date") == F.lit(d)).write.mode("overwrite").parquet(
            f"{quarantine_root}/{d.isoformat()}") for d in days])
        yield good_records(parsed)
    finally:
        parsed.unpersist()


def stage_day(records: DataFrame, stage_root: str, day) -> dict[str, str]:
    """Split one folder day of raw records into the four stage folders of that day.

    The day's narrow projection is persisted once and read by the four writes, which run
    as concurrent jobs; the folders of other days are not touched and a rerun replaces
    the same folders.
    """
    d = as_date(day)
    rows = folder_day_records(records, d).select(
        "id", "type", "actor", "repo", "public", "created_at", "org")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    outputs = {"events": flatten_events(rows, with_parts=False)}
    outputs.update({entity: latest_entity(rows, entity) for entity in DIM_ENTITIES})
    try:
        written = run_together([lambda e=e, df=df: write_stage_day(df, stage_root, e, d)
                                for e, df in outputs.items()])
    finally:
        rows.unpersist()
    return dict(zip(outputs, written))


def run_together(tasks: list, max_workers: int = 8) -> list:
    """Run independent Spark actions as concurrent jobs and wait for all of them.

    Jobs submitted from several driver threads share the executors, so the fixed cost of
    each small job overlaps instead of adding up.  The first error is raised.
    """
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def stage_days(records: DataFrame, stage_root: str,
               entities=("events", "repo", "actor", "org")) -> None:
    """Stage every folder day present in ``records`` with one job per entity.

    The folders written are the ones ``stage_day`` writes day by day: stage events per
    record, and the latest row per id per folder day.  Only the days present are
    replaced.  The entity jobs are independent and run concurrently.
    """
    def stage(entity):
        if entity == "events":
            df = flatten_events(records)
        else:
            df = latest_entity(records, entity, by_folder_day=True)
            df = df.select("*", F.year("folder_day").cast("bigint").alias("year"),
                           F.month("folder_day").cast("bigint").alias("month"),
                           F.dayofmonth("folder_day").cast("bigint").alias("day"))
        write_stage_days(df.where(F.col("year").isNotNull()), stage_root, entity)

    run_together([lambda e=e: stage(e) for e in entities])


def clear_stage_days(spark: SparkSession, stage_root: str, days: list) -> None:
    """Stage days without any record, so that rows staged for them earlier are not loaded."""
    run_together([lambda d=d, e=e: write_stage_day(spark.createDataFrame([], STAGE[e]), stage_root, e, d)
                  for d in days for e in ENTITIES] or [lambda: None])


def upsert_dimensions(spark: SparkSession, mart: Mart, stage_root: str, day,
                      null_safe: bool = False, null_keys: str = "skip") -> dict[str, str]:
    """Write new versions of the three dimensions with the day's stage rows applied.

    Nothing is committed here; the versions become current when the day commits.
    """
    d = as_date(day)
    seq = mart.next_seq()
    versions = {}
    for entity in DIM_ENTITIES:
        source = stage_to_source(read_stage_day(spark, stage_root, entity, d), entity)
        new = upsert_entity(mart.dim(entity), source, entity, null_safe=null_safe,
                            null_keys=null_keys if entity == "org" else "skip")
        versions[entity] = mart.write_dim(entity, new, seq)
    return versions


def reload_fact(spark: SparkSession, mart: Mart, stage_root: str, day) -> None:
    """Replace load day ``day`` of the fact with the day's stage events, repeats kept."""
    d = as_date(day)
    events = read_stage_day(spark, stage_root, "events", d)
    mart.write_fact_load(to_fact_rows(events, load_date=d), d)


def daily_counts_for_day(spark: SparkSession, mart: Mart, day,
                         versions: dict[str, str] | None = None, loading=None) -> DataFrame:
    """The aggregate of event day ``day`` from the stored fact and given dimensions.

    ``loading`` names a load whose rows count although it is not committed yet."""
    d = as_date(day)
    if versions is None:
        actor, org, repo = mart.dims()
    else:
        actor, org, repo = (mart.dim_version(e, versions[e]) for e in ("actor", "org", "repo"))
    return daily_event_counts(mart.fact_event_day(d, loading), actor, org, repo)


def recompute_daily(spark: SparkSession, mart: Mart, day,
                    versions: dict[str, str] | None = None, loading=None) -> None:
    """Replace the aggregate partition of event day ``day``; other days stay."""
    mart.write_daily_day(daily_counts_for_day(spark, mart, day, versions, loading), day)


def recompute_days(spark: SparkSession, mart: Mart, days: set, versions: dict[str, str], loading=None) -> None:
    """Replace the aggregate of several event days, reading each dimension once for all of them."""
    if len(days) == 1:
        recompute_daily(spark, mart, *days, versions, loading)
    elif days:
        fact = mart.fact_event_days(sorted(days), loading)
        held = {row.event_date for row in fact.select("event_date").distinct().collect()}
        for day in days - held:
            mart.write_daily_day(spark.createDataFrame([], DAILY_COUNTS), day)
        mart.write_daily_days(daily_event_counts(fact, *(mart.dim_version(e, versions[e]) for e in ("actor", "org", "repo"))))


def replace_fact_load(mart: Mart, rows: DataFrame, day) -> set:
    """Replace load ``day`` of the fact; the event days of the rows it removed or added."""
    touched = mart.load_event_days(day)
    mart.write_fact_load(rows, day)
    return touched | mart.load_event_days(day)


def daily_load(spark: SparkSession, records: DataFrame, mart: Mart, stage_root: str, day,
               null_safe: bool = False, null_keys: str = "skip",
               database: str | None = None, staged: bool = False, refresh_late: bool = False) -> dict:
    """Load one folder day from raw records to the mart and commit it.

    The day's narrow projection is persisted once.  It is written to the stage area and
    the same in-memory rows feed the dimension upserts and the fact reload, so the day is
    read from the archive once.  The stage writes, the three dimension versions and the
    fact reload do not depend on each other and run as concurrent jobs; the aggregate
    then reads the new fact and dimensions, and the commit comes last.  Passing an older
    day replays it: the last load wins.  ``database`` registers the mart tables in the
    catalog (created if absent) after the commit.  With ``refresh_late`` the aggregate of
    every event day whose fact rows the load removed or added is counted anew, not only that of ``day``.
    """
    d = as_date(day)
    mart.begin([d])
    touched: set = set()
    rows = folder_day_records(records, d).select(
        "id", "type", "actor", "repo", "public", "created_at", "org")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    seq = mart.next_seq()
    versions = {}
    try:
        events = flatten_events(rows, with_parts=False)
        tasks = [lambda: touched.update(replace_fact_load(mart, to_fact_rows(events, load_date=d), d))]
        if not staged:
            tasks.append(lambda: write_stage_day(events, stage_root, "events", d))
        for entity in DIM_ENTITIES:
            latest = latest_entity(rows, entity)
            new = upsert_entity(mart.dim(entity), stage_to_source(latest, entity), entity,
                                null_safe=null_safe,
                                null_keys=null_keys if entity == "org" else "skip")
            if not staged:
                tasks.append(lambda latest=latest, entity=entity:
                             write_stage_day(latest, stage_root, entity, d))
            tasks.append(lambda new=new, entity=entity:
                         versions.__setitem__(entity, mart.write_dim(entity, new, seq)))
        run_together(tasks)
    finally:
        rows.unpersist()
    recompute_days(spark, mart, touched if refresh_late else {d}, versions, loading=d)
    entry = mart.commit(d, versions)
    if database:
        mart.register(database)
    return entry


def backfill(spark: SparkSession, records: DataFrame, mart: Mart, stage_root: str,
             start, end, database: str | None = None, repeat_last: bool = False,
             **options) -> Mart:
    """Load every folder day from ``start`` to ``end`` in date order.

    Days with a commit are skipped, so a stopped backfill restarted with the same
    arguments carries on from the first day whose load did not complete.  That day is the
    only one a stop can leave half-written, and stays hidden until it is loaded again.
    ``repeat_last`` also reruns the last completed day of the range, which changes nothing.  All pending days are staged first, one job
    per entity, and each day's mart load then runs in date order.
    """
    done = mart.completed_loads()
    days = [d for d in day_range(start, end) if d not in done]
    if days and mart.head() is not None and mart.head()["load_date"] is not None:
        finished = [d for d in day_range(start, end) if d in done and d < days[0]]
        if repeat_last and finished:
            days = [finished[-1]] + days
    if days:
        fday = F.col("load_date")  # a column, so that later steps don't read it from the file name again
        pending = records.withColumn("load_date", record_day(records)).where(fday.between(F.lit(min(days)), F.lit(max(days))))
        stage_days(pending, stage_root)
        present = {r.d for r in pending.select(fday.alias("d")).distinct().collect()}
        clear_stage_days(spark, stage_root, [d for d in days if d not in present])
        load_staged_days(spark, mart, stage_root, days, **options)
    if database:
        mart.register(database)
    return mart


def load_staged_days(spark: SparkSession, mart: Mart, stage_root: str, days: list,
                     null_safe: bool = False, null_keys: str = "skip", refresh_late: bool = False) -> None:
    """Load already staged folder days into the mart in date order, overlapping days.

    Each day does what ``daily_load`` does after staging, with the same result.  The
    steps of neighbouring days overlap where they do not depend on each other: the
    dimension upserts of day D+1 need only day D's dimension versions, so they run
    while day D's aggregate is computed; the fact load of day D+1 holds late rows of
    event day D, so it is written only after day D's commit: a restart that counts day D
    again must not find them.  ``refresh_late`` is that of
    ``daily_load``.  Versions are numbered by day, so a stop anywhere leaves the last commit
    consistent and a restart redoes the first uncommitted day.
    """
    days = [as_date(d) for d in days]
    seq0 = mart.next_seq()
    head = mart.head()
    mart.begin(days)
    touched: dict[int, set] = {}
    versions: list[dict | None] = [None] * len(days)

    def dims(i: int, previous: dict) -> None:
        d = days[i]
        out = {}
        for entity in DIM_ENTITIES:
            source = stage_to_source(read_stage_day(spark, stage_root, entity, d), entity)
            new = upsert_entity(mart.dim_version(entity, previous[entity]), source, entity,
                                null_safe=null_safe,
                                null_keys=null_keys if entity == "org" else "skip")
            out[entity] = new
        versions[i] = dict(zip(out, run_together(
            [lambda e=e, df=df: mart.write_dim(e, df, seq0 + i) for e, df in out.items()])))

    def fact(i: int) -> None:
        events = read_stage_day(spark, stage_root, "events", days[i])
        touched[i] = replace_fact_load(mart, to_fact_rows(events, load_date=days[i]), days[i])

    current = {e: head[f"dim_{e}"] for e in DIM_ENTITIES}
    run_together([lambda: dims(0, current), lambda: fact(0)])
    for i, d in enumerate(days):
        step = [lambda i=i, d=d: recompute_days(spark, mart, touched[i] if refresh_late else {d}, versions[i], loading=d)]
        if i + 1 < len(days):
            step.append(lambda i=i: dims(i + 1, versions[i]))
        run_together(step)
        mart.commit(d, versions[i])
        if i + 1 < len(days):
            fact(i + 1)


def start_mart(spark: SparkSession, root: str, repo_dim: DataFrame, actor_dim: DataFrame,
               org_dim: DataFrame, fact: DataFrame | None, buckets: int | None = None) -> Mart:
    """A mart at ``root``, started from existing tables unless it already has loads.

    ``buckets`` stores the dimensions bucketed by key (see ``Mart``).
    """
    mart = Mart(spark, root, buckets=buckets)
    mart.bootstrap(repo_dim, actor_dim, org_dim, fact)
    return mart


def download_and_load(spark: SparkSession, manifest: DataFrame, raw_root: str, mart: Mart, stage_root: str,
                      database: str | None = None) -> DataFrame:
    """The scheduled run: fetch every file of the manifest's days, then load the days in date order.

    It stops at the first day that lacks a file; neither that day nor a later one is loaded, so running it
    again later carries on there.  Returns a row for each day with its ``status``: 'loaded', 'incomplete'
    (where the run stopped) or 'waiting', and for loaded days what became of their lines.
    """
    fetched = f"{stage_root}/_fetched/{uuid.uuid4().hex}"
    fetch_files(manifest, raw_root).write.parquet(fetched)
    found = manifest.select("load_date", "hour", "raw_path").join(
        spark.read.parquet(fetched).where("status = 'ok'").select("raw_path", F.lit(True).alias("ok")), "raw_path", "left")
    days = found.groupBy("load_date").agg(
        F.count("ok").cast("int").alias("files"),
        F.sort_array(F.collect_list(F.when(F.col("ok").isNull(), F.col("hour")))).alias("missing_hours"))
    rows = days.orderBy("load_date").collect()  # one for each day of the run
    stop = next((row.load_date for row in rows if row.missing_hours), None)
    due = [row.load_date for row in rows if stop is None or row.load_date < stop]
    quarantine_root = f"{stage_root}/_quarantine"
    if due:
        with raw_records(spark, raw_root, due, quarantine_root) as records:
            backfill(spark, records, mart, stage_root, due[0], due[-1], database=database)
    days = spark.createDataFrame(rows, days.schema).withColumn(
        "status", F.when(F.col("load_date") == F.lit(stop), "incomplete").when(F.col("load_date") > F.lit(stop), "waiting").otherwise("loaded"))
    counts = {"fact_rows": mart.fact().groupBy("load_date").agg(F.count("*").alias("fact_rows")),
              "aggregated": mart.daily().groupBy(F.col("event_date").alias("load_date")).agg(F.sum("count").cast("long").alias("aggregated"))}
    if due:
        bad = spark.read.parquet(*[f"{quarantine_root}/{day.isoformat()}" for day in due])
        counts["bad_lines"] = bad.groupBy("load_date").agg(F.count("*").alias("bad_lines"))
    for count in counts.values():
        days = days.join(count, "load_date", "left")
    return days.select("load_date", "files", "missing_hours", "status", *[
        F.when(F.col("status") == "loaded", F.coalesce(F.col(name) if name in counts else F.lit(0), F.lit(0))).otherwise(0).cast("long").alias(name)
        for name in ("bad_lines", "fact_rows", "aggregated")])


def load_with_accounts(spark: SparkSession, raw_root: str, days: list, mart: Mart, stage_root: str) -> DataFrame:
    """Load raw day folders and say per source file where its lines went: the fact or the quarantine.

    A day whose fact does not hold a row for every line loaded is an error.
    """
    quarantine_root = f"{stage_root}/_quarantine"
    files = f"{stage_root}/_accounts/{uuid.uuid4().hex}"
    with raw_records(spark, raw_root, days, quarantine_root) as records:
        backfill(spark, records, mart, stage_root, min(days), max(days))
        (records.groupBy("load_date", F.col("archive_file").alias("file_name")).agg(F.count("*").alias("fact_rows"))
         .write.parquet(files))
    loaded = spark.read.parquet(files)
    stored = mart.fact().groupBy("load_date").agg(F.count("*").alias("stored"))
    short = loaded.groupBy("load_date").agg(F.sum("fact_rows").alias("sent")).join(stored, "load_date", "left").where("not stored <=> sent")
    if lost := [str(row.load_date) for row in short.collect()]:
        raise RuntimeError(f"the fact lacks lines of {', '.join(lost)}")
    bad = spark.read.parquet(*[f"{quarantine_root}/{as_date(day).isoformat()}" for day in days])
    bad = bad.groupBy("load_date", "file_name").agg(F.count("*").alias("quarantined"))
    lines = read_raw_days(spark, raw_root, days).groupBy("load_date", "file_name").agg(F.count("*").alias("lines"))
    return lines.join(loaded, ["load_date", "file_name"], "left").join(bad, ["load_date", "file_name"], "left").fillna(
        0, ["fact_rows", "quarantined"])


def erase_actors(spark: SparkSession, mart: Mart, ids: DataFrame) -> None:
    """Erase people from the mart: their dimension rows, their ids in the fact and their names in the aggregate.

    ``ids`` has one column of actor ids.  Their events stay, with a NULL actor, and the aggregate of each event
    day that has any is counted anew.  Only folders with such events are rewritten, and every stored version of
    the dimension.  Asking again changes nothing.  The new fact rows are kept in the shared folder until they have replaced the old.
    """
    kept = f"{checkpoint_root(spark)}/eventmart/erased-{uuid.uuid4().hex}"
    erased = ids.select(F.col(ids.columns[0]).cast("decimal(20,0)").alias("_id")).where("_id is not null").distinct().checkpoint()
    theirs = F.col("actor_id") == F.col("_id")
    folders = mart.fact().join(erased, theirs, "left_semi").select("load_date", "event_date").distinct().checkpoint()
    held = mart.fact().join(folders.withColumnsRenamed({"load_date": "_l", "event_date": "_e"}),
                            F.col("load_date").eqNullSafe(F.col("_l")) & F.col("event_date").eqNullSafe(F.col("_e")), "left_semi")
    (held.join(erased, theirs, "left").withColumn("actor_id", F.when(F.col("_id").isNull(), F.col("actor_id")))
     .drop("_id").write.parquet(kept))
    mart.replace_fact_folders(spark.read.parquet(kept))
    for path in mart.dim_versions("actor"):
        left = mart.dim_version("actor", path).join(erased, theirs, "left_anti").checkpoint()
        mart.write_dim("actor", left, int(path.rsplit("/v", 1)[1]))
    mart.write_daily_days(daily_event_counts(semi_join_days(mart.fact(), folders.select("event_date")), *mart.dims()))

"""The mart: three dimensions, the event fact and the daily aggregate, on shared storage.

Layout under ``root``:

* ``dim_<entity>/v<seq>/`` - each load writes a new dimension version; the commit log
  says which versions are current, so a load that stops half-way never exposes a
  half-written dimension and a failed write never loses the old one.
* ``fct_events/load_date=L/event_date=E/`` - the fact, partitioned by the folder day it
  was loaded from, then by its own UTC day.  A load replaces exactly its ``load_date``
  folder, so reruns and late events keep each row exactly once.
* ``fct_events_dd/event_date=E/`` - the daily aggregate, one folder per event day.
* ``_commits/N/`` - one row per completed load: its day and the dimension versions.
* ``_started/N-.../`` - the days of each load or backfill, written before anything else of
  it.  Readers see no fact or aggregate of a day that was started and has no commit since,
  so a new day becomes visible with its commit and a failed load stays hidden.

Plain Parquet has no row-level DML, so every change is computed as a DataFrame and
written to a folder that no running plan reads.  One writer at a time is assumed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions.expressions import as_date
from eventmart.schemas import (DAILY_COUNTS, DIM_ACTOR, DIM_ORG, DIM_REPO, FACT_EVENTS_STORED)

DIM_SCHEMAS = {"repo": DIM_REPO, "actor": DIM_ACTOR, "org": DIM_ORG}
DIM_KEYS = {"repo": "repo_id", "actor": "actor_id", "org": "org_id"}

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("dim_repo", T.StringType()),
    T.StructField("dim_actor", T.StringType()),
    T.StructField("dim_org", T.StringType()),
    T.StructField("buckets", T.IntegerType()),
])
STARTED_SCHEMA = "seq long, load_date date"


TABLE_COMMENTS = {
    "dim_repo": "Repositories: current name and URL per repository id (SCD type 1)",
    "dim_actor": "Actors: current login and URL per actor id (SCD type 1)",
    "dim_org": "Organizations: current login and URL per organization id (SCD type 1)",
    "fct_events": "One row per archive record loaded, by load day and UTC event day",
    "fct_events_dd": "Daily event counts by actor, organization and repository names",
}

COLUMN_COMMENTS = {
    "dim_repo": {"repo_id": "Repository ID", "repo_name": "Repository name", "repo_url": "Repository URL"},
    "dim_actor": {"actor_id": "Actor ID", "actor_login": "Actor login", "actor_url": "Actor URL"},
    "dim_org": {"org_id": "Organization ID", "org_login": "Organization login", "org_url": "Organization URL"},
    "fct_events": {"event_id": "Event ID", "event_ts": "Event timestamp", "actor_id": "Actor ID", "org_id": "Org ID",
                   "repo_id": "Repo ID", "public": "Public flag", "type": "Event type", "load_date": "Load date",
                   "event_date": "Event date"},
    "fct_events_dd": {"event_date": "Event date", "actor_login": "Actor login", "actor_url": "Actor URL",
                      "org_login": "Organization login", "org_url": "Organization URL", "repo_name": "Repository name",
                      "repo_url": "Repository URL", "public": "Public flag", "event_type": "Event type",
                      "count": "Number of events, repeated deliveries included"},
}


def described_columns(table: str, schema: T.StructType) -> str:
    """The columns of a table definition, each with its type and description."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()} COMMENT '{COLUMN_COMMENTS[table][f.name]}'"
                     for f in schema.fields)


def read_if_present(reader, path: str) -> DataFrame | None:
    """The Parquet files of a path, or None where nothing is."""
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_clustered(df: DataFrame, path: str, key: str, mode: str = "overwrite") -> None:
    """Write rows with nearby keys together: range-partitioned and sorted by ``key``.

    Files and row groups then hold disjoint key ranges, so Parquet's least and greatest values and its
    Bloom filters spare a lookup nearly all of them.  The range shuffle samples its input first,
    which computes ``df`` one more time.
    """
    (df.repartitionByRange(key).sortWithinPartitions(key).write.mode(mode)
     .option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path))


class Mart:
    """Paths and read/write helpers for one mart root.

    With ``buckets`` the dimension versions are written bucketed and sorted by key and
    read through catalog tables, so a day's upsert joins the dimension without shuffling
    it: only the day's source rows are shuffled into the dimension's buckets.  The bucket
    count is recorded with each commit; tables are registered again from their folders in
    a new session.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._head: dict | None = None
        self._unfinished: set | None = None
        self._buckets = buckets
        self.database = "mart_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]

    @property
    def buckets(self) -> int | None:
        """Bucket count of the dimensions: the committed one, else the one asked for."""
        head = self.head()
        if head is not None and head.get("buckets"):
            return head["buckets"]
        return self._buckets

    # ---- paths
    @property
    def fact_root(self) -> str:
        return f"{self.root}/fct_events"

    @property
    def daily_root(self) -> str:
        return f"{self.root}/fct_events_dd"

    @property
    def commits_root(self) -> str:
        return f"{self.root}/_commits"

    def dim_root(self, entity: str) -> str:
        return f"{self.root}/dim_{entity}"

    # ---- commit log
    def head(self) -> dict | None:
        """The last completed load (seq, load_date, dimension versions), or None."""
        if self._head is None:
            log = self._log()
            row = log.orderBy(F.col("seq").desc()).limit(1).collect() if log is not None else []
            self._head = row[0].asDict() if row else None
        return self._head

    def _log(self) -> DataFrame | None:
        return self._read_log("_commits", COMMIT_SCHEMA)

    def _read_log(self, name: str, schema) -> DataFrame | None:
        """One of the mart's logs, or None while it has no entry."""
        return read_if_present(self.spark.read.schema(schema), f"{self.root}/{name}/*")

    def completed_loads(self) -> set:
        """Load days whose last load was committed (one small row per load)."""
        if self.head() is None:
            return set()
        return {r.load_date for r in self._log().select("load_date").distinct().collect()} - {None} - self.unfinished()

    def begin(self, days: list) -> None:
        """Hide the days about to be loaded, in this order, until each one commits."""
        started = [(self.next_seq() + place, as_date(day)) for place, day in enumerate(days)]
        (self.spark.createDataFrame(started, STARTED_SCHEMA).coalesce(1)
         .write.parquet(f"{self.root}/_started/{self.next_seq():08d}-{uuid.uuid4().hex}"))
        self._unfinished = self.unfinished() | {day for _, day in started}

    def unfinished(self) -> set:
        """Load days that were started and have no commit since: running or failed loads."""
        if self._unfinished is None:
            started = self._read_log("_started", STARTED_SCHEMA)
            if started is None:
                self._unfinished = set()
            else:
                commits = (self._log() if self.head() else self.spark.createDataFrame([], COMMIT_SCHEMA)).select(
                    "load_date", F.col("seq").alias("done"))
                last = started.groupBy("load_date").agg(F.max("seq").alias("seq")).join(
                    commits.groupBy("load_date").agg(F.max("done").alias("done")), "load_date", "left")
                self._unfinished = {r.load_date for r in last.where("done is null or done < seq").collect()}
        return self._unfinished

    def commit(self, load_date, versions: dict) -> dict:
        """Record a completed load.  Written last, so a stopped load is never visible."""
        unfinished = self.unfinished()
        seq = self.next_seq()
        buckets = self.buckets
        entry = {"seq": seq, "load_date": as_date(load_date) if load_date else None,
                 "dim_repo": versions["repo"], "dim_actor": versions["actor"],
                 "dim_org": versions["org"], "buckets": buckets}
        row = self.spark.range(1).select(
            F.lit(seq).cast("bigint").alias("seq"),
            F.lit(entry["load_date"]).cast("date").alias("load_date"),
            *[F.lit(versions[e]).alias(f"dim_{e}") for e in ("repo", "actor", "org")],
            F.lit(buckets).cast("int").alias("buckets"))
        row.write.mode("overwrite").parquet(f"{self.commits_root}/{seq:08d}")
        self._head = entry
        self._unfinished = unfinished - {entry["load_date"]}
        return entry

    def next_seq(self) -> int:
        return (self.head() or {"seq": -1})["seq"] + 1

    # ---- readers
    def dim(self, entity: str) -> DataFrame:
        """The current version of one dimension."""
        head = self.head()
        if head is None:
            raise RuntimeError(f"mart at {self.root} has no committed load")
        return self.dim_version(entity, head[f"dim_{entity}"])

    def dim_version(self, entity: str, path: str) -> DataFrame:
        """One written version of a dimension (through its bucketed table if bucketed)."""
        if self.buckets:
            return self.spark.table(self._bucketed_table(entity, path))
        return self.spark.read.schema(DIM_SCHEMAS[entity]).parquet(path)

    def _create_database(self, database: str) -> None:
        # The catalog's own folder lives with the mart, never in the working directory.
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
                       f"LOCATION '{self.root}/_catalog/{database}.db'")

    def _bucketed_table(self, entity: str, path: str, create: bool = True) -> str:
        name = f"{self.database}.dim_{entity}_{path.rsplit('/', 1)[1]}"
        if create:
            key = DIM_KEYS[entity]
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                             for f in DIM_SCHEMAS[entity].fields)
            self._create_database(self.database)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                           f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS "
                           f"LOCATION '{path}'")
        return name

    def dims(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.dim("actor"), self.dim("org"), self.dim("repo")

    def _loaded(self, df: DataFrame, day_col: str, loading=None) -> DataFrame:
        """Rows without those of unfinished loads but ``loading``; the filter prunes folders."""
        hidden = self.unfinished() - {loading}
        day = F.col(day_col)
        return df if not hidden else df.where(day.isNull() | ~day.isin(*hidden))

    def fact(self) -> DataFrame:
        """The stored fact of all committed loads; filters on its days prune folders."""
        df = (self.spark.read.schema(FACT_EVENTS_STORED).option("basePath", self.fact_root)
              .parquet(self.fact_root).select(*FACT_EVENTS_STORED.fieldNames()))
        return self._loaded(df, "load_date")

    def load_event_days(self, load_date) -> set:
        """The event days that one load's fact rows belong to (a few days)."""
        rows = read_if_present(self.spark.read.schema(FACT_EVENTS_STORED).option("basePath", self.fact_root),
                               f"{self.fact_root}/load_date={as_date(load_date).isoformat()}")
        return set() if rows is None else {r.event_date for r in rows.select("event_date").distinct().collect()} - {None}

    def fact_event_day(self, day, loading=None) -> DataFrame:
        """Fact rows of one event day from every completed load, and from ``loading``.

        Only the ``load_date=*/event_date=day`` folders are listed, so reading one day
        does not list the whole fact however many loads it holds.
        """
        return self.fact_event_days([day], loading)

    def fact_event_days(self, days: list, loading=None) -> DataFrame:
        """Fact rows of several event days, read as ``fact_event_day`` reads one."""
        names = ",".join(as_date(day).isoformat() for day in days)
        df = read_if_present(self.spark.read.schema(FACT_EVENTS_STORED).option("basePath", self.fact_root),
                             f"{self.fact_root}/load_date=*/event_date={{{names}}}")
        if df is None:
            df = self.spark.createDataFrame([], FACT_EVENTS_STORED)
        return self._loaded(df.select(*FACT_EVENTS_STORED.fieldNames()), "load_date", loading)

    def daily(self) -> DataFrame:
        """The daily aggregate of all committed days."""
        df = (self.spark.read.schema(DAILY_COUNTS).option("basePath", self.daily_root)
              .parquet(self.daily_root).select(*DAILY_COUNTS.fieldNames()))
        return self._loaded(df, "event_date")

    # ---- writers
    def write_dim(self, entity: str, df: DataFrame, seq: int) -> str:
        """Write a new dimension version, each file sorted by key.

        The upsert's join already hash-partitions rows by key; sorting inside those
        partitions keeps each file's key range tight for min/max pruning without a
        second, sampled range shuffle over the whole dimension.
        """
        key = DIM_KEYS[entity]
        path = f"{self.dim_root(entity)}/v{seq:08d}"
        rows = df.select(*DIM_SCHEMAS[entity].fieldNames())
        if self.buckets:
            name = self._bucketed_table(entity, path, create=False)
            self._create_database(self.database)
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            (rows.write.mode("overwrite").bucketBy(self.buckets, key).sortBy(key)
             .option("path", path).saveAsTable(name))
        else:
            rows.sortWithinPartitions(key).write.mode("overwrite").parquet(path)
        return path

    def write_fact_load(self, rows: DataFrame, day) -> None:
        """Replace every fact row of load ``day``; empty input clears the load."""
        path = f"{self.fact_root}/load_date={as_date(day).isoformat()}"
        cols = [f.name for f in FACT_EVENTS_STORED.fields if f.name != "load_date"]
        # No shuffle: each scan task writes its rows into the event-day folders it holds,
        # so a day dominated by one event date is still written by many tasks.
        (rows.select(*cols).sortWithinPartitions("event_date", "event_id")
         .write.mode("overwrite").partitionBy("event_date").parquet(path))

    def clear_fact_load(self, day) -> None:
        """Remove every fact row of load ``day``."""
        empty = self.spark.createDataFrame([], FACT_EVENTS_STORED)
        self.write_fact_load(empty, day)

    def append_fact_load(self, rows: DataFrame, day) -> None:
        """Append rows to load ``day``, columns matched by name."""
        path = f"{self.fact_root}/load_date={as_date(day).isoformat()}"
        cols = [f.name for f in FACT_EVENTS_STORED.fields if f.name != "load_date"]
        (rows.select(*cols).sortWithinPartitions("event_date", "event_id")
         .write.mode("append").partitionBy("event_date").parquet(path))

    def write_fact(self, fact: DataFrame) -> None:
        """Write a whole fact (used to start a mart from an existing one).

        Rows of one load and event day are brought together first, so a day's folder holds a
        few files of good size; a day too large for one task is split over several.
        """
        (fact.select(*FACT_EVENTS_STORED.fieldNames()).hint("rebalance", "load_date", "event_date")
         .sortWithinPartitions("load_date", "event_date", "event_id")
         .write.mode("overwrite").partitionBy("load_date", "event_date").parquet(self.fact_root))

    def clear_fact_event_day(self, day) -> list:
        """Delete every fact row of event day ``day`` from every load holding it.

        Each ``load_date=L/event_date=day`` folder is overwritten with no rows; the list
        of loads touched (one small row per load day) is the only thing collected.
        """
        d = as_date(day)
        loads = [r.load_date for r in self.fact().where(F.col("event_date") == F.lit(d))
                 .select("load_date").distinct().collect()]
        empty = self.spark.createDataFrame([], FACT_EVENTS_STORED).drop("load_date", "event_date")
        for load in loads:
            folder = "__HIVE_DEFAULT_PARTITION__" if load is None else load.isoformat()
            empty.write.mode("overwrite").parquet(
                f"{self.fact_root}/load_date={folder}/event_date={d.isoformat()}")
        return loads

    def write_daily_day(self, rows: DataFrame, day) -> None:
        """Replace the aggregate of one event day; other days stay untouched."""
        path = f"{self.daily_root}/event_date={as_date(day).isoformat()}"
        rows.drop("event_date").write.mode("overwrite").parquet(path)

    def replace_fact_folders(self, rows: DataFrame) -> None:
        """Replace the fact of every load and event day present in ``rows``, which must not read it."""
        (rows.select(*FACT_EVENTS_STORED.fieldNames()).sortWithinPartitions("load_date", "event_date", "event_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_date", "event_date").parquet(self.fact_root))

    def write_daily_days(self, rows: DataFrame) -> None:
        """Replace the aggregate of every event day present in ``rows``; other days stay untouched."""
        (rows.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(self.daily_root))

    def dim_versions(self, entity: str) -> list[str]:
        """The folders of one dimension's committed versions (one for each load)."""
        return sorted({r[0] for r in self._log().select(f"dim_{entity}").distinct().collect()})

    def ensure_daily(self) -> None:
        """Create the aggregate folder if absent, so reads of a new mart see no rows."""
        empty = self.spark.createDataFrame([], DAILY_COUNTS)
        empty.write.mode("append").partitionBy("event_date").parquet(self.daily_root)

    # ---- start
    def bootstrap(self, repo_dim: DataFrame, actor_dim: DataFrame, org_dim: DataFrame,
                  fact: DataFrame | None = None) -> dict:
        """Start the mart from existing dimensions and fact, unless it already has loads."""
        if self.head() is not None:
            return self.head()
        from concurrent.futures import ThreadPoolExecutor
        seq = 0
        if fact is None:
            fact = self.spark.createDataFrame([], FACT_EVENTS_STORED)
        with ThreadPoolExecutor(max_workers=5) as pool:
            dims = {e: pool.submit(self.write_dim, e, df, seq)
                    for e, df in (("repo", repo_dim), ("actor", actor_dim), ("org", org_dim))}
            others = [pool.submit(self.write_fact, fact), pool.submit(self.ensure_daily)]
            versions = {e: f.result() for e, f in dims.items()}
            for f in others:
                f.result()
        return self.commit(None, versions)

    def clone(self, root: str) -> "Mart":
        """A new mart at ``root`` holding this mart's committed state.

        The fact and the daily aggregate are copied; committed dimension versions are
        never rewritten, so the clone reads them where they are and writes its own new
        versions under ``root``.  The whole commit log is copied, so the clone knows every
        completed load.
        """
        from concurrent.futures import ThreadPoolExecutor
        head = self.head()
        if head is None:
            raise RuntimeError(f"mart at {self.root} has no committed load")
        other = Mart(self.spark, root, buckets=self.buckets)
        with ThreadPoolExecutor(max_workers=2) as pool:
            jobs = [pool.submit(other.write_fact, self.fact()),
                    pool.submit(lambda: self.daily().write.mode("overwrite")
                                .partitionBy("event_date").parquet(other.daily_root))]
            for job in jobs:
                job.result()
        log = self._log().withColumn("buckets", F.col("buckets").cast("int"))
        log.coalesce(1).write.mode("overwrite").parquet(f"{other.commits_root}/{head['seq']:08d}")
        other._head = None
        return other

    def register(self, database: str = "eventmart") -> dict[str, str]:
        """Create the mart tables in the catalog if absent and point them at current data."""
        names = self.create_dimension_tables(database)
        names.update(self.create_fact_tables(database))
        return names

    def create_dimension_tables(self, database: str = "eventmart") -> dict[str, str]:
        """The three dimension tables, typed and described, at their current versions."""
        spark = self.spark
        self._create_database(database)
        names = {}
        for entity in ("repo", "actor", "org"):
            name = f"{database}.dim_{entity}"
            cols = described_columns(f"dim_{entity}", DIM_SCHEMAS[entity])
            location = self.head()[f"dim_{entity}"]
            key = DIM_KEYS[entity]
            clustered = (f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS "
                         if self.buckets else "")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet {clustered}"
                      f"COMMENT '{TABLE_COMMENTS[f'dim_{entity}']}' LOCATION '{location}'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            names[entity] = name
        return names

    def create_fact_tables(self, database: str = "eventmart") -> dict[str, str]:
        """The event fact and the daily aggregate, partitioned by day, with every completed
        load's folders registered as partitions."""
        spark = self.spark
        self._create_database(database)
        names = {}
        for name, schema, parts, root in (
                ("fct_events", FACT_EVENTS_STORED, "load_date, event_date", self.fact_root),
                ("fct_events_dd", DAILY_COUNTS, "event_date", self.daily_root)):
            cols = described_columns(name, schema)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet "
                      f"PARTITIONED BY ({parts}) COMMENT '{TABLE_COMMENTS[name]}' "
                      f"LOCATION '{root}'")
            spark.sql(f"ALTER TABLE {database}.{name} RECOVER PARTITIONS")
            hidden = tuple(f"{parts.split(',')[0]}={day}" for day in self.unfinished())
            found = spark.sql(f"SHOW PARTITIONS {database}.{name}").collect() if hidden else []
            for partition in [row.partition for row in found if row.partition.startswith(hidden)]:
                spec = ", ".join("{} = '{}'".format(*pair.split("=", 1)) for pair in partition.split("/"))
                spark.sql(f"ALTER TABLE {database}.{name} DROP PARTITION ({spec})")
            names[name] = f"{database}.{name}"
        return names

"""Streaming jobs over the raw archive area as hourly files arrive.

Every job reads ``<raw_root>/YYYY/MM/DD/*.json.gz`` as a file stream, parses lines with
the declared schema and keeps its progress (and any state) in its checkpoint folder, so
a stopped job restarts where it ended without losing or repeating a file.  Outputs are
exactly-once: file sinks commit through their own log, and ``foreachBatch`` sinks write
one folder per batch id, so a replayed batch overwrites its own output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.functions.expressions import (archive_hour, date_parts, event_date, event_ts,
                                             folder_day)
from eventmart.operators.latest import record_order
from eventmart.sources.raw import good_records, parse_lines, quarantine

RAW_GLOB = "*/*/*/*.json.gz"


def line_stream(spark: SparkSession, raw_root: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Lines of newly arrived archive files as (file_name, line)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{raw_root.rstrip('/')}/{RAW_GLOB}").select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def record_stream(spark: SparkSession, raw_root: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Good raw records of newly arrived files, with ``archive_file``."""
    return good_records(parse_lines(line_stream(spark, raw_root, max_files_per_trigger)))


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_ingest(spark: SparkSession, raw_root: str, stage_root: str, quarantine_root: str,
                 checkpoint_root: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Stage events per folder day and quarantine bad lines, continuously.

    One query reads and parses each batch of files once and writes both outputs.  A batch has
    folders of its own, within each day's folder and in the quarantine, so a batch that runs
    again replaces what it wrote.
    """
    parsed = parse_lines(line_stream(spark, raw_root, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            events = good_records(batch).select(
                "created_at", "id", F.col("actor.id").alias("actor_id"), F.col("org.id").alias("org_id"),
                F.col("repo.id").alias("repo_id"), "public", "type",
                *date_parts(folder_day(F.col("archive_file"))), F.lit(batch_id).alias("batch"))
            (events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("year", "month", "day", "batch").parquet(f"{stage_root}/events"))
            (quarantine(batch).select("file_name", "line", "reason").write.mode("overwrite")
             .parquet(f"{quarantine_root}/batch={batch_id}"))
        finally:
            batch.unpersist()

    return [_run(parsed.writeStream.foreachBatch(write)
                 .option("checkpointLocation", f"{checkpoint_root}/ingest"), available_now)]


def _batch_folders(out_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_root}/batch={batch_id:010d}")
    return write


def read_updates(spark: SparkSession, out_root: str, keys: list[str]) -> DataFrame:
    """The newest row per key over all batch folders written by an update-mode job."""
    df = spark.read.parquet(out_root)
    values = [c for c in df.columns if c not in keys and c != "batch"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start_event_counts(spark: SparkSession, raw_root: str, out_root: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None
                       ) -> StreamingQuery:
    """Running record counts per UTC event day and type.

    No watermark: the state is one row per (day, type), small and bounded by the span,
    and a record however late still counts on its own day.
    """
    records = record_stream(spark, raw_root, max_files_per_trigger)
    counts = (records.groupBy(event_date(event_ts(F.col("created_at"))).alias("event_date"),
                              F.col("type").alias("event_type"))
              .agg(F.count(F.lit(1)).alias("events")))
    return _run(counts.writeStream.outputMode("update").foreachBatch(_batch_folders(out_root))
                .option("checkpointLocation", checkpoint), available_now)


def start_latest_actors(spark: SparkSession, raw_root: str, out_root: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None
                        ) -> StreamingQuery:
    """Newest login and url per actor id; an older record arriving late never wins."""
    records = record_stream(spark, raw_root, max_files_per_trigger)
    latest = (records.groupBy(F.col("actor.id").alias("id"))
              .agg(F.max_by(F.struct(F.col("actor.login").alias("login"),
                                     F.col("actor.url").alias("url")), record_order()).alias("v")))
    out = latest.select("id", F.col("v.login").alias("login"), F.col("v.url").alias("url"))
    return _run(out.writeStream.outputMode("update").foreachBatch(_batch_folders(out_root))
                .option("checkpointLocation", checkpoint), available_now)


def _latest_version(spark: SparkSession, root: str, before: int) -> str | None:
    try:
        versions = (spark.read.parquet(root).where(F.col("v") < before)
                    .agg(F.max("v")).first()[0])
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err) \
                and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return None
    return None if versions is None else f"{root}/v={versions:010d}"


def start_repo_dim_upsert(spark: SparkSession, raw_root: str, repo_dim: DataFrame,
                          out_root: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None,
                          buckets: int | None = None) -> StreamingQuery:
    """Keep the repo dimension current, one new version per micro-batch.

    The stored version keeps, per id, the ordering key (created_at, event id) of the
    record its name came from; a batch row replaces it only when newer, so the result
    does not depend on how the stream is cut into batches.  Batch ``n`` reads the newest
    version before ``n`` and writes version ``n``, so a replayed batch gives the same
    version.  With ``buckets`` each version is written bucketed by ``repo_id`` and read
    through a catalog table, so a batch shuffles only its own rows, not the dimension.
    """
    base = repo_dim.select("repo_id", "repo_name", "repo_url",
                           F.lit(None).cast("string").alias("created_at"),
                           F.lit(None).cast("decimal(20,0)").alias("nid"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        bspark = batch.sparkSession
        prev = _latest_version(bspark, out_root, batch_id)
        if prev is None:
            current = base
        elif buckets:
            current = bspark.table(_version_table(bspark, out_root, prev, buckets))
        else:
            current = bspark.read.parquet(prev)
        latest = (batch.groupBy(F.col("repo.id").cast("decimal(20,0)").alias("repo_id"))
                  .agg(F.max_by(F.struct(F.col("repo.name").alias("repo_name"),
                                         F.col("repo.url").alias("repo_url"),
                                         F.col("created_at"),
                                         F.col("id").try_cast("decimal(20,0)").alias("nid")),
                                record_order()).alias("s"))
                  .where(F.col("repo_id").isNotNull()))
        t = current.alias("t")
        j = t.join(latest, F.col("t.repo_id") == latest["repo_id"], "full_outer")
        newer = (F.col("s").isNotNull() & (
            F.col("t.repo_id").isNull() | F.col("t.created_at").isNull()
            | (F.struct(F.col("s.created_at"), F.col("s.nid"))
               > F.struct(F.col("t.created_at"), F.col("t.nid")))))
        out = j.select(F.coalesce(F.col("t.repo_id"), latest["repo_id"]).alias("repo_id"),
                       *[F.when(newer, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                         for c in ("repo_name", "repo_url", "created_at", "nid")])
        path = f"{out_root}/v={batch_id:010d}"
        if buckets:
            name = _version_table(bspark, out_root, path, buckets, create=False)
            bspark.sql(f"DROP TABLE IF EXISTS {name}")
            (out.write.mode("overwrite").bucketBy(buckets, "repo_id").sortBy("repo_id")
             .option("path", path).saveAsTable(name))
        else:
            out.sortWithinPartitions("repo_id").write.mode("overwrite").parquet(path)

    stream = record_stream(spark, raw_root, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint),
                available_now)


_VERSION_SCHEMA = ("repo_id decimal(20,0), repo_name string, repo_url string, "
                   "created_at string, nid decimal(20,0)")


def _version_table(spark: SparkSession, out_root: str, path: str, buckets: int,
                   create: bool = True) -> str:
    """Catalog name of one bucketed dimension version, registered from its folder."""
    import hashlib
    database = "stream_" + hashlib.sha1(out_root.encode()).hexdigest()[:12]
    name = f"{database}.repo_dim_{path.rsplit('=', 1)[1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
              f"LOCATION '{out_root.rstrip('/')}/_catalog/{database}.db'")
    if create:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_VERSION_SCHEMA}) USING parquet "
                  f"CLUSTERED BY (repo_id) SORTED BY (repo_id) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")
    return name


def read_repo_dim(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest repo dimension version written by ``start_repo_dim_upsert``."""
    path = _latest_version(spark, out_root, 10 ** 10)
    return spark.read.parquet(path).select("repo_id", "repo_name", "repo_url")


def start_dedup(spark: SparkSession, raw_root: str, out_root: str, checkpoint: str,
                available_now: bool = True, max_files_per_trigger: int | None = None
                ) -> StreamingQuery:
    """Emit each event id once, however late a repeat arrives.

    Within a batch the copy from the earliest delivered file (folder day, then hour) is
    kept, so when copies disagree the first delivered one wins, as in batch dedup; across
    batches the first batch to carry an id wins, which is the first delivery when files
    are processed in arrival order.  The output is partitioned by UTC event day and batch id.  Copies of an event share
    its ``created_at``, so a micro-batch only has to look at the output days it touches:
    it drops repeats within itself, then anti-joins against the earlier batches' rows of
    those days (partition-pruned), and writes its own folder.  No watermark drops late
    rows and no state grows with the number of ids; a replayed batch excludes its own
    earlier output and writes the same rows.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        bspark = batch.sparkSession
        fields = ["type", "created_at", "actor_id", "repo_id", "org_id", "public"]
        flat = batch.select("id", "type", "created_at", F.col("actor.id").alias("actor_id"),
                            F.col("repo.id").alias("repo_id"), F.col("org.id").alias("org_id"),
                            "public", "archive_file")
        order = F.struct(folder_day(F.col("archive_file")), archive_hour(F.col("archive_file")),
                         F.col("archive_file"), *[F.col(c) for c in fields])
        first = flat.groupBy("id").agg(F.min_by(F.struct(*fields), order).alias("r"))
        rows = first.select("id", *[F.col(f"r.{c}").alias(c) for c in fields]).withColumn(
            "event_date", event_date(event_ts(F.col("created_at")))).persist(StorageLevel.MEMORY_AND_DISK)
        days = [r.event_date for r in rows.select("event_date").distinct().collect()]
        fresh = rows
        try:
            seen = (bspark.read.parquet(out_root)
                    .where(F.col("event_date").isin(days) & (F.col("batch") < batch_id))
                    .select("id"))
            fresh = rows.join(seen, "id", "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err) \
                    and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        (fresh.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch").parquet(out_root))
        rows.unpersist()

    stream = record_stream(spark, raw_root, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint),
                available_now)


def read_dedup(spark: SparkSession, out_root: str) -> DataFrame:
    """The events emitted by ``start_dedup``, one row per id."""
    return spark.read.parquet(out_root).select(
        "id", "type", "created_at", "actor_id", "repo_id", "org_id", "public")

"""The raw archive: hourly gzip JSON-lines files under ``<raw_root>/YYYY/MM/DD/``.

Lines are parsed with a declared schema (never inferred): every field the pipeline needs
and nothing else.  A line that is empty or not exactly one complete JSON object is set
aside in a quarantine instead of becoming an all-NULL record.
"""

from __future__ import annotations

import gzip
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions.expressions import (as_date, date_parts, file_name_for, folder_day,
                                             is_blank, is_event_id, is_single_json_object,
                                             raw_day_folder, try_event_ts)
from eventmart.schemas import RAW_RECORD
from eventmart.session import ship_package

# Base address of the public hourly archive files.
DEFAULT_BASE_URL = "https://archive.example.test/"


# ---------------------------------------------------------------- reading
def read_raw_days(spark: SparkSession, raw_root: str, days: list) -> DataFrame:
    """Text lines of some days' archive files as (load_date, file_name, line).

    Every file below ``YYYY/MM/DD`` counts, and belongs to that day whatever its name says.  Gzip
    files are not splittable, so one hourly file is one scan task.
    """
    folders = [f"{raw_root.rstrip('/')}/{as_date(day):%Y/%m/%d}" for day in days]
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json.gz"))
    day = F.regexp_extract("_metadata.file_path", r"^.*/(\d{4}/\d{2}/\d{2})/", 1)
    return files.text(folders).select(F.to_date(day, "yyyy/MM/dd").alias("load_date"),
                                      F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def read_raw_day(spark: SparkSession, raw_root: str, day) -> DataFrame:
    """``read_raw_days`` for one day."""
    return read_raw_days(spark, raw_root, [day])


def read_raw_json(spark: SparkSession, path: str, schema: T.StructType | None = RAW_RECORD
                  ) -> DataFrame:
    """Archive files read by the JSON source, with ``archive_file``.

    ``schema=None`` infers the schema, which costs a pass over the input and fails on a
    day where no record has an ``org``; jobs pass the declared schema.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(path).withColumn("archive_file", F.col("_metadata.file_name"))


def line_status(line: F.Column) -> F.Column:
    """'empty', 'malformed' or NULL for a good line."""
    return (F.when(line.isNull() | is_blank(line), "empty")
            .when(~is_single_json_object(line), "malformed"))


def parse_lines(lines: DataFrame, for_mart: bool = False) -> DataFrame:
    """Add ``reason`` (NULL for good lines) and ``record`` (the declared fields).

    A good line without a ``load_date``, or a date in its file's name, belongs to no day: its reason is
    'undated'.  ``for_mart`` also sets aside what the mart's types can't hold, as 'bad_id' and
    'bad_created_at'.
    """
    day = F.col("load_date") if "load_date" in lines.columns else folder_day(F.col("file_name"))
    parsed = lines.select("*", line_status(F.col("line")).alias("reason"), F.from_json("line", RAW_RECORD).alias("record"))
    reasons = [F.col("reason"), F.when(day.isNull(), "undated")]
    if for_mart:
        reasons += [F.when(~is_event_id(F.col("record.id")), "bad_id"),
                    F.when(try_event_ts(F.col("record.created_at")).isNull(), "bad_created_at")]
    return parsed.withColumn("reason", F.coalesce(*reasons))


def good_records(parsed: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Parsed good lines as raw records with ``archive_file``, and ``load_date`` if known."""
    return parsed.where(F.col("reason").isNull()).select(
        *[F.col(f"record.{f}").alias(f) for f in RAW_RECORD.fieldNames()],
        F.col(file_col).alias("archive_file"), *[c for c in parsed.columns if c == "load_date"])


def quarantine(parsed: DataFrame) -> DataFrame:
    """The bad lines, unchanged, with the reason they were set aside."""
    return parsed.where(F.col("reason").isNotNull()).drop("record")


def stage_events_from_records(records: DataFrame) -> DataFrame:
    """Stage event rows of raw records, with the folder day's year, month and day."""
    return records.select(
        "created_at", "id", F.col("actor.id").alias("actor_id"),
        F.col("org.id").alias("org_id"), F.col("repo.id").alias("repo_id"), "public", "type",
        *date_parts(folder_day(F.col("archive_file"))))


# ---------------------------------------------------------------- manifest
def days_in_files(files: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Every day from the earliest to the latest folder day named in ``file_col``."""
    bounds = files.agg(F.min(folder_day(F.col(file_col))).alias("lo"),
                       F.max(folder_day(F.col(file_col))).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("load_date"))


def hourly_manifest(days: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The 24 expected hourly files of each ``load_date``: name, source URL, raw path."""
    hours = days.select("load_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    name = file_name_for(F.col("load_date"), F.col("hour"))
    return hours.select(
        "load_date", F.col("hour").cast("int").alias("hour"), name.alias("file_name"),
        F.concat(F.lit(base_url), name).alias("url"),
        F.concat_ws("/", raw_day_folder(F.col("load_date")), name).alias("raw_path"))


def hour_status(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per expected file: lines received, bad lines among them, and 'ok' or 'missing'."""
    counts = (lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(line_status(F.col("line"))).alias("bad_lines")))
    j = manifest.join(counts, "file_name", "left")
    n = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    return j.select("file_name", "load_date", "hour", n.alias("lines"),
                    F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint").alias("bad_lines"),
                    F.when(n == 0, "missing").otherwise("ok").alias("status"))


# ---------------------------------------------------------------- writing files
def filesystem_of(root: str):
    """The file system of a path or URI, and the path in it. ``file:/a`` and ``file:///a`` are local."""
    from pyarrow import fs
    if "://" in root and not root.startswith("file:"):
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), local_path(root)


def _copy_atomic(filesystem, path: str, source) -> int:
    """Stream ``source`` to ``path``; a retried task rewrites the same name, so the bytes
    go to a temporary file first and are renamed when complete.  Returns the size."""
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{path.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.tmp"
    size = 0
    with filesystem.open_output_stream(tmp, compression=None) as out:
        while True:
            chunk = source.read(1 << 20)
            if not chunk:
                break
            out.write(chunk)
            size += len(chunk)
    filesystem.move(tmp, path)
    return size


LANDED = T.StructType([T.StructField("raw_path", T.StringType()),
                       T.StructField("lines", T.LongType())])


def land_lines(lines: DataFrame, raw_root: str, folder: F.Column | None = None) -> DataFrame:
    """Write lines as gzip JSON-lines files ``raw_root/YYYY/MM/DD/<file_name>``.

    ``folder`` puts files elsewhere than under the date in their name; it depends on the file alone.

    Each file holds its lines in ``line_no`` order, bytes unchanged, each followed by a
    newline.  A file whose name has no date goes to ``raw_root/undated/``.  Lines are shuffled by file name and sorted, so one task writes one whole
    hourly file while streaming through it; files of other names stay as they are and a
    rerun replaces the same files.  Returns one row per written file, lazily: the files
    are written when the result is computed.
    """
    def write_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = filesystem_of(raw_root)
        base = base.rstrip("/")
        out = []
        open_file = {}

        def finish():
            if not open_file:
                return
            open_file["gz"].close()
            open_file["stream"].close()
            filesystem.move(open_file["tmp"], open_file["path"])
            out.append((open_file["rel"], open_file["count"]))
            open_file.clear()

        def start(folder, name):
            rel = f"{folder}/{name}"
            path = f"{base}/{rel}"
            parent = path.rsplit("/", 1)[0]
            filesystem.create_dir(parent, recursive=True)
            tmp = f"{parent}/.{path.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.tmp"
            stream = filesystem.open_output_stream(tmp, compression=None)
            open_file.update(rel=rel, path=path, tmp=tmp, stream=stream, count=0,
                             gz=gzip.GzipFile(fileobj=stream, mode="wb", mtime=0))

        for pdf in batches:
            for folder, name, line in zip(pdf["folder"], pdf["file_name"], pdf["line"]):
                if open_file.get("rel") != f"{folder}/{name}":
                    finish()
                    start(folder, name)
                open_file["gz"].write(line.encode("utf-8") + b"\n")
                open_file["count"] += 1
        finish()
        yield pd.DataFrame(out, columns=["raw_path", "lines"])

    ship_package(lines.sparkSession)
    named = lines.withColumn("file_name", F.coalesce("file_name", F.lit("unnamed.json.gz")))
    dated = raw_day_folder(folder_day(F.col("file_name"))) if folder is None else folder
    named = named.select(F.coalesce(dated, F.lit("undated")).alias("folder"), "file_name", "line_no", "line")
    ordered = (named.repartition("folder", "file_name").sortWithinPartitions("folder", "file_name", "line_no")
               .select("folder", "file_name", "line"))
    return ordered.mapInPandas(write_files, LANDED)


def shared_source(df: DataFrame, name: str) -> DataFrame:
    """Persist a parsed input once and name it for several SQL consumers."""
    from pyspark import StorageLevel
    shared = df.persist(StorageLevel.MEMORY_AND_DISK)
    shared.createOrReplaceTempView(name)
    return shared


COPIED = T.StructType([T.StructField("raw_path", T.StringType()),
                       T.StructField("bytes", T.LongType())])


def land_raw_files(spark: SparkSession, src_root: str, raw_root: str, day,
                   pattern: str = "*.json.gz") -> DataFrame:
    """Copy a folder tree of downloaded files unchanged to ``raw_root/YYYY/MM/DD/``.

    Relative paths are kept; files already in the day folder under other names stay, and
    a rerun replaces the same files.  Only the file list goes through Spark (the file
    source reads no content when only paths are selected); each executor task streams
    its files to the destination.  Returns one row per copied file, lazily.
    """
    d = as_date(day)
    src = src_root.rstrip("/")
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", pattern).load(src).select("path"))

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        src_fs, prefix = filesystem_of(src_root)
        dst_fs, base = filesystem_of(raw_root)
        base = f"{base.rstrip('/')}/{d:%Y/%m/%d}"
        for pdf in batches:
            rows = []
            for path in pdf["path"]:
                _, source = filesystem_of(path)
                rel = source.split(prefix.rstrip("/") + "/", 1)[-1]
                with src_fs.open_input_stream(source, compression=None) as stream:
                    size = _copy_atomic(dst_fs, f"{base}/{rel}", stream)
                rows.append((f"{d:%Y/%m/%d}/{rel}", size))
            yield pd.DataFrame(rows, columns=["raw_path", "bytes"])

    ship_package(spark)
    return listing.mapInPandas(copy, COPIED)


# ---------------------------------------------------------------- fetching
FETCHED = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("raw_path", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("bytes", T.LongType()), T.StructField("message", T.StringType()),
])


def _default_opener(url: str):
    return urllib.request.urlopen(url, timeout=60)


def fetch_files(manifest: DataFrame, dest_root: str, partitions: int | None = None,
                opener: Callable | None = None) -> DataFrame:
    """Copy each manifest URL to ``dest_root/<raw_path>`` on the executors.

    Returns one status row per file: 'ok', 'missing' (the source answered that it has no
    such file) or 'error' (connection or other failure), so a partial day is visible
    instead of loading as a success.  Copies go to a temporary name first, so a retried
    task never leaves a partial file.  The files are dealt out over ``partitions`` tasks, by
    default as many as the cluster runs at once.
    """
    open_url = opener or _default_opener

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = filesystem_of(dest_root)
        for pdf in batches:
            rows = []
            for name, url, rel in zip(pdf["file_name"], pdf["url"], pdf["raw_path"]):
                try:
                    with open_url(url) as resp:
                        size = _copy_atomic(filesystem, f"{base.rstrip('/')}/{rel}", resp)
                    rows.append((name, url, rel, "ok", size, None))
                except urllib.error.HTTPError as err:
                    rows.append((name, url, rel, "missing" if err.code == 404 else "error",
                                 0, f"HTTP {err.code}"))
                except (FileNotFoundError, urllib.error.URLError, OSError) as err:
                    missing = isinstance(err, FileNotFoundError) or \
                        isinstance(getattr(err, "reason", None), FileNotFoundError)
                    rows.append((name, url, rel, "missing" if missing else "error", 0,
                                 str(err)))
            yield pd.DataFrame(rows, columns=FETCHED.fieldNames())

    ship_package(manifest.sparkSession)
    tasks = partitions or manifest.sparkSession.sparkContext.defaultParallelism
    spread = manifest.select("file_name", "url", "raw_path").repartition(tasks)
    return spread.mapInPandas(fetch, FETCHED)


def line_counts(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """Newline characters in each unpacked file below some folders of ``root``: (raw_path, lines)."""
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    base = root.rstrip("/").rsplit("/", 1)[1]
    return (files.text([f"{root.rstrip('/')}/{folder}" for folder in folders])
            .groupBy(F.substring_index("_metadata.file_path", f"/{base}/", -1).alias("raw_path")).agg(F.count("*").alias("lines")))


def require_complete(status: DataFrame) -> None:
    """Raise if any file of a fetch is missing or failed, naming each."""
    lost = status.where(F.col("status") != "ok").orderBy("file_name").collect()
    if lost:
        raise RuntimeError("not fetched: " + ", ".join(f"{r.file_name} ({r.status})" for r in lost))


def local_path(uri_or_path: str) -> str:
    """A ``file://`` URI or plain path as a local path."""
    if uri_or_path.startswith("file://"):
        return uri_or_path[len("file://"):]
    if uri_or_path.startswith("file:"):
        return uri_or_path[len("file:"):]
    return uri_or_path



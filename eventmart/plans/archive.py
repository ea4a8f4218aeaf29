"""Jobs over newly landed raw lines: parse and stage, quarantine, land as files, manifests."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.plans.mart_queries import STAGE_EVENT_ORDER, stage_all_days
from eventmart.session import entry_point, run_folder
from eventmart.sources.raw import (days_in_files, good_records, hour_status, hourly_manifest,
                                   land_lines, parse_lines, quarantine)
from eventmart.sources.stage import read_stage
from eventmart.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_lines")


def ingest_lines(lines: DataFrame, stage_root: str, quarantine_root: str) -> None:
    """Parse raw lines with the declared schema, stage the good ones per folder day and
    add the bad ones, with file name and line number, to the quarantine.

    The parsed lines are persisted once: the stage writes and the quarantine both read
    them, and the JSON is parsed a single time.
    """
    parsed = parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine(parsed).write.mode("append").parquet(quarantine_root)
        stage_all_days(good_records(parsed), stage_root)
    finally:
        parsed.unpersist()


@entry_point
def run_ingest_archive_lines(spark, tables_dir):
    """Stage events parsed from the landed lines, read back from the stage area."""
    root = run_folder(spark, "ingest")
    ingest_lines(_lines(spark, tables_dir), f"{root}/stage", f"{root}/quarantine")
    return read_stage(spark, f"{root}/stage", "events").select(*STAGE_EVENT_ORDER)


INGEST_ARCHIVE_LINES_SQL = """
WITH good AS (
  SELECT file_name, line FROM archive_lines
  WHERE CASE WHEN regexp_full_match(line, '\\s*') THEN false WHEN NOT json_valid(line) THEN false
             ELSE json_type(line) = 'OBJECT' END)
SELECT json_extract_string(line, '$.created_at') AS created_at,
       json_extract_string(line, '$.id') AS id,
       TRY_CAST(json_extract(line, '$.actor.id') AS BIGINT) AS actor_id,
       TRY_CAST(json_extract(line, '$.org.id') AS BIGINT) AS org_id,
       TRY_CAST(json_extract(line, '$.repo.id') AS BIGINT) AS repo_id,
       TRY_CAST(json_extract(line, '$.public') AS BOOLEAN) AS public,
       json_extract_string(line, '$.type') AS type,
       CAST(substr(file_name, 1, 4) AS BIGINT) AS year,
       CAST(substr(file_name, 6, 2) AS BIGINT) AS month,
       CAST(substr(file_name, 9, 2) AS BIGINT) AS day
FROM good
"""


@entry_point
def run_quarantined_lines(spark, tables_dir):
    """Lines that are empty or not exactly one JSON object, with the reason."""
    parsed = parse_lines(_lines(spark, tables_dir))
    return quarantine(parsed).select("file_name", "line_no", "line", "reason")


QUARANTINED_LINES_SQL = """
SELECT file_name, line_no, line,
       CASE WHEN regexp_full_match(line, '\\s*') THEN 'empty' ELSE 'malformed' END AS reason
FROM archive_lines
WHERE CASE WHEN regexp_full_match(line, '\\s*') THEN true WHEN NOT json_valid(line) THEN true
           ELSE json_type(line) <> 'OBJECT' END
"""


@entry_point
def run_land_archive_files(spark, tables_dir):
    """Write the landed lines as hourly gzip files; the written files and line counts."""
    root = run_folder(spark, "land")
    status = land_lines(_lines(spark, tables_dir), f"{root}/raw")
    status.write.mode("overwrite").parquet(f"{root}/landed")
    return spark.read.parquet(f"{root}/landed")


LAND_ARCHIVE_FILES_SQL = """
SELECT substr(file_name, 1, 4) || '/' || substr(file_name, 6, 2) || '/' || substr(file_name, 9, 2)
       || '/' || file_name AS raw_path, COUNT(*) AS lines
FROM archive_lines GROUP BY file_name
"""


@entry_point
def run_hourly_manifest(spark, tables_dir):
    """The 24 expected files of every day between the first and last landed day."""
    return hourly_manifest(days_in_files(_lines(spark, tables_dir)))


_MANIFEST_SQL = """
WITH bounds AS (SELECT MIN(CAST(substr(file_name, 1, 10) AS DATE)) AS lo,
                       MAX(CAST(substr(file_name, 1, 10) AS DATE)) AS hi FROM archive_lines),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS load_date FROM bounds),
m AS (SELECT load_date, CAST(h AS INTEGER) AS hour,
             strftime(load_date, '%Y-%m-%d') || '-' || CAST(h AS VARCHAR) || '.json.gz' AS file_name
      FROM days, range(24) t(h))
"""

HOURLY_MANIFEST_SQL = _MANIFEST_SQL + """
SELECT load_date, hour, file_name, 'https://archive.example.test/' || file_name AS url,
       strftime(load_date, '%Y/%m/%d') || '/' || file_name AS raw_path FROM m
"""


@entry_point
def run_archive_hour_status(spark, tables_dir):
    """Per expected hourly file: lines received, bad lines, and 'ok' or 'missing'."""
    lines = _lines(spark, tables_dir)
    return hour_status(hourly_manifest(days_in_files(lines)), lines).select(
        "file_name", "load_date", "hour", "lines", "bad_lines", "status")


ARCHIVE_HOUR_STATUS_SQL = _MANIFEST_SQL + """,
c AS (SELECT file_name, COUNT(*) AS lines,
             COUNT(*) FILTER (WHERE CASE WHEN regexp_full_match(line, '\\s*') THEN true
                                         WHEN NOT json_valid(line) THEN true
                                         ELSE json_type(line) <> 'OBJECT' END) AS bad_lines
      FROM archive_lines GROUP BY file_name)
SELECT m.file_name, m.load_date, m.hour, COALESCE(c.lines, 0) AS lines,
       COALESCE(c.bad_lines, 0) AS bad_lines,
       CASE WHEN COALESCE(c.lines, 0) = 0 THEN 'missing' ELSE 'ok' END AS status
FROM m LEFT JOIN c USING (file_name)
"""


@entry_point
def run_daily_load_from_archive_files(spark, tables_dir, day=None):
    """The daily load as it runs on arriving files, for folder day 2024-03-15.

    The newly arrived lines are landed as hourly gzip files; the day's folder is read
    back as text, parsed with the declared schema (bad lines quarantined), and loaded into
    a mart started from the existing dimensions and fact.  Returns that event day's
    aggregate.
    """
    from eventmart.functions.expressions import as_date
    from eventmart.plans.jobs import daily_load, raw_records
    from eventmart.plans.mart_queries import ARCHIVE_LOAD_DAY, new_mart

    d = as_date(day or ARCHIVE_LOAD_DAY)
    mart, stage_root = new_mart(spark, tables_dir, "archive-load")
    raw_root = f"{mart.root.rsplit('/', 1)[0]}/raw"
    land_lines(_lines(spark, tables_dir), raw_root).write.mode("overwrite").parquet(
        f"{raw_root}/_landed")
    with raw_records(spark, raw_root, [d], f"{mart.root.rsplit('/', 1)[0]}/quarantine") as records:
        daily_load(spark, records, mart, stage_root, d)
    return mart.daily().where(F.col("event_date") == F.lit(d))

"""Native Column expressions.  All of them stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

__all__ = [
    "TS_FORMAT", "ARCHIVE_FILE_RE", "resolve_load_date", "date_prefix", "previous_day",
    "date_parts", "truncate_to_day", "event_ts", "try_event_ts", "event_date", "to_decimal_id",
    "numeric_id", "is_event_id", "latest_order", "folder_day", "record_day", "archive_hour", "file_name_for",
    "raw_day_folder", "stage_day_folder", "is_single_json_object", "is_blank", "as_date",
    "day_range", "cast_temporal", "cast_ids_and_flags", "partition_paths",
]

# Format of created_at in the archive: second precision, UTC designator.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# The JSON reader accepts quotes and numbers that JSON has not unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Hourly archive file name: YYYY-MM-DD-H.json.gz, hour 0-23 without padding.
ARCHIVE_FILE_RE = r"^(\d{4}-\d{2}-\d{2})-(0|[1-9]|1[0-9]|2[0-3])\.json\.gz\z"


def as_date(day) -> dt.date:
    """Accept a date or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def day_range(start, end) -> list[dt.date]:
    """Every day from start to end inclusive, in order."""
    first, last = as_date(start), as_date(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def resolve_load_date(override: Column | str, execution_ts: Column | str) -> Column:
    """The override date unless it is empty or NULL, otherwise the day before execution."""
    override = F.col(override) if isinstance(override, str) else override
    execution_ts = F.col(execution_ts) if isinstance(execution_ts, str) else execution_ts
    return (F.when(override.isNull() | (F.trim(override) == ""),
                   F.date_add(F.to_date(date_prefix(execution_ts.cast("string"))), -1))
            .otherwise(F.to_date(override)))


def date_prefix(text: Column) -> Column:
    """The ``YYYY-MM-DD`` part of a timestamp string."""
    return F.substring(text, 1, 10)


def previous_day(day: Column) -> Column:
    return F.date_add(day, -1)


def date_parts(day: Column) -> list[Column]:
    """year, month and day of a date as bigint, the stage partition values."""
    return [F.year(day).cast("bigint").alias("year"), F.month(day).cast("bigint").alias("month"),
            F.dayofmonth(day).cast("bigint").alias("day")]


def truncate_to_day(ts: Column) -> Column:
    return F.date_trunc("day", ts)


def cast_temporal(c: Column, to: str) -> Column:
    """String to date or timestamp, date to timestamp, timestamp to date (UTC session)."""
    if to not in ("date", "timestamp"):
        raise ValueError("to must be 'date' or 'timestamp'")
    return c.cast(to)


def cast_ids_and_flags(df, ids: list[str], flags: list[str]):
    """Cast id columns to decimal(20,0) and flag columns to boolean, failing on bad text."""
    return df.select(*[to_decimal_id(F.col(c)).alias(c) if c in ids
                       else F.col(c).cast("boolean").alias(c) if c in flags else F.col(c)
                       for c in df.columns])


def event_ts(created_at: Column) -> Column:
    """created_at as a timestamp.  Under ANSI mode an unreadable value fails the job."""
    return F.to_timestamp(created_at, TS_FORMAT)


def try_event_ts(created_at: Column) -> Column:
    """created_at as a timestamp, NULL when it does not have the archive format."""
    return F.when(created_at.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"),
                  F.try_to_timestamp(created_at, F.lit(TS_FORMAT)))


def event_date(ts: Column) -> Column:
    """UTC day of a timestamp (the session zone is UTC)."""
    return F.to_date(ts)


def to_decimal_id(c: Column) -> Column:
    """An id as decimal(20,0).  Text that is not a whole number of at most 20 digits fails."""
    return c.cast("decimal(20,0)")


def numeric_id(c: Column) -> Column:
    """An event id read as a number for ordering; NULL when it is not one."""
    return c.try_cast("decimal(20,0)")


def is_event_id(c: Column) -> Column:
    """Whether a text is an event id: 1 to 20 ASCII digits.  False for NULL."""
    return F.coalesce(c.rlike(r"^[0-9]{1,20}\z"), F.lit(False))


def latest_order(created_at: Column, event_id: Column) -> Column:
    """Ordering key for "latest record": created_at text, then the event id as a number.

    Use with ``max_by``; the struct compares field by field.
    """
    return F.struct(created_at.alias("created_at"), numeric_id(event_id).alias("nid"),
                    event_id.alias("sid"))


def folder_day(archive_file: Column) -> Column:
    """The load (folder) day: the date an archive file's name begins with, NULL without one.

    The rest of the name may be written in any way, so no file is left out for its form.
    Jobs ask for the day of every record several times, so it is read by a cast: a text that the day gives back is one.
    """
    text = date_prefix(archive_file)
    day = text.try_cast("date")
    return F.when(day.cast("string") == text, day)


def record_day(records: DataFrame) -> Column:
    """The folder day of raw records: ``load_date`` where their reader gives it, else that of ``archive_file``."""
    return F.col("load_date") if "load_date" in records.columns else folder_day(F.col("archive_file"))


def archive_hour(archive_file: Column) -> Column:
    """The hour in an archive file's name as int, padded or not, NULL without one."""
    hour = F.regexp_extract(archive_file, r"^\d{4}-\d{2}-\d{2}-(\d{1,2})\b", 1)
    return F.when(hour != "", hour.cast("int"))


def file_name_for(day: Column, hour: Column) -> Column:
    """``YYYY-MM-DD-H.json.gz`` for a day and an hour, the hour unpadded."""
    return F.format_string("%s-%d.json.gz", F.date_format(day, "yyyy-MM-dd"), hour)


def raw_day_folder(day: Column) -> Column:
    """Zero-padded raw folder ``YYYY/MM/DD`` of a day."""
    return F.date_format(day, "yyyy/MM/dd")


def stage_day_folder(day) -> str:
    """Unpadded stage partition folder ``year=Y/month=M/day=D`` of a Python date."""
    d = as_date(day)
    return f"year={d.year}/month={d.month}/day={d.day}"


def partition_paths(day) -> tuple[str, str]:
    """The raw folder (zero-padded ``YYYY/MM/DD``) and the stage partition folder
    (unpadded ``year=Y/month=M/day=D``) of a day."""
    d = as_date(day)
    return f"{d:%Y/%m/%d}", stage_day_folder(d)


def is_blank(line: Column) -> Column:
    """True for an empty or white-space-only line."""
    return line.rlike(r"^\s*$")


def is_single_json_object(line: Column) -> Column:
    """True when the text is exactly one complete JSON object.

    The JSON reader stops after the first complete value and ignores what follows, so the
    line is parsed inside two wrappers: as the only element of an array and as the value
    of an object field.  Trailing text breaks at least one of them.
    """
    as_array = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>", STRICT_JSON)
    as_field = F.from_json(F.concat(F.lit('{"w":'), line, F.lit("}")), "w string", STRICT_JSON)
    return (F.coalesce(F.size(as_array) == 1, F.lit(False))
            & as_field["w"].isNotNull()
            & line.rlike(r"^\s*\{"))

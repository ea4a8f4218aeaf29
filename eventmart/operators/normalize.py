"""Projections from raw records to stage rows and from stage rows to typed fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.expressions import (date_parts, event_date, event_ts, record_day,
                                             to_decimal_id)

def _event_columns() -> list:
    return [F.col("created_at"), F.col("id"), F.col("actor.id").alias("actor_id"),
            F.col("org.id").alias("org_id"), F.col("repo.id").alias("repo_id"),
            F.col("public"), F.col("type")]


def flatten_events(records: DataFrame, with_parts: bool = True) -> DataFrame:
    """One stage event per raw record: nested ids lifted to foreign keys, nothing filtered.

    Repeated records are kept.  With ``with_parts`` the folder day
    becomes the ``year``, ``month`` and ``day`` partition values.
    """
    cols = _event_columns()
    if with_parts:
        cols += date_parts(record_day(records))
    return records.select(*cols)


def project_entity(records: DataFrame, entity: str) -> DataFrame:
    """One entity's nested fields lifted to ``<entity>_id``, name or login, and url."""
    struct, name = {"repo": ("repo", "name"), "actor": ("actor", "login"),
                    "org": ("org", "login")}[entity]
    return records.select(F.col(f"{struct}.id").alias(f"{entity}_id"),
                          F.col(f"{struct}.{name}").alias(f"{entity}_{name}"),
                          F.col(f"{struct}.url").alias(f"{entity}_url"))


def to_fact_rows(stage_events: DataFrame, load_date=None) -> DataFrame:
    """Cast stage events to mart types, adding ``load_date`` and the UTC ``event_date``.

    ``load_date`` is a Column or value; when omitted the stage's year/month/day are used.
    Ids must be whole numbers of at most 20 digits and created_at must be readable: under
    ANSI mode anything else fails the job instead of loading a NULL key.
    """
    if load_date is None:
        load = F.make_date("year", "month", "day")
    elif isinstance(load_date, F.Column):
        load = load_date
    else:
        load = F.lit(str(load_date)).cast("date")
    ts = event_ts(F.col("created_at"))
    return stage_events.select(
        to_decimal_id(F.col("id")).alias("event_id"),
        ts.alias("event_ts"),
        to_decimal_id(F.col("actor_id")).alias("actor_id"),
        to_decimal_id(F.col("org_id")).alias("org_id"),
        to_decimal_id(F.col("repo_id")).alias("repo_id"),
        F.col("public").cast("boolean").alias("public"),
        F.col("type"),
        load.alias("load_date"),
        event_date(ts).alias("event_date"),
    )


def records_to_fact_rows(records: DataFrame) -> DataFrame:
    """Typed fact rows straight from raw records, the folder day as load day."""
    events = records.select(*_event_columns(), record_day(records).alias("_load"))
    return to_fact_rows(events, load_date=F.col("_load"))

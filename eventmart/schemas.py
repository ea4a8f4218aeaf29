"""Declared schemas of the raw archive, the stage area and the mart."""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
DEC = T.DecimalType(20, 0)


def _entity(name_field: str) -> T.StructType:
    return T.StructType([
        T.StructField("id", _ID),
        T.StructField(name_field, T.StringType()),
        T.StructField("url", T.StringType()),
    ])


ACTOR = _entity("login")
REPO = _entity("name")
ORG = _entity("login")

# The fields of one raw archive record that the pipeline reads.  Other fields are ignored.
RAW_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", ACTOR),
    T.StructField("repo", REPO),
    T.StructField("public", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("org", ORG),
])

PARTS = [T.StructField(n, T.LongType()) for n in ("year", "month", "day")]

STAGE_EVENTS = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("actor_id", _ID),
    T.StructField("org_id", _ID),
    T.StructField("repo_id", _ID),
    T.StructField("public", T.BooleanType()),
    T.StructField("type", T.StringType()),
])
STAGE_REPO = T.StructType([T.StructField("id", _ID), T.StructField("name", T.StringType()),
                           T.StructField("url", T.StringType())])
STAGE_ACTOR = T.StructType([T.StructField("id", _ID), T.StructField("login", T.StringType()),
                            T.StructField("url", T.StringType())])
STAGE_ORG = STAGE_ACTOR

STAGE = {"events": STAGE_EVENTS, "repo": STAGE_REPO, "actor": STAGE_ACTOR, "org": STAGE_ORG}


def with_parts(schema: T.StructType) -> T.StructType:
    """Stage schema plus the year/month/day partition columns, declared as bigint."""
    return T.StructType(list(schema.fields) + PARTS)


def _dim(prefix: str, name: str) -> T.StructType:
    return T.StructType([
        T.StructField(f"{prefix}_id", DEC),
        T.StructField(f"{prefix}_{name}", T.StringType()),
        T.StructField(f"{prefix}_url", T.StringType()),
    ])


DIM_REPO = _dim("repo", "name")
DIM_ACTOR = _dim("actor", "login")
DIM_ORG = _dim("org", "login")

FACT_EVENTS = T.StructType([
    T.StructField("event_id", DEC),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("actor_id", DEC),
    T.StructField("org_id", DEC),
    T.StructField("repo_id", DEC),
    T.StructField("public", T.BooleanType()),
    T.StructField("type", T.StringType()),
])
FACT_PARTS = [T.StructField("load_date", T.DateType()), T.StructField("event_date", T.DateType())]
FACT_EVENTS_STORED = T.StructType(list(FACT_EVENTS.fields) + FACT_PARTS)

DAILY_KEYS = ["event_date", "actor_login", "actor_url", "org_login", "org_url",
              "repo_name", "repo_url", "public", "event_type"]
DAILY_COUNTS = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("actor_url", T.StringType()),
    T.StructField("org_login", T.StringType()),
    T.StructField("org_url", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("repo_url", T.StringType()),
    T.StructField("public", T.BooleanType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("count", DEC),
])

# The numeric passenger columns the imputer keeps, chosen by name.
PASSENGER_NUMBERS = ["Age", "Fare", "Parch", "Pclass", "SibSp", "Survived"]

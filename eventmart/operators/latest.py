"""Latest row per key ("newest name of each repository, actor and organization").

The newest record is the one with the greatest created_at text (ISO strings order by time),
ties broken by the greater numeric event id; records tied on both are copies.  The
selection is a ``max_by`` aggregate, so every map task keeps one candidate per key before
the shuffle: a key holding a third of all records still sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.expressions import latest_order, record_day

# Nested fields of each entity in a raw record: (struct, name field).
ENTITY_FIELDS = {"repo": ("repo", "name"), "actor": ("actor", "login"), "org": ("org", "login")}


def latest_per_key(df: DataFrame, keys: list[str | Column], values: dict[str, Column],
                   order: Column, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per key with the value columns taken from the row that maximizes ``order``.

    ``extra`` adds other aggregates (counts, distinct counts) computed in the same pass.
    """
    picked = F.max_by(F.struct(*[c.alias(n) for n, c in values.items()]), order).alias("_v")
    aggs = [picked] + [c.alias(n) for n, c in (extra or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    key_cols = [c for c in out.columns if c != "_v" and c not in (extra or {})]
    return out.select(*key_cols, *[F.col(f"_v.{n}").alias(n) for n in values],
                      *[F.col(n) for n in (extra or {})])


def record_order() -> Column:
    """Ordering key of a raw record for "latest" selection."""
    return latest_order(F.col("created_at"), F.col("id"))


def latest_entity(records: DataFrame, entity: str, by_folder_day: bool = False) -> DataFrame:
    """Newest ``(id, name|login, url)`` per entity id over a batch of raw records.

    Records without the entity (a NULL org) form one group with a NULL id, so the result
    then holds one all-NULL row.  With ``by_folder_day`` the batch is each folder day.
    """
    struct, name = ENTITY_FIELDS[entity]
    keys = [F.col(f"{struct}.id").alias("id")]
    if by_folder_day:
        keys = [record_day(records).alias("folder_day")] + keys
    return latest_per_key(records, keys,
                          {name: F.col(f"{struct}.{name}"), "url": F.col(f"{struct}.url")},
                          record_order())


def latest_repo(records: DataFrame) -> DataFrame:
    return latest_entity(records, "repo")


def latest_actor(records: DataFrame) -> DataFrame:
    return latest_entity(records, "actor")


def latest_org(records: DataFrame) -> DataFrame:
    return latest_entity(records, "org")

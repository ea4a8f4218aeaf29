"""Type-1 dimensions: change classification, upsert and day-by-day history.

A source row replaces a target row when any attribute differs under plain inequality,
``target != source``.  A comparison involving NULL is not true, so a change to or from NULL
alone is not seen; when another attribute did change, every attribute is overwritten,
NULLs included.  ``null_safe=True`` counts NULL against a value as a change.  Source rows
with a NULL key are skipped (``null_keys="skip"``) or inserted on every load, which is how
a SQL ``MERGE`` treats them (``null_keys="insert"``).  Nothing is ever deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.expressions import record_day
from eventmart.operators.latest import ENTITY_FIELDS, latest_per_key, record_order

# Dimension table layout per entity: (key, name attribute, url attribute).
DIMENSIONS = {
    "repo": ("repo_id", "repo_name", "repo_url"),
    "actor": ("actor_id", "actor_login", "actor_url"),
    "org": ("org_id", "org_login", "org_url"),
}


def attributes_changed(target: list[Column], source: list[Column], null_safe: bool = False) -> Column:
    """True when any attribute differs; plain inequality unless ``null_safe``."""
    if null_safe:
        diffs = [~t.eqNullSafe(s) for t, s in zip(target, source)]
    else:
        diffs = [F.coalesce(t != s, F.lit(False)) for t, s in zip(target, source)]
    return reduce(lambda a, b: a | b, diffs)


def day_source(records: DataFrame, entity: str, day=None) -> DataFrame:
    """Latest row per id of one entity, per folder day, named as in the dimension.

    With ``day`` only that folder day's records are read; otherwise a ``load_date`` column
    keeps each day's rows apart.
    """
    struct, name = ENTITY_FIELDS[entity]
    key, name_col, url_col = DIMENSIONS[entity]
    keys = [F.col(f"{struct}.id").cast("decimal(20,0)").alias(key)]
    if day is None:
        keys = [record_day(records).alias("load_date")] + keys
    return latest_per_key(records, keys,
                          {name_col: F.col(f"{struct}.{name}"), url_col: F.col(f"{struct}.url")},
                          record_order())


def stage_to_source(stage_entity: DataFrame, entity: str) -> DataFrame:
    """A stage entity day (id, name|login, url) renamed to dimension columns."""
    key, name_col, url_col = DIMENSIONS[entity]
    name = ENTITY_FIELDS[entity][1]
    return stage_entity.select(F.col("id").cast("decimal(20,0)").alias(key),
                               F.col(name).alias(name_col), F.col("url").alias(url_col))


def _matched(target: DataFrame, source: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    t = target.select(F.col(key).alias("_tk"), *[F.col(a).alias(f"_t_{a}") for a in attrs],
                      F.lit(True).alias("_tin"))
    s = source.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_sk"), *[F.col(a).alias(f"_s_{a}") for a in attrs],
        F.lit(True).alias("_sin"))
    return t.join(s, F.col("_tk") == F.col("_sk"), "full_outer")


def classify_changes(target: DataFrame, source: DataFrame, key: str, attrs: list[str],
                     null_safe: bool = False) -> DataFrame:
    """Each non-NULL key on either side as 'new', 'target_only', 'changed' or 'unchanged'."""
    j = _matched(target.where(F.col(key).isNotNull()), source, key, attrs)
    changed = attributes_changed([F.col(f"_t_{a}") for a in attrs],
                                 [F.col(f"_s_{a}") for a in attrs], null_safe)
    status = (F.when(F.col("_tin").isNull(), "new")
              .when(F.col("_sin").isNull(), "target_only")
              .when(changed, "changed").otherwise("unchanged"))
    return j.select(F.coalesce("_tk", "_sk").alias(key), status.alias("status"))


def scd1_upsert(target: DataFrame, source: DataFrame, key: str, attrs: list[str],
                null_safe: bool = False, null_keys: str = "skip") -> DataFrame:
    """The dimension after applying one batch of source rows (one row per source key).

    Target rows with a NULL key never match and stay as they are.  A sort-merge full outer
    join on the key keeps the plan the same at any size; adaptive execution may still turn
    it into a broadcast when the runtime size of a side allows.
    """
    j = _matched(target, source, key, attrs)
    changed = attributes_changed([F.col(f"_t_{a}") for a in attrs],
                                 [F.col(f"_s_{a}") for a in attrs], null_safe)
    take = F.col("_sin") & (F.col("_tin").isNull() | changed)
    out = j.select(F.coalesce("_tk", "_sk").alias(key),
                   *[F.when(take, F.col(f"_s_{a}")).otherwise(F.col(f"_t_{a}")).alias(a)
                     for a in attrs])
    if null_keys == "insert":
        out = out.unionByName(source.where(F.col(key).isNull()).select(key, *attrs))
    elif null_keys != "skip":
        raise ValueError("null_keys must be 'skip' or 'insert'")
    return out


def upsert_entity(target: DataFrame, source: DataFrame, entity: str, **kwargs) -> DataFrame:
    key, name_col, url_col = DIMENSIONS[entity]
    return scd1_upsert(target, source, key, [name_col, url_col], **kwargs)


def fold_history(target: DataFrame, daily_source: DataFrame, entity: str,
                 null_safe: bool = False) -> DataFrame:
    """Apply many days of source rows in date order in one pass, per key.

    ``daily_source`` holds at most one row per (load_date, key).  Rows of one key are
    gathered (at most one per loaded day, so the group is bounded by the number of days)
    and folded in date order with the same change rule as ``scd1_upsert``.  Returns, per
    key, the final attributes and a ``log`` with one entry per source day: the day, its
    status ('inserted', 'updated' or 'unchanged') and the attributes after that day.
    Target rows with a NULL key are returned unchanged with an empty log.
    """
    key, name_col, url_col = DIMENSIONS[entity]
    steps = (daily_source.where(F.col(key).isNotNull())
             .groupBy(key)
             .agg(F.array_sort(F.collect_list(F.struct(
                 F.col("load_date").alias("d"), F.col(name_col).alias("n"),
                 F.col(url_col).alias("u")))).alias("steps")))
    t = target.select(F.col(key).alias("_tk"), F.col(name_col).alias("_tn"),
                      F.col(url_col).alias("_tu"))
    j = t.join(steps, F.col("_tk") == F.col(key), "full_outer")
    init = F.struct(F.col("_tk").isNotNull().alias("present"), F.col("_tn").alias("n"),
                    F.col("_tu").alias("u"),
                    F.array().cast("array<struct<d:date,s:string,n:string,u:string>>").alias("log"))

    def step(acc, x):
        diff = attributes_changed([acc["n"], acc["u"]], [x["n"], x["u"]], null_safe)
        status = F.when(~acc["present"], "inserted").when(diff, "updated").otherwise("unchanged")
        take = ~acc["present"] | diff
        n = F.when(take, x["n"]).otherwise(acc["n"])
        u = F.when(take, x["u"]).otherwise(acc["u"])
        entry = F.struct(x["d"].alias("d"), status.alias("s"), n.alias("n"), u.alias("u"))
        return F.struct(F.lit(True).alias("present"), n.alias("n"), u.alias("u"),
                        F.concat(acc["log"], F.array(entry)).alias("log"))

    folded = F.when(F.col("steps").isNull(), init).otherwise(F.aggregate("steps", init, step))
    return j.select(F.coalesce(F.col("_tk"), F.col(key)).alias(key),
                    folded["n"].alias(name_col), folded["u"].alias(url_col),
                    folded["log"].alias("log"))


def key_check(dim: DataFrame, key: str) -> DataFrame:
    """Keys that are NULL or appear more than once, with their row counts."""
    return (dim.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col(key).isNull() | (F.col("row_count") > 1)))


def orphan_keys(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Non-NULL fact keys without a dimension row, with the fact rows using each.

    The fact is counted per key first, so the anti join sees one row per key.
    """
    counts = (fact.where(F.col(fact_key).isNotNull()).groupBy(fact_key)
              .agg(F.count(F.lit(1)).alias("fact_rows")))
    keys = dim.select(F.col(dim_key).alias("_dk")).where(F.col("_dk").isNotNull())
    return counts.join(keys, F.col(fact_key) == F.col("_dk"), "left_anti")

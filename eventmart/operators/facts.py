"""Event fact operators: star join, daily counts and day-level deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.schemas import DAILY_KEYS


def _dims(actor_dim: DataFrame, org_dim: DataFrame, repo_dim: DataFrame):
    # NULL keys never match an equi-join, so org_dim's NULL-id rows join nothing.
    a = actor_dim.select(F.col("actor_id").alias("_a_id"), "actor_login", "actor_url")
    o = org_dim.where(F.col("org_id").isNotNull()).select(
        F.col("org_id").alias("_o_id"), "org_login", "org_url")
    r = repo_dim.select(F.col("repo_id").alias("_r_id"), "repo_name", "repo_url")
    return a, o, r


def star_join(fact: DataFrame, actor_dim: DataFrame, org_dim: DataFrame,
              repo_dim: DataFrame) -> DataFrame:
    """Left-join fact rows to the three dimensions by id.

    Facts with a NULL or unknown key keep NULL attributes; no fact row is dropped.  No
    broadcast is forced: dimensions grow with the archive, and adaptive execution
    broadcasts one only when its measured size is under the threshold.
    """
    a, o, r = _dims(actor_dim, org_dim, repo_dim)
    return (fact.join(a, F.col("actor_id") == F.col("_a_id"), "left")
            .join(o, F.col("org_id") == F.col("_o_id"), "left")
            .join(r, F.col("repo_id") == F.col("_r_id"), "left")
            .drop("_a_id", "_o_id", "_r_id"))


def daily_event_counts(fact: DataFrame, actor_dim: DataFrame, org_dim: DataFrame,
                       repo_dim: DataFrame) -> DataFrame:
    """Count fact rows per event day and name attributes (actor, org, repo, type, public).

    Facts are first counted per (day, ids, public, type), so the joins see one row per id
    combination.  An id that still holds a large share of these is left to adaptive
    execution, which splits its join partition.  The final sum groups by attributes, so ids
    sharing a name merge.
    """
    pre = (fact.groupBy("event_date", "actor_id", "org_id", "repo_id", "public", "type")
           .agg(F.count(F.lit(1)).alias("_n")))
    joined = star_join(pre, actor_dim, org_dim, repo_dim).withColumnRenamed("type", "event_type")
    return (joined.groupBy(*DAILY_KEYS)
            .agg(F.sum("_n").cast("decimal(20,0)").alias("count"))
            .select(*DAILY_KEYS, "count"))


def delete_event_day(fact: DataFrame, day) -> DataFrame:
    """Fact rows whose event day is not ``day``; rows without a day stay."""
    return fact.where(~F.col("event_date").eqNullSafe(F.lit(str(day)).cast("date")))


def filter_event_day(fact: DataFrame, day) -> DataFrame:
    """Fact rows whose own UTC day is ``day`` (partition-pruned on a stored fact)."""
    return fact.where(F.col("event_date") == F.lit(str(day)).cast("date"))


def semi_join_days(fact: DataFrame, days: DataFrame, column: str = "event_date") -> DataFrame:
    """Fact rows whose ``column`` is among the dates in the first column of ``days``.

    The dates never reach the driver: a stored fact's folders are pruned while the query runs, by the days found.
    """
    wanted = days.select(F.col(days.columns[0]).alias("_day")).distinct()
    return fact.join(wanted, F.col(column) == F.col("_day"), "left_semi")


def replace_load(fact: DataFrame, new_rows: DataFrame, day) -> DataFrame:
    """The fact with every row of load ``day`` replaced by ``new_rows``."""
    d = F.lit(str(day)).cast("date")
    return fact.where(~F.col("load_date").eqNullSafe(d)).unionByName(new_rows)


def reload_by_event_day(fact: DataFrame, new_rows: DataFrame, day) -> DataFrame:
    """The original reload: delete by event day, then append the folder day's rows."""
    return delete_event_day(fact, day).unionByName(new_rows)

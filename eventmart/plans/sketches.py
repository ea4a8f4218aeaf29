"""Approximate reports that stay cheap over the whole archive.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): every task builds a
sketch of bounded size per group and only sketches cross the shuffle.  For small groups
the sketch keeps its distinct hashes as a list, so counts up to a few hundred are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.expressions import event_date, event_ts
from eventmart.sources.tables import event_records
from eventmart.session import entry_point


def approx_distinct_actors_per_repo_day(records: DataFrame, lg_k: int = 12) -> DataFrame:
    """Exact records and approximate distinct actors per (UTC day, repository).

    With ``lg_k=12`` the relative standard error of a large count is about 1.6%.
    """
    day = event_date(event_ts(F.col("created_at")))
    return (records.groupBy(day.alias("event_date"), F.col("repo.id").alias("repo_id"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.col("actor.id"), lg_k))
                 .cast("bigint").alias("approx_actors")))


def approx_event_timeline_by_hour(records: DataFrame, lg_k: int = 16) -> DataFrame:
    """Exact records and approximate distinct event ids per UTC hour.

    ``lg_k=16`` keeps the relative standard error near 0.4%, so every hour stays well
    within 3% of the distinct count.
    """
    hour = F.date_trunc("hour", event_ts(F.col("created_at")))
    return (records.groupBy(hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.col("id"), lg_k))
                 .cast("bigint").alias("approx_events")))


def heavy_hitters(records: DataFrame, key: F.Column, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all records, with their record counts.

    One pass: a rollup counts per key and the grand total in the same map-side combined
    aggregate.  The total is the largest count, and at most ``1 / share`` keys can reach the
    share, so only that many rows are left to compare with it.  Counts are exact, which
    meets any approximation bound.
    """
    counted = (records.select(key.alias("k")).rollup("k")
               .agg(F.count(F.lit(1)).alias("c"), F.grouping_id().alias("g")))
    largest = counted.orderBy(F.col("c").desc(), F.col("g").desc()).limit(int(1 / share) + 2)
    total = F.max("c").over(Window.partitionBy(F.lit(0)))
    return (largest.withColumn("n", total)
            .where((F.col("g") == 0) & (F.col("c") * F.lit(1.0) >= F.col("n") * F.lit(share)))
            .select("k", "c"))


@entry_point
def run_approx_distinct_actors_per_repo_day(spark, tables_dir):
    return approx_distinct_actors_per_repo_day(event_records(spark, tables_dir))


@entry_point
def run_approx_top_repositories(spark, tables_dir):
    """Repositories holding at least 1% of all records, with their record counts.

    Records without a repository id count toward the total but are not a repository.
    """
    hh = heavy_hitters(event_records(spark, tables_dir), F.col("repo.id"))
    return hh.where(F.col("k").isNotNull()).select(F.col("k").alias("repo_id"),
                                                   F.col("c").alias("approx_events"))


@entry_point
def run_approx_event_timeline_by_hour(spark, tables_dir):
    return approx_event_timeline_by_hour(event_records(spark, tables_dir))

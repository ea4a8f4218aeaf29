import datetime as dt

from pyspark.sql import functions as F

from eventmart.plans.jobs import recompute_days, start_mart
from eventmart.schemas import DIM_ACTOR, DIM_ORG, DIM_REPO, FACT_EVENTS_STORED
from eventmart.sources.mart import Mart

DAYS = [dt.date(2024, 3, day) for day in (1, 2, 3)]


def test_days_are_counted_anew_with_each_dimension_read_once(spark, tmp_path, monkeypatch):
    dims = [spark.createDataFrame([], schema) for schema in (DIM_REPO, DIM_ACTOR, DIM_ORG)]
    fact = spark.createDataFrame([(DAYS[0], DAYS[0]), (DAYS[1], DAYS[0]), (DAYS[1], DAYS[1])], "load_date date, event_date date")
    fact = fact.select(*[F.col(f.name) if f.name in fact.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_EVENTS_STORED])
    mart = start_mart(spark, f"{tmp_path}/mart", *dims, fact)
    versions = {entity: mart.head()[f"dim_{entity}"] for entity in ("repo", "actor", "org")}
    recompute_days(spark, mart, {DAYS[0]}, versions)
    mart.write_daily_day(mart.daily().localCheckpoint(), DAYS[2])  # counts of a day that has no fact rows any more
    read, dim_version = [], Mart.dim_version
    monkeypatch.setattr(Mart, "dim_version", lambda self, entity, path: read.append(entity) or dim_version(self, entity, path))
    recompute_days(spark, mart, set(DAYS), versions)
    assert sorted(read) == ["actor", "org", "repo"]
    assert {row.event_date: int(row["count"]) for row in mart.daily().collect()} == {DAYS[0]: 2, DAYS[1]: 1}

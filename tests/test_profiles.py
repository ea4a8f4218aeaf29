"""The data dictionary, the field inventory, lookups by id and the erasure of actors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.plans import mart_queries, profiles
from eventmart.sources.mart import write_clustered
from tests.compare import assert_same, duck


def test_dictionary_matches_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same(profiles.run_mart_data_dictionary(spark, folder), duck(folder), profiles.MART_DATA_DICTIONARY_SQL)


@pytest.mark.parametrize("name", ["find_events", "erase_actors"])
def test_mart_query_matches_sql(spark, sf0001, odd, name):
    for folder in (sf0001, odd):
        assert_same(getattr(mart_queries, "run_" + name)(spark, folder), duck(folder), getattr(mart_queries, name.upper() + "_SQL"))


def test_inventory_walks_to_any_depth(spark):
    lines = ['{"id": "1", "payload": {"commits": [{"sha": "a"}, {"sha": 1}, [null, {"x": true}]], "A": 1.5}}', '{"id": "1", "actor": {"id": 3}}',
             '{"id": NaN}', "", "[1]", '{"id": "2"} {}']
    rows = profiles.field_inventory(spark.createDataFrame([("2024-03-09-1.json.gz", line) for line in lines + lines[1:2]], "file_name string, line string"))
    day = dt.date(2024, 3, 9)
    assert sorted(map(tuple, rows.collect())) == [
        (day, "actor", "object", 2, True), (day, "actor.id", "number", 2, True), (day, "id", "string", 3, True),
        (day, "payload", "object", 1, False), (day, "payload.A", "number", 1, False), (day, "payload.commits", "array", 1, False),
        (day, "payload.commits[]", "array", 1, False), (day, "payload.commits[]", "object", 1, False),
        (day, "payload.commits[].sha", "number", 1, False), (day, "payload.commits[].sha", "string", 1, False),
        (day, "payload.commits[][]", "null", 1, False), (day, "payload.commits[][]", "object", 1, False),
        (day, "payload.commits[][].x", "boolean", 1, False)]


def test_a_lookup_by_id_reads_few_row_groups(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    from eventmart.sources.raw import local_path
    ids = spark.range(200_000).select((F.col("id") * 7919 % 200_000).cast("decimal(20,0)").alias("event_id"), F.uuid().alias("filler"))
    spark.conf.set("parquet.block.size", str(1 << 20))
    try:
        write_clustered(ids, f"{scratch}/fact", "event_id")
    finally:
        spark.conf.unset("parquet.block.size")
    groups = [file.metadata.row_group(i).column(0) for path in glob.glob(f"{local_path(scratch)}/fact/*.parquet")
              for file in [pq.ParquetFile(path)] for i in range(file.num_row_groups)]
    holding = [g for g in groups if g.statistics.min <= 77_777 <= g.statistics.max]
    assert len(groups) >= 4 and len(holding) == 1
    found = spark.read.parquet(f"{scratch}/fact").where("event_id = 77777")
    assert found.count() == 1
    assert "PushedFilters: [IsNotNull(event_id), EqualTo(event_id,77777)]" in found._jdf.queryExecution().toString()

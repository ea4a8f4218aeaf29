import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.functions.expressions import (archive_hour, folder_day, is_single_json_object,
                                             raw_day_folder, resolve_load_date,
                                             stage_day_folder, to_decimal_id)


def test_resolve_load_date(spark):
    rows = [("", "2024-03-01 05:00:00", "2024-02-29"), ("", "2024-01-01 00:00:00", "2023-12-31"),
            ("2024-03-09", "2024-05-05 12:00:00", "2024-03-09"),
            ("2024-10-20", "2024-01-01 00:00:00", "2024-10-20"),
            (None, "2024-03-10 00:00:00", "2024-03-09")]
    df = spark.createDataFrame(rows, "o string, t string, want string").select(
        resolve_load_date(F.col("o"), F.col("t").cast("timestamp")).alias("got"),
        F.col("want").cast("date").alias("want"))
    assert all(r.got == r.want for r in df.collect())


def test_partition_paths(spark):
    got = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2023, 12, 31),)], "d date") \
        .select(raw_day_folder(F.col("d")).alias("p")).collect()
    assert [r.p for r in got] == ["2024/02/29", "2023/12/31"]
    assert stage_day_folder(dt.date(2024, 3, 9)) == "year=2024/month=3/day=9"
    assert stage_day_folder("2024-10-20") == "year=2024/month=10/day=20"


def test_id_casts_succeed(spark):
    got = spark.createDataFrame([("36000000001",), ("99999999999999999999",)], "id string") \
        .select(to_decimal_id(F.col("id")).alias("x")).collect()
    assert [int(r.x) for r in got] == [36000000001, 99999999999999999999]


@pytest.mark.parametrize("bad", ["x", "123456789012345678901"])
def test_id_casts_fail(spark, bad):
    with pytest.raises(Exception):
        spark.createDataFrame([(bad,)], "id string").select(to_decimal_id(F.col("id"))).collect()


def test_archive_file_names(spark):
    rows = [("2024-03-09-0.json.gz", dt.date(2024, 3, 9), 0),
            ("2024-03-09-23.json.gz", dt.date(2024, 3, 9), 23),
            ("2024-03-09-24.json.gz", dt.date(2024, 3, 9), 24), ("2024-02-30-1.json.gz", None, 1),
            ("junk", None, None), ("2024-03-09-05.json.gz", dt.date(2024, 3, 9), 5),
            ("2024-03-09.json.gz", dt.date(2024, 3, 9), None)]
    df = spark.createDataFrame(rows, "f string, d date, h int").select(
        "d", "h", folder_day(F.col("f")).alias("gd"), archive_hour(F.col("f")).alias("gh"))
    for r in df.collect():
        assert r.gd == r.d
        assert r.gh == r.h


def test_single_json_object(spark):
    # Made-up lines, some deliberately broken, to exercise the JSON check.
    cases = [('{"id":"1"}', True), (' {"a":1} ', True), ('{"a":[1,{"b":"}"}]}', True),
             ('{"a":1,"a":2}', True), ('{"id":"2"} xyz', False), ('{"id":"3"', False),
             ('', False), ('  ', False), ('[1,2]', False), ('{"id":"4"}}', False), ('1', False),
             ('{"id":"6"}{"id":"7"}', False), ('null', False), ('{"a":1},{"b":2}', False),
             ('{"a":1}] x', False), ('"{str"', False), ('{broken', False)]
    df = spark.createDataFrame(cases, "line string, want boolean")
    got = df.select("line", "want", is_single_json_object(F.col("line")).alias("ok")).collect()
    assert [(r.line, r.ok) for r in got] == [(r.line, r.want) for r in got]


def test_partition_paths_and_projections(spark):
    from eventmart.functions.expressions import partition_paths
    from eventmart.operators.normalize import project_entity
    from eventmart.sources.stage import filter_stage_day
    assert partition_paths("2024-03-09") == ("2024/03/09", "year=2024/month=3/day=9")
    rec = spark.createDataFrame([((7, "x/a", "r/x/a"),)], "repo struct<id:bigint,name:string,url:string>")
    assert project_entity(rec, "repo").collect()[0].asDict() == {
        "repo_id": 7, "repo_name": "x/a", "repo_url": "r/x/a"}
    days = spark.createDataFrame([(2024, 3, 9), (2024, 3, 10)], "year bigint, month bigint, day bigint")
    assert filter_stage_day(days, dt.date(2024, 3, 9)).count() == 1

import datetime as dt

from pyspark.sql import functions as F

from eventmart.functions.expressions import folder_day


def test_the_folder_day_of_a_record_needs_no_pattern(spark):
    first = dt.date(2024, 3, 1)
    names = ["2024-03-01-0.json.gz", "2024-03-01", "2024-02-30-1.json.gz", "2024-3-01-1.json", " 2024-03-01-1", "2024", "", None]
    df = spark.createDataFrame([(name,) for name in names], "f string").select(folder_day(F.col("f")).alias("day"))
    assert [row.day for row in df.collect()] == [first, first, *[None] * 6]
    assert "regexp" not in df._jdf.queryExecution().toString()

"""What the data holds: a dictionary of the mart's columns, and the fields that raw lines carry."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.expressions import folder_day
from eventmart.plans.mart_queries import new_mart
from eventmart.schemas import RAW_RECORD
from eventmart.session import entry_point, ship_package
from eventmart.sources.mart import Mart
from eventmart.sources.raw import line_status
from eventmart.sources.tables import read_table


def column_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and different values of every column of several tables, in one pass over each.

    Each column's values are counted where they are read, so only different ones are shuffled. Text is
    compared exactly.
    """
    def values(name: str, table: DataFrame) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns])
        return table.select(F.lit(name).alias("table_name"), F.explode(cells).alias("cell")).select("table_name", "cell.*")

    counted = reduce(DataFrame.unionByName, [values(name, table) for name, table in tables.items()]).groupBy(
        "table_name", "column_name", "value").agg(F.count("*").alias("n"))
    return counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"))


def data_dictionary(spark: SparkSession, mart: Mart, database: str) -> DataFrame:
    """The mart's dimensions and fact as analysts see them: each column's stored description and its profile."""
    names = mart.register(database)
    tables = {name.split(".")[1]: name for key, name in names.items() if key != "fct_events_dd"}
    described = spark.createDataFrame(
        [(table, column.name, column.description) for table, name in tables.items() for column in spark.catalog.listColumns(name)],
        "table_name string, column_name string, description string")
    profiles = column_profiles({table: spark.table(name) for table, name in tables.items()})
    return described.join(profiles, ["table_name", "column_name"], "left").fillna(0, ["rows", "nulls", "distinct_values"])


@entry_point
def run_mart_data_dictionary(spark, tables_dir):
    """What each column of the stored dimensions and event fact holds, and how complete it is."""
    mart, _ = new_mart(spark, tables_dir, "dictionary")
    return data_dictionary(spark, mart, f"{mart.database}_described")


MART_DATA_DICTIONARY_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{text}' AS description, COUNT(*) AS rows, "
    f"COUNT(*) - COUNT({column}) AS nulls, COUNT(DISTINCT {column}) AS distinct_values FROM {source}"
    for table, source, columns in (
        ("dim_repo", "repo_dim", {"repo_id": "Repository ID", "repo_name": "Repository name", "repo_url": "Repository URL"}),
        ("dim_actor", "actor_dim", {"actor_id": "Actor ID", "actor_login": "Actor login", "actor_url": "Actor URL"}),
        ("dim_org", "org_dim", {"org_id": "Organization ID", "org_login": "Organization login", "org_url": "Organization URL"}),
        ("fct_events", "fact_history", {
            "event_id": "Event ID", "event_ts": "Event timestamp", "actor_id": "Actor ID", "org_id": "Org ID", "repo_id": "Repo ID",
            "public": "Public flag", "type": "Event type", "load_date": "Load date", "event_date": "Event date"}))
    for column, text in columns.items())


JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
#: The paths that raw records are read with.
DECLARED = [path for field in RAW_RECORD.fields
            for path in [field.name, *(f"{field.name}.{name}" for name in getattr(field.dataType, "names", []))]]


def json_fields(line: str) -> set[tuple[str, str]]:
    """The path and JSON type of every value below the top object; an array's elements share a path ending in ``[]``."""
    found, open_values = set(), [("", json.loads(line, strict=False, parse_int=float))]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            below = [(f"{path}.{key}" if path else key, item) for key, item in value.items()]
        else:
            below = [(f"{path}[]", item) for item in value]
        found.update((name, JSON_TYPES[type(item)]) for name, item in below)
        open_values += [(name, item) for name, item in below if isinstance(item, (dict, list))]
    return found


def field_inventory(lines: DataFrame) -> DataFrame:
    """How many lines of each folder day hold a value of each path and JSON type, and whether it is declared.

    Lines that are not one complete JSON object are left out. A line is walked once, to any depth, and each
    batch of lines sends one row for each path.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fields = Counter((day, *field) for day, line in zip(batch["load_date"], batch["line"]) for field in json_fields(line))
            yield pd.DataFrame([(*field, n) for field, n in fields.items()], columns=["load_date", "path", "json_type", "n"])

    ship_package(lines.sparkSession)
    good = lines.where(line_status(F.col("line")).isNull()).select(folder_day(F.col("file_name")).alias("load_date"), "line")
    counts = good.mapInPandas(count, "load_date date, path string, json_type string, n long")
    return counts.groupBy("load_date", "path", "json_type").agg(F.sum("n").alias("lines")).withColumn(
        "declared", F.col("path").isin(*DECLARED))


@entry_point
def run_raw_field_inventory(spark, tables_dir):
    """Every field the raw lines carry per day, to notice changes that the declared schema hides."""
    return field_inventory(read_table(spark, tables_dir, "archive_lines"))

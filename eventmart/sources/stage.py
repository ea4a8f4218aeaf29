"""The stage area: one Parquet folder per entity and folder day.

Layout: ``<stage_root>/<entity>/year=Y/month=M/day=D/`` with unpadded numbers, entity one
of ``events``, ``repo``, ``actor``, ``org``.  A day is replaced by overwriting exactly its
folder, so other days are never touched and a rerun gives the same contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.expressions import as_date, stage_day_folder
from eventmart.schemas import STAGE, with_parts

ENTITIES = ("events", "repo", "actor", "org")


def entity_root(stage_root: str, entity: str) -> str:
    return f"{stage_root.rstrip('/')}/{entity}"


def write_stage_day(df: DataFrame, stage_root: str, entity: str, day) -> str:
    """Replace one entity's folder for one day.  ``df`` carries no partition columns."""
    path = f"{entity_root(stage_root, entity)}/{stage_day_folder(day)}"
    df.select(*STAGE[entity].fieldNames()).write.mode("overwrite").parquet(path)
    return path


def write_compacted(df: DataFrame, path: str, files: int | None = None,
                    mode: str = "overwrite") -> None:
    """Write ``df`` as a bounded number of files.

    With ``files`` the rows are spread evenly over exactly that many files; without it the
    ``rebalance`` hint lets adaptive execution pick partitions of the advisory size, so
    file sizes follow the data instead of a fixed count.
    """
    out = df.repartition(files) if files else df.hint("rebalance")
    out.write.mode(mode).parquet(path)


def write_stage_days(df: DataFrame, stage_root: str, entity: str) -> None:
    """Replace the folders of every day present in ``df`` (with year, month, day columns).

    Dynamic partition overwrite rewrites only the days in the input.
    """
    cols = STAGE[entity].fieldNames() + ["year", "month", "day"]
    days = ["year", "month", "day"]  # brought together, so a day's folder holds few files
    (df.select(*cols).hint("rebalance", *days)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "day").parquet(entity_root(stage_root, entity)))


def read_stage(spark: SparkSession, stage_root: str, entity: str) -> DataFrame:
    """All staged days of one entity; year, month and day are bigint partition columns."""
    root = entity_root(stage_root, entity)
    return (spark.read.schema(with_parts(STAGE[entity])).option("basePath", root)
            .parquet(root))


def filter_stage_day(df: DataFrame, day) -> DataFrame:
    """Rows whose year, month and day are the day's; on a stage table this prunes folders."""
    d = as_date(day)
    return df.where((F.col("year") == d.year) & (F.col("month") == d.month)
                    & (F.col("day") == d.day))


def read_stage_day(spark: SparkSession, stage_root: str, entity: str, day) -> DataFrame:
    """One staged day.  Only its folder is listed, however many days are staged."""
    root = entity_root(stage_root, entity)
    return (spark.read.schema(with_parts(STAGE[entity])).option("basePath", root)
            .parquet(f"{root}/{stage_day_folder(day)}"))


def register_stage_tables(spark: SparkSession, stage_root: str,
                          database: str = "eventmart_stage") -> dict[str, str]:
    """Create, if absent, one external partitioned table per entity over its stage folders.

    Every day folder present is registered as a partition; running it again changes
    nothing.  Queries filter on year, month and day to prune, but need not.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
              f"LOCATION '{stage_root.rstrip('/')}/_catalog/{database}.db'")
    names = {}
    for entity in ENTITIES:
        name = f"{database}.{entity}"
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STAGE[entity].fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}, year bigint, month bigint, day bigint) "
            f"USING parquet PARTITIONED BY (year, month, day) "
            f"LOCATION '{entity_root(stage_root, entity)}'")
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        names[entity] = name
    return names

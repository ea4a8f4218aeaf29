"""Median imputation of numeric columns.

The fill value of a column is its *upper* median: the non-missing values sorted
ascending, the element at zero-based position floor(n/2) (3 for 1, 2, 3, 4, never an
average).  NULL and NaN are both missing.  A column with no value keeps its NULLs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.session import checkpoint_root

#: The most values of one group that a task sorts.
HELD = 100_000
#: Bins of the histograms that narrow larger groups.
BINS = 200
#: The most groups whose bounds are sent to every task; more are joined by shuffling.
SENT_GROUPS = 50_000


def present(df: DataFrame, c: str) -> Column:
    """The column with NaN turned into NULL, so both count as missing."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def select_number_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep a fixed list of columns chosen by name."""
    return df.select(*cols)


def _long(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """(keys, column_name, v) rows of the present values of ``cols``, as double."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), present(df, c).cast("double").alias("v"))
        for c in cols]))
    return df.select(*(keys or []), stacked.alias("_r")).select(*(keys or []), "_r.*").where(F.col("v").isNotNull())


def _inside(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The values between the open bounds ``lo`` and ``hi`` of their group, NULL being no bound."""
    return rows.join(groups, "_group").where(
        (F.col("lo").isNull() | (F.col("_v") > F.col("lo"))) & (F.col("hi").isNull() | (F.col("_v") < F.col("hi"))))


def _narrowed(rows: DataFrame, groups: DataFrame, near: Callable[[DataFrame], DataFrame], accuracy: int) -> DataFrame:
    """``groups`` with their median, or with closer bounds around it.

    A histogram with ``BINS`` bins of about equal counts is made of each group's values between its bounds.
    The bins around the wanted place give the next bounds. Counting what lies below, at and between them
    tells where the place really is, so an inexact histogram costs time and never changes the result.
    """
    edges = [i / BINS for i in range(BINS + 1)]
    histograms = _inside(rows, near(groups)).groupBy("_group").agg(F.percentile_approx("_v", edges, accuracy).alias("edges"))
    bin_ = F.floor(F.col("place") * BINS / F.col("inside")).cast("int")
    bounded = groups.join(histograms, "_group").select(
        *groups.columns, F.get("edges", F.greatest(bin_ - 1, F.lit(0))).alias("low"),
        F.get("edges", F.least(bin_ + 2, F.lit(BINS))).alias("high"))
    v, low, high, place = F.col("_v"), F.col("low"), F.col("high"), F.col("place")
    counted = _inside(rows, near(bounded)).groupBy(*bounded.columns).agg(
        F.count_if(v < low).alias("to_low"), F.count_if(v <= low).alias("through_low"),
        F.count_if((v < high) | (v <= low)).alias("to_high"), F.count_if(v <= high).alias("through_high"))
    below, above = place < F.col("to_low"), place >= F.col("through_high")
    at_low, at_high = place < F.col("through_low"), place >= F.col("to_high")

    def pick(if_below, if_above, if_between):
        return F.when(below, if_below).when(above, if_above).otherwise(if_between)

    return counted.select(
        "_group", "values", pick(place, place - F.col("through_high"), place - F.col("through_low")).alias("place"),
        pick(F.col("to_low"), F.col("inside") - F.col("through_high"), F.col("to_high") - F.col("through_low")).alias("inside"),
        pick(F.col("lo"), high, low).alias("lo"), pick(low, F.col("hi"), high).alias("hi"),
        F.when(below | above, None).when(at_low, low).when(at_high, high).alias("median"))


def medians_by_group(df: DataFrame, keys: list[str], value: str, held: int = HELD, accuracy: int = 10000) -> DataFrame:
    """``keys, median, values``: each group's exact upper median and number of present values.

    Groups of up to ``held`` values are sorted, each in one task. All larger ones are narrowed at once, about
    sixtyfold in each pass over the table, until so few values are left between their bounds. So no task ever
    holds more than ``held`` values of a group, whatever share of the table it has. NULL keys form groups, too.
    Groups without any value have no row.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.struct(*keys).alias("_group"), present(df, value).alias("_v")).where("_v is not null")
    kind = rows.schema["_v"].dataType
    large = rows.groupBy("_group").agg(F.count("*").alias("values")).where(F.col("values") > held).select(
        "_group", "values", F.floor(F.col("values") / 2).alias("place"), F.col("values").alias("inside"),
        F.lit(None).cast(kind).alias("lo"), F.lit(None).cast(kind).alias("hi"), F.lit(None).cast(kind).alias("median")).checkpoint()
    count = large.count()

    def near(groups: DataFrame) -> DataFrame:
        return F.broadcast(groups) if count <= SENT_GROUPS else groups

    def middle(place: Column) -> Column:
        return F.get(F.sort_array(F.collect_list("_v")), place.cast("int"))

    small = rows.join(near(large.select("_group")), "_group", "left_anti") if count else rows
    found = small.groupBy("_group").agg(middle(F.floor(F.count("*") / 2)).alias("median"), F.count("*").alias("values"))
    unfinished = (F.col("median").isNull()) & (F.col("inside") > held)
    while count:
        step = _narrowed(rows, large, near, accuracy).checkpoint()
        found = found.union(step.where("median is not null").select("_group", "median", "values"))
        last = step.where(F.col("median").isNull() & ~unfinished)
        found = found.union(_inside(rows, near(last)).groupBy("_group", "values", "place").agg(
            F.sort_array(F.collect_list("_v")).alias("left")).select("_group", F.get("left", F.col("place").cast("int")), "values"))
        large = step.where(unfinished)
        count = large.count()
    return found.select("_group.*", "median", "values")


def upper_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: name, exact upper median as double (NULL if none), value count."""
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            "column_name string, _pos int")
    out = names.join(medians_by_group(_long(df, cols), ["column_name"], "v"), "column_name", "left").orderBy("_pos")
    return out.select("column_name", "median", F.coalesce("values", F.lit(0)).cast("bigint").alias("values"))


def approx_upper_medians(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate upper medians with rank error at most n/accuracy, in one pass.

    ``percentile_approx`` keeps a bounded quantile summary per task and merges them, so
    it needs no sort and no single task holding all values.
    """
    prepared = df.select(*[present(df, c).alias(f"__{c}") for c in cols])
    aggs = []
    for c in cols:
        aggs += [F.percentile_approx(F.col(f"__{c}"), 0.5, accuracy).alias(f"m_{c}"),
                 F.count(F.col(f"__{c}")).alias(f"n_{c}")]
    wide = prepared.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"m_{c}").cast("double").alias("approx_median"),
                 F.col(f"n_{c}").cast("bigint").alias("values")) for c in cols])).alias("r")
    ).select("r.*")


def missing_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows, NULLs, NaNs and missing values per column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        is_float = isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"nulls_{c}"),
                 (F.count(F.when(F.isnan(c), 1)) if is_float else F.lit(0).cast("bigint"))
                 .alias(f"nans_{c}")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("rows"),
                 F.col(f"nulls_{c}").alias("nulls"), F.col(f"nans_{c}").cast("bigint").alias("nans"),
                 (F.col(f"nulls_{c}") + F.col(f"nans_{c}")).cast("bigint").alias("missing"))
        for c in cols])).alias("r")).select("r.*")


def impute_median(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Keep ``cols`` (after the ``keep`` columns) and fill each missing value with its
    column's upper median.

    The medians are one aggregate row of ``len(cols)`` numbers, read once and applied as
    literals, so the fill is a narrow projection.  Integer columns stay integers.
    """
    fills = {r.column_name: r.median for r in upper_medians(df, cols).collect()}
    out = []
    for c in cols:
        dtype = df.schema[c].dataType
        fill = F.lit(fills.get(c)).cast(dtype)
        out.append(F.coalesce(present(df, c), fill).cast(dtype).alias(c))
    return df.select(*(keep or []), *out)


def impute_group_median(df: DataFrame, groups: list[str], cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """``impute_median`` with the median of the row's own group, as given by the columns ``groups``.

    A group without any value of a column takes the median of the whole column.  Rows whose group is NULL
    form a group.
    """
    overall = {r.column_name: r.median for r in upper_medians(df, cols).collect()}
    medians = medians_by_group(_long(df, cols, groups), [*groups, "column_name"], "v")
    fills = medians.groupBy(F.struct(*groups).alias("_of")).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(f"_fill_{i}") for i, c in enumerate(cols)])
    joined = df.withColumn("_of", F.struct(*groups)).join(fills, "_of", "left")
    filled = [F.coalesce(present(df, c), F.col(f"_fill_{i}").cast(df.schema[c].dataType),
                         F.lit(overall[c]).cast(df.schema[c].dataType)).alias(c) for i, c in enumerate(cols)]
    return joined.select(*(keep or []), *filled)

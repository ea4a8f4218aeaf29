"""Passenger table jobs: missing-value profile, median imputation and a survival model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.impute import (approx_upper_medians, impute_group_median, impute_median,
                                        missing_profile, select_number_columns, upper_medians)
from eventmart.schemas import PASSENGER_NUMBERS
from eventmart.sources.tables import read_table
from eventmart.session import entry_point


def _passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passengers")


@entry_point
def run_passenger_upper_medians(spark, tables_dir):
    """Upper median and value count of each numeric passenger column."""
    return upper_medians(_passengers(spark, tables_dir), PASSENGER_NUMBERS)


def _upper_median_sql(c: str) -> str:
    return (f"SELECT '{c}' AS column_name, CAST((list_sort(list(v)))[count(v) // 2 + 1] AS DOUBLE)"
            f" AS median, count(v) AS values FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE))"
            f" THEN NULL ELSE {c} END AS v FROM passengers)")


PASSENGER_UPPER_MEDIANS_SQL = "\nUNION ALL\n".join(_upper_median_sql(c) for c in PASSENGER_NUMBERS)


@entry_point
def run_impute_passengers(spark, tables_dir):
    """The six numeric columns with missing values filled by their upper medians."""
    df = _passengers(spark, tables_dir)
    return impute_median(select_number_columns(df, PASSENGER_NUMBERS), PASSENGER_NUMBERS)


IMPUTE_PASSENGERS_SQL = "WITH m AS (" + "\nUNION ALL\n".join(
    _upper_median_sql(c) for c in PASSENGER_NUMBERS) + ")\nSELECT " + ",\n".join(
    f"CAST(COALESCE(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE {c} END, "
    f"(SELECT median FROM m WHERE column_name = '{c}')) AS "
    f"{'DOUBLE' if c in ('Age', 'Fare') else 'BIGINT'}) AS {c}" for c in PASSENGER_NUMBERS) \
    + "\nFROM passengers"


@entry_point
def run_impute_passengers_by_class(spark, tables_dir):
    """Age and fare with missing values filled by the upper median of the passenger's class.

    Fares differ several times between classes, so the median of all passengers fits few of them.
    """
    return impute_group_median(_passengers(spark, tables_dir), ["Pclass"], ["Age", "Fare"], keep=["passenger_id", "Pclass"])


IMPUTE_PASSENGERS_BY_CLASS_SQL = """
WITH p AS (SELECT passenger_id, Pclass, CASE WHEN NOT isnan(Age) THEN Age END AS Age, CASE WHEN NOT isnan(Fare) THEN Fare END AS Fare
           FROM passengers),
own AS (SELECT Pclass, list_sort(list(Age) FILTER (WHERE Age IS NOT NULL))[count(Age) // 2 + 1] AS age,
               list_sort(list(Fare) FILTER (WHERE Fare IS NOT NULL))[count(Fare) // 2 + 1] AS fare FROM p GROUP BY Pclass),
every AS (SELECT list_sort(list(Age) FILTER (WHERE Age IS NOT NULL))[count(Age) // 2 + 1] AS age,
                 list_sort(list(Fare) FILTER (WHERE Fare IS NOT NULL))[count(Fare) // 2 + 1] AS fare FROM p)
SELECT passenger_id, p.Pclass, COALESCE(p.Age, own.age, every.age) AS Age, COALESCE(p.Fare, own.fare, every.fare) AS Fare
FROM p JOIN own ON p.Pclass IS NOT DISTINCT FROM own.Pclass CROSS JOIN every
"""


@entry_point
def run_passenger_missing_profile(spark, tables_dir):
    """NULL and NaN counts per numeric passenger column."""
    return missing_profile(_passengers(spark, tables_dir), PASSENGER_NUMBERS)


PASSENGER_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls,"
    f" COUNT(*) FILTER (WHERE isnan(CAST({c} AS DOUBLE))) AS nans,"
    f" COUNT(*) FILTER (WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE))) AS missing FROM passengers"
    for c in PASSENGER_NUMBERS)


@entry_point
def run_approx_upper_median_passengers(spark, tables_dir):
    """Approximate upper medians (rank error well under 1%) and exact value counts."""
    return approx_upper_medians(_passengers(spark, tables_dir), PASSENGER_NUMBERS)


def survival_model(df: DataFrame, label: str = "Survived", features=None, test_share: float = 0.2,
                   seed: int = 7):
    """Train a logistic regression on the imputed numeric columns.

    Returns (model, scored rows, held-out accuracy).  Every passenger is scored; only those with
    a label train the model or count in its accuracy.  Rows are split into training and
    held-out sets by a hash of ``passenger_id``, so the split does not depend on
    partitioning; repeated rows of one passenger land on the same side.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    features = features or [c for c in PASSENGER_NUMBERS if c != label]
    prepared = impute_median(df, features, keep=["passenger_id", label])
    bucket = F.abs(F.xxhash64(F.col("passenger_id"), F.lit(seed))) % 1000
    prepared = prepared.withColumn("_holdout", bucket < int(test_share * 1000))
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    train = assembler.transform(prepared.where(~F.col("_holdout") & F.col(label).isNotNull()))
    model = lr.fit(train)
    scored = model.transform(assembler.transform(prepared))
    held = scored.where(F.col("_holdout") & F.col(label).isNotNull())
    accuracy = held.agg(F.avg((F.col("prediction") == F.col(label)).cast("double"))).first()[0]
    return model, scored, accuracy


@entry_point
def run_survival_classifier(spark, tables_dir):
    """Score every passenger with a survival model trained on the imputed columns.

    Columns: passenger_id, the label, the predicted label, the predicted probability of
    survival, and whether the row was held out from training.
    """
    from pyspark.ml.functions import vector_to_array
    _, scored, _ = survival_model(_passengers(spark, tables_dir))
    return scored.select("passenger_id", F.col("Survived").alias("survived"),
                         F.col("prediction").cast("bigint").alias("predicted"),
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("_holdout").alias("held_out"))

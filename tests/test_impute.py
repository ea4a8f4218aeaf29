import math

import pytest
from pyspark.sql import functions as F

from eventmart.operators.impute import (approx_upper_medians, impute_group_median, impute_median,
                                        medians_by_group, missing_profile, upper_medians)

NAN = float("nan")


@pytest.mark.parametrize("values,fill", [
    ([1, 2, 3, 4, None], 3), ([5, 1, 9, None], 5), ([1, 1, 1, 9, None], 1),
    ([1.0, NAN], 1.0), ([None, None], None)])
def test_upper_median_cases(spark, values, fill):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    row = upper_medians(df, ["x"]).first()
    assert row.median == fill
    assert row.values == sum(1 for v in values if v is not None and not math.isnan(v))
    filled = [r.x for r in impute_median(df, ["x"]).collect()]
    present = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    assert filled.count(fill) >= len(values) - len(present) if fill is not None else True
    if fill is None:
        assert all(v is None for v in filled)


def test_matches_sorted_rule_on_random_groups(spark):
    import random
    rng = random.Random(3)
    for n in (1, 2, 7, 50, 301):
        vals = [rng.randint(-20, 20) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in vals], "x bigint")
        assert upper_medians(df, ["x"]).first().median == sorted(vals)[n // 2]


def test_impute_keeps_types_and_drops_other_columns(spark):
    df = spark.createDataFrame([("a", 1.0, 3), ("b", None, None), ("c", NAN, 1)],
                               "Name string, Age double, Parch bigint")
    out = impute_median(df, ["Age", "Parch"])
    assert out.columns == ["Age", "Parch"]
    assert dict(out.dtypes) == {"Age": "double", "Parch": "bigint"}
    assert sorted(r.Parch for r in out.collect()) == [1, 3, 3]
    assert [r.Age for r in out.collect()] == [1.0, 1.0, 1.0]


def test_missing_profile_counts_nan(spark):
    df = spark.createDataFrame([(1.0, 1), (None, None), (NAN, 2)], "Age double, Parch bigint")
    rows = {r.column_name: r for r in missing_profile(df, ["Age", "Parch"]).collect()}
    assert (rows["Age"].nulls, rows["Age"].nans, rows["Age"].missing) == (1, 1, 2)
    assert (rows["Parch"].nulls, rows["Parch"].nans, rows["Parch"].missing) == (1, 0, 1)


def test_approx_median_within_rank_error(spark):
    vals = list(range(10_000))
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    row = approx_upper_medians(df, ["x"]).first()
    n = len(vals)
    assert abs(row.approx_median - sorted(vals)[n // 2]) <= n / 100
    assert row.values == n


def test_passenger_queries_match_sql(spark, sf001, duck_sf001, odd, duck_odd):
    from eventmart.plans import passengers as P
    from tests.compare import assert_same
    for folder, con in ((sf001, duck_sf001), (odd, duck_odd)):
        for name in ("passenger_upper_medians", "impute_passengers", "passenger_missing_profile",
                     "impute_passengers_by_class"):
            assert_same(getattr(P, "run_" + name)(spark, folder), con,
                        getattr(P, name.upper() + "_SQL"))


def test_survival_classifier_beats_majority(spark, sf001):
    from eventmart.plans.passengers import survival_model
    from eventmart.sources.tables import read_table
    df = read_table(spark, sf001, "passengers")
    _, scored, accuracy = survival_model(df)
    majority = df.agg(F.avg("Survived")).first()[0]
    assert accuracy > max(majority, 1 - majority)
    assert scored.count() == df.where(F.col("Survived").isNotNull()).count()


def test_exact_selection_on_many_distinct_values(spark):
    import random
    rng = random.Random(11)
    vals = [rng.random() * 1000 for _ in range(100_000)] + [500.0] * 20_000
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(7)
    row = upper_medians(df, ["x"]).first()
    assert row.median == sorted(vals)[len(vals) // 2]
    assert row.values == len(vals)


def test_approx_passenger_medians_within_one_percent(spark, sf001, duck_sf001):
    from eventmart.plans.passengers import run_approx_upper_median_passengers
    from eventmart.schemas import PASSENGER_NUMBERS
    for r in run_approx_upper_median_passengers(spark, sf001).collect():
        c = r.column_name
        vals = sorted(x[0] for x in duck_sf001.sql(
            f"SELECT CAST({c} AS DOUBLE) FROM passengers WHERE {c} IS NOT NULL "
            f"AND NOT isnan(CAST({c} AS DOUBLE))").fetchall())
        n = len(vals)
        assert r.values == n
        lo, hi = n // 2 - n // 100, n // 2 + n // 100
        first = vals.index(r.approx_median)
        last = n - 1 - vals[::-1].index(r.approx_median)
        assert first <= hi and last >= lo
    assert len(PASSENGER_NUMBERS) == 6


def test_passengers_without_a_label_are_scored_but_not_learnt_from(spark):
    from eventmart.plans.passengers import survival_model
    rows = [(i, 1 + i % 3, float(20 + i % 40), 0, 0, float(i % 90), None if i % 4 == 0 else int(i % 3 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "passenger_id long, Pclass long, Age double, SibSp long, Parch long, Fare double, Survived long")
    _, scored, accuracy = survival_model(df)
    assert scored.count() == 400 and scored.where("Survived is null and prediction is not null").count() == 100
    assert accuracy > 0.9
    # Learnt from labels made up for the missing ones, the model would miss the rule.
    right = scored.where("Survived is not null").where("prediction = Survived").count()
    assert right > 270


@pytest.mark.parametrize("sent", [50_000, 0])
def test_medians_of_all_groups_equal_sorting(spark, monkeypatch, sent):
    import random
    monkeypatch.setattr("eventmart.operators.impute.SENT_GROUPS", sent)
    rng = random.Random(17)
    groups = {
        ("wide", 1): [rng.lognormvariate(0, 40) * rng.choice([-1, 1]) for _ in range(6000)],
        ("ties", 1): [5.0] * 2500 + [float(i) for i in range(6, 2506)],  # the first value after the ties is the median
        ("same", 1): [7.0] * 3000,
        ("two", 1): [1.0] * 1500 + [2.0] * 1500,
        (None, 1): [rng.random() for _ in range(2001)],
        ("small", None): [3.0, 1.0, 2.0, 4.0],
        ("one", 2): [9.0],
    }
    rows = [(name, part, v) for (name, part), values in groups.items() for v in values]
    rows += [("small", None, None), ("small", None, NAN), ("none", 1, None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "name string, part int, values double")
    found = {(r[0], r[1]): (r[2], r[3]) for r in medians_by_group(df, ["name", "part"], "values", held=20, accuracy=500).collect()}
    assert found == {key: (sorted(values)[len(values) // 2], len(values)) for key, values in groups.items()}


def test_medians_of_an_empty_table(spark):
    assert medians_by_group(spark.createDataFrame([], "a int, v int"), ["a"], "v").count() == 0


def test_missing_values_take_the_median_of_their_group(spark):
    rows = [("a", 1.0, 1), ("a", 3.0, None), ("a", None, 5), (None, 8.0, 2), (None, NAN, 2), ("b", None, 7)]
    df = spark.createDataFrame(rows, "kind string, x double, y long")
    out = impute_group_median(df, ["kind"], ["x", "y"], keep=["kind"])
    assert dict(out.dtypes) == {"kind": "string", "x": "double", "y": "bigint"}
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("a", 1.0, 1), ("a", 3.0, 5), ("a", 3.0, 5), (None, 8.0, 2), (None, 8.0, 2), ("b", 3.0, 7)], key=str)

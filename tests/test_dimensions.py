"""SCD type-1 upserts: the change rule, NULL keys, and the one-pass history fold."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventmart.operators.dimensions import classify_changes, fold_history, scd1_upsert

SCHEMA = "actor_id decimal(20,0), actor_login string, actor_url string"
ATTRS = ["actor_login", "actor_url"]


def rows(df):
    out = [(None if r[0] is None else int(r[0]), r[1], r[2]) for r in df.collect()]
    return sorted(out, key=repr)


def test_change_rule_and_null_keys(spark):
    target = spark.createDataFrame(
        [(Decimal(1), "ann", "a/1"), (Decimal(2), "bo", "a/2"), (Decimal(3), "cy", "a/3"),
         (None, None, None)], SCHEMA)
    source = spark.createDataFrame(
        [(Decimal(1), "ANN", "a/1"), (Decimal(2), None, "a/2"), (Decimal(3), None, "a/3x"),
         (Decimal(4), "dee", None), (None, "ghost", "a/0")], SCHEMA)
    got = rows(scd1_upsert(target, source, "actor_id", ATTRS))
    # a case-only rename applies; NULL alone is not seen; a seen change overwrites with NULL
    assert got == sorted([(1, "ANN", "a/1"), (2, "bo", "a/2"), (3, None, "a/3x"),
                          (4, "dee", None), (None, None, None)], key=repr)
    safe = rows(scd1_upsert(target, source, "actor_id", ATTRS, null_safe=True))
    assert (2, None, "a/2") in safe
    inserted = rows(scd1_upsert(target, source, "actor_id", ATTRS, null_keys="insert"))
    assert (None, "ghost", "a/0") in inserted and len(inserted) == 6
    status = {(None if r[0] is None else int(r[0])): r[1]
              for r in classify_changes(target, source, "actor_id", ATTRS).collect()}
    assert status == {1: "changed", 2: "unchanged", 3: "changed", 4: "new"}


names = st.sampled_from([None, "a", "b", "B"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.dictionaries(st.integers(1, 5), st.tuples(names, names), max_size=4),
       days=st.lists(st.dictionaries(st.integers(1, 6), st.tuples(names, names), max_size=4),
                     min_size=1, max_size=4))
def test_fold_equals_day_by_day_upserts(spark, target, days):
    tdf = spark.createDataFrame([(Decimal(k), n, u) for k, (n, u) in target.items()], SCHEMA)
    daily = [(dt.date(2024, 3, 1) + dt.timedelta(days=i), Decimal(k), n, u)
             for i, day in enumerate(days) for k, (n, u) in day.items()]
    sdf = spark.createDataFrame(daily, "load_date date, " + SCHEMA)
    state = tdf
    for i in range(len(days)):
        d = dt.date(2024, 3, 1) + dt.timedelta(days=i)
        state = spark.createDataFrame(
            scd1_upsert(state, sdf.where(sdf.load_date == d).drop("load_date"), "actor_id",
                        ATTRS).collect(), SCHEMA)
    folded = fold_history(tdf, sdf, "actor")
    assert rows(folded.select("actor_id", *ATTRS)) == rows(state)

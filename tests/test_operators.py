"""Relational building blocks on small hand-made rows, each checked against
a plain-Python computation of the same answer. The rows are made up for the
test and include NULLs, exact copies and ties."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from epipanel.functions.expressions import partition_total, percent_of, running_sum
from epipanel.operators import relational as R

D = dt.date
ROWS = [
    # location, continent, date, population, new_cases, new_deaths
    ("Avel", "Europe", D(2021, 1, 1), 1000, 5, 1),
    ("Avel", "Europe", D(2021, 1, 2), 1000, None, 0),
    ("Avel", "Europe", D(2021, 1, 3), 1000, 7, 2),
    ("Avel", "Europe", D(2021, 1, 3), 1000, 7, 2),  # exact copy
    ("Borr", "Asia", D(2021, 1, 1), 50, 0, 0),
    ("Borr", "Asia", D(2021, 1, 2), 50, 3, None),
    ("Cend", None, D(2021, 1, 1), None, 9, 9),  # roll-up without continent
    ("Dova", "Asia", D(2021, 1, 2), 20, 3, 1),
]
SCHEMA = "location string, continent string, date date, population bigint, new_cases bigint, new_deaths bigint"


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def unique_rows():
    return sorted(set(ROWS), key=lambda r: (r[0], r[2]))


def test_drop_exact_copies_keeps_one_of_each(df):
    assert sorted(R.drop_exact_copies(df).collect()) == sorted(set(ROWS))


def test_group_max_sum_count_avg(df):
    by = defaultdict(list)
    for r in ROWS:
        by[r[1]].append(r[4])
    present = {k: [v for v in vs if v is not None] for k, vs in by.items()}
    got_max = {r.continent: r.max for r in R.group_max(df, ["continent"], "new_cases").collect()}
    got_sum = {r.continent: r.new_cases for r in R.group_sum(df, ["continent"], "new_cases").collect()}
    got_cnt = {r.continent: r.n for r in R.group_count(df, ["continent"], "new_cases").collect()}
    got_avg = {r.continent: r.avg for r in R.group_avg(df, ["continent"], "new_cases").collect()}
    assert got_max == {k: max(v) for k, v in present.items()}
    assert got_sum == {k: sum(v) for k, v in present.items()}
    assert got_cnt == {k: len(v) for k, v in present.items()}
    assert got_avg == pytest.approx({k: sum(v) / len(v) for k, v in present.items()})


def test_global_agg_is_one_row_even_when_empty(df):
    empty = df.filter(F.lit(False))
    rows = R.global_agg(empty, F.sum("new_cases").alias("s"), F.max("new_cases").alias("m")).collect()
    assert len(rows) == 1 and rows[0].s is None and rows[0].m is None
    total = R.global_agg(df, F.sum("new_cases").alias("s")).first().s
    assert total == sum(r[4] for r in ROWS if r[4] is not None)


def test_group_having_uses_the_unrounded_aggregate(df):
    got = R.group_having(df, ["location"], F.max("new_cases"), lambda v: v > 5).collect()
    peaks = defaultdict(list)
    for r in ROWS:
        if r[4] is not None:
            peaks[r[0]].append(r[4])
    assert sorted((r.location, r.value) for r in got) == sorted(
        (k, max(v)) for k, v in peaks.items() if max(v) > 5
    )


def test_ratio_of_sums_null_for_zero_denominator(spark):
    rows = [("a", 0, 0), ("a", 0, 0), ("b", 1, 4), ("b", 1, None)]
    df = spark.createDataFrame(rows, "k string, num bigint, den bigint")
    got = {r.k: r.percentage for r in R.ratio_of_sums(df, ["k"], "num", "den").collect()}
    assert got == {"a": None, "b": 50.0}


def test_percent_of_guards_zero_and_null(spark):
    df = spark.createDataFrame([(1, 0), (None, 5), (1, 4)], "a bigint, b bigint")
    assert [r.p for r in df.select(percent_of("a", "b").alias("p")).collect()] == [None, None, 25.0]


def test_running_and_whole_partition_totals(df):
    rows = R.drop_exact_copies(df).select(
        "location", "date", running_sum("new_cases").alias("run"), partition_total("new_cases").alias("whole")
    )
    got = {(r.location, r.date): (r.run, r.whole) for r in rows.collect()}
    expected = {}
    for loc in {r[0] for r in ROWS}:
        mine = [r for r in unique_rows() if r[0] == loc]
        vals = [r[4] for r in mine if r[4] is not None]
        whole = sum(vals) if vals else None
        acc = None
        for r in mine:
            if r[4] is not None:
                acc = (acc or 0) + r[4]
            expected[(loc, r[2])] = (acc, whole)
    assert got == expected


def test_join_composite_key_and_three_way(spark, df):
    base = R.drop_exact_copies(df)
    derived = base.groupBy("location").agg(F.max("date").alias("date"))
    joined = R.join_composite_key(derived, base).select("location", "date", "new_cases").collect()
    last = {}
    for r in unique_rows():
        last[r[0]] = r
    assert sorted(joined) == sorted((r[0], r[2], r[4]) for r in last.values())

    a = spark.createDataFrame([("x", D(2021, 1, 1), 1), ("y", D(2021, 1, 1), 2)], "location string, date date, a int")
    b = spark.createDataFrame([("x", D(2021, 1, 1), 3)], "location string, date date, b int")
    c = spark.createDataFrame([("x", D(2021, 1, 1), 4), ("y", D(2021, 1, 1), 5)], "location string, date date, c int")
    assert [tuple(r) for r in R.join_three_way(a, b, c).collect()] == [("x", D(2021, 1, 1), 1, 3, 4)]


def test_sort_by_hidden_key(df):
    hidden = R.sort_by_hidden_key(df, ["date", "location"], "location")
    assert hidden.columns == ["location"]
    assert [r.location for r in hidden.collect()] == [r[0] for r in sorted(ROWS, key=lambda r: (r[2], r[0]))]


def test_top_n_and_top_n_per_group_break_ties_by_name(df):
    rows = R.drop_exact_copies(df).filter(F.col("new_cases").isNotNull())
    order = [F.col("new_cases").desc(), F.col("location"), F.col("date")]
    got = [(r.location, r.new_cases) for r in R.top_n(rows, order, 3).collect()]
    clean = [r for r in unique_rows() if r[4] is not None]
    expected = sorted(clean, key=lambda r: (-r[4], r[0], r[2]))[:3]
    assert got == [(r[0], r[4]) for r in expected]

    per = R.top_n_per_group(rows, "continent", order, 1, rank_col="rank").collect()
    best = {}
    for r in sorted(clean, key=lambda r: (-r[4], r[0], r[2])):
        best.setdefault(r[1], r)
    assert sorted((r.continent or "", r.location) for r in per) == sorted(
        (k or "", v[0]) for k, v in best.items()
    )


def test_union_all_keeps_duplicates(df):
    assert R.union_all(df, df).count() == 2 * len(ROWS)


def test_filters(df):
    assert {r.location for r in R.filter_like(df, "location", "AV%").collect()} == {"Avel"}
    assert R.filter_in_list(df, "continent", ["Asia"]).count() == 3
    assert R.filter_not_null(df, "new_cases", "new_deaths").count() == 6
    assert R.filter_compare(df, F.col("new_cases") > 3, F.col("new_deaths") >= 1).count() == 4


def test_whole_tables_are_joined_without_a_broadcast(spark):
    from epipanel.operators.relational import join_composite_key, join_three_way

    table = spark.range(5).selectExpr("string(id) AS location", "date'2023-01-01' AS date")
    for joined in (join_three_way(table, table, table), join_composite_key(table, table)):
        assert joined.count() == 5
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()

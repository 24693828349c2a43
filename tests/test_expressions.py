"""Column builders: rounding, percentages, German number and date text,
bands; and agreement of each with its DuckDB spelling."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from epipanel.functions import duckdb_sql as q
from epipanel.functions.expressions import (
    case_bucket,
    format_date_de,
    last_known,
    num,
    partition_total,
    pct,
    round_half_away,
    running_sum,
    scale_thousands,
    trailing_mean,
)


def one(spark, expr, value, type_="double"):
    df = spark.createDataFrame([(value,)], f"x {type_}")
    return df.select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize(
    "value, places, expected",
    [(2.5, 0, 3.0), (-2.5, 0, -3.0), (0.125, 2, 0.13), (20.5, 0, 21.0), (-0.004, 2, 0.0), (None, 2, None), (1e17, 4, 1e17)],
)
def test_round_half_away(spark, value, places, expected):
    got = one(spark, lambda c: round_half_away(c, places), value)
    assert got == expected
    if got == 0.0:
        assert str(got) == "0.0"  # no negative zero


@pytest.mark.parametrize(
    "value, expected",
    [(1234567.0, "1.234.567"), (1234.5, "1.234,50"), (7.125, "7,13"), (100.0, "100"), (20.5, "20,50"), (-1234.5, "-1.234,50"), (None, None)],
)
def test_german_numbers(spark, value, expected):
    assert one(spark, num, value) == expected


def test_german_date(spark):
    assert one(spark, format_date_de, dt.date(2021, 7, 4), "date") == "04.07.2021"


def test_pct_guards_zero_and_null(spark):
    df = spark.createDataFrame([(1, 0), (None, 5), (1, 4)], "a long, b long")
    assert [r.p for r in df.select(pct("a", "b").alias("p")).collect()] == [None, None, 25.0]


def test_scale_thousands(spark):
    assert one(spark, scale_thousands, 20500.0) == 21.0
    assert one(spark, scale_thousands, 1499.0) == 1.0


@pytest.mark.parametrize(
    "value, label",
    [(59.9, "Very Low"), (60.0, "Low"), (69.99, "Low"), (70.0, "Normal"), (80.0, "High"), (None, "High")],
)
def test_life_expectancy_band(spark, value, label):
    assert one(spark, case_bucket, value) == label


def test_band_null_label(spark):
    assert one(spark, lambda c: case_bucket(c, null_label="Unknown"), None) == "Unknown"


def test_rounding_and_formats_agree_with_duckdb(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-1e6, 1e6), rng.randint(0, 4)) for _ in range(3000)]
    values += [x / 1000 for x in range(0, 3000, 5)] + [0.005, 1.005, 2.675, 1e15, -1e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(
        "x",
        round_half_away("x", 0).alias("r0"),
        round_half_away("x", 2).alias("r2"),
        round_half_away("x", 4).alias("r4"),
        num("x").alias("n"),
    ).collect()
    con = duckdb.connect()
    con.execute("CREATE TABLE t (x DOUBLE)")
    con.executemany("INSERT INTO t VALUES (?)", [(v,) for v in values])
    ref = con.execute(
        f"SELECT x, {q.rnd('x', 0)}, {q.rnd('x', 2)}, {q.rnd('x', 4)}, {q.num('x')} FROM t"
    ).fetchall()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in ref)


def test_scans_over_a_location_equal_a_plain_loop(spark):
    """Made-up daily values with gaps, NULLs, dates before 1970 and a NULL location."""
    rng = random.Random(7)
    rows = []
    for location in ("A", "B", None):
        for day in sorted(rng.sample(range(200), 80)):
            rows.append((location, dt.date(1969, 11, 20) + dt.timedelta(days=day), rng.choice([None, rng.randint(-5, 60)])))
    df = spark.createDataFrame(rows, "location string, date date, v long").select(
        "location",
        "date",
        running_sum("v").alias("running"),
        partition_total("v").alias("whole"),
        last_known("v").alias("last"),
        last_known("v", strictly_before=True).alias("before"),
        trailing_mean("v", 7).alias("mean"),
    )
    got = {(r.location, r.date): tuple(r)[2:] for r in df.collect()}
    assert len(got) == len(rows)
    for location, date, _ in rows:
        known = [(d, v) for place, d, v in rows if place == location and v is not None]
        so_far = [v for d, v in known if d <= date]
        earlier = [v for d, v in known if d < date]
        week = [v for d, v in known if 0 <= (date - d).days < 7]
        assert got[location, date] == (
            sum(so_far) if so_far else None,
            sum(v for _, v in known),
            so_far[-1] if so_far else None,
            earlier[-1] if earlier else None,
            pytest.approx(sum(week) / len(week)) if week else None,
        )


def test_trailing_mean_needs_a_day():
    with pytest.raises(ValueError):
        trailing_mean("v", 0)

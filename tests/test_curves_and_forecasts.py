"""Outbreak curves, forecasts and situation reports against values worked out
by hand or by brute force, on made-up countries."""

from __future__ import annotations

import datetime as dt
import functools

import numpy as np
import pytest

from epipanel.plans import curves, forecasts, situation
from epipanel.sources.tables import DEATHS_SCHEMA, VACCINATIONS_SCHEMA, WIDE_FEED_SCHEMA

MONDAY = dt.date(2021, 3, 1)


def weekly(spark, cases: dict[str, list[int | None]], start: dt.date = MONDAY):
    """Countries that report a week's cases on its first day and nothing on the others."""
    rows = [
        (name, "Asia", start + dt.timedelta(days=day), 1000, values[day // 7] if day % 7 == 0 else None, 0, None, 0, 0)
        for name, values in cases.items() for day in range(7 * len(values))
    ]
    return spark.createDataFrame(rows + rows[:3], DEATHS_SCHEMA)


def warped(a: list[float], b: list[float]) -> float:
    """The distance by its definition, path by path."""

    @functools.cache
    def rest(i: int, j: int) -> float:
        if abs(i - j) > 2 or i >= len(a) or j >= len(b):
            return float("inf")
        here = abs(a[i] - b[j])
        return here if i == j == len(a) - 1 else here + min(rest(i + 1, j), rest(i, j + 1), rest(i + 1, j + 1))

    return rest(0, 0)


def test_warped_distances_equal_their_definition():
    a, b = np.random.default_rng(1).random((2, 20, 21))
    assert curves.warped_distances(a, b) == pytest.approx([warped(tuple(x), tuple(y)) for x, y in zip(a.tolist(), b.tolist())])


def test_nearest_curves_equal_brute_force(spark):
    random = np.random.default_rng(2)
    made = []
    for i in range(240):
        # Sharp and broad outbreaks, many of them alike, and a crowd of equal ones.
        width = 3.0 if i < 60 else random.choice([0.5, 1, 2, 6, 20])
        noise = 0 if i < 60 else random.random(21) * random.choice([0.01, 0.3])
        shape = np.minimum(np.exp(-np.abs(np.arange(-10, 11)) / width) + noise, 1.0)
        made.append((f"c{i:03}", MONDAY + dt.timedelta(weeks=int(random.integers(0, 6))), shape.tolist()))
    found = {(r.location, r["rank"]): r for r in curves.nearest_curves(spark.createDataFrame(made, "location string, peak_week date, curve array<double>"), 3).collect()}
    assert len(found) == 3 * len(made)
    weeks = {name: week for name, week, _ in made}
    for name, week, shape in made:
        others = np.array([other for _, other_week, other in made if other_week != week])
        nearest = np.sort(curves.warped_distances(np.tile(shape, (len(others), 1)), others))[:3]
        own = [found[name, rank] for rank in (1, 2, 3)]
        assert [r.distance for r in own] == pytest.approx(nearest.tolist(), abs=1e-9)
        assert len({r.other for r in own}) == 3 and all(weeks[r.other] == r.other_week != week for r in own)


def test_outbreaks_of_the_same_course(spark):
    rise = [2**i for i in range(11)] + [2**i for i in range(9, -1, -1)]
    flat = [1000] * 10 + [1024] + [1000] * 10
    deaths = weekly(spark, {
        "Ora": rise + [0] * 9, "Pia": [0] * 5 + [3 * n for n in rise] + [None] * 4, "Qua": [0] * 9 + flat, "Rua": rise[5:] + [0] * 14, "Sia": [0] * 30, "Tua": [-5] * 30,
    })
    got = {(r.location, r["rank"]): r for r in curves.similar_outbreak_curves(deaths).collect()}
    # Rua's rise isn't covered, and two countries had no cases.
    assert got.keys() == {(name, rank) for name in ("Ora", "Pia", "Qua") for rank in (1, 2)}
    nearest = got["Ora", 1]
    assert (nearest.similar_location, nearest.weeks_later, nearest.distance) == ("Pia", 5, 0.0)
    assert nearest.peak_week == MONDAY + dt.timedelta(weeks=10) and got["Pia", 1].weeks_later == -5
    assert curves.similar_outbreak_curves(deaths.limit(0)).count() == 0


def test_forecasts_use_no_later_counts(spark):
    random = np.random.default_rng(3)
    series = {f"c{i}": [int(n) for n in random.poisson(200 + 50 * i, 40)] for i in range(12)}
    series |= {"gap": [50] * 35 + [None] + [50] * 4, "growing": [round(20 * 1.2**week) for week in range(40)]}
    changed = {name: values[:36] + [9 * (n or 0) for n in values[36:]] for name, values in series.items()}
    held_back, coming = forecasts.forecast_weekly_cases(spark, weekly(spark, series))
    rows = {(r.location, r.horizon): r for r in held_back.collect()}
    others, _ = forecasts.forecast_weekly_cases(spark, weekly(spark, changed))
    assert {(r.location, r.horizon): r.forecast_cases for r in others.collect()} == pytest.approx({key: r.forecast_cases for key, r in rows.items()})
    # Without cases in the last week before them, nothing is forecast.
    assert rows.keys() == {(name, h) for name in series if name != "gap" for h in (1, 2, 3, 4)}
    first = rows["c0", 1]
    assert (first.week_end, first.actual_cases, first.naive_cases) == (MONDAY + dt.timedelta(days=37 * 7 - 1), series["c0"][36], series["c0"][35])
    assert coming.count() == 4 * len(series) and coming.filter("forecast_cases < 0 OR forecast_cases IS NULL").count() == 0


def test_forecasts_follow_steady_growth_and_ignore_single_gaps(spark):
    growing = forecasts.weekly_cases(weekly(spark, {f"g{i}": [round(50 * (i + 1) * 1.2**week) for week in range(30)] for i in range(3)}))
    for r in forecasts.forecasts_after(growing, 0).collect():
        assert r.forecast_cases == pytest.approx(50 * (int(r.location[1]) + 1) * 1.2 ** (29 + r.horizon), rel=0.05)
    dips = forecasts.weekly_cases(weekly(spark, {f"d{i}": [1000 if (week + i) % 5 else 500 for week in range(30)] for i in range(10)}))
    assert {r.forecast_cases for r in forecasts.forecasts_after(dips, 0).collect()} == {1000.0}
    # A single week leaves nothing to learn from, so it is repeated.
    lone = forecasts.weekly_cases(weekly(spark, {"Ora": [70]}))
    assert sorted(map(tuple, forecasts.forecasts_after(lone, 0).collect())) == [("Ora", h, 70.0) for h in (1, 2, 3, 4)]


def test_situation_after_a_delivery(spark):
    names = [f.name for f in WIDE_FEED_SCHEMA]

    def delivered(day: int, **values):
        values = {"location": "Ora", "continent": "Asia", "date": str(MONDAY + dt.timedelta(days=day)), "source_file": "f1", "loaded_at": dt.datetime(2021, 4, 1)} | values
        return tuple(values.get(name) for name in names)

    # Two weeks and a Monday; the delivery corrects one day, adds one and brings a bad one.
    deaths = [(name, "Asia", MONDAY + dt.timedelta(days=day), 1000, 10, 1, None, 0, 0) for name in ("Ora", "Pia") for day in range(13)]
    deaths += [("World", None, MONDAY + dt.timedelta(days=30), 1000, 10, 1, None, 0, 0), deaths[0]]
    doses = {field.name: None for field in VACCINATIONS_SCHEMA} | {"location": "Pia", "continent": "Asia", "population": 1000}
    vaccinations = [tuple((doses | {"date": MONDAY + dt.timedelta(days=day), "people_vaccinated": n}).values()) for day, n in ((3, 200), (5, None), (14, 900))]
    feed = [delivered(12, new_cases="80", new_deaths="0"), delivered(13, new_cases="20", population="500", people_vaccinated="50"), delivered(9, new_cases="many")]
    inputs = spark.createDataFrame(feed, WIDE_FEED_SCHEMA), spark.createDataFrame(deaths, DEATHS_SCHEMA), spark.createDataFrame(vaccinations, VACCINATIONS_SCHEMA)
    result = situation.weekly_situation_report(spark, *inputs)
    week = MONDAY + dt.timedelta(days=7)
    assert sorted(map(tuple, result.report.collect())) == [
        ("Ora", week, 50 + 80 + 20, 70, pytest.approx(100 * 80 / 70), 5, 7, 10.0), ("Pia", week, 60, 70, pytest.approx(-100 / 7), 6, 7, 20.0)
    ]
    assert [r.reason for r in result.quarantine.collect()] == ["bad_number"] and result.deaths.count() == 28
    again = situation.weekly_situation_report(spark, *inputs)
    assert again.report.inputFiles() == result.report.inputFiles() and again.deaths.inputFiles() == result.deaths.inputFiles()


def test_empty_tables_give_no_rows(spark):
    feed, deaths, vaccinations = (spark.createDataFrame([], schema) for schema in (WIDE_FEED_SCHEMA, DEATHS_SCHEMA, VACCINATIONS_SCHEMA))
    assert [df.count() for df in forecasts.forecast_weekly_cases(spark, deaths)] == [0, 0]
    assert situation.weekly_situation_report(spark, feed, deaths, vaccinations).report.count() == 0

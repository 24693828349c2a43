"""Growth phases, reproduction numbers, rhythms, peers and stored latency
summaries against values worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import re
import time

import numpy as np
import pytest

from epipanel.plans import continents, latency, peers, quality, trends
from epipanel.sources.tables import CASE_REPORTS_SCHEMA, DEATHS_SCHEMA, WIDE_FEED_SCHEMA

MONDAY = dt.date(2021, 3, 1)


def daily(spark, cases: dict[str, list[int | None]], start: dt.date = MONDAY):
    """Countries that report these new cases day by day from ``start`` on."""
    rows = []
    for location, values in cases.items():
        total = 0
        for day, value in enumerate(values):
            total += value or 0
            rows.append((location, "Asia", start + dt.timedelta(days=day), 1000, value, 0, None, total, 0))
    return spark.createDataFrame(rows + rows[:3], DEATHS_SCHEMA)


def cost_of(y: np.ndarray, cuts: tuple[int, ...]) -> float:
    total = 0.0
    for first, end in itertools.pairwise((0, *cuts, len(y))):
        if end - first < 4:
            return math.inf
        t = np.arange(end - first)
        total += 4 + ((y[first:end] - np.polyval(np.polyfit(t, y[first:end], 1), t)) ** 2).sum()
    return total


def test_phases_equal_the_best_of_all_cuttings():
    random = np.random.default_rng(1)
    for _ in range(25):
        y = np.cumsum(random.normal(0, 2, random.integers(4, 17)))
        every = (cuts for n in range(4) for cuts in itertools.combinations(range(1, len(y)), n))
        found = trends.fit_phases(y)
        cuts = tuple(first for first, _, _ in found[1:])
        assert cuts == min(every, key=lambda cuts: cost_of(y, cuts))
        for first, end, slope in found:
            assert slope == pytest.approx(np.polyfit(np.arange(end - first), y[first:end], 1)[0])


def test_equally_good_cuttings_take_the_longest_last_phase():
    # Two level stretches with a step: the middle week fits neither better.
    y = np.array([0.0] * 4 + [10.0] + [20.0] * 4)
    assert [(first, end) for first, end, _ in trends.fit_phases(y)] == [(0, 4), (4, 9)]


def test_growth_phases_of_a_made_up_epidemic(spark):
    weekly = [100 * 2**week for week in range(8)] + [100 * 2**7 // 2**week for week in range(1, 8)]
    # The first days and the last are no whole week. The peak fits both phases and goes to the last.
    days = [9] * 5 + [n for cases in weekly for n in (cases, 0, 0, 0, 0, 0, 0)] + [5]
    got = trends.growth_phases(daily(spark, {"Ora": days, "Pia": [1] * 20}, MONDAY - dt.timedelta(days=5))).collect()
    assert [(r.location, r.phase, r.start_week, r.end_week) for r in got] == [
        ("Ora", 1, MONDAY, MONDAY + dt.timedelta(weeks=6)), ("Ora", 2, MONDAY + dt.timedelta(weeks=7), MONDAY + dt.timedelta(weeks=14))
    ]
    assert got[0].weekly_growth == pytest.approx(math.log(2), abs=0.01) and got[1].weekly_growth == pytest.approx(-math.log(2), abs=0.01)


def test_constant_cases_reproduce_once(spark):
    doubling = [round(2 ** (day / 5) * 10) for day in range(60)]
    got = trends.effective_reproduction_number(daily(spark, {"Ora": [5] * 40, "Pia": [0] * 40, "Qua": doubling})).collect()
    numbers = {name: [r.reproduction_number for r in got if r.location == name] for name in ("Ora", "Pia", "Qua")}
    # The first day has no known rise, and each estimate looks back 26 days.
    assert len(numbers["Ora"]) == 13 and numbers["Ora"] == pytest.approx([1.0] * 13)
    assert set(numbers["Pia"]) == {None}
    # Cases that double every five days: one over the sum of the weights of earlier cases.
    expected = 1 / sum(w * 2 ** (-k / 5) for k, w in enumerate(trends.GENERATION_WEIGHTS, 1))
    assert numbers["Qua"][-1] == pytest.approx(expected, rel=0.01)


def test_weekday_rhythm_is_removed(spark):
    got = trends.weekday_adjusted_cases(daily(spark, {"Ora": [70, 0, 0, 0, 0, 0, 0] * 12, "Pia": [3] * 20 + [None, -4]}))
    rows = {(r.location, r.date): r for r in got.collect()}
    middle = MONDAY + dt.timedelta(days=35)
    assert rows["Ora", middle].weekday_factor == pytest.approx(7.0) and rows["Ora", middle].adjusted_cases == pytest.approx(10.0)
    assert rows["Ora", middle + dt.timedelta(days=1)].adjusted_cases is None
    assert rows["Pia", MONDAY].adjusted_cases == 3.0
    assert rows["Pia", MONDAY + dt.timedelta(days=21)].adjusted_cases is None


def test_bulk_reporters_stand_out(spark):
    got = trends.excess_reporting_days(daily(spark, {"Ora": [0, 0, 0, 8, 0, 0, 0] * 3, "Pia": [1, 1, 1, 1, 1, 1, 2, 4, -5, None, 0, 0, 0, 0, 9]}))
    shares = {(r.location, r.weekday): (r.weeks, r.share) for r in got.collect()}
    assert len(shares) == 14 and shares["Ora", 4] == (3, 100.0) and shares["Ora", 5] == (3, 0.0)
    assert shares["Pia", 1] == (2, pytest.approx((12.5 + 100) / 2)) and shares["Pia", 7] == (2, 12.5)


@pytest.mark.parametrize("dimensions", [0, 1, 3])
def test_nearest_points_equal_brute_force(spark, dimensions):
    random = np.random.default_rng(dimensions)
    # A dense crowd, equal points, and a few far away.
    at = np.concatenate([random.normal(0, 0.01, (60, dimensions)), np.ones((30, dimensions)), random.normal(0, 50, (40, dimensions))])
    points = spark.createDataFrame([(f"p{i:03}", p.tolist()) for i, p in enumerate(at)], "id string, at array<double>")
    found = {(r.id, r["rank"]): (r.distance, r.other) for r in peers.nearest_points(points, dimensions, 5).collect()}
    assert len(found) == len(at) * 5
    for i, p in enumerate(at):
        order = sorted((float(np.sqrt(((p - q) ** 2).sum())), f"p{j:03}") for j, q in enumerate(at) if j != i)
        own = [found[f"p{i:03}", rank] for rank in range(1, 6)]
        assert [d for d, _ in own] == pytest.approx([d for d, _ in order[:5]])
        assert len({other for _, other in own}) == 5


def test_rollups_are_checked_against_their_countries(spark):
    rows = [
        ("Ora", "Asia", MONDAY, 10, 5, 1, None, 5, 1), ("Pia", "Europe", MONDAY, 10, 7, None, None, 7, 0),
        ("Asia", None, MONDAY, 10, 5, 1, None, 5, 1), ("World", None, MONDAY, 20, 13, 1, None, 12, 1),
        ("High income", None, MONDAY, 20, 99, 9, None, 12, 1), ("Asia", None, MONDAY + dt.timedelta(days=1), 10, 3, None, None, 5, 1),
    ]
    got = quality.rollup_reconciliation(spark.createDataFrame(rows + rows[:2], DEATHS_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [
        ("Asia", MONDAY + dt.timedelta(days=1), 0, 3, None, None, None), ("World", MONDAY, 2, 13, 12, 1, 1)
    ]


def test_revision_errors_by_horizon(spark):
    names = [f.name for f in WIDE_FEED_SCHEMA]

    def delivery(day: int, date: int, cases: str | None, location: str = "Ora"):
        values = {"location": location, "continent": "Asia", "date": str(MONDAY + dt.timedelta(days=date)), "new_cases": cases}
        values |= {"source_file": f"f{day}", "loaded_at": dt.datetime(2021, 3, 1, 12) + dt.timedelta(days=day)}
        return tuple(values.get(name) for name in names)

    # Day 0: 80 after one day, 90 after a week, 100 in the end. Day 1: first known on day 5.
    rows = [delivery(1, 0, "80"), delivery(4, 0, "90"), delivery(20, 0, "100"), delivery(5, 1, "50"), delivery(40, 39, "7")]
    got = {r.horizon: r for r in quality.revision_error_by_horizon(spark.createDataFrame(rows, WIDE_FEED_SCHEMA)).collect() if r.measure == "new_cases"}
    assert tuple(got[1])[3:] == (2, 1, 1, -20.0, 20.0)
    assert tuple(got[7])[3:] == (2, 0, 1, pytest.approx(-100 * 10 / 150), pytest.approx(100 * 10 / 150))
    assert tuple(got[28])[3:] == (2, 0, 0, 0.0, 0.0)


def test_latency_summaries_grow_with_later_reports(spark):
    random = np.random.default_rng(6)
    start = dt.datetime(2021, 1, 31)

    def reports(first: int, n: int):
        rows = []
        for i in range(first, first + n):
            arrival = start + dt.timedelta(minutes=30 * i)
            date = (arrival - dt.timedelta(hours=float(random.exponential(40)))).date()
            rows.append((i, "Ora" if i % 3 else "Pia", f"r{i % 7}", date, 1, 0, None, 1 + (i % 10 == 0), "press_release", arrival))
        return rows

    early, late = reports(0, 2500), reports(2500, 1500)
    store = latency.LatencyStore(spark, "growing")
    store.update(spark.createDataFrame(early + early[:9], CASE_REPORTS_SCHEMA))
    summaries = store.update(spark.createDataFrame(early + late + late[-5:], CASE_REPORTS_SCHEMA))
    again = store.update(spark.createDataFrame(early + late, CASE_REPORTS_SCHEMA))
    assert summaries.inputFiles() == again.inputFiles() and summaries.count() == summaries.select("location", "date").distinct().count()
    hours: dict[tuple[str, str], list[float]] = {}
    for _, location, _, date, *_, revision, _, arrival in early + late:
        if revision == 1:
            end = dt.datetime.combine(date, dt.time()) + dt.timedelta(days=1)
            for period in (f"{date:%Y-%m}", f"{date:%Y}", "all"):
                hours.setdefault((location, period), []).append((arrival - end).total_seconds() / 3600)
    got = {(r.location, r.period): r for r in latency.latency_by_period(summaries).collect()}
    assert got.keys() == hours.keys()
    for key, own in hours.items():
        row, own = got[key], np.sort(own)
        assert row.reports == len(own)
        for name, share in latency.QUANTILES.items():
            low, high = np.searchsorted(own, row[name], "left") + 1, np.searchsorted(own, row[name], "right")
            slack = max(1, 0.01 * len(own))
            assert low - slack <= share * len(own) <= high + slack


def test_merged_feeds_change_continent_totals_once(spark):
    names = [f.name for f in WIDE_FEED_SCHEMA]

    def delivered(location: str, continent: str | None, day: int, cases: str | None, deaths: str | None, file: str = "f1"):
        values = {"location": location, "continent": continent, "date": str(MONDAY + dt.timedelta(days=day)), "new_cases": cases, "new_deaths": deaths}
        return tuple((values | {"source_file": file, "loaded_at": dt.datetime(2021, 4, 1)}).get(name) for name in names)

    days = [(name, continent, MONDAY + dt.timedelta(days=day), 10, 5, 1, None, 5, 1) for name, continent in (("Ora", "Asia"), ("Pia", "Europe")) for day in range(3)]
    deaths = spark.createDataFrame(days + days[:2], DEATHS_SCHEMA)
    feed = spark.createDataFrame([
        delivered("Ora", "Asia", 0, "5", "1"), delivered("Ora", "Asia", 1, "9", None), delivered("Ora", "Asia", 1, None, "2", "f2"),
        delivered("Pia", "Asia", 0, "5", "1"), delivered("Qua", "Africa", 0, None, "4"),
    ], WIDE_FEED_SCHEMA)
    totals, merged = continents.merge_into_continent_totals(spark, feed, deaths)
    # Africa is new, one day moves from Europe to Asia, and one changes within Asia.
    assert sorted(map(tuple, totals.collect())) == [
        ("Africa", None, None, None, 4, None, None, 1), ("Asia", 15, 24, 3, 5, None, None, 2), ("Europe", 15, 10, 3, 2, None, None, 1)
    ]
    again, _ = continents.merge_into_continent_totals(spark, feed, merged)
    assert all(r.changed_days == 0 and r.cases_before == r.cases_after and r.deaths_before == r.deaths_after for r in again.collect())


def test_a_far_point_does_not_crowd_the_cells_of_the_others(spark):
    # Made-up points: a close grid of 20,000 and a single one far away.
    grid = spark.range(20_000).selectExpr("string(id) AS id", "array(id % 200 / 200D, id DIV 200 / 100D) AS at")
    far = spark.createDataFrame([("far", [1000.0, 1000.0])], "id string, at array<double>")
    began = time.monotonic()
    nearest = peers.nearest_points(grid.union(far), 2, 2)
    assert nearest.count() == 2 * 20_001
    assert sorted(r.other for r in nearest.filter("id = '10100'").collect()) == ["10099", "10101"]
    assert time.monotonic() - began < 60

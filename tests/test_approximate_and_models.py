"""Approximate summaries checked against brute-force answers, and the
regression checked against numpy least squares on the same rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from compare import data_root, duck
from epipanel import jobs
from epipanel.plans import factors
from epipanel.sources import tables
from epipanel.sources.tables import FACTORS


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def rank_ok(sorted_values, value, target_rank, tolerance):
    """Some 1-based rank holding ``value`` lies within ``tolerance`` of
    ``target_rank``."""
    positions = [i + 1 for i, v in enumerate(sorted_values) if math.isclose(v, value, rel_tol=1e-12, abs_tol=1e-12)]
    return positions and min(abs(p - target_rank) for p in positions) <= tolerance


def test_fatality_quantiles_have_bounded_rank_error(spark, sf_dir, con):
    got = {r.continent: r for r in jobs.approx_fatality_quantiles_by_continent(spark, sf_dir).collect()}
    exact = con.execute(
        """SELECT continent, list(1e2 * total_deaths / total_cases ORDER BY 1e2 * total_deaths / total_cases)
           FROM (SELECT DISTINCT * FROM deaths) WHERE continent IS NOT NULL AND total_cases > 100
             AND total_deaths IS NOT NULL GROUP BY continent"""
    ).fetchall()
    assert set(got) == {c for c, _ in exact}
    for continent, values in exact:
        row = got[continent]
        assert row.rows == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert rank_ok(values, v, q * len(values), max(0.01 * len(values), 1))


def test_regions_per_day_within_five_percent(spark, sf_dir, con):
    got = {r.date: r.regions for r in jobs.approx_reporting_regions_per_day(spark, sf_dir).collect()}
    exact = dict(con.execute("SELECT date, count(DISTINCT (location, region)) FROM case_reports GROUP BY date").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_top_reporting_locations(spark, sf_dir, con):
    rows = jobs.approx_top_reporting_locations(spark, sf_dir).collect()
    exact = dict(con.execute("SELECT location, count(DISTINCT report_id) FROM case_reports GROUP BY location").fetchall())
    total = con.execute("SELECT count(DISTINCT report_id) FROM case_reports").fetchone()[0]
    k = min(10, len(exact))
    c_k = sorted(exact.values(), reverse=True)[k - 1]
    assert len(rows) == k
    assert [r.rank for r in rows] == list(range(1, k + 1))
    for r in rows:
        assert exact[r.location] >= c_k - 0.001 * total
        assert abs(r.reports - exact[r.location]) <= 0.001 * total


def test_quintile_bands(spark, sf_dir):
    socio, deaths, vacc = (tables.socioeconomics(spark, sf_dir), tables.deaths(spark, sf_dir), tables.vaccinations(spark, sf_dir))
    bands = factors.factor_quintile_outcomes(socio, deaths, vacc).collect()
    base = factors.social_base(socio, deaths, vacc).toPandas()
    for f in FACTORS:
        values = sorted(base[f].dropna())
        mine = sorted((r for r in bands if r.factor == f), key=lambda r: r.band)
        assert sum(r.countries for r in mine) == len(values)
        assert [r.band for r in mine] == sorted({r.band for r in mine})
        for a, b in zip(mine, mine[1:]):
            assert a.upper < b.lower
        # Each band's upper bound sits at a rank near a fifth of the rows.
        for r in mine:
            if r.band < 5:
                assert rank_ok(values, r.upper, 0.2 * r.band * len(values), max(0.01 * len(values), 1))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("measure", ["total_cases", "total_deaths"])
def test_regression_matches_least_squares(spark, scale, measure):
    base_dir = os.path.join(data_root(), scale)
    socio, deaths, vacc = (tables.socioeconomics(spark, base_dir), tables.deaths(spark, base_dir), tables.vaccinations(spark, base_dir))
    got = {r.term: r.coefficient for r in factors.factor_regression(socio, deaths, vacc, measure).collect()}
    base = factors.social_base(socio, deaths, vacc).toPandas()
    train = base.dropna(subset=list(FACTORS) + ["population", measure])
    train = train[train["population"] != 0]
    x = np.column_stack([np.ones(len(train))] + [train[f].astype(float) for f in FACTORS])
    y = 100.0 * train[measure].astype(float).to_numpy() / train["population"].astype(float).to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert got["rows"] == len(train)
    mine = np.array([got["intercept"]] + [got[f] for f in FACTORS])
    fitted = x @ mine
    best = x @ beta
    assert np.allclose(fitted, best, rtol=1e-6, atol=1e-6 * max(1.0, float(np.abs(y).max())))
    if np.linalg.matrix_rank(x) == x.shape[1]:
        assert np.allclose(mine, beta, rtol=1e-5, atol=1e-9)
        r2 = 1 - ((y - best) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert math.isclose(got["r2"], r2, rel_tol=1e-6, abs_tol=1e-9)

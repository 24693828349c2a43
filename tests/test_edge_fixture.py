"""Hand-computed results on a tiny made-up panel.

The six places and two days below are invented for the test. They pin the
thresholds (exactly 100 cases and exactly 20 % are excluded), NULL handling,
ties, stale locations on the latest date, negative corrections and number
formats.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from epipanel.plans import cases, factors, quality, vaccination

D1, D2 = dt.date(2021, 7, 1), dt.date(2021, 7, 2)

# location, continent, population, poverty, gdp, life expectancy, handwashing, median age, density
PLACES = [
    ("Urua", "Asia", 1000, 0.5, 20500.0, 60.0, 50.5, 30.5, 10.0),
    ("Bora", "Asia", 2000, 0.5, 1499.0, None, 100.0, 20.4, 20.0),
    ("Cora", "Asia", 4000, 10.0, None, 59.9, None, None, 30.0),
    ("Dora", "Europe", 16777217, 2.0, 1234567.0, 80.0, 7.125, 45.0, 40.0),
    ("Eora", "Europe", 500, None, 3000.0, 70.0, 20.0, 40.0, 50.0),
    ("World", None, 100000, 10.0, 15000.0, 72.0, 60.0, 31.0, 60.0),
]

# location, date, new_cases, total_cases, new_deaths, total_deaths, new_tests, first dose, fully
DAYS = [
    ("Urua", D1, 100, 100, 30, 30, None, None, None),
    ("Urua", D2, 100, 200, 20, 50, 400, 500, 250),
    ("Bora", D1, None, None, None, None, None, None, None),
    ("Bora", D2, 200, 200, 40, 40, 100, 800, 100),
    ("Cora", D1, 400, 400, 100, 100, None, None, None),
    ("Cora", D2, -40, 360, 0, 100, None, 1600, None),
    ("Dora", D1, 1000, 1000, 1, 1, None, None, None),
    ("Dora", D2, None, 1000, None, 1, None, None, None),
    ("Eora", D1, 0, 0, 0, 0, None, 450, 400),
    ("World", D2, 1760, 1760, 191, 191, 500, 3350, 750),
]


@pytest.fixture(scope="module")
def panel(spark):
    from epipanel.sources.tables import DEATHS_SCHEMA, SOCIOECONOMICS_SCHEMA, VACCINATIONS_SCHEMA

    place = {p[0]: p for p in PLACES}
    deaths, vacc, socio = [], [], []
    for loc, day, nc, tc, nd, td, nt, pv, pfv in DAYS:
        _, cont, pop, pov, gdp, life, hand, age, dens = place[loc]
        deaths.append((loc, cont, day, pop, nc, nd, nt, tc, td))
        vacc.append((loc, cont, day, pop, pv, pfv))
        socio.append((loc, cont, day, pop, pov, gdp, dens, age, hand, life))
    return (
        spark.createDataFrame(socio, SOCIOECONOMICS_SCHEMA),
        spark.createDataFrame(deaths, DEATHS_SCHEMA),
        spark.createDataFrame(vacc, VACCINATIONS_SCHEMA),
    )


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_fatality_timeline_folds_case_and_guards_zero(panel):
    _, deaths, _ = panel
    rows = cases.fatality_timeline(deaths).collect()
    assert [r.death_percentage for r in rows] == [30.0, 25.0]
    assert rows[0].date1 == "01.07.2021"
    eora = cases.fatality_timeline(deaths, pattern="EO%").collect()
    assert [r.death_percentage for r in eora] == [None]


def test_high_fatality_day_counts_exclude_both_thresholds(panel):
    _, deaths, _ = panel
    assert as_dict(cases.high_fatality_day_counts(deaths), "location", "number_of_days") == {
        "Cora": 2,
        "Urua": 1,
    }


def test_infection_rate_is_the_peak_and_keeps_world(panel):
    _, deaths, _ = panel
    got = as_dict(cases.infection_rate_ranking(deaths), "location", "cases_per_population")
    assert got == {"Urua": 20.0, "Bora": 10.0, "Cora": 10.0, "World": 1.76, "Dora": 0.01, "Eora": 0.0}


def test_death_count_ranking_sorts_numbers_not_text(panel):
    _, deaths, _ = panel
    rows = cases.death_count_ranking(deaths).collect()
    assert [(r.location, r.total_deaths) for r in rows] == [
        ("Cora", "100"),
        ("Urua", "50"),
        ("Bora", "40"),
        ("Dora", "1"),
        ("Eora", "0"),
    ]


def test_continent_summary_denominators(panel):
    _, deaths, _ = panel
    row_sum = {r.continent: r for r in cases.continent_summary(deaths).collect()}
    assert row_sum["Asia"].total_population == "7.000"
    assert row_sum["Asia"].total_cases == "760"
    assert row_sum["Asia"].cases_percentage == 1.8095
    assert row_sum["Europe"].total_population == "16.777.717"
    assert row_sum["Europe"].total_tests is None
    per_head = {r.continent: r for r in cases.continent_summary(deaths, denominator="population").collect()}
    assert per_head["Asia"].cases_percentage == 10.8571


def test_continent_deaths_total_does_not_count_world(panel):
    _, deaths, _ = panel
    got = as_dict(cases.continent_deaths_with_total(deaths), "continent", "total_deaths")
    assert got == {"Asia": "190", "Europe": "1", "Total": "191"}


def test_running_totals_nulls_and_corrections(panel):
    _, deaths, _ = panel
    rows = cases.cumulative_cases(deaths, locations=["Bora", "Cora", "Dora"]).collect()
    got = {}
    for r in rows:
        got.setdefault(r.location, []).append(r.cases_accumulated_by_country)
    assert got == {"Bora": [None, "200"], "Cora": ["400", "360"], "Dora": ["1.000", "1.000"]}


def test_latest_vaccination_coverage_drops_stale_and_partial(panel):
    _, _, vacc = panel
    got = as_dict(vaccination.latest_vaccination_coverage(vacc), "location", "first_dose_per_population")
    assert got == {"Urua": 50.0, "Bora": 40.0, "World": 3.35}


def test_top_two_per_continent_breaks_ties_by_name(panel):
    _, _, vacc = panel
    rows = vaccination.top_vaccinated_per_continent(vacc).collect()
    assert [(r.continent, r.location, r.first_dose_per_population) for r in rows] == [
        ("Asia", "Urua", 50.0),
        ("Asia", "Bora", 40.0),
    ]


def test_top_vaccinated_table_is_recreated_with_decimals(spark, panel):
    _, _, vacc = panel
    first = vaccination.top_vaccinated_table(spark, vacc, name="edge_top_vaccinated").collect()
    second = vaccination.top_vaccinated_table(spark, vacc, name="edge_top_vaccinated").collect()
    assert sorted(first) == sorted(second)
    assert {r.location: r.first_dose_per_population for r in second} == {
        "Urua": Decimal("50.0000"),
        "Bora": Decimal("40.0000"),
    }
    assert dict(spark.table("edge_top_vaccinated").dtypes)["first_dose_per_population"] == "decimal(10,4)"


def test_poverty_mean_is_unweighted_and_keeps_world(panel):
    got = as_dict(factors.poverty_fully_vaccinated(*panel), "extreme_poverty", "people_fully_vaccinated_per_population")
    assert got == {10.0: 0.75, 0.5: 15.0}


def test_gdp_in_thousands_rounds_half_up(panel):
    rows = factors.gdp_fully_vaccinated(*panel).collect()
    assert [(r.location, r.people_fully_vaccinated_per_population, r.gdp_per_capita) for r in rows] == [
        ("Bora", 5.0, "1"),
        ("Urua", 25.0, "21"),
    ]


def test_life_expectancy_bands(panel):
    got = as_dict(factors.life_expectancy_cases(*panel), "life_expectancy_category", "avg_variable_per_population")
    assert got == {"Low": 20.0, "Very Low": 9.0, "High": 5.0}


def test_handwashing_keeps_decimals(panel):
    got = as_dict(factors.handwashing_cases(*panel), "location", "handwashing_facilities")
    assert got == {"Urua": "50,50", "Bora": "100", "Dora": "7,13"}


def test_continent_age_vs_cases_rounds_age_first(panel):
    rows = factors.continent_age_vs_cases(*panel).collect()
    assert [(r.continent, r.avg_median_age, r.avg_cases) for r in rows] == [
        ("Asia", 25.5, 13.0),
        ("Europe", 45.0, 0.01),
    ]


def test_weekly_test_positivity_uses_tested_days_only(panel):
    # Both days fall in the week starting Monday 2021-06-28; only rows with a
    # test count enter the sums.
    got = {r.location: r for r in cases.weekly_test_positivity(panel[1]).collect()}
    assert sorted(got) == ["Bora", "Urua", "World"]
    week = dt.date(2021, 6, 28)
    assert tuple(got["Urua"]) == ("Urua", week, 1, 100, 400, 25.0)
    assert tuple(got["Bora"]) == ("Bora", week, 1, 200, 100, 200.0)
    assert got["World"].positivity_percentage == 352.0


def test_weekly_test_positivity_zero_tests_is_null(spark):
    from epipanel.sources.tables import DEATHS_SCHEMA

    rows = [("Gora", "Asia", D1, 10, 5, 0, 0, 5, 0), ("Gora", "Asia", D1, 10, 5, 0, 0, 5, 0)]
    got = cases.weekly_test_positivity(spark.createDataFrame(rows, DEATHS_SCHEMA)).collect()
    assert [(r.tested_days, r.new_tests, r.positivity_percentage) for r in got] == [(1, 0, None)]


def test_continent_latest_totals_take_each_countrys_last_value(spark, panel):
    from epipanel.sources.tables import DEATHS_SCHEMA

    # An extra made-up country whose last row has no totals: its earlier
    # values count.
    extra = spark.createDataFrame(
        [("Fora", "Europe", D1, 300, 5, 1, None, 50, 2), ("Fora", "Europe", D2, 300, None, None, None, None, None)],
        DEATHS_SCHEMA,
    )
    got = {r.continent: tuple(r) for r in cases.continent_latest_totals(panel[1].union(extra)).collect()}
    assert got["Asia"] == ("Asia", 3, 7000, 760, 190, 10.8571, 2.7143, 25.0)
    europe = got["Europe"]
    assert europe[:5] == ("Europe", 3, 16778017, 1050, 3)
    assert europe[5:] == (0.0063, 0.0, 0.2857)
    assert None not in got


def test_vaccination_before_fatality_carries_coverage_into_later_quarters(spark):
    from epipanel.sources.tables import DEATHS_SCHEMA, VACCINATIONS_SCHEMA

    # A made-up country with reports in the first two quarters only, a copied
    # daily row, a quarter without cases, and a roll-up that must not appear.
    q2, q3, q4 = dt.date(2021, 5, 1), dt.date(2021, 7, 1), dt.date(2021, 11, 1)
    deaths = spark.createDataFrame(
        [
            ("Hora", "Asia", q2, 1000, 10, 1, None, 10, 1),
            ("Hora", "Asia", q3, 1000, 20, 2, None, 30, 3),
            ("Hora", "Asia", q3, 1000, 20, 2, None, 30, 3),
            ("Hora", "Asia", q4, 1000, 0, 0, None, 30, 3),
            ("World", None, q3, 9000, 50, 5, None, 50, 5),
        ],
        DEATHS_SCHEMA,
    )
    vacc = spark.createDataFrame(
        [
            ("Hora", "Asia", dt.date(2021, 3, 15), 1000, 100, None),
            ("Hora", "Asia", dt.date(2021, 6, 30), 1000, 300, None),
            ("Hora", "Asia", dt.date(2021, 7, 2), 1000, None, None),
        ],
        VACCINATIONS_SCHEMA,
    )
    got = sorted(tuple(r) for r in vaccination.vaccination_before_fatality(deaths, vacc).collect())
    assert got == [
        ("Hora", dt.date(2021, 4, 1), dt.date(2021, 3, 15), 10.0, 10, 1, 10.0),
        ("Hora", dt.date(2021, 7, 1), dt.date(2021, 6, 30), 30.0, 20, 2, 10.0),
        ("Hora", dt.date(2021, 10, 1), dt.date(2021, 6, 30), 30.0, 0, 0, None),
    ]


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_cumulative_check_adds_flows_since_the_last_total(spark):
    """Made-up series: the second total is missing, the last one is off by one."""
    days = [dt.date(2021, 7, d) for d in range(1, 5)]
    rows = [("X", days[0], 10, 10), ("X", days[1], 5, None), ("X", days[2], 1, 16), ("X", days[3], 3, 20)]
    deaths = spark.createDataFrame(
        [(loc, day, new, total, None, None) for loc, day, new, total in rows],
        "location string, date date, new_cases long, total_cases long, new_deaths long, total_deaths long",
    )
    assert tuples(cases.cumulative_consistency_check(deaths)) == [("X", days[3], "cases", 20, 19)]


def test_country_outcome_profile(panel):
    assert tuples(cases.country_outcome_profile(panel[1])) == [
        ("Bora", "Asia", D2, 200, 40, 20.0, 200, D2, D2),
        ("Cora", "Asia", D2, 360, 100, 27.7778, 400, D1, D1),
        ("Dora", "Europe", D2, 1000, 1, 0.1, 1000, D1, D1),
        ("Eora", "Europe", D1, 0, 0, None, 0, D1, None),
        ("Urua", "Asia", D2, 200, 50, 25.0, 100, D1, D1),
    ]


def test_negative_corrections(panel):
    assert tuples(cases.negative_corrections(panel[1])) == [("Cora", "Asia", D2, -40, 0, None)]


def test_weekly_totals_start_on_monday(panel):
    monday = dt.date(2021, 6, 28)
    assert tuples(cases.weekly_location_totals(panel[1])) == [
        ("Bora", monday, 200, 40, 100, 2),
        ("Cora", monday, 360, 100, None, 2),
        ("Dora", monday, 1000, 1, None, 2),
        ("Eora", monday, 0, 0, None, 1),
        ("Urua", monday, 200, 50, 400, 2),
        ("World", monday, 1760, 191, 500, 1),
    ]


def test_vaccination_coverage_by_continent(panel):
    assert tuples(vaccination.vaccination_coverage_by_continent(panel[2])) == [
        ("Asia", 3, 2900, 7000, 41.43),
        ("Europe", 1, 450, 500, 90.0),
    ]


def test_last_reported_values(panel):
    _, deaths, vacc = panel
    got = {r[0]: tuple(r)[1:] for r in vaccination.last_reported_values(deaths, vacc).collect()}
    assert len(got) == 6
    assert got["Dora"] == (1000, D2, 1, D2, None, None, None, None)
    assert got["Cora"] == (360, D2, 100, D2, 1600, D2, None, None)
    assert got["Eora"] == (0, D1, 0, D1, 450, D1, 400, D1)


def test_stale_locations(panel):
    socio, deaths, vacc = panel
    assert tuples(quality.stale_locations(deaths, vacc, socio)) == [
        (table, "Eora", D1, 1) for table in ("deaths", "socioeconomics", "vaccinations")
    ]


def test_location_dimension(spark, panel):
    socio, deaths, _ = panel
    # A second, made-up population of Urua and a place that only socioeconomics knows.
    extra = [("Urua", "Asia", D1, 1100), ("Fora", "Africa", D1, 7)]
    socio = socio.unionByName(
        spark.createDataFrame(extra, "location string, continent string, date date, population long"),
        allowMissingColumns=True,
    )
    got = {r[0]: tuple(r)[1:] for r in quality.location_dimension(deaths, socio).collect()}
    assert len(got) == 7
    assert got["Urua"] == ("Asia", 1000, 2, D1, D2)
    assert got["World"] == (None, 100000, 1, D2, D2)
    assert got["Fora"] == ("Africa", None, 1, None, None)


def test_reports_are_compared_with_the_panel(spark, panel):
    """Made-up reports: one day agrees, one differs, one has no panel value."""
    from epipanel.sources.tables import CASE_REPORTS_SCHEMA

    at = dt.datetime(2021, 7, 3)
    reports = [
        (1, "Urua", "North", D1, 60, 30, None, 1, "web", at),
        (1, "Urua", "North", D1, 60, 30, None, 1, "web", at),
        (2, "Urua", "South", D1, 40, 0, None, 1, "web", at),
        (3, "Urua", "North", D2, 100, 20, None, 1, "web", at),
        (4, "Urua", "North", D2, 95, 20, None, 2, "web", at),
        (5, "Bora", "West", D1, 5, 0, None, 1, "web", at),
        (6, "Nowhere", "West", D1, 5, 0, None, 1, "web", at),
    ]
    reports = spark.createDataFrame(reports, CASE_REPORTS_SCHEMA)
    assert tuples(quality.reports_vs_panel_reconciliation(panel[1], reports)) == [
        ("Bora", D1, None, 5, None, 0),
        ("Urua", D2, 100, 95, 20, 20),
    ]


def test_factor_correlations(panel):
    got = {(r.factor, r.outcome): (r.pairs, r.correlation) for r in factors.factor_correlations(*panel).collect()}
    assert len(got) == 24
    # First-dose rates are 0.5, 0.4 and 0.4 (Dora reports none).
    assert got["population_density", "first_dose"] == (3, pytest.approx(-(3**0.5) / 2))
    assert got["extreme_poverty", "first_dose"] == (3, pytest.approx(-0.5))
    assert got["life_expectancy", "first_dose"] == (2, pytest.approx(1.0))


def test_numbers_and_dates_instead_of_text(panel):
    socio, deaths, vacc = panel
    assert as_dict(cases.death_count_ranking(deaths, formatted=False), "location", "total_deaths")["Cora"] == 100
    assert as_dict(cases.continent_deaths_with_total(deaths, formatted=False), "continent", "total_deaths")["Total"] == 191
    assert as_dict(cases.continent_summary(deaths, formatted=False), "continent", "total_population")["Asia"] == 7000
    running = cases.cumulative_cases(deaths, ["Dora"], formatted=False)
    assert [tuple(r)[2:] for r in running.collect()] == [(D1, 1000, 1000, 1000), (D2, None, 1000, 1000)]
    assert cases.fatality_timeline(deaths, formatted=False).first().date1 == D1
    assert as_dict(factors.gdp_cases(*panel, formatted=False), "location", "gdp_per_capita")["Dora"] == 1235.0
    assert as_dict(factors.handwashing_cases(*panel, formatted=False), "location", "handwashing_facilities")["Dora"] == 7.125
    latest = vaccination.latest_vaccination_coverage(vacc, formatted=False)
    assert as_dict(latest, "location", "people_with_first_dose")["Urua"] == 500


def test_rollups_can_be_left_out(panel):
    _, deaths, vacc = panel
    assert "World" not in as_dict(cases.infection_rate_ranking(deaths, countries_only=True), "location", "location")
    assert "World" not in as_dict(vaccination.latest_vaccination_coverage(vacc, countries_only=True), "location", "location")
    everyone = cases.high_fatality_days(deaths, min_pct=10)
    countries = cases.high_fatality_days(deaths, min_pct=10, countries_only=True)
    assert everyone.subtract(countries).collect()[0].location == "World"
    assert cases.high_fatality_day_counts(deaths, min_pct=10, countries_only=True).filter("location = 'World'").isEmpty()
    # Without World only Cora is left at a poverty level of 10: 360 cases among 4000 people.
    poverty = factors.poverty_cases(*panel, countries_only=True)
    assert as_dict(poverty, "extreme_poverty", "total_cases_per_population")[10.0] == 9.0


def test_unknown_life_expectancy_can_have_its_own_band(panel):
    bands = factors.life_expectancy_first_dose(*panel, null_label="Unknown")
    assert as_dict(bands, "life_expectancy_category", "avg_variable_per_population")["Unknown"] == 40.0

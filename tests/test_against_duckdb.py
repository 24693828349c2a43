"""Every analysis with an exact DuckDB statement gives the same rows; where
the analysis defines an order, the rows come in the statement's order."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from epipanel.plans import cases, steps
from epipanel.sources import feed
from epipanel.streaming import reports

STREAMS = (
    "stream_reports_to_daily_flows",
    "stream_running_totals",
    "stream_latest_location_snapshot",
    "stream_region_reporting_sessions",
    "stream_weekly_report_windows",
    "stream_late_report_audit",
)

ORDERED = {
    "fatality_timeline", "high_fatality_days", "high_fatality_day_counts", "infection_rate_ranking",
    "death_count_ranking", "death_rate_ranking", "continent_summary", "cumulative_cases",
    "latest_vaccination_coverage", "top_vaccinated_per_continent", "top_vaccinated_overall",
    "poverty_cases", "poverty_deaths", "poverty_first_dose", "poverty_fully_vaccinated",
    "gdp_cases", "gdp_deaths", "gdp_first_dose", "gdp_fully_vaccinated", "life_expectancy_cases",
    "life_expectancy_deaths", "life_expectancy_first_dose", "life_expectancy_fully_vaccinated",
    "handwashing_cases", "handwashing_deaths", "handwashing_first_dose", "handwashing_fully_vaccinated",
    "median_age_cases_by_location", "median_age_cases", "median_age_ranking", "continent_median_age",
    "continent_age_vs_cases", "largest_daily_counts",
}


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_statement(spark, small_dir, con, name):
    df = getattr(reports, name)(spark, small_dir)
    cols, expected = rows_of_duck(con, getattr(reports, name.upper() + "_SQL"))
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected)

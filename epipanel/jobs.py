"""Runnable jobs: each analysis over a folder of tables.

Every job takes a ``SparkSession`` and the folder that holds the tables as
``<name>.parquet`` and returns the result as a DataFrame (nothing is
collected). The analyses live in ``epipanel.plans``, where their options are
described, and take DataFrames, so they also run on tables from elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epipanel.plans import approx, cases, continents, curves, factors, forecasts, latency, outbreaks, peers, quality, situation, steps, trends, vaccination
from epipanel.sources import feed, tables

Job = Callable[[SparkSession, str], DataFrame]

FACTOR_TABLES = (tables.socioeconomics, tables.deaths, tables.vaccinations)


def over_tables(analysis: Callable[..., DataFrame], *readers: Job) -> Job:
    """The job that reads the given tables of a folder and analyses them."""

    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return analysis(*[read(spark, base_dir) for read in readers])

    job.__name__ = job.__qualname__ = analysis.__name__
    job.__doc__ = f"``{analysis.__module__}.{analysis.__name__}`` over a folder of tables."
    return job


# Cases and deaths
fatality_timeline = over_tables(cases.fatality_timeline, tables.deaths)
high_fatality_days = over_tables(cases.high_fatality_days, tables.deaths)
high_fatality_day_counts = over_tables(cases.high_fatality_day_counts, tables.deaths)
infection_rate_ranking = over_tables(cases.infection_rate_ranking, tables.deaths)
death_count_ranking = over_tables(cases.death_count_ranking, tables.deaths)
death_rate_ranking = over_tables(cases.death_rate_ranking, tables.deaths)
population_by_continent = over_tables(cases.population_by_continent, tables.deaths)
continent_summary = over_tables(cases.continent_summary, tables.deaths)
continent_deaths_with_total = over_tables(cases.continent_deaths_with_total, tables.deaths)
cumulative_cases = over_tables(cases.cumulative_cases, tables.deaths)
cumulative_cases_per_population = over_tables(cases.cumulative_cases_per_population, tables.deaths)
continent_daily_totals = over_tables(cases.continent_daily_totals, tables.deaths)
weekly_location_totals = over_tables(cases.weekly_location_totals, tables.deaths)
weekly_test_positivity = over_tables(cases.weekly_test_positivity, tables.deaths)
continent_latest_totals = over_tables(cases.continent_latest_totals, tables.deaths)
rolling_7day_cases = over_tables(cases.rolling_7day_cases, tables.deaths)
negative_corrections = over_tables(cases.negative_corrections, tables.deaths)
cumulative_consistency_check = over_tables(cases.cumulative_consistency_check, tables.deaths)
country_outcome_profile = over_tables(cases.country_outcome_profile, tables.deaths)
case_doubling_time = over_tables(cases.case_doubling_time, tables.deaths)

# Vaccinations
latest_vaccination_coverage = over_tables(vaccination.latest_vaccination_coverage, tables.vaccinations)
top_vaccinated_per_continent = over_tables(vaccination.top_vaccinated_per_continent, tables.vaccinations)
top_vaccinated_overall = over_tables(vaccination.top_vaccinated_overall, tables.vaccinations)
vaccination_coverage_by_continent = over_tables(vaccination.vaccination_coverage_by_continent, tables.vaccinations)
fill_forward_vaccinations = over_tables(vaccination.fill_forward_vaccinations, tables.vaccinations)
vaccination_before_fatality = over_tables(vaccination.vaccination_before_fatality, tables.deaths, tables.vaccinations)
last_reported_values = over_tables(vaccination.last_reported_values, tables.deaths, tables.vaccinations)
vaccination_pace = over_tables(vaccination.vaccination_pace, tables.vaccinations)

# Socioeconomic factors
poverty_cases = over_tables(factors.poverty_cases, *FACTOR_TABLES)
poverty_deaths = over_tables(factors.poverty_deaths, *FACTOR_TABLES)
poverty_first_dose = over_tables(factors.poverty_first_dose, *FACTOR_TABLES)
poverty_fully_vaccinated = over_tables(factors.poverty_fully_vaccinated, *FACTOR_TABLES)
gdp_cases = over_tables(factors.gdp_cases, *FACTOR_TABLES)
gdp_deaths = over_tables(factors.gdp_deaths, *FACTOR_TABLES)
gdp_first_dose = over_tables(factors.gdp_first_dose, *FACTOR_TABLES)
gdp_fully_vaccinated = over_tables(factors.gdp_fully_vaccinated, *FACTOR_TABLES)
social_detail = over_tables(factors.social_detail, *FACTOR_TABLES)
life_expectancy_detail = over_tables(factors.life_expectancy_detail, *FACTOR_TABLES)
life_expectancy_cases = over_tables(factors.life_expectancy_cases, *FACTOR_TABLES)
life_expectancy_deaths = over_tables(factors.life_expectancy_deaths, *FACTOR_TABLES)
life_expectancy_first_dose = over_tables(factors.life_expectancy_first_dose, *FACTOR_TABLES)
life_expectancy_fully_vaccinated = over_tables(factors.life_expectancy_fully_vaccinated, *FACTOR_TABLES)
handwashing_cases = over_tables(factors.handwashing_cases, *FACTOR_TABLES)
handwashing_deaths = over_tables(factors.handwashing_deaths, *FACTOR_TABLES)
handwashing_first_dose = over_tables(factors.handwashing_first_dose, *FACTOR_TABLES)
handwashing_fully_vaccinated = over_tables(factors.handwashing_fully_vaccinated, *FACTOR_TABLES)
median_age_cases_by_location = over_tables(factors.median_age_cases_by_location, *FACTOR_TABLES)
median_age_cases = over_tables(factors.median_age_cases, *FACTOR_TABLES)
median_age_ranking = over_tables(factors.median_age_ranking, *FACTOR_TABLES)
continent_median_age = over_tables(factors.continent_median_age, *FACTOR_TABLES)
continent_age_vs_cases = over_tables(factors.continent_age_vs_cases, *FACTOR_TABLES)
latest_factor_snapshot = over_tables(factors.latest_factor_snapshot, *FACTOR_TABLES)
factor_correlations = over_tables(factors.factor_correlations, *FACTOR_TABLES)
factor_quintile_outcomes = over_tables(factors.factor_quintile_outcomes, *FACTOR_TABLES)
factor_regression_cases = over_tables(factors.factor_regression_cases, *FACTOR_TABLES)
factor_regression_deaths = over_tables(factors.factor_regression_deaths, *FACTOR_TABLES)

# How outbreaks unfold
case_to_death_delay = over_tables(outbreaks.case_to_death_delay, tables.deaths)
gap_free_daily_panel = over_tables(outbreaks.gap_free_daily_panel, tables.deaths)
outbreak_waves = over_tables(outbreaks.outbreak_waves, tables.deaths)
income_group_gap = over_tables(outbreaks.income_group_gap, tables.deaths, tables.vaccinations)
nowcast_recent_cases = over_tables(outbreaks.nowcast_recent_cases, tables.case_reports)

growth_phases = over_tables(trends.growth_phases, tables.deaths)
effective_reproduction_number = over_tables(trends.effective_reproduction_number, tables.deaths)
weekday_adjusted_cases = over_tables(trends.weekday_adjusted_cases, tables.deaths)
excess_reporting_days = over_tables(trends.excess_reporting_days, tables.deaths)
similar_outbreak_curves = over_tables(curves.similar_outbreak_curves, tables.deaths)
peer_country_comparison = over_tables(peers.peer_country_comparison, tables.socioeconomics, tables.deaths)

# Data quality
rollup_reconciliation = over_tables(quality.rollup_reconciliation, tables.deaths)
revision_error_by_horizon = over_tables(quality.revision_error_by_horizon, tables.wide_feed)
stale_locations = over_tables(quality.stale_locations, tables.deaths, tables.vaccinations, tables.socioeconomics)
validate_panel_keys = over_tables(quality.validate_panel_keys, tables.deaths, tables.vaccinations, tables.socioeconomics)
location_dimension = over_tables(quality.location_dimension, tables.deaths, tables.socioeconomics)
reports_vs_panel_reconciliation = over_tables(quality.reports_vs_panel_reconciliation, tables.deaths, tables.case_reports)
region_revision_latency = over_tables(quality.region_revision_latency, tables.case_reports)

# Approximate summaries
approx_fatality_quantiles_by_continent = over_tables(approx.approx_fatality_quantiles_by_continent, tables.deaths)
approx_reporting_regions_per_day = over_tables(approx.approx_reporting_regions_per_day, tables.case_reports)
approx_top_reporting_locations = over_tables(approx.approx_top_reporting_locations, tables.case_reports)

# Single building blocks over whole tables
running_totals_all_locations = over_tables(steps.running_totals_all_locations, tables.deaths)
share_of_location_total = over_tables(steps.share_of_location_total, tables.deaths)
aligned_panel = over_tables(steps.aligned_panel, *FACTOR_TABLES)
latest_deaths_rows = over_tables(steps.latest_deaths_rows, tables.deaths)
location_population_pairs = over_tables(steps.location_population_pairs, tables.deaths)
outbreak_peak_locations = over_tables(steps.outbreak_peak_locations, tables.deaths)
yearly_fatality_by_continent = over_tables(steps.yearly_fatality_by_continent, tables.deaths)
panel_totals = over_tables(steps.panel_totals, tables.deaths)
largest_daily_counts = over_tables(steps.largest_daily_counts, tables.deaths)
peak_days_per_location = over_tables(steps.peak_days_per_location, tables.deaths)
testing_coverage_days = over_tables(steps.testing_coverage_days, tables.deaths)
weekday_case_pattern = over_tables(steps.weekday_case_pattern, tables.deaths)
income_group_days = over_tables(steps.income_group_days, tables.deaths)
infections_beside_coverage = over_tables(steps.infections_beside_coverage, tables.deaths, tables.vaccinations)

# Raw feed
feed_quarantine_summary = over_tables(feed.feed_quarantine_summary, tables.wide_feed)
feed_value_history = over_tables(feed.feed_value_history, tables.wide_feed)


def top_vaccinated_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recreate the typed table 'top_vaccinated' with the two most vaccinated
    locations of each continent on the latest date and read it back."""
    return vaccination.top_vaccinated_table(spark, tables.vaccinations(spark, base_dir))


def load_wide_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate, type, quarantine and split the raw feed; returns the typed
    feed rows (one per location and date) as stored."""
    return feed.load_wide_feed(spark, tables.wide_feed(spark, base_dir)).feed


def merge_feed_into_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the validated feed into the three typed tables; returns the
    replaced, inserted and kept row counts per table."""
    panel = {name: tables.scan_table(spark, base_dir, name) for name in tables.PANEL_TABLES}
    summary, _ = feed.merge_feed_into_panel(spark, tables.wide_feed(spark, base_dir), panel)
    return summary


def rows_per_location_by_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct days per location in each daily table, stacked."""
    socio, deaths, vacc = (read(spark, base_dir) for read in FACTOR_TABLES)
    return steps.rows_per_location_by_table(deaths, vacc, socio)


def continent_totals_after_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The continents' stored totals before and after the feed was merged."""
    totals, _ = continents.merge_into_continent_totals(spark, tables.wide_feed(spark, base_dir), tables.deaths(spark, base_dir))
    return totals


def forecast_weekly_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store forecasts of the four weeks to come; returns those of the last
    four known weeks, made without them, beside what happened."""
    held_back, _ = forecasts.forecast_weekly_cases(spark, tables.deaths(spark, base_dir))
    return held_back


def weekly_situation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the feed into the panel and report each country's latest full week."""
    panel = tables.wide_feed(spark, base_dir), tables.deaths(spark, base_dir), tables.vaccinations(spark, base_dir)
    return situation.weekly_situation_report(spark, *panel).report


def any_period_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the stored latency summaries of a folder's reports up to date and
    answer every month, every year and the whole time from them."""
    store = latency.LatencyStore(spark, hashlib.sha256(base_dir.encode()).hexdigest()[:16])
    return latency.latency_by_period(store.update(tables.case_reports(spark, base_dir)))

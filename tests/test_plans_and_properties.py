"""Physical-plan checks (pushdown, pruning, shuffles, no Python in batch
plans) and properties that must hold whatever the data."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from epipanel import jobs
from epipanel.plans import cases, vaccination
from epipanel.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

BATCH_JOBS = [
    "fatality_timeline", "high_fatality_days", "infection_rate_ranking", "continent_summary",
    "cumulative_cases", "rolling_7day_cases", "cumulative_consistency_check", "country_outcome_profile",
    "latest_vaccination_coverage", "top_vaccinated_per_continent", "fill_forward_vaccinations",
    "poverty_cases", "gdp_cases", "life_expectancy_detail", "continent_age_vs_cases",
    "factor_correlations", "factor_quintile_outcomes", "stale_locations", "location_dimension",
    "reports_vs_panel_reconciliation", "approx_fatality_quantiles_by_continent",
    "approx_reporting_regions_per_day", "approx_top_reporting_locations", "feed_quarantine_summary",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_stay_in_the_jvm(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_latest_snapshot_filter_reaches_the_scan(spark, small_dir):
    text = plan(vaccination.latest_vaccination_coverage(tables.vaccinations(spark, small_dir)))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(date,ScalarSubquery", text)


def test_top_per_continent_limits_before_the_shuffle(spark, small_dir):
    text = plan(vaccination.top_vaccinated_per_continent(tables.vaccinations(spark, small_dir)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_location_list_is_pushed_and_columns_pruned(spark, small_dir):
    deaths = tables.deaths(spark, small_dir)
    text = plan(cases.cumulative_cases(deaths, locations=["Bakethebe", "Kebesaga"]))
    assert re.search(r"PushedFilters: \[[^\]]*In\(location", text)
    ranking = plan(cases.death_count_ranking(deaths))
    read = re.findall(r"ReadSchema: (struct<[^>]*>)", ranking)[0]
    assert read == "struct<location:string,continent:string,total_deaths:bigint>"


def first_node(text: str, name: str) -> int:
    return min(int(n) for n in re.findall(rf"^\((\d+)\) {name}\b", text, re.M))


def test_copies_merge_before_the_first_exchange(spark, small_dir):
    # The formatted plan numbers nodes from the scan upwards, so the partial
    # aggregation of the de-duplication must come before any exchange.
    text = plan(cases.cumulative_cases_per_population(tables.deaths(spark, small_dir)))
    assert first_node(text, "HashAggregate") < first_node(text, "Exchange")
    keys = plan(jobs.validate_panel_keys(spark, small_dir))
    assert first_node(keys, "HashAggregate") < first_node(keys, "Exchange")


def test_whole_rows_are_compared_only_in_months_with_repeats(spark, small_dir):
    # A group for every whole row would fill a task's memory on large tables.
    text = plan(jobs.validate_panel_keys(spark, small_dir))
    semi_join = re.search(r"^\((\d+)\) \w+Join\b.*\n(?:.+\n)*?Join type: LeftSemi", text, re.M)
    whole_rows = re.search(r"^\((\d+)\) HashAggregate\b.*\n(?:.+\n)*?Keys \[9\]", text, re.M)
    assert semi_join and int(semi_join[1]) < int(whole_rows[1])


# --------------------------------------------------------------------------
# Properties
# --------------------------------------------------------------------------
def test_results_survive_repartitioning(spark, small_dir):
    deaths = tables.deaths(spark, small_dir)
    a = sorted(cases.continent_daily_totals(deaths).collect())
    b = sorted(cases.continent_daily_totals(deaths.repartition(13, "date")).collect())
    assert a == b


def test_last_running_total_equals_whole_total(spark, small_dir):
    rows = cases.cumulative_cases_per_population(tables.deaths(spark, small_dir))
    whole = tables.deaths(spark, small_dir).distinct().groupBy("location").agg(F.sum("new_cases").alias("w"))
    last = rows.withColumn("d", F.to_date("date1", "dd.MM.yyyy")).groupBy("location").agg(
        F.max_by("cases_accumulated_by_country", "d").alias("x")
    )
    mismatched = last.join(whole, "location").filter(~F.col("x").eqNullSafe(F.col("w")))
    assert mismatched.count() == 0


def de_number(text: str) -> float:
    return float(text.replace(".", "").replace(",", "."))


def test_grand_total_is_sum_of_continents(spark, small_dir):
    rows = {r.continent: de_number(r.total_deaths) for r in jobs.continent_deaths_with_total(spark, small_dir).collect()}
    total = rows.pop("Total")
    assert total == sum(rows.values())


def test_day_counts_add_up_to_days(spark, small_dir):
    days = jobs.high_fatality_days(spark, small_dir).count()
    counts = jobs.high_fatality_day_counts(spark, small_dir).agg(F.sum("number_of_days")).first()[0]
    assert counts == days


def test_copies_do_not_change_sums(spark, small_dir):
    deaths = tables.deaths(spark, small_dir)
    doubled = deaths.unionByName(deaths)
    assert sorted(cases.continent_summary(deaths).collect()) == sorted(cases.continent_summary(doubled).collect())

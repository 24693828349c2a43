"""Single building blocks applied to whole daily tables.

The analyses in the other modules combine these steps on a few columns or a
few locations. Here each step runs on its own over every row of a table, so
that it can be used directly (for example to materialise running totals for
all locations) and so that each step's cost at full size can be measured by
itself. Each function takes DataFrames and returns one; exact copies are
removed first wherever a copy would change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions import duckdb_sql as q
from epipanel.functions.expressions import (
    format_date_de,
    partition_total,
    percent_of,
    round_half_away,
    running_sum,
)
from epipanel.operators.relational import (
    KEY,
    drop_rollups,
    distinct_rows,
    drop_exact_copies,
    filter_in_list,
    global_agg,
    group_avg,
    group_having,
    join_composite_key,
    join_three_way,
    latest_snapshot,
    ratio_of_sums,
    top_n,
    top_n_per_group,
    union_all,
)


def running_totals_all_locations(deaths: DataFrame) -> DataFrame:
    """Running totals of daily cases and deaths for every location, by date.

    Rows are unique per (location, date) after the copies are removed."""
    rows = drop_exact_copies(deaths.select("location", "date", "new_cases", "new_deaths"))
    return rows.select(
        "*", running_sum("new_cases").alias("running_cases"), running_sum("new_deaths").alias("running_deaths")
    )


RUNNING_TOTALS_ALL_LOCATIONS_SQL = """
SELECT location, date, new_cases, new_deaths,
       CAST(sum(new_cases) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS running_cases,
       CAST(sum(new_deaths) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS running_deaths
FROM (SELECT DISTINCT location, date, new_cases, new_deaths FROM deaths)
"""


def share_of_location_total(deaths: DataFrame) -> DataFrame:
    """Every day's cases beside the location's whole-history total and the
    day's share of it (percent, 4 places)."""
    rows = drop_exact_copies(deaths.select("location", "date", "new_cases"))
    whole = rows.withColumn("location_total_cases", partition_total("new_cases"))
    return whole.select(
        "location",
        "date",
        "new_cases",
        "location_total_cases",
        round_half_away(percent_of("new_cases", "location_total_cases"), 4).alias("share_of_total"),
    )


SHARE_OF_LOCATION_TOTAL_SQL = f"""
SELECT location, date, new_cases, CAST(whole AS BIGINT) AS location_total_cases,
       {q.rnd(q.pct('new_cases', 'whole'), 4)} AS share_of_total
FROM (SELECT *, sum(new_cases) OVER (PARTITION BY location) AS whole
      FROM (SELECT DISTINCT location, date, new_cases FROM deaths))
"""

PANEL_COLUMNS = (
    "location", "date", "continent", "population", "total_cases", "total_deaths",
    "people_vaccinated", "people_fully_vaccinated", "median_age", "gdp_per_capita",
)


def aligned_panel(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """The three daily tables aligned on (location, date) over every date:
    one row per key present in all three, with outcomes, coverage and two
    attributes. Only the needed columns are read, and each side is freed of
    copies before the joins."""
    s = drop_exact_copies(socio.select(*KEY, "continent", "median_age", "gdp_per_capita"))
    d = drop_exact_copies(deaths.select(*KEY, "population", "total_cases", "total_deaths"))
    v = drop_exact_copies(vacc.select(*KEY, "people_vaccinated", "people_fully_vaccinated"))
    return join_three_way(s, d, v).select(*PANEL_COLUMNS)


ALIGNED_PANEL_SQL = """
SELECT s.location, s.date, s.continent, d.population, d.total_cases, d.total_deaths,
       v.people_vaccinated, v.people_fully_vaccinated, s.median_age, s.gdp_per_capita
FROM (SELECT DISTINCT location, date, continent, median_age, gdp_per_capita FROM socioeconomics) s
JOIN (SELECT DISTINCT location, date, population, total_cases, total_deaths FROM deaths) d
  ON d.location = s.location AND d.date = s.date
JOIN (SELECT DISTINCT location, date, people_vaccinated, people_fully_vaccinated FROM vaccinations) v
  ON v.location = s.location AND v.date = s.date
"""


def latest_deaths_rows(deaths: DataFrame) -> DataFrame:
    """The rows of ``deaths`` on the table-wide latest date, without copies."""
    return drop_exact_copies(latest_snapshot(deaths))


LATEST_DEATHS_ROWS_SQL = """
SELECT DISTINCT * FROM deaths WHERE date = (SELECT max(date) FROM deaths)
"""


def location_population_pairs(deaths: DataFrame) -> DataFrame:
    """Distinct (location, continent, population) combinations; a location
    listed with two populations or continents appears twice."""
    return distinct_rows(deaths, "location", "continent", "population")


LOCATION_POPULATION_PAIRS_SQL = """
SELECT DISTINCT location, continent, population FROM deaths
"""


def outbreak_peak_locations(deaths: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Locations whose largest one-day case count exceeded ``min_share``
    percent of their population, with that peak share (2 places). The
    threshold is applied to the unrounded peak."""
    kept = group_having(
        deaths,
        ["location"],
        F.max(percent_of("new_cases", "population")),
        lambda peak: peak > F.lit(float(min_share)),
    )
    return kept.select("location", round_half_away("value", 2).alias("peak_daily_share"))


OUTBREAK_PEAK_LOCATIONS_SQL = f"""
SELECT location, {q.rnd('peak', 2)} AS peak_daily_share
FROM (SELECT location, max({q.pct('new_cases', 'population')}) AS peak FROM deaths GROUP BY location)
WHERE peak > 1e0
"""


def yearly_fatality_by_continent(deaths: DataFrame) -> DataFrame:
    """Per continent and calendar year: summed new deaths as a percentage of
    summed new cases (4 places). Countries only; copies counted once."""
    rows = drop_exact_copies(
        drop_rollups(deaths).select("location", "continent", "date", "new_cases", "new_deaths")
    ).withColumn("year", F.year("date"))
    out = ratio_of_sums(rows, ["continent", "year"], "new_deaths", "new_cases", "p")
    return out.select("continent", "year", round_half_away("p", 4).alias("fatality_percentage"))


YEARLY_FATALITY_BY_CONTINENT_SQL = f"""
SELECT continent, CAST(year(date) AS INTEGER) AS year,
       {q.rnd(q.pct('sum(new_deaths)', 'sum(new_cases)'), 4)} AS fatality_percentage
FROM (SELECT DISTINCT location, continent, date, new_cases, new_deaths FROM deaths
      WHERE continent IS NOT NULL)
GROUP BY continent, year(date)
"""


def panel_totals(deaths: DataFrame) -> DataFrame:
    """One row over all countries: summed daily cases and deaths, the largest
    cumulative count, the number of location-days and the covered dates."""
    rows = drop_exact_copies(
        drop_rollups(deaths).select("location", "date", "new_cases", "new_deaths", "total_cases")
    )
    return global_agg(
        rows,
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.max("total_cases").alias("max_total_cases"),
        F.count(F.lit(1)).alias("location_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


PANEL_TOTALS_SQL = """
SELECT CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       max(total_cases) AS max_total_cases, count(*) AS location_days,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT * FROM deaths WHERE continent IS NOT NULL)
"""


def largest_daily_counts(deaths: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` country-days with the most new cases (ties to the smaller
    location, then the earlier date), largest first."""
    rows = drop_exact_copies(
        drop_rollups(deaths).select("location", "date", "new_cases").filter(
            F.col("new_cases").isNotNull()
        )
    )
    best = top_n(rows, [F.col("new_cases").desc(), F.col("location"), F.col("date")], n)
    return best.select("location", format_date_de("date").alias("date1"), "new_cases")


LARGEST_DAILY_COUNTS_SQL = f"""
SELECT location, {q.day('date')} AS date1, new_cases
FROM (SELECT DISTINCT location, date, new_cases FROM deaths
      WHERE continent IS NOT NULL AND new_cases IS NOT NULL)
ORDER BY new_cases DESC, location, date
LIMIT 10
"""


def peak_days_per_location(deaths: DataFrame, n: int = 3) -> DataFrame:
    """Each location's ``n`` days with the most new cases (ties to the
    earlier date), ranked 1..n. The per-location limit runs before the
    shuffle on location, so each task sends at most ``n`` rows per
    location."""
    rows = drop_exact_copies(
        deaths.select("location", "date", "new_cases").filter(F.col("new_cases").isNotNull())
    )
    best = top_n_per_group(
        rows, "location", [F.col("new_cases").desc(), F.col("date")], n, rank_col="rank"
    )
    return best.select("location", "rank", "date", "new_cases")


PEAK_DAYS_PER_LOCATION_SQL = """
SELECT location, CAST(rank AS INTEGER) AS rank, date, new_cases
FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY new_cases DESC, date) AS rank
      FROM (SELECT DISTINCT location, date, new_cases FROM deaths WHERE new_cases IS NOT NULL))
WHERE rank <= 3
"""


def rows_per_location_by_table(deaths: DataFrame, vacc: DataFrame, socio: DataFrame) -> DataFrame:
    """Number of distinct days each location has in each daily table, the
    three counts stacked with the table's name."""

    def days(df: DataFrame, name: str) -> DataFrame:
        per = drop_exact_copies(df.select("location", "date")).groupBy("location")
        return per.agg(F.count(F.lit(1)).alias("days")).select(
            F.lit(name).alias("table_name"), "location", "days"
        )

    return union_all(days(deaths, "deaths"), days(vacc, "vaccinations"), days(socio, "socioeconomics"))


ROWS_PER_LOCATION_BY_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, location, count(DISTINCT date) AS days FROM {t} GROUP BY location"
    for t in ("deaths", "vaccinations", "socioeconomics")
)


def testing_coverage_days(deaths: DataFrame) -> DataFrame:
    """Per location: days in the table and days with a reported test count."""
    rows = drop_exact_copies(deaths.select("location", "date", "new_tests"))
    return rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("days"), F.count("new_tests").alias("days_with_tests")
    )


TESTING_COVERAGE_DAYS_SQL = """
SELECT location, count(*) AS days, count(new_tests) AS days_with_tests
FROM (SELECT DISTINCT location, date, new_tests FROM deaths)
GROUP BY location
"""


def weekday_case_pattern(deaths: DataFrame) -> DataFrame:
    """Per continent and weekday (1 = Sunday): the unweighted mean of daily
    new cases across country-days, showing reporting cycles."""
    rows = drop_exact_copies(drop_rollups(deaths).select("location", "continent", "date", "new_cases"))
    rows = rows.withColumn("weekday", F.dayofweek("date"))
    return group_avg(rows, ["continent", "weekday"], "new_cases", "mean_new_cases")


WEEKDAY_CASE_PATTERN_SQL = """
SELECT continent, CAST(dayofweek(date) + 1 AS INTEGER) AS weekday, avg(new_cases) AS mean_new_cases
FROM (SELECT DISTINCT location, continent, date, new_cases FROM deaths WHERE continent IS NOT NULL)
GROUP BY continent, dayofweek(date)
"""


INCOME_GROUPS = ("High income", "Upper middle income", "Lower middle income", "Low income")


def income_group_days(deaths: DataFrame) -> DataFrame:
    """Daily new cases of the four income groups, also per million people.
    The list of names is pushed into the Parquet scan."""
    rows = filter_in_list(deaths, "location", INCOME_GROUPS)
    rows = drop_exact_copies(rows.select("location", "date", "population", "new_cases"))
    per_million = round_half_away(percent_of("new_cases", "population") * 10000, 2)
    return rows.select("location", "date", "new_cases", per_million.alias("cases_per_million"))


INCOME_GROUP_DAYS_SQL = f"""
SELECT location, date, new_cases, {q.rnd(q.pct('new_cases', 'population') + ' * 10000', 2)} AS cases_per_million
FROM (SELECT DISTINCT location, date, population, new_cases FROM deaths
      WHERE location IN ('High income', 'Upper middle income', 'Lower middle income', 'Low income'))
"""


def infections_beside_coverage(deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """Per location and day, the share of the population infected so far (from
    the running total of daily cases) beside the share with a first dose. Days
    missing from either table are left out."""
    cases = drop_exact_copies(deaths.select("location", "date", "new_cases"))
    running = cases.select("location", "date", running_sum("new_cases").alias("running_cases"))
    doses = drop_exact_copies(vacc.select("location", "date", "population", "people_vaccinated"))
    return join_composite_key(running, doses).select(
        "location",
        "date",
        "running_cases",
        round_half_away(percent_of("running_cases", "population"), 4).alias("infected_percentage"),
        round_half_away(percent_of("people_vaccinated", "population"), 4).alias("first_dose_percentage"),
    )


INFECTIONS_BESIDE_COVERAGE_SQL = f"""
WITH c AS (SELECT location, date, CAST(sum(new_cases) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS running_cases
           FROM (SELECT DISTINCT location, date, new_cases FROM deaths)),
v AS (SELECT DISTINCT location, date, population, people_vaccinated FROM vaccinations)
SELECT location, date, running_cases,
       {q.rnd(q.pct('running_cases', 'population'), 4)} AS infected_percentage,
       {q.rnd(q.pct('people_vaccinated', 'population'), 4)} AS first_dose_percentage
FROM c JOIN v USING (location, date)
"""

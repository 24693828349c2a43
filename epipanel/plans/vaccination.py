"""Vaccination coverage: latest-date snapshots, leaders and carried-forward
values.

"Latest" means the table-wide greatest date, so a location that did not
report that day is absent (``stale_locations`` lists them). Rates are
``pct(people_vaccinated, population)``; ties in a ranking go to the smaller
location name in binary order, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions import duckdb_sql as q
from epipanel.functions.expressions import format_date_de, last_known, num, pct, round_half_away
from epipanel.operators.relational import (
    drop_rollups,
    drop_exact_copies,
    latest_snapshot,
    top_n,
    top_n_per_group,
)
from epipanel.sources.session_tables import recreate_and_fill

RATE = "rate"


def latest_vaccination_coverage(
    vacc: DataFrame, countries_only: bool = False, formatted: bool = True
) -> DataFrame:
    """First-dose and full coverage of every location on the table's latest
    date, where both measures are reported. Roll-ups such as World are
    included unless ``countries_only``; ``formatted=False`` returns numbers
    and dates instead of text."""
    rows = latest_snapshot(vacc)
    rows = (drop_rollups(rows) if countries_only else rows).filter(
        F.col("people_vaccinated").isNotNull() & F.col("people_fully_vaccinated").isNotNull()
    )
    rows = drop_exact_copies(rows).withColumn(RATE, pct("people_vaccinated", "population"))
    return rows.orderBy(F.col(RATE).desc_nulls_last(), "location").select(
        "location",
        format_date_de("date", formatted).alias("date1"),
        num("people_vaccinated", formatted).alias("people_with_first_dose"),
        num("people_fully_vaccinated", formatted).alias("people_fully_vaccinated"),
        round_half_away(RATE, 2).alias("first_dose_per_population"),
        round_half_away(pct("people_fully_vaccinated", "population"), 2).alias(
            "fully_vaccinated_per_population"
        ),
    )


def _latest_country_rates(vacc: DataFrame, continents: Iterable[str] | None = None) -> DataFrame:
    rows = drop_rollups(latest_snapshot(vacc))
    if continents is not None:
        rows = rows.filter(F.col("continent").isin(list(continents)))
    rows = drop_exact_copies(rows.select("continent", "location", "people_vaccinated", "population"))
    return rows.withColumn(RATE, pct("people_vaccinated", "population")).filter(
        F.col(RATE).isNotNull()
    )


def _top_per_continent(vacc: DataFrame, n: int, continents: Iterable[str] | None) -> DataFrame:
    rows = _latest_country_rates(vacc, continents)
    return top_n_per_group(rows, "continent", [F.col(RATE).desc(), F.col("location").asc()], n)


def top_vaccinated_per_continent(
    vacc: DataFrame, n: int = 2, continents: Iterable[str] | None = None
) -> DataFrame:
    """The ``n`` locations with the highest first-dose coverage in each
    continent on the latest date (every continent unless ``continents``)."""
    top = _top_per_continent(vacc, n, continents)
    return top.orderBy(F.col(RATE).desc(), "continent", "location").select(
        "continent", "location", round_half_away(RATE, 2).alias("first_dose_per_population")
    )


def top_vaccinated_overall(vacc: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` countries with the highest first-dose coverage on the
    latest date, whatever their continent."""
    top = top_n(_latest_country_rates(vacc), [F.col(RATE).desc(), F.col("location").asc()], n)
    return top.select(
        "continent", "location", round_half_away(RATE, 2).alias("first_dose_per_population")
    )


TOP_VACCINATED_COLUMNS_DDL = (
    "continent VARCHAR(200), location VARCHAR(200), first_dose_per_population DECIMAL(10,4)"
)


def top_vaccinated_table(
    spark: SparkSession, vacc: DataFrame, name: str = "top_vaccinated", n: int = 2
) -> DataFrame:
    """Recreate the typed table ``name`` holding ``top_vaccinated_per_continent``
    (rate rounded to two places, stored as DECIMAL(10,4)) and read it back.
    A name longer than 200 characters fails the insert."""
    rows = top_vaccinated_per_continent(vacc, n=n)
    return recreate_and_fill(spark, rows, name, TOP_VACCINATED_COLUMNS_DDL)


def vaccination_coverage_by_continent(vacc: DataFrame) -> DataFrame:
    """Population-weighted first-dose coverage per continent, from each
    country's latest row that has a first-dose count and a population."""
    usable = drop_rollups(vacc).filter(
        F.col("people_vaccinated").isNotNull()
        & F.col("population").isNotNull()
        & (F.col("population") != 0)
    )
    latest = usable.groupBy("location").agg(
        F.max(F.struct("date", "continent", "people_vaccinated", "population")).alias("r")
    )
    per_continent = latest.groupBy(F.col("r.continent").alias("continent")).agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("r.people_vaccinated").alias("people_vaccinated"),
        F.sum("r.population").alias("population"),
    )
    return per_continent.withColumn(
        "first_dose_percentage", round_half_away(pct("people_vaccinated", "population"), 2)
    )


def fill_forward_vaccinations(vacc: DataFrame) -> DataFrame:
    """Each vaccination measure carried forward from the location's last
    non-NULL report on or before each row's date."""
    rows = drop_exact_copies(
        vacc.select("location", "date", "people_vaccinated", "people_fully_vaccinated")
    )
    return rows.select(
        "location",
        "date",
        last_known("people_vaccinated").alias("people_vaccinated"),
        last_known("people_fully_vaccinated").alias("people_fully_vaccinated"),
        last_known(F.when(F.col("people_vaccinated").isNotNull(), F.col("date"))).alias("as_of_date"),
    )


def last_reported_values(deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """Each location's most recent non-NULL value of every cumulative
    measure and its date. Both tables are stacked and reduced in one
    aggregation keyed on location, so no join is needed."""
    measures = ["total_cases", "total_deaths", "people_vaccinated", "people_fully_vaccinated"]
    d = deaths.select(
        "location",
        "date",
        "total_cases",
        "total_deaths",
        F.lit(None).cast("bigint").alias("people_vaccinated"),
        F.lit(None).cast("bigint").alias("people_fully_vaccinated"),
    )
    v = vacc.select(
        "location",
        "date",
        F.lit(None).cast("bigint").alias("total_cases"),
        F.lit(None).cast("bigint").alias("total_deaths"),
        "people_vaccinated",
        "people_fully_vaccinated",
    )
    stacked = d.unionByName(v)
    agg = stacked.groupBy("location").agg(
        *[
            F.max(F.when(F.col(m).isNotNull(), F.struct(F.col("date").alias("d"), F.col(m).alias("v")))).alias(m)
            for m in measures
        ]
    )
    cols = ["location"]
    for m in measures:
        cols += [F.col(f"{m}.v").alias(m), F.col(f"{m}.d").alias(f"{m}_date")]
    return agg.select(*cols)


def vaccination_before_fatality(deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """Per country and calendar quarter, first-dose coverage from the last
    report before the quarter began, beside the quarter's case fatality
    (new deaths as a percentage of new cases).

    Both tables are reduced to one row per (location, quarter) in a single
    aggregation over their union: daily flows are summed into their own
    quarter, and each quarter's last vaccination report is filed under the
    next quarter, where it is the value at the quarter's start. Rows merge
    map-side before the exchange. A country that skipped reporting for a
    quarter keeps its earlier value: a window carries it forward over the
    per-quarter rows, a few per year per country."""
    quarter = F.trunc("date", "quarter")
    flows = drop_exact_copies(
        drop_rollups(deaths).select("location", "date", "new_cases", "new_deaths")
    ).select(
        "location",
        quarter.alias("quarter_start"),
        "new_cases",
        "new_deaths",
        F.lit(None).cast("struct<date:date,people_vaccinated:bigint,population:bigint>").alias("report"),
        F.lit(True).alias("has_flows"),
    )
    reports = drop_exact_copies(
        vacc.filter(F.col("people_vaccinated").isNotNull()).select(
            "location", "date", "people_vaccinated", "population"
        )
    ).select(
        "location",
        F.add_months(quarter, 3).alias("quarter_start"),
        F.lit(None).cast("bigint").alias("new_cases"),
        F.lit(None).cast("bigint").alias("new_deaths"),
        F.struct("date", "people_vaccinated", "population").alias("report"),
        F.lit(False).alias("has_flows"),
    )
    per_quarter = flows.unionByName(reports).groupBy("location", "quarter_start").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.max("report").alias("report"),
        F.max("has_flows").alias("has_flows"),
    )
    so_far = Window.partitionBy("location").orderBy("quarter_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = per_quarter.withColumn("report", F.last("report", ignorenulls=True).over(so_far))
    return carried.filter("has_flows").select(
        "location",
        "quarter_start",
        F.col("report.date").alias("first_dose_date"),
        round_half_away(pct("report.people_vaccinated", "report.population"), 2).alias("first_dose_percentage"),
        "new_cases",
        "new_deaths",
        round_half_away(pct("new_deaths", "new_cases"), 4).alias("fatality_percentage"),
    )


def vaccination_pace(vacc: DataFrame) -> DataFrame:
    """Per continent, how many days its countries took from their first
    reported first dose to first-dose coverage of half their population.
    Countries that never got there count in ``countries`` only."""
    given = F.col("people_vaccinated") > 0
    half = (F.col("population") > 0) & (F.col("people_vaccinated") * 2 >= F.col("population"))
    countries = vacc.filter(F.col("continent").isNotNull()).groupBy("continent", "location").agg(
        F.min(F.when(given, F.col("date"))).alias("start"), F.min(F.when(half, F.col("date"))).alias("half")
    )
    pace = F.datediff("half", "start")
    return countries.groupBy("continent").agg(
        F.count("*").alias("countries"),
        F.count("start").alias("started"),
        F.count("half").alias("reached_half"),
        F.min(pace).alias("fastest_days"),
        F.median(pace).alias("median_days"),
        F.avg(pace).alias("mean_days"),
        F.max(pace).alias("slowest_days"),
    )


# --------------------------------------------------------------------------
# The same results stated in DuckDB SQL, used by the tests.
# --------------------------------------------------------------------------
_LATEST_VACC = "(SELECT DISTINCT * FROM vaccinations WHERE date = (SELECT max(date) FROM vaccinations))"

LATEST_VACCINATION_COVERAGE_SQL = f"""
SELECT location, {q.day('date')} AS date1, {q.num('people_vaccinated')} AS people_with_first_dose,
       {q.num('people_fully_vaccinated')} AS people_fully_vaccinated,
       {q.rnd(q.pct('people_vaccinated', 'population'), 2)} AS first_dose_per_population,
       {q.rnd(q.pct('people_fully_vaccinated', 'population'), 2)} AS fully_vaccinated_per_population
FROM {_LATEST_VACC}
WHERE people_vaccinated IS NOT NULL AND people_fully_vaccinated IS NOT NULL
ORDER BY {q.pct('people_vaccinated', 'population')} DESC NULLS LAST, location
"""

_COUNTRY_RATES = f"""
SELECT continent, location, {q.pct('people_vaccinated', 'population')} AS rate
FROM (SELECT DISTINCT continent, location, people_vaccinated, population FROM {_LATEST_VACC}
      WHERE continent IS NOT NULL)
WHERE {q.pct('people_vaccinated', 'population')} IS NOT NULL
"""

TOP_VACCINATED_PER_CONTINENT_SQL = f"""
SELECT continent, location, {q.rnd('rate', 2)} AS first_dose_per_population
FROM (SELECT *, row_number() OVER (PARTITION BY continent ORDER BY rate DESC, location) AS rn
      FROM ({_COUNTRY_RATES}))
WHERE rn <= 2
ORDER BY rate DESC, continent, location
"""

TOP_VACCINATED_OVERALL_SQL = f"""
SELECT continent, location, {q.rnd('rate', 2)} AS first_dose_per_population
FROM ({_COUNTRY_RATES}) ORDER BY rate DESC, location LIMIT 2
"""

TOP_VACCINATED_TABLE_SQL = f"""
SELECT continent, location, CAST({q.rnd('rate', 2)} AS DECIMAL(10,4)) AS first_dose_per_population
FROM (SELECT *, row_number() OVER (PARTITION BY continent ORDER BY rate DESC, location) AS rn
      FROM ({_COUNTRY_RATES}))
WHERE rn <= 2
"""

VACCINATION_COVERAGE_BY_CONTINENT_SQL = f"""
WITH usable AS (SELECT * FROM vaccinations WHERE continent IS NOT NULL
                AND people_vaccinated IS NOT NULL AND population IS NOT NULL AND population <> 0),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rn
                          FROM usable) WHERE rn = 1)
SELECT continent, count(*) AS countries, CAST(sum(people_vaccinated) AS BIGINT) AS people_vaccinated,
       CAST(sum(population) AS BIGINT) AS population,
       {q.rnd(q.pct('sum(people_vaccinated)', 'sum(population)'), 2)} AS first_dose_percentage
FROM latest GROUP BY continent
"""

FILL_FORWARD_VACCINATIONS_SQL = """
SELECT location, date,
       last_value(people_vaccinated IGNORE NULLS) OVER w AS people_vaccinated,
       last_value(people_fully_vaccinated IGNORE NULLS) OVER w AS people_fully_vaccinated,
       last_value(CASE WHEN people_vaccinated IS NOT NULL THEN date END IGNORE NULLS) OVER w AS as_of_date
FROM (SELECT DISTINCT location, date, people_vaccinated, people_fully_vaccinated FROM vaccinations)
WINDOW w AS (PARTITION BY location ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LAST_REPORTED_VALUES_SQL = """
WITH locs AS (SELECT location FROM deaths UNION SELECT location FROM vaccinations),
tc AS (SELECT location, arg_max(total_cases, date) AS v, max(date) AS d FROM deaths
       WHERE total_cases IS NOT NULL GROUP BY location),
td AS (SELECT location, arg_max(total_deaths, date) AS v, max(date) AS d FROM deaths
       WHERE total_deaths IS NOT NULL GROUP BY location),
pv AS (SELECT location, arg_max(people_vaccinated, date) AS v, max(date) AS d FROM vaccinations
       WHERE people_vaccinated IS NOT NULL GROUP BY location),
pf AS (SELECT location, arg_max(people_fully_vaccinated, date) AS v, max(date) AS d FROM vaccinations
       WHERE people_fully_vaccinated IS NOT NULL GROUP BY location)
SELECT l.location, tc.v AS total_cases, tc.d AS total_cases_date, td.v AS total_deaths,
       td.d AS total_deaths_date, pv.v AS people_vaccinated, pv.d AS people_vaccinated_date,
       pf.v AS people_fully_vaccinated, pf.d AS people_fully_vaccinated_date
FROM locs l LEFT JOIN tc USING (location) LEFT JOIN td USING (location)
LEFT JOIN pv USING (location) LEFT JOIN pf USING (location)
"""

VACCINATION_BEFORE_FATALITY_SQL = f"""
WITH d AS (SELECT location, CAST(date_trunc('quarter', date) AS DATE) AS quarter_start,
                  CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths
           FROM (SELECT DISTINCT location, date, new_cases, new_deaths FROM deaths
                 WHERE continent IS NOT NULL)
           GROUP BY location, quarter_start),
v AS (SELECT DISTINCT location, date, people_vaccinated, population FROM vaccinations
      WHERE people_vaccinated IS NOT NULL),
pick AS (SELECT d.*, (SELECT max(v.date) FROM v WHERE v.location = d.location
                      AND v.date < d.quarter_start) AS first_dose_date
         FROM d)
SELECT p.location, p.quarter_start, p.first_dose_date,
       {q.rnd(q.pct('v.people_vaccinated', 'v.population'), 2)} AS first_dose_percentage,
       p.new_cases, p.new_deaths,
       {q.rnd(q.pct('p.new_deaths', 'p.new_cases'), 4)} AS fatality_percentage
FROM pick p LEFT JOIN v ON v.location = p.location AND v.date = p.first_dose_date
"""

VACCINATION_PACE_SQL = """
WITH c AS (SELECT continent, location, min(date) FILTER (people_vaccinated > 0) AS start,
                  min(date) FILTER (population > 0 AND 2 * people_vaccinated >= population) AS half
           FROM vaccinations WHERE continent IS NOT NULL GROUP BY continent, location)
SELECT continent, count(*) AS countries, count(start) AS started, count(half) AS reached_half,
       CAST(min(half - start) AS INTEGER) AS fastest_days, median(half - start) AS median_days,
       avg(half - start) AS mean_days, CAST(max(half - start) AS INTEGER) AS slowest_days
FROM c GROUP BY continent
"""

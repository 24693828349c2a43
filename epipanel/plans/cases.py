"""Cases and deaths by location and continent.

Every function takes the ``deaths`` table (one row per location and day) and
returns a DataFrame. Exact copies of a row are counted once wherever a result
would otherwise change (sums, counts, windows); maxima are unaffected by
copies and skip that step. Numbers are computed and sorted as numbers and
turned into display text last; ``formatted=False`` returns the numbers and
dates themselves. Analyses that rank roll-ups such as World among the
countries leave them out with ``countries_only=True``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions import duckdb_sql as q
from epipanel.functions.expressions import (
    format_date_de,
    last_known,
    num,
    partition_total,
    pct,
    ratio,
    round_half_away,
    running_sum,
    trailing_mean,
)
from epipanel.operators.relational import (
    drop_rollups,
    drop_exact_copies,
    filter_compare,
    filter_in_list,
    filter_like,
    global_agg,
    group_count,
    group_having,
    group_max,
    group_sum,
    join_inner,
    sort_by_hidden_key,
    union_all,
    population_by_continent as _population_by_continent,
)

FLOWS = ("cases", "deaths", "tests")
BLOCK_DAYS = 32


def _places(deaths: DataFrame, countries_only: bool) -> DataFrame:
    return drop_rollups(deaths) if countries_only else deaths


def fatality_timeline(deaths: DataFrame, pattern: str = "uru%", formatted: bool = True) -> DataFrame:
    """Daily case fatality and deaths per population for the locations whose
    lower-cased name matches ``pattern`` (SQL LIKE), ordered by date."""
    rows = drop_exact_copies(
        filter_like(deaths, "location", pattern).select(
            "location", "date", "population", "total_cases", "total_deaths"
        )
    )
    return sort_by_hidden_key(
        rows,
        ["date", "location"],
        "location",
        format_date_de("date", formatted).alias("date1"),
        num("total_cases", formatted).alias("total_cases"),
        num("total_deaths", formatted).alias("total_deaths"),
        round_half_away(pct("total_deaths", "total_cases"), 4).alias("death_percentage"),
        round_half_away(pct("total_deaths", "population"), 4).alias("death_percentage_in_pop"),
    )


def _high_fatality_keys(
    deaths: DataFrame, min_cases: int, min_pct: float
) -> DataFrame:
    """(location, date, m) where total_cases > min_cases and m, the greatest
    fatality among the key's rows, is over min_pct (before rounding)."""
    rows = filter_compare(deaths, F.col("total_cases") > F.lit(min_cases)).select(
        "location", "date", pct("total_deaths", "total_cases").alias("fatality")
    )
    keys = group_having(
        rows, ["location", "date"], F.max("fatality"), lambda m: m > F.lit(float(min_pct))
    )
    return keys.withColumnRenamed("value", "m")


def high_fatality_days(
    deaths: DataFrame,
    min_cases: int = 100,
    min_pct: float = 20,
    countries_only: bool = False,
    formatted: bool = True,
) -> DataFrame:
    """Location-days with more than ``min_cases`` cumulative cases where
    cumulative deaths exceed ``min_pct`` percent of them. Roll-ups stay."""
    keys = _high_fatality_keys(_places(deaths, countries_only), min_cases, min_pct)
    return keys.orderBy(F.col("m").desc(), "location", "date").select(
        "location",
        format_date_de("date", formatted).alias("date1"),
        round_half_away("m", 2).alias("max_death_percentage"),
    )


def high_fatality_day_counts(
    deaths: DataFrame, min_cases: int = 100, min_pct: float = 20, countries_only: bool = False
) -> DataFrame:
    """Number of high-fatality days per location. Copies of a location-day
    are merged map-side before the first exchange."""
    keys = _high_fatality_keys(_places(deaths, countries_only), min_cases, min_pct)
    counts = group_count(keys, ["location"], "date", "number_of_days")
    return counts.orderBy(F.col("number_of_days").desc(), "location")


def infection_rate_ranking(deaths: DataFrame, countries_only: bool = False) -> DataFrame:
    """Peak share of the population ever infected, per location (roll-ups
    included). It is the peak, not the last value."""
    peaks = group_max(_places(deaths, countries_only), ["location"], ratio("total_cases", "population"), "peak")
    out = peaks.select(
        "location", round_half_away(F.col("peak") * F.lit(100.0), 2).alias("cases_per_population")
    )
    return out.orderBy(F.col("cases_per_population").desc_nulls_last(), "location")


def death_count_ranking(deaths: DataFrame, formatted: bool = True) -> DataFrame:
    """Countries by their highest cumulative death count, sorted as numbers."""
    peaks = group_max(drop_rollups(deaths), ["location"], "total_deaths", "m")
    return sort_by_hidden_key(
        peaks, [F.col("m").desc_nulls_last(), "location"], "location", num("m", formatted).alias("total_deaths")
    )


def death_rate_ranking(deaths: DataFrame) -> DataFrame:
    """Countries by their peak cumulative deaths per population."""
    peaks = group_max(drop_rollups(deaths), ["location"], pct("total_deaths", "population"), "m")
    return sort_by_hidden_key(
        peaks,
        [F.col("m").desc_nulls_last(), "location"],
        "location",
        round_half_away("m", 2).alias("death_per_population"),
    )


def population_by_continent(deaths: DataFrame) -> DataFrame:
    """Total population per continent from its distinct country populations."""
    return _population_by_continent(deaths)


def continent_summary(deaths: DataFrame, denominator: str = "row_sum", formatted: bool = True) -> DataFrame:
    """Population and summed daily cases, deaths and tests per continent.

    ``denominator="row_sum"`` divides by the continent population times the
    continent's row count, which is what summing the population after joining
    it to every daily row gives; ``"population"`` divides by the population
    itself and yields the true per-head share.
    """
    if denominator not in ("row_sum", "population"):
        raise ValueError("denominator must be 'row_sum' or 'population'")
    rows = drop_exact_copies(
        drop_rollups(deaths).select("location", "continent", "date", "population", *[f"new_{x}" for x in FLOWS])
    )
    flows = rows.groupBy("continent").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f"new_{x}").alias(f"s_{x}") for x in FLOWS],
    )
    # Both sides hold one row per continent; adaptive execution broadcasts
    # whichever is small at run time.
    joined = join_inner(flows, _population_by_continent(rows), "continent")
    den = (
        F.col("total_population").cast("double") * F.col("n")
        if denominator == "row_sum"
        else F.col("total_population")
    )
    cols = ["continent", num("total_population", formatted).alias("total_population")]
    for x in FLOWS:
        cols += [
            num(f"s_{x}", formatted).alias(f"total_{x}"),
            round_half_away(pct(f"s_{x}", den), 4).alias(f"{x}_percentage"),
        ]
    return joined.orderBy("continent").select(*cols)


def continent_deaths_with_total(deaths: DataFrame, formatted: bool = True) -> DataFrame:
    """Summed daily deaths per continent plus a 'Total' row. Roll-ups are
    left out so they are not counted twice. The total is summed from the
    per-continent sums, so the daily rows are read once."""
    rows = drop_exact_copies(drop_rollups(deaths).select("location", "continent", "date", "new_deaths"))
    per_continent = group_sum(rows, ["continent"], "new_deaths")
    total = global_agg(per_continent, F.sum("new_deaths").alias("new_deaths")).select(
        F.lit("Total").alias("continent"), "new_deaths"
    )
    return union_all(per_continent, total).select("continent", num("new_deaths", formatted).alias("total_deaths"))


def _running_case_totals(deaths: DataFrame, locations: Iterable[str] | None) -> DataFrame:
    """Rows freed of copies with the running and whole-history case totals
    of their location."""
    rows = deaths if locations is None else filter_in_list(deaths, "location", locations)
    rows = drop_exact_copies(rows.select("continent", "location", "date", "population", "new_cases"))
    return rows.select("*", running_sum("new_cases").alias("running"), partition_total("new_cases").alias("whole"))


def cumulative_cases(
    deaths: DataFrame, locations: Iterable[str] | None = None, formatted: bool = True
) -> DataFrame:
    """Daily cases with running and whole-history totals per location,
    ordered by location and date. ``locations`` limits the output to those
    exact names; by default every location is reported."""
    rows = _running_case_totals(deaths, locations)
    return rows.orderBy("location", "date").select(
        "continent",
        "location",
        format_date_de("date", formatted).alias("date1"),
        num("new_cases", formatted).alias("daily_cases"),
        num("running", formatted).alias("cases_accumulated_by_country"),
        num("whole", formatted).alias("total_cases_by_country"),
    )


def cumulative_cases_per_population(
    deaths: DataFrame, locations: Iterable[str] | None = None, formatted: bool = True
) -> DataFrame:
    """Running case totals per location as a percentage of its population.
    The population is carried on the same row, so no self-join is needed."""
    rows = _running_case_totals(deaths, locations)
    return rows.select(
        "location",
        format_date_de("date", formatted).alias("date1"),
        num("new_cases", formatted).alias("daily_cases"),
        F.col("running").alias("cases_accumulated_by_country"),
        round_half_away(pct("running", "population"), 4).alias("cases_per_population"),
    )


def continent_daily_totals(deaths: DataFrame) -> DataFrame:
    """Daily new cases, deaths and tests summed over each continent's
    countries, with the number of countries reporting cases that day."""
    rows = drop_exact_copies(
        drop_rollups(deaths).select("location", "continent", "date", *[f"new_{x}" for x in FLOWS])
    )
    return rows.groupBy("continent", "date").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.sum("new_tests").alias("new_tests"),
        F.count("new_cases").alias("reporting_locations"),
    )


def week_start(c: str = "date"):
    """The Monday on or before a date."""
    d = F.col(c)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def weekly_location_totals(deaths: DataFrame) -> DataFrame:
    """Daily flows of each location summed into Monday-to-Sunday weeks."""
    rows = drop_exact_copies(deaths.select("location", "date", *[f"new_{x}" for x in FLOWS]))
    return (
        rows.withColumn("week_start", week_start("date"))
        .groupBy("location", "week_start")
        .agg(
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
            F.sum("new_tests").alias("new_tests"),
            F.count(F.lit(1)).alias("days_reported"),
        )
    )


def rolling_7day_cases(deaths: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of daily cases and deaths over the location's rows dated
    within the last ``days`` days. Missing days are not counted as zero."""
    rows = drop_exact_copies(deaths.select("location", "date", "new_cases", "new_deaths"))
    return rows.select(
        "location",
        "date",
        trailing_mean("new_cases", days).alias("new_cases_7day"),
        trailing_mean("new_deaths", days).alias("new_deaths_7day"),
    )


def negative_corrections(deaths: DataFrame) -> DataFrame:
    """Daily rows with a negative flow, which mark data corrections. The
    condition is pushed into the Parquet scan."""
    cond = (F.col("new_cases") < 0) | (F.col("new_deaths") < 0) | (F.col("new_tests") < 0)
    rows = deaths.filter(cond).select(
        "location", "continent", "date", "new_cases", "new_deaths", "new_tests"
    )
    return drop_exact_copies(rows)


def cumulative_consistency_check(deaths: DataFrame) -> DataFrame:
    """Rows whose cumulative total differs from the previous reported total
    plus the daily flows since that row.

    With C(t) the running sum of non-NULL daily values up to row t, and p the
    latest earlier row with a total, the expected total is
    total(p) + C(t) - C(p) (0 for both when there is no such row).
    """
    measures = {"cases": ("total_cases", "new_cases"), "deaths": ("total_deaths", "new_deaths")}
    rows = drop_exact_copies(
        deaths.select("location", "date", "total_cases", "new_cases", "total_deaths", "new_deaths")
    )
    rows = rows.select(
        "*", *[running_sum(F.coalesce(flow, F.lit(0))).alias(f"c_{name}") for name, (total, flow) in measures.items()]
    )
    earlier = []
    for name, (total, flow) in measures.items():
        reported = F.when(F.col(total).isNotNull(), F.col(f"c_{name}"))
        earlier.append(last_known(total, strictly_before=True).alias(f"prev_total_{name}"))
        earlier.append(last_known(reported, strictly_before=True).alias(f"prev_c_{name}"))
    rows = rows.select("*", *earlier)
    checks = []
    for name, (total, flow) in measures.items():
        expected = (
            F.coalesce(F.col(f"prev_total_{name}"), F.lit(0))
            + F.col(f"c_{name}")
            - F.coalesce(F.col(f"prev_c_{name}"), F.lit(0))
        )
        checks.append(
            F.struct(
                F.lit(name).alias("measure"),
                F.col(total).alias("reported_total"),
                expected.cast("bigint").alias("expected_total"),
            )
        )
    exploded = rows.select("location", "date", F.inline(F.array(*checks)))
    return exploded.filter(
        F.col("reported_total").isNotNull() & (F.col("reported_total") != F.col("expected_total"))
    )


def country_outcome_profile(deaths: DataFrame) -> DataFrame:
    """One summary row per country: totals and fatality on its last row,
    peak daily cases with the earliest date reaching it, and the first date
    with a case. One aggregation keyed on location over
    rows already freed of copies."""
    rows = drop_exact_copies(drop_rollups(deaths))
    last = F.max(F.struct("date", "continent", "total_cases", "total_deaths"))
    peak = F.max(
        F.when(
            F.col("new_cases").isNotNull(),
            F.struct(F.col("new_cases").alias("v"), (-F.unix_date("date")).alias("neg_day")),
        )
    )
    agg = rows.groupBy("location").agg(
        last.alias("last"),
        peak.alias("peak"),
        F.min(F.when(F.col("total_cases") > 0, F.col("date"))).alias("first_case_date"),
    )
    return agg.select(
        "location",
        F.col("last.continent").alias("continent"),
        F.col("last.date").alias("last_date"),
        F.col("last.total_cases").alias("total_cases"),
        F.col("last.total_deaths").alias("total_deaths"),
        round_half_away(pct("last.total_deaths", "last.total_cases"), 4).alias("fatality_percentage"),
        F.col("peak.v").alias("peak_new_cases"),
        F.date_from_unix_date(-F.col("peak.neg_day")).alias("peak_date"),
        "first_case_date",
    )


def weekly_test_positivity(deaths: DataFrame) -> DataFrame:
    """Per location and Monday week, the share of tests that were positive:
    new cases divided by new tests over the days that report a test count.
    A high share points to under-testing. Days without a test count are left
    out of both sums (the filter reaches the Parquet scan); the share is NULL
    when the week's tests sum to zero."""
    rows = drop_exact_copies(
        deaths.filter(F.col("new_tests").isNotNull()).select("location", "date", "new_cases", "new_tests")
    )
    weekly = rows.groupBy("location", week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("tested_days"),
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_tests").alias("new_tests"),
    )
    return weekly.withColumn(
        "positivity_percentage", round_half_away(pct("new_cases", "new_tests"), 4)
    )


def continent_latest_totals(deaths: DataFrame) -> DataFrame:
    """Per continent, the sum of each country's most recent reported total
    cases and deaths, with the population of those countries and per-head
    and fatality percentages.

    Each country contributes its last non-NULL value of each measure (and
    the continent of its last row), so countries that stopped reporting
    still count. Both aggregations merge rows map-side: the per-country
    maxima of (date, value) pairs and the per-continent sums."""
    rows = drop_exact_copies(
        drop_rollups(deaths).select(
            "location", "continent", "date", "population", "total_cases", "total_deaths"
        )
    )

    def last_of(c: str):
        return F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("date").alias("d"), F.col(c).alias("v"))))["v"]

    per_country = rows.groupBy("location").agg(
        last_of("continent").alias("continent"),
        last_of("population").alias("population"),
        last_of("total_cases").alias("total_cases"),
        last_of("total_deaths").alias("total_deaths"),
    )
    per_continent = per_country.groupBy("continent").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("population").alias("population"),
        F.sum("total_cases").alias("total_cases"),
        F.sum("total_deaths").alias("total_deaths"),
    )
    return per_continent.select(
        "continent",
        "countries",
        "population",
        "total_cases",
        "total_deaths",
        round_half_away(pct("total_cases", "population"), 4).alias("cases_per_population"),
        round_half_away(pct("total_deaths", "population"), 4).alias("deaths_per_population"),
        round_half_away(pct("total_deaths", "total_cases"), 4).alias("fatality_percentage"),
    )


def case_doubling_time(deaths: DataFrame) -> DataFrame:
    """For every location and day with cases, the latest earlier day whose
    total was at or below half of that day's, and how many days ago it was.

    A location has one total per calendar day. Its history is cut into blocks
    of days, each with its smallest total, so a day looks for the last block that holds
    such a total and searches only that. Repeated rows count once."""
    totals = deaths.filter(F.col("total_cases").isNotNull()).groupBy("location", "date").agg(F.max("total_cases").alias("total_cases"))
    days = totals.withColumn("block", F.floor(F.unix_date("date") / BLOCK_DAYS))
    blocks = days.groupBy("location", "block").agg(
        F.min("total_cases").alias("least"), F.array_sort(F.collect_list(F.struct("date", "total_cases"))).alias("days")
    )
    earlier = Window.partitionBy("location").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    known = blocks.withColumn("earlier", F.collect_list(F.struct("block", "least")).over(earlier))

    def fits(total: str) -> Callable[[Column], Column]:
        return lambda x: x[total] * 2 <= F.col("day.total_cases")

    # The own block first; if no earlier day of it fits, the last earlier block that has one.
    each = known.select("location", "earlier", "days", F.posexplode("days").alias("at", "day")).filter("day.total_cases > 0")
    own = F.try_element_at(F.filter(F.slice("days", 1, F.col("at")), fits("total_cases")), F.lit(-1))["date"]
    last = F.try_element_at(F.filter("earlier", fits("least")), F.lit(-1))["block"]
    asked = each.select("location", "day", own.alias("own_date"), F.when(own.isNull(), last).alias("block"))
    found = asked.join(blocks.select("location", "block", "days"), ["location", "block"], "left")
    there = F.try_element_at(F.filter("days", fits("total_cases")), F.lit(-1))["date"]
    dated = found.select("location", "day.date", "day.total_cases", F.coalesce("own_date", there).alias("half_date"))
    return dated.withColumn("doubling_days", F.datediff("date", "half_date"))


# --------------------------------------------------------------------------
# The same results stated in DuckDB SQL over tables registered under their
# own names; the tests compare each analysis above with its statement.
# --------------------------------------------------------------------------

FATALITY_TIMELINE_SQL = f"""
SELECT location, {q.day('date')} AS date1, {q.num('total_cases')} AS total_cases,
       {q.num('total_deaths')} AS total_deaths,
       {q.rnd(q.pct('total_deaths', 'total_cases'), 4)} AS death_percentage,
       {q.rnd(q.pct('total_deaths', 'population'), 4)} AS death_percentage_in_pop
FROM (SELECT DISTINCT * FROM deaths WHERE lower(location) LIKE 'uru%')
ORDER BY date, location
"""

_HIGH_FATALITY_KEYS = f"""
SELECT location, date, max({q.pct('total_deaths', 'total_cases')}) AS m
FROM deaths WHERE total_cases > 100
GROUP BY location, date
HAVING max({q.pct('total_deaths', 'total_cases')}) > 20
"""

HIGH_FATALITY_DAYS_SQL = f"""
SELECT location, {q.day('date')} AS date1, {q.rnd('m', 2)} AS max_death_percentage
FROM ({_HIGH_FATALITY_KEYS}) ORDER BY m DESC, location, date
"""

HIGH_FATALITY_DAY_COUNTS_SQL = f"""
SELECT location, count(DISTINCT date) AS number_of_days
FROM ({_HIGH_FATALITY_KEYS}) GROUP BY location ORDER BY number_of_days DESC, location
"""

INFECTION_RATE_RANKING_SQL = f"""
SELECT location, {q.rnd('1e2 * max(' + q.ratio('total_cases', 'population') + ')', 2)} AS cases_per_population
FROM deaths GROUP BY location ORDER BY cases_per_population DESC NULLS LAST, location
"""

DEATH_COUNT_RANKING_SQL = f"""
SELECT location, {q.num('m')} AS total_deaths
FROM (SELECT location, max(total_deaths) AS m FROM deaths
      WHERE continent IS NOT NULL GROUP BY location)
ORDER BY m DESC NULLS LAST, location
"""

DEATH_RATE_RANKING_SQL = f"""
SELECT location, {q.rnd('m', 2)} AS death_per_population
FROM (SELECT location, max({q.pct('total_deaths', 'population')}) AS m FROM deaths
      WHERE continent IS NOT NULL GROUP BY location)
ORDER BY m DESC NULLS LAST, location
"""

POPULATION_BY_CONTINENT_SQL = """
SELECT continent, CAST(sum(population) AS BIGINT) AS total_population
FROM (SELECT DISTINCT location, continent, population FROM deaths WHERE continent IS NOT NULL)
GROUP BY continent
"""

CONTINENT_SUMMARY_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM deaths WHERE continent IS NOT NULL),
pop AS (SELECT continent, sum(population) AS p
        FROM (SELECT DISTINCT location, continent, population FROM rows) GROUP BY continent),
flows AS (SELECT continent, count(*) AS n, sum(new_cases) AS s_cases,
                 sum(new_deaths) AS s_deaths, sum(new_tests) AS s_tests
          FROM rows GROUP BY continent)
SELECT f.continent, {q.num('p.p')} AS total_population,
       {q.num('s_cases')} AS total_cases, {q.rnd(q.pct('s_cases', 'CAST(p.p AS DOUBLE) * n'), 4)} AS cases_percentage,
       {q.num('s_deaths')} AS total_deaths, {q.rnd(q.pct('s_deaths', 'CAST(p.p AS DOUBLE) * n'), 4)} AS deaths_percentage,
       {q.num('s_tests')} AS total_tests, {q.rnd(q.pct('s_tests', 'CAST(p.p AS DOUBLE) * n'), 4)} AS tests_percentage
FROM flows f JOIN pop p ON p.continent = f.continent
ORDER BY f.continent
"""

CONTINENT_DEATHS_WITH_TOTAL_SQL = f"""
WITH rows AS (SELECT DISTINCT location, continent, date, new_deaths FROM deaths
              WHERE continent IS NOT NULL)
SELECT continent, {q.num('s')} AS total_deaths
FROM (SELECT continent, sum(new_deaths) AS s FROM rows GROUP BY continent
      UNION ALL SELECT 'Total', sum(new_deaths) FROM rows)
"""

CUMULATIVE_CASES_SQL = f"""
SELECT continent, location, {q.day('date')} AS date1, {q.num('new_cases')} AS daily_cases,
       {q.num('running')} AS cases_accumulated_by_country, {q.num('whole')} AS total_cases_by_country
FROM (SELECT *, sum(new_cases) OVER (PARTITION BY location ORDER BY date) AS running,
             sum(new_cases) OVER (PARTITION BY location) AS whole
      FROM (SELECT DISTINCT * FROM deaths))
ORDER BY location, date
"""

CUMULATIVE_CASES_PER_POPULATION_SQL = f"""
SELECT location, {q.day('date')} AS date1, {q.num('new_cases')} AS daily_cases,
       CAST(running AS BIGINT) AS cases_accumulated_by_country,
       {q.rnd(q.pct('running', 'population'), 4)} AS cases_per_population
FROM (SELECT *, sum(new_cases) OVER (PARTITION BY location ORDER BY date) AS running
      FROM (SELECT DISTINCT * FROM deaths))
"""

CONTINENT_DAILY_TOTALS_SQL = """
SELECT continent, date, CAST(sum(new_cases) AS BIGINT) AS new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths, CAST(sum(new_tests) AS BIGINT) AS new_tests,
       count(new_cases) AS reporting_locations
FROM (SELECT DISTINCT * FROM deaths WHERE continent IS NOT NULL)
GROUP BY continent, date
"""

WEEKLY_LOCATION_TOTALS_SQL = """
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       CAST(sum(new_tests) AS BIGINT) AS new_tests, count(*) AS days_reported
FROM (SELECT DISTINCT * FROM deaths)
GROUP BY location, week_start
"""

ROLLING_7DAY_CASES_SQL = """
SELECT location, date,
       avg(new_cases) OVER w AS new_cases_7day, avg(new_deaths) OVER w AS new_deaths_7day
FROM (SELECT DISTINCT location, date, new_cases, new_deaths FROM deaths)
WINDOW w AS (PARTITION BY location ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

NEGATIVE_CORRECTIONS_SQL = """
SELECT DISTINCT location, continent, date, new_cases, new_deaths, new_tests
FROM deaths WHERE new_cases < 0 OR new_deaths < 0 OR new_tests < 0
"""

CUMULATIVE_CONSISTENCY_CHECK_SQL = """
WITH rows AS (SELECT DISTINCT location, date, total_cases, new_cases, total_deaths, new_deaths
              FROM deaths),
m AS (SELECT location, date, 'cases' AS measure, total_cases AS total, new_cases AS flow FROM rows
      UNION ALL
      SELECT location, date, 'deaths', total_deaths, new_deaths FROM rows)
SELECT a.location, a.date, a.measure, a.total AS reported_total,
       CAST(coalesce((SELECT b.total FROM m b
                      WHERE b.location = a.location AND b.measure = a.measure
                        AND b.date < a.date AND b.total IS NOT NULL
                      ORDER BY b.date DESC LIMIT 1), 0)
            + coalesce((SELECT sum(c.flow) FROM m c
                        WHERE c.location = a.location AND c.measure = a.measure
                          AND c.date <= a.date
                          AND c.date > coalesce((SELECT max(b.date) FROM m b
                                                 WHERE b.location = a.location
                                                   AND b.measure = a.measure
                                                   AND b.date < a.date AND b.total IS NOT NULL),
                                                DATE '0001-01-01')), 0) AS BIGINT) AS expected_total
FROM m a
WHERE a.total IS NOT NULL AND a.total <> expected_total
"""

COUNTRY_OUTCOME_PROFILE_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM deaths WHERE continent IS NOT NULL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rn
                        FROM rows) WHERE rn = 1),
peak AS (SELECT location, max(new_cases) AS peak_new_cases FROM rows GROUP BY location),
peak_day AS (SELECT r.location, min(r.date) AS peak_date FROM rows r JOIN peak p
             ON p.location = r.location AND r.new_cases = p.peak_new_cases GROUP BY r.location),
first_case AS (SELECT location, min(date) AS first_case_date FROM rows WHERE total_cases > 0
               GROUP BY location)
SELECT l.location, l.continent, l.date AS last_date, l.total_cases, l.total_deaths,
       {q.rnd(q.pct('l.total_deaths', 'l.total_cases'), 4)} AS fatality_percentage,
       p.peak_new_cases, pd.peak_date, f.first_case_date
FROM last l JOIN peak p ON p.location = l.location
LEFT JOIN peak_day pd ON pd.location = l.location
LEFT JOIN first_case f ON f.location = l.location
"""

WEEKLY_TEST_POSITIVITY_SQL = f"""
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS tested_days,
       CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_tests) AS BIGINT) AS new_tests,
       {q.rnd(q.pct('sum(new_cases)', 'sum(new_tests)'), 4)} AS positivity_percentage
FROM (SELECT DISTINCT location, date, new_cases, new_tests FROM deaths WHERE new_tests IS NOT NULL)
GROUP BY location, week_start
"""

CONTINENT_LATEST_TOTALS_SQL = f"""
WITH rows AS (SELECT DISTINCT location, continent, date, population, total_cases, total_deaths
              FROM deaths WHERE continent IS NOT NULL),
per_country AS (
    SELECT location,
           arg_max(continent, date) AS continent,
           arg_max(population, date) FILTER (WHERE population IS NOT NULL) AS population,
           arg_max(total_cases, date) FILTER (WHERE total_cases IS NOT NULL) AS total_cases,
           arg_max(total_deaths, date) FILTER (WHERE total_deaths IS NOT NULL) AS total_deaths
    FROM rows GROUP BY location)
SELECT continent, count(*) AS countries, CAST(sum(population) AS BIGINT) AS population,
       CAST(sum(total_cases) AS BIGINT) AS total_cases, CAST(sum(total_deaths) AS BIGINT) AS total_deaths,
       {q.rnd(q.pct('sum(total_cases)', 'sum(population)'), 4)} AS cases_per_population,
       {q.rnd(q.pct('sum(total_deaths)', 'sum(population)'), 4)} AS deaths_per_population,
       {q.rnd(q.pct('sum(total_deaths)', 'sum(total_cases)'), 4)} AS fatality_percentage
FROM per_country GROUP BY continent
"""

CASE_DOUBLING_TIME_SQL = """
WITH d AS (SELECT DISTINCT location, date, total_cases FROM deaths WHERE total_cases IS NOT NULL)
SELECT a.location, a.date, a.total_cases, max(b.date) AS half_date,
       CAST(a.date - max(b.date) AS INTEGER) AS doubling_days
FROM d a LEFT JOIN d b ON b.location = a.location AND b.date < a.date AND 2 * b.total_cases <= a.total_cases
WHERE a.total_cases > 0 GROUP BY a.location, a.date, a.total_cases
"""

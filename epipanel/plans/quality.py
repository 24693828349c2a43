"""Data-quality checks over the daily tables and the report stream.

These answer "can the latest-date analyses be trusted?": which locations
went stale, which keys are duplicated (and whether the copies agree), what
each location's reference attributes are, and where the national panel
disagrees with its regional reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.functions.expressions import pct
from epipanel.operators.relational import drop_exact_copies, drop_rollups, latest_date, union_all
from epipanel.operators.reports import daily_flows
from epipanel.sources.feed import FEED_VALUE_HISTORY_SQL, feed_value_history
from epipanel.sources.session_tables import work_dir

HORIZON_DAYS = (1, 7, 28)


def stale_locations(deaths: DataFrame, vacc: DataFrame, socio: DataFrame) -> DataFrame:
    """Locations whose last row in a table is older than that table's latest
    date, with how many days behind they are."""
    parts = []
    for name, table in (("deaths", deaths), ("vaccinations", vacc), ("socioeconomics", socio)):
        last = table.groupBy("location").agg(F.max("date").alias("last_date"))
        newest = latest_date(table)
        parts.append(
            last.filter(F.col("last_date") < newest).select(
                F.lit(name).alias("table_name"),
                "location",
                "last_date",
                F.datediff(newest, F.col("last_date")).alias("days_behind"),
            )
        )
    return union_all(*parts)


def rows_of_months_with_repeats(table: DataFrame) -> DataFrame:
    """The rows of every month in which a location has more rows than days.

    A key that occurs more than once always lies in such a month. Telling
    them takes one count and one bit per day for each location and month, far
    less memory than a group for every row. A missing date counts as one day
    of a month of its own."""
    month = F.trunc("date", "month")
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("date"))
    days = F.coalesce(F.bit_count(F.bit_or(day_bit)), F.lit(1))
    repeats = (
        table.groupBy(F.col("location").alias("place"), month.alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), days.alias("days"))
        .filter(F.col("n") > F.col("days"))
    )
    same_month = F.col("location").eqNullSafe(F.col("place")) & month.eqNullSafe(F.col("month"))
    return table.join(repeats, same_month, "left_semi")


def duplicate_keys(table: DataFrame, table_name: str) -> DataFrame:
    """Keys of one table that occur more than once, with the number of rows
    (copies) and of distinct whole rows (versions). Whole rows are compared
    only in months that hold a repeated key. Their copies are counted before
    rows are exchanged by version, so many copies of a row travel as one."""
    cols = table.columns
    per_version = rows_of_months_with_repeats(table).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_version.groupBy("location", "date").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.filter(F.col("copies") >= 2).select(
        F.lit(table_name).alias("table_name"), "location", "date", "copies", "versions"
    )


def validate_panel_keys(
    deaths: DataFrame, vacc: DataFrame, socio: DataFrame, fail_on_conflict: bool = True
) -> DataFrame:
    """Keys that occur more than once in the typed daily tables.

    With ``fail_on_conflict`` the run fails when any key holds more than one
    distinct row. The test is part of the plan and needs no run of its own."""
    result = union_all(
        duplicate_keys(deaths, "deaths"),
        duplicate_keys(vacc, "vaccinations"),
        duplicate_keys(socio, "socioeconomics"),
    )
    if fail_on_conflict:
        key = F.concat_ws(" ", "table_name", "location", "date")
        agrees = F.assert_true(F.col("versions") == 1, F.concat(F.lit("rows disagree for the key "), key))
        result = result.filter(agrees.isNull())
    return result


def location_dimension(deaths: DataFrame, socio: DataFrame) -> DataFrame:
    """One row per location of deaths or socioeconomics: its continent
    (deaths first), latest non-NULL population in deaths, the number of
    distinct populations in both tables, and its reporting span in deaths.
    Both tables are stacked and reduced by one aggregation on location."""
    cols = ["location", "continent", "date", "population"]
    stacked = deaths.select(*cols, F.lit(True).alias("in_deaths")).unionByName(
        socio.select(*cols, F.lit(False).alias("in_deaths"))
    )
    from_deaths = F.col("in_deaths")
    agg = stacked.groupBy("location").agg(
        F.max(F.when(from_deaths, F.col("continent"))).alias("d_continent"),
        F.max(F.when(~from_deaths, F.col("continent"))).alias("s_continent"),
        F.max(
            F.when(from_deaths & F.col("population").isNotNull(), F.struct("date", "population"))
        ).alias("latest_population"),
        F.count_distinct("population").alias("population_variants"),
        F.min(F.when(from_deaths, F.col("date"))).alias("first_date"),
        F.max(F.when(from_deaths, F.col("date"))).alias("last_date"),
    )
    return agg.select(
        "location",
        F.coalesce("d_continent", "s_continent").alias("continent"),
        F.col("latest_population.population").alias("population"),
        "population_variants",
        "first_date",
        "last_date",
    )


def reports_vs_panel_reconciliation(deaths: DataFrame, reports: DataFrame) -> DataFrame:
    """Location-days present in both the panel and the regional reports
    where the panel's new cases or deaths differ from the report sums (a
    NULL panel value differs from any number)."""
    sums = daily_flows(reports).select(
        "location",
        "date",
        F.col("new_cases").alias("report_new_cases"),
        F.col("new_deaths").alias("report_new_deaths"),
    )
    panel = drop_exact_copies(
        deaths.select(
            "location",
            "date",
            F.col("new_cases").alias("panel_new_cases"),
            F.col("new_deaths").alias("panel_new_deaths"),
        )
    )
    joined = panel.join(sums, ["location", "date"], "inner")
    differs = ~F.col("panel_new_cases").eqNullSafe(F.col("report_new_cases")) | ~F.col(
        "panel_new_deaths"
    ).eqNullSafe(F.col("report_new_deaths"))
    return joined.filter(differs).select(
        "location", "date", "panel_new_cases", "report_new_cases", "panel_new_deaths", "report_new_deaths"
    )


def region_revision_latency(reports: DataFrame) -> DataFrame:
    """Per region, the distribution of hours between the first report of a
    day and its final revision, over the days that were revised. A region's
    reports are reduced to its days in every map task first."""
    sent = F.struct("revision", "reported_at")
    days = reports.groupBy("location", "region", "date").agg(F.min(sent).alias("first"), F.max(sent).alias("final"))
    revised = F.col("first.revision") != F.col("final.revision")
    micros = F.timestamp_diff("MICROSECOND", F.col("first.reported_at"), F.col("final.reported_at"))
    hours = days.withColumn("hours", F.when(revised, micros / F.lit(3_600_000_000.0)))
    return hours.groupBy("location", "region").agg(
        F.count("*").alias("days"),
        F.count("hours").alias("revised_days"),
        F.min("hours").alias("min_hours"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hours)").alias("median_hours"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY hours)").alias("p90_hours"),
        F.max("hours").alias("max_hours"),
    )


def rollup_reconciliation(deaths: DataFrame) -> DataFrame:
    """The days on which the World's or a continent's own row disagrees with
    the sum of its countries. A missing row or sum disagrees with any number."""
    rows = drop_exact_copies(deaths.select("location", "continent", "date", "new_cases", "new_deaths"))
    countries = drop_rollups(rows)
    # One sum per continent and one over all of them, from a single pass.
    sums = countries.groupingSets([["date", "continent"], ["date"]], "date", "continent").agg(
        F.coalesce("continent", F.lit("World")).alias("location"), F.count("*").alias("countries"),
        F.sum("new_cases").alias("summed_cases"), F.sum("new_deaths").alias("summed_deaths"),
    ).drop("continent")
    reported = rows.filter("continent IS NULL").select(
        "location", "date", F.col("new_cases").alias("reported_cases"), F.col("new_deaths").alias("reported_deaths")
    )
    continents = countries.select(F.col("continent").alias("location")).distinct()
    known = reported.join(continents, "location", "left_semi").union(reported.filter("location = 'World'"))
    both = known.join(sums.join(known.select("location").distinct(), "location", "left_semi"), ["location", "date"], "full")
    return both.filter("NOT (reported_cases <=> summed_cases AND reported_deaths <=> summed_deaths)").select(
        "location", "date", F.coalesce("countries", F.lit(0)).alias("countries"),
        "reported_cases", "summed_cases", "reported_deaths", "summed_deaths",
    )


def revision_error_by_horizon(wide: DataFrame) -> DataFrame:
    """How far the figures published 1, 7 and 28 days after a date were from
    their final values, per location and measure.

    The versions of a figure are merged into its final value and those known at
    each horizon in one aggregation, so nothing is joined. Dates whose
    horizon lies after the last delivery, or without a final value, don't count."""
    work_dir(wide.sparkSession)
    versions = feed_value_history(wide).checkpoint()
    value = F.struct("version", "value")

    def cut_off(days: int) -> Column:
        return F.date_add("date", days + 1).cast("timestamp")

    figures = versions.groupBy("location", "measure", "date").agg(
        F.max(value)["value"].alias("final"),
        *[F.max(F.when(F.col("valid_from") < cut_off(days), value))["value"].alias(f"after_{days}") for days in HORIZON_DAYS],
    ).filter("final IS NOT NULL")
    horizons = F.array(*[
        F.struct(F.lit(days).alias("horizon"), F.col(f"after_{days}").alias("published"), cut_off(days).alias("cut_off")) for days in HORIZON_DAYS
    ])
    counted = figures.select("location", "measure", "final", F.inline(horizons)).filter(F.col("cut_off") <= latest_date(versions, "valid_from"))
    error = F.col("published") - F.col("final")
    size = F.sum(F.when(F.col("published").isNotNull(), F.abs("final")))
    return counted.groupBy("location", "measure", "horizon").agg(
        F.count("*").alias("dates"), F.count_if(F.col("published").isNull()).alias("missing"), F.count_if(error != 0).alias("revised"),
        pct(F.sum(error), size).alias("bias_percentage"), pct(F.sum(F.abs(error)), size).alias("error_percentage"),
    )


# --------------------------------------------------------------------------
# The same results stated in DuckDB SQL, used by the tests.
# --------------------------------------------------------------------------
STALE_LOCATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, location, max(date) AS last_date,
       CAST((SELECT max(date) FROM {t}) - max(date) AS INTEGER) AS days_behind
FROM {t} GROUP BY location HAVING max(date) < (SELECT max(date) FROM {t})"""
    for t in ("deaths", "vaccinations", "socioeconomics")
)

VALIDATE_PANEL_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, location, date, count(*) AS copies,
       count(DISTINCT {t}) AS versions
FROM {t} GROUP BY location, date HAVING count(*) >= 2"""
    for t in ("deaths", "vaccinations", "socioeconomics")
)

LOCATION_DIMENSION_SQL = """
WITH locs AS (SELECT location FROM deaths UNION SELECT location FROM socioeconomics),
d AS (SELECT location, max(continent) AS continent, min(date) AS first_date, max(date) AS last_date,
             arg_max(population, date) FILTER (WHERE population IS NOT NULL) AS population
      FROM deaths GROUP BY location),
s AS (SELECT location, max(continent) AS continent FROM socioeconomics GROUP BY location),
pv AS (SELECT location, count(DISTINCT population) AS population_variants
       FROM (SELECT location, population FROM deaths UNION ALL SELECT location, population FROM socioeconomics)
       GROUP BY location)
SELECT l.location, coalesce(d.continent, s.continent) AS continent, d.population,
       pv.population_variants, d.first_date, d.last_date
FROM locs l LEFT JOIN d USING (location) LEFT JOIN s USING (location) LEFT JOIN pv USING (location)
"""

REPORT_DAILY_FLOWS_SQL = """
SELECT location, date, CAST(sum(new_cases) AS BIGINT) AS new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths, CAST(sum(new_tests) AS BIGINT) AS new_tests,
       count(*) AS regions
FROM (SELECT *, row_number() OVER (PARTITION BY location, region, date
                                   ORDER BY revision DESC, reported_at DESC, report_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM case_reports))
WHERE rn = 1
GROUP BY location, date
"""

REPORTS_VS_PANEL_RECONCILIATION_SQL = f"""
SELECT p.location, p.date, p.new_cases AS panel_new_cases, r.new_cases AS report_new_cases,
       p.new_deaths AS panel_new_deaths, r.new_deaths AS report_new_deaths
FROM (SELECT DISTINCT location, date, new_cases, new_deaths FROM deaths) p
JOIN ({REPORT_DAILY_FLOWS_SQL}) r ON r.location = p.location AND r.date = p.date
WHERE p.new_cases IS DISTINCT FROM r.new_cases OR p.new_deaths IS DISTINCT FROM r.new_deaths
"""

REGION_REVISION_LATENCY_SQL = """
WITH d AS (SELECT location, region, date, min(revision) AS low, max(revision) AS high,
                  arg_min(reported_at, (revision, reported_at)) AS first_at,
                  arg_max(reported_at, (revision, reported_at)) AS final_at
           FROM case_reports GROUP BY location, region, date),
h AS (SELECT location, region, CASE WHEN low <> high THEN (epoch_us(final_at) - epoch_us(first_at)) / 3.6e9 END AS hours FROM d)
SELECT location, region, count(*) AS days, count(hours) AS revised_days, min(hours) AS min_hours,
       quantile_disc(hours, 0.5) AS median_hours, quantile_disc(hours, 0.9) AS p90_hours, max(hours) AS max_hours
FROM h GROUP BY location, region
"""

ROLLUP_RECONCILIATION_SQL = """
WITH d AS (SELECT DISTINCT location, continent, date, new_cases, new_deaths FROM deaths),
m AS (SELECT continent AS location, date, new_cases, new_deaths FROM d WHERE continent IS NOT NULL
      UNION ALL SELECT 'World', date, new_cases, new_deaths FROM d WHERE continent IS NOT NULL),
s AS (SELECT location, date, count(*) AS n, CAST(sum(new_cases) AS BIGINT) AS c, CAST(sum(new_deaths) AS BIGINT) AS k FROM m GROUP BY location, date),
r AS (SELECT location, date, new_cases AS c, new_deaths AS k FROM d
      WHERE continent IS NULL AND (location = 'World' OR location IN (SELECT continent FROM d WHERE continent IS NOT NULL)))
SELECT location, date, coalesce(n, 0) AS countries, r.c AS reported_cases, s.c AS summed_cases, r.k AS reported_deaths, s.k AS summed_deaths
FROM r FULL JOIN (SELECT * FROM s WHERE location IN (SELECT location FROM r)) s USING (location, date)
WHERE r.c IS DISTINCT FROM s.c OR r.k IS DISTINCT FROM s.k
"""

REVISION_ERROR_BY_HORIZON_SQL = f"""
WITH v AS MATERIALIZED ({FEED_VALUE_HISTORY_SQL}),
f AS (SELECT location, measure, date, value AS final FROM v WHERE valid_to IS NULL AND value IS NOT NULL),
q AS (SELECT f.*, h AS horizon, CAST(date + h + 1 AS TIMESTAMP) AS cut_off FROM f, (VALUES (1), (7), (28)) t(h)),
k AS (SELECT q.*, v.value AS published FROM q LEFT JOIN v ON v.location = q.location AND v.measure = q.measure AND v.date = q.date
        AND v.valid_from < cut_off AND (v.valid_to >= cut_off OR v.valid_to IS NULL)
      WHERE cut_off <= (SELECT max(valid_from) FROM v))
SELECT location, measure, horizon, count(*) AS dates, count(*) - count(published) AS missing, count(*) FILTER (WHERE published <> final) AS revised,
       1e2 * sum(published - final) / nullif(sum(abs(final)) FILTER (WHERE published IS NOT NULL), 0) AS bias_percentage,
       1e2 * sum(abs(published - final)) / nullif(sum(abs(final)) FILTER (WHERE published IS NOT NULL), 0) AS error_percentage
FROM k GROUP BY location, measure, horizon
"""

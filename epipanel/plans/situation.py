"""The weekly situation report that follows a delivery of the feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.expressions import pct
from epipanel.operators.relational import drop_exact_copies, drop_rollups
from epipanel.sources.feed import ACCEPTED_FEED_SQL, greatest_values, stored_validation, typed_values, upsert, version_tag, write_once
from epipanel.sources.tables import DEATHS_SCHEMA, VACCINATIONS_SCHEMA


@dataclass(frozen=True)
class SituationReport:
    """The report and the tables stored on the way to it."""

    report: DataFrame
    deaths: DataFrame
    vaccinations: DataFrame
    quarantine: DataFrame


def latest_full_week(deaths: DataFrame) -> Column:
    """Monday of the last week that ended by the latest date of any country."""
    latest = F.lit(drop_rollups(deaths).agg(F.max("date")).first()[0]).cast("date")
    return F.date_sub(F.trunc(F.date_add(latest, 1), "week"), 7)


def situation_of_week(deaths: DataFrame, vaccinations: DataFrame, monday: Column) -> DataFrame:
    """Each country's cases and deaths in the week from ``monday`` on and in
    the one before, and its first-dose coverage by the week's end."""
    day = F.col("date")
    this_week = day >= monday

    def total(measure: str, week: Column) -> Column:
        return F.sum(F.when(week, F.col(measure)))

    days = drop_rollups(deaths).filter((day >= F.date_sub(monday, 7)) & (day < F.date_add(monday, 7)))
    flows = days.groupBy("location").agg(
        total("new_cases", this_week).alias("new_cases"), total("new_cases", ~this_week).alias("previous_cases"),
        total("new_deaths", this_week).alias("new_deaths"), total("new_deaths", ~this_week).alias("previous_deaths"),
        F.count_if(this_week).alias("days"),
    ).filter("days > 0")
    doses = drop_rollups(vaccinations).filter(day < F.date_add(monday, 7)).filter("people_vaccinated IS NOT NULL AND population > 0")
    covered = doses.groupBy("location").agg(F.max(F.struct("date", "people_vaccinated", "population")).alias("last"))
    change = F.when(F.col("previous_cases") > 0, pct(F.col("new_cases") - F.col("previous_cases"), "previous_cases"))
    return flows.join(covered, "location", "left").select(
        "location", monday.alias("week_start"), "new_cases", "previous_cases", change.alias("change_percentage"),
        "new_deaths", "previous_deaths", pct("last.people_vaccinated", "last.population").alias("first_dose_percentage"),
    )


def weekly_situation_report(
    spark: SparkSession, wide: DataFrame, deaths: DataFrame, vaccinations: DataFrame, out_root: str | None = None
) -> SituationReport:
    """Bring the deaths and vaccinations tables up to date with a feed, then
    report each country's latest full week.

    Rejected feed rows are kept with their reason. Everything is stored under names
    made from the inputs' versions, so a rerun finds it and changes nothing."""
    folder, validated, quarantine = stored_validation(spark, wide, out_root)
    delivered = write_once(spark, greatest_values(typed_values(validated.filter("reason IS NULL"))), f"{folder}/values")
    folder = f"{folder}/situation-{version_tag(deaths)}-{version_tag(vaccinations)}"

    def updated(table: DataFrame, columns: list[str], name: str) -> DataFrame:
        return write_once(spark, upsert(drop_exact_copies(table.select(*columns)), delivered.select(*columns)), f"{folder}/{name}", by_date=False)

    deaths = updated(deaths, DEATHS_SCHEMA.fieldNames(), "deaths")
    vaccinations = updated(vaccinations, VACCINATIONS_SCHEMA.fieldNames(), "vaccinations")
    report = write_once(spark, situation_of_week(deaths, vaccinations, latest_full_week(deaths)), f"{folder}/report")
    return SituationReport(report, deaths, vaccinations, quarantine)


# --------------------------------------------------------------------------
# The same report stated in DuckDB SQL, used by the tests.
# --------------------------------------------------------------------------
def _updated_sql(table: str, columns: str) -> str:
    return f"""SELECT * FROM (
      SELECT DISTINCT location, date, continent, {columns} FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.location = t.location AND f.date = t.date)
      UNION ALL SELECT location, date, continent, {columns} FROM f) WHERE continent IS NOT NULL"""


_MEASURES = ("continent", "population", "new_cases", "new_deaths", "people_vaccinated")

WEEKLY_SITUATION_REPORT_SQL = f"""
{ACCEPTED_FEED_SQL},
f AS (SELECT location, date, {", ".join(f"max({m}) AS {m}" for m in _MEASURES)}
      FROM renamed r WHERE loaded_at = (SELECT max(loaded_at) FROM renamed s WHERE s.location = r.location AND s.date = r.date)
      GROUP BY location, date),
d AS ({_updated_sql("deaths", "new_cases, new_deaths")}),
v AS ({_updated_sql("vaccinations", "population, people_vaccinated")}),
w AS (SELECT CAST(date_trunc('week', max(date) + 1) AS DATE) - 7 AS monday FROM d),
s AS (SELECT location, monday,
             CAST(sum(new_cases) FILTER (WHERE date >= monday) AS BIGINT) AS new_cases, CAST(sum(new_cases) FILTER (WHERE date < monday) AS BIGINT) AS previous_cases,
             CAST(sum(new_deaths) FILTER (WHERE date >= monday) AS BIGINT) AS new_deaths, CAST(sum(new_deaths) FILTER (WHERE date < monday) AS BIGINT) AS previous_deaths
      FROM d, w WHERE date BETWEEN monday - 7 AND monday + 6 GROUP BY location, monday HAVING max(date) >= monday),
c AS (SELECT location, arg_max(1e2 * people_vaccinated / population, date) AS covered
      FROM v, w WHERE date < monday + 7 AND people_vaccinated IS NOT NULL AND population > 0 GROUP BY location)
SELECT location, monday AS week_start, new_cases, previous_cases,
       CASE WHEN previous_cases > 0 THEN 1e2 * (new_cases - previous_cases) / previous_cases END AS change_percentage,
       new_deaths, previous_deaths, covered AS first_dose_percentage
FROM s LEFT JOIN c USING (location)
"""

"""Continent totals that are kept current as feed deliveries arrive.

The totals are stored once. A delivery changes them by the difference between
the new and the old values of its days, so the history is not summed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.operators.relational import drop_exact_copies, drop_rollups
from epipanel.sources.feed import ACCEPTED_FEED_SQL, latest_values, upsert, version_tag, write_once
from epipanel.sources.session_tables import work_dir
from epipanel.sources.tables import DEATHS_SCHEMA

MEASURES = {"cases": "new_cases", "deaths": "new_deaths", "tests": "new_tests"}
# A sum without values is NULL, so the number of values is kept beside each sum.
TOTALS = [f"{name}_{part}" for name in MEASURES for part in ("sum", "values")]


def continent_sums(days: DataFrame) -> DataFrame:
    """Per continent the sum and the number of values of each measure."""
    sums = [
        column
        for name, measure in MEASURES.items()
        for column in (F.coalesce(F.sum(measure), F.lit(0)).alias(f"{name}_sum"), F.count(measure).alias(f"{name}_values"))
    ]
    return drop_rollups(days).groupBy("continent").agg(*sums)


def changed_days(delivered: DataFrame, deaths: DataFrame) -> DataFrame:
    """The delivered days that are new or differ in continent, cases, deaths or
    tests, with their values before (``old``) and after (``new``)."""
    values = F.struct("continent", *MEASURES.values())
    old = deaths.select("location", "date", values.alias("old"))
    new = delivered.select("location", "date", values.alias("new"))
    return new.join(old, ["location", "date"], "left").filter("NOT old <=> new")


def signed_changes(changed: DataFrame) -> DataFrame:
    """Per continent, what the changed days add to its totals."""
    both = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("own")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("own")))
    moved = ~F.col("old.continent").eqNullSafe(F.col("new.continent"))
    sides = changed.select(moved.alias("moved"), F.inline(both)).select("moved", "sign", "own.*").filter("continent IS NOT NULL")

    def change(column: Column) -> Column:
        return F.coalesce(F.sum(F.col("sign") * column), F.lit(0))

    sums = [
        column
        for name, measure in MEASURES.items()
        for column in (change(F.col(measure)).alias(f"{name}_sum"), change(F.col(measure).isNotNull().cast("long")).alias(f"{name}_values"))
    ]
    # A day that stays in its continent has two sides and counts once.
    return sides.groupBy("continent").agg(*sums, F.count_if(F.col("moved") | (F.col("sign") == 1)).alias("changed_days"))


def merge_into_continent_totals(spark: SparkSession, wide: DataFrame, deaths: DataFrame, out_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge a feed into the deaths table and bring the stored continent totals
    up to date from the changed days.

    Returns the totals before and after with the number of changed days, and
    the merged table, both as stored. Results are stored under names made from the
    inputs' versions, so a rerun finds them and counts no change twice."""
    root = f"{(out_root or work_dir(spark)).rstrip('/')}/continents-{version_tag(deaths)}"
    folder = f"{root}/feed-{version_tag(wide)}"
    current = drop_exact_copies(deaths)
    before = write_once(spark, continent_sums(current), f"{root}/totals")
    delivered = write_once(spark, latest_values(wide).select(*DEATHS_SCHEMA.fieldNames()), f"{folder}/delivered")
    changes = signed_changes(changed_days(delivered, current))
    both = before.withColumn("changed_days", F.lit(0).cast("long")).unionByName(changes)
    after = write_once(spark, both.groupBy("continent").agg(*[F.sum(c).alias(c) for c in (*TOTALS, "changed_days")]), f"{folder}/totals")
    merged = write_once(spark, upsert(current, delivered), f"{folder}/deaths", by_date=False)

    def total(name: str, side: str) -> Column:
        return F.when(F.col(f"{side}.{name}_values") > 0, F.col(f"{side}.{name}_sum")).alias(f"{name}_{side}")

    joined = after.alias("after").join(before.alias("before"), "continent", "left")
    return joined.select("continent", *[total(name, side) for name in MEASURES for side in ("before", "after")], "changed_days"), merged


# --------------------------------------------------------------------------
# The same result by summing both tables afresh, used by the tests.
# --------------------------------------------------------------------------
_SUMS = ", ".join(f"CAST(sum({measure}) AS BIGINT) AS {name}" for name, measure in MEASURES.items())
_SIDES = ", ".join(f"b.{name} AS {name}_before, a.{name} AS {name}_after" for name in MEASURES)

CONTINENT_TOTALS_AFTER_MERGE_SQL = f"""
{ACCEPTED_FEED_SQL},
f AS (SELECT location, date, max(continent) AS continent, {", ".join(f"max({m}) AS {m}" for m in MEASURES.values())}
      FROM renamed r WHERE loaded_at = (SELECT max(loaded_at) FROM renamed s WHERE s.location = r.location AND s.date = r.date)
      GROUP BY location, date),
d AS (SELECT DISTINCT location, date, continent, {", ".join(MEASURES.values())} FROM deaths),
m AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.location = d.location AND f.date = d.date)
      UNION ALL SELECT location, date, continent, {", ".join(MEASURES.values())} FROM f),
b AS (SELECT continent, {_SUMS} FROM d WHERE continent IS NOT NULL GROUP BY continent),
a AS (SELECT continent, {_SUMS} FROM m WHERE continent IS NOT NULL GROUP BY continent),
c AS (SELECT f.location, f.date, d.continent AS old, f.continent AS new FROM f LEFT JOIN d USING (location, date)
      WHERE d.location IS NULL OR {" OR ".join(f"d.{m} IS DISTINCT FROM f.{m}" for m in ("continent", *MEASURES.values()))}),
n AS (SELECT continent FROM a UNION SELECT continent FROM b)
SELECT continent, {_SIDES}, (SELECT count(*) FROM c WHERE old = continent OR new = continent) AS changed_days
FROM n LEFT JOIN b USING (continent) LEFT JOIN a USING (continent)
"""

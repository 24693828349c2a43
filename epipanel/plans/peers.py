"""Comparing countries with those most like them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.expressions import pct
from epipanel.functions.duckdb_sql import pct as pct_sql
from epipanel.operators.relational import drop_exact_copies, filter_not_null, latest_snapshot
from epipanel.sources.session_tables import work_dir

FACTORS = ("gdp_per_capita", "population_density", "median_age", "life_expectancy")
PEERS = 5


def nearest_points(points: DataFrame, dimensions: int, k: int) -> DataFrame:
    """(id, other, distance) of each point's ``k`` nearest others.

    ``points`` has an id and an array ``at``. Points are laid out in cells, and
    each is compared with those in its own and the adjoining cells. Its search ends when
    ``k`` neighbours lie within one cell's width, as nothing outside can
    be nearer; the others go on with cells twice as wide. Only pairs that near are ranked
    before the last round. The first cells suit the middle half of the points, so a few far ones
    don't make crowded cells of the rest. Ties go to the smaller id. Points at the same place stand for each other, so a crowd of
    equal points is not compared pair by pair."""
    work_dir(points.sparkSession)
    # Of equal points no more than k + 1 can be among anyone's nearest.
    place = Window.partitionBy("at").orderBy("id")
    stored = points.withColumn("nth", F.row_number().over(place)).filter(F.col("nth") <= k + 1).drop("nth").checkpoint()
    extent = [F.max(F.col("at")[i]) - F.min(F.col("at")[i]) for i in range(dimensions)]
    quarters = [F.percentile_approx(F.col("at")[i], [0.25, 0.75]) for i in range(dimensions)]
    middle = [q[1] - q[0] for q in quarters]
    n, widest, usual = points.agg(F.count("*"), *[F.greatest(*spread, F.lit(0.0), F.lit(0.0)) for spread in (extent, middle)]).first()
    width = max(usual or 0.0, (widest or 0.0) / 1000) / max(1.0, n ** (1 / max(1, dimensions))) or 1.0
    found, searching = None, points
    while True:
        cells = {f"cell_{i}": F.floor(F.col("at")[i] / width) for i in range(dimensions)}
        asked, other = searching.select("id", "at"), stored.select(F.col("id").alias("other"), F.col("at").alias("other_at"), *[c.alias(name) for name, c in cells.items()])
        for name, cell in cells.items():
            asked = asked.withColumn(name, F.explode(F.sequence(cell - 1, cell + 1)))
        squares = F.zip_with("at", "other_at", lambda a, b: (a - b) * (a - b))
        pairs = (asked.join(other, [*cells]) if cells else asked.crossJoin(other)).filter("id <> other").select(
            "id", "other", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("distance")
        )
        is_last = width > (widest or 0.0)
        nearest = Window.partitionBy("id").orderBy("distance", "other")
        ranked = (pairs if is_last else pairs.filter(F.col("distance") <= width)).withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
        if is_last:
            # Everything lies in adjoining cells now.
            return ranked if found is None else found.union(ranked)
        ranked = ranked.checkpoint()
        settled = ranked.filter(F.col("rank") == k).select("id")
        done = ranked.join(settled, "id", "left_semi")
        found = done if found is None else found.union(done)
        searching = searching.join(settled, "id", "left_anti").checkpoint()
        if searching.isEmpty():
            return found
        width *= 2


def peer_country_comparison(socioeconomics: DataFrame, deaths: DataFrame) -> DataFrame:
    """Each country's death rate beside those of the five countries most like
    it in wealth, density, age and life expectancy on the latest date.

    Factors are measured in standard deviations, so their units don't matter;
    a factor that is the same everywhere is left out."""
    social = drop_exact_copies(latest_snapshot(socioeconomics).select("location", "continent", "date", "population", *FACTORS))
    totals = drop_exact_copies(deaths.select("location", "date", "total_deaths"))
    base = filter_not_null(social.join(totals, ["location", "date"]), "continent", *FACTORS, "total_deaths").filter("population > 0")
    base = base.select("location", pct("total_deaths", "population").alias("death_percentage"), *FACTORS)
    deviations = base.agg(*[F.stddev_pop(c).alias(c) for c in FACTORS], *[(F.min(c) < F.max(c)).alias(f"{c}_varies") for c in FACTORS]).first()
    used = [c for c in FACTORS if deviations[f"{c}_varies"]]
    at = F.array(*[F.col(c) / deviations[c] for c in used]).cast("array<double>")
    peers = nearest_points(base.select(F.col("location").alias("id"), at.alias("at")), len(used), PEERS)
    rates = base.select(F.col("location").alias("id"), "death_percentage")
    others = rates.select(F.col("id").alias("other"), F.col("death_percentage").alias("peer_death_percentage"))
    return peers.join(rates, "id").join(others, "other").select(
        F.col("id").alias("location"), "rank", F.col("other").alias("peer"), "distance", "death_percentage", "peer_death_percentage",
        (F.col("death_percentage") - F.col("peer_death_percentage")).alias("difference"),
    )


# --------------------------------------------------------------------------
# The same result stated in DuckDB SQL, used by the tests.
# --------------------------------------------------------------------------
_SQUARES = " + ".join(f"coalesce(power(a.{c} / nullif(g.{c}, 0) - b.{c} / nullif(g.{c}, 0), 2), 0)" for c in FACTORS)

PEER_COUNTRY_COMPARISON_SQL = f"""
WITH base AS (
  SELECT s.location, {", ".join(FACTORS)}, {pct_sql("total_deaths", "s.population")} AS rate
  FROM (SELECT DISTINCT * FROM socioeconomics WHERE date = (SELECT max(date) FROM socioeconomics)) s
  JOIN (SELECT DISTINCT location, date, total_deaths FROM deaths) d USING (location, date)
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in (*FACTORS, "total_deaths", "s.continent"))} AND s.population > 0),
g AS (SELECT {", ".join(f"CASE WHEN min({c}) < max({c}) THEN stddev_pop({c}) END AS {c}" for c in FACTORS)} FROM base),
p AS (SELECT a.location, b.location AS peer, sqrt({_SQUARES}) AS distance, a.rate AS own, b.rate AS other
      FROM base a JOIN base b ON a.location <> b.location CROSS JOIN g),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY location ORDER BY distance, peer) AS INTEGER) AS rank FROM p)
SELECT location, rank, peer, distance, own AS death_percentage, other AS peer_death_percentage, own - other AS difference
FROM r WHERE rank <= 5
"""

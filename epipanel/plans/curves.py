"""Countries whose largest outbreaks took the same course at different times."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from epipanel.operators.relational import drop_exact_copies, drop_rollups
from epipanel.sources.session_tables import work_dir

# Weeks before and after the peak that belong to a curve.
REACH = 10
# Weeks by which matched positions of two curves may differ.
WARP = 2
SIMILAR = 3

# The halves of a curve whose sums tell where curves like it can be found.
HALVES = {"rise": (0, REACH), "fall": (REACH + 1, 2 * REACH + 1)}
NARROWEST_CELL = 0.5


def outbreak_curves(deaths: DataFrame) -> DataFrame:
    """Each country's weekly cases around its largest week (the first of
    equals), as shares of that week's.

    Weeks run from Monday to Sunday; those without cases or with a negative
    sum count as zero. Countries without cases, or whose rows don't
    reach ten weeks to both sides of the peak, are left out."""
    days = drop_exact_copies(drop_rollups(deaths).select("location", "date", "new_cases"))
    weeks = days.groupBy("location", F.trunc("date", "week").alias("week")).agg(
        F.greatest(F.sum("new_cases"), F.lit(0)).alias("cases"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    whole = weeks.groupBy("location").agg(
        F.max(F.struct("cases", (-F.unix_date("week")).alias("earlier"))).alias("peak"),
        F.map_from_entries(F.collect_list(F.struct("week", "cases"))).alias("cases"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
    ).filter("peak.cases > 0").withColumn("peak_week", F.date_from_unix_date(-F.col("peak.earlier")))
    spanned = whole.filter((F.col("first_date") <= F.date_sub("peak_week", 7 * REACH)) & (F.col("last_date") >= F.date_add("peak_week", 7 * REACH + 6)))
    shares = [F.coalesce(F.try_element_at("cases", F.date_add("peak_week", 7 * i)), F.lit(0)) / F.col("peak.cases") for i in range(-REACH, REACH + 1)]
    return spanned.select("location", "peak_week", F.array(*shares).alias("curve"))


def warped_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least sum of absolute differences over any path of matched weeks, for
    each row of ``a`` and the same row of ``b``."""
    n = a.shape[1]
    cost = np.full((n + 1, n + 1, len(a)), np.inf)
    cost[0, 0] = 0
    for i in range(1, n + 1):
        for j in range(max(1, i - WARP), min(n, i + WARP) + 1):
            before = np.minimum(np.minimum(cost[i - 1, j], cost[i, j - 1]), cost[i - 1, j - 1])
            cost[i, j] = before + np.abs(a[:, i - 1] - b[:, j - 1])
    return cost[n, n]


@F.pandas_udf(DoubleType())
def warped_distance(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(warped_distances(np.stack(a), np.stack(b)) if len(a) else [], dtype=float)


def _sum_of(values: list[Column]) -> Column:
    return sum(values[1:], values[0])


def nearest_curves(curves: DataFrame, k: int) -> DataFrame:
    """(location, other, distance, rank) of the ``k`` nearest curves with another peak week.

    Each week of a curve is matched with one at most two weeks off in the other, so
    the sum of a half lies between the sums of the other's lowest and highest weeks
    nearby, give or take the distance. Curves are laid out in cells by the sums of both
    halves; one cell width bounds the distance of all that share no cell. A
    search ends when ``k`` curves lie within that width, and the others go on with cells twice
    as wide. Only pairs that near are ranked before the last round. Equal curves stand for each other, so a crowd of them isn't compared pair by pair."""
    work_dir(curves.sparkSession)
    curves = curves.checkpoint()
    length = 2 * REACH + 1

    def half(first: int, end: int, pick) -> Column:
        near = [[F.col("curve")[j] for j in range(max(0, i - WARP), min(length, i + WARP + 1))] for i in range(first, end)]
        return _sum_of([pick(*own) for own in near])

    asked = curves.select("location", "peak_week", "curve", *[_sum_of([F.col("curve")[i] for i in range(*half_of)]).alias(name) for name, half_of in HALVES.items()])
    # Whatever week is ruled out, k of the equal curves in the first k + 1 weeks are enough.
    week = Window.partitionBy("curve").orderBy("peak_week")
    own = Window.partitionBy("curve", "peak_week").orderBy("location")
    offered = curves.withColumns({"nth_week": F.dense_rank().over(week), "nth": F.row_number().over(own)}).filter(f"nth_week <= {k + 1} AND nth <= {k}")
    bounds = [half(*half_of, pick).alias(f"{side}_{name}") for name, half_of in HALVES.items() for side, pick in (("low", F.least), ("high", F.greatest))]
    offered = offered.select(F.col("location").alias("other"), F.col("peak_week").alias("other_week"), F.col("curve").alias("other_curve"), *bounds).checkpoint()
    width = max(NARROWEST_CELL, REACH / max(1, offered.count()) ** 0.5)
    found = None
    while True:
        cells = offered
        for name in HALVES:
            low, high = F.floor((F.col(f"low_{name}") - width) / width), F.floor((F.col(f"high_{name}") + width) / width)
            cells = cells.withColumn(f"cell_{name}", F.explode(F.sequence(low, high)))
        looked_up = asked.select("*", *[F.floor(F.col(name) / width).alias(f"cell_{name}") for name in HALVES])
        pairs = looked_up.join(cells, [f"cell_{name}" for name in HALVES]).filter("location <> other AND peak_week <> other_week")
        measured = pairs.select("location", "peak_week", "other", "other_week", warped_distance("curve", "other_curve").alias("distance"))
        is_last = width >= REACH
        nearest = Window.partitionBy("location").orderBy("distance", "other")
        ranked = (measured if is_last else measured.filter(F.col("distance") <= width)).withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
        if is_last:
            # No sum of a half exceeds this width, so every curve has been compared.
            return ranked if found is None else found.union(ranked)
        ranked = ranked.checkpoint()
        settled = ranked.filter(F.col("rank") == k).select("location")
        done = ranked.join(settled, "location", "left_semi")
        found = done if found is None else found.union(done)
        asked = asked.join(settled, "location", "left_anti").checkpoint()
        if asked.isEmpty():
            return found
        width *= 2


def similar_outbreak_curves(deaths: DataFrame) -> DataFrame:
    """For each country, the three whose largest outbreak took the most similar
    course at another time, and how many weeks later theirs peaked.

    Curves are compared as shares of their peaks; one may run up to two weeks
    ahead of the other or behind it."""
    return nearest_curves(outbreak_curves(deaths), SIMILAR).select(
        "location", "rank", "peak_week", F.col("other").alias("similar_location"),
        (F.datediff("other_week", "peak_week") / 7).cast("int").alias("weeks_later"), "distance",
    )

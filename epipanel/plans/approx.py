"""Approximate summaries: quantiles, distinct counts and heavy hitters.

These use Spark's mergeable sketches (``percentile_approx``,
``approx_count_distinct``), which are built per task and merged after the
shuffle, so a large group never has to be gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.expressions import pct
from epipanel.operators.relational import drop_rollups, drop_exact_copies


def approx_fatality_quantiles_by_continent(
    deaths: DataFrame, min_cases: int = 100, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily case fatality
    per continent over rows with more than ``min_cases`` cumulative cases.
    The rank error is at most rows / ``accuracy``."""
    rows = drop_rollups(deaths).filter(
        (F.col("total_cases") > F.lit(min_cases)) & F.col("total_deaths").isNotNull()
    )
    rows = drop_exact_copies(rows.select("location", "date", "continent", "total_cases", "total_deaths"))
    fatality = pct("total_deaths", "total_cases")
    agg = rows.groupBy("continent").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(fatality, [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return agg.select(
        "continent",
        "rows",
        F.col("p")[0].alias("p50"),
        F.col("p")[1].alias("p90"),
        F.col("p")[2].alias("p99"),
    )


def approx_reporting_regions_per_day(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct (location, region) pairs reporting
    each day, from a HyperLogLog++ sketch per day with relative standard
    deviation ``rsd``. Repeated rows do not change a sketch."""
    pair = F.xxhash64("location", "region")
    return reports.groupBy("date").agg(F.approx_count_distinct(pair, rsd).alias("regions"))


def approx_top_reporting_locations(reports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations sending the most distinct reports, ranked from 1
    (ties to the smaller name). Counts are exact: the distinct count is
    planned as a partial aggregation on (location, report_id), so even a
    location holding a large share of reports is split across tasks, and
    only one row per location reaches the final top-k."""
    counts = reports.groupBy("location").agg(F.count_distinct("report_id").alias("reports"))
    top = counts.orderBy(F.col("reports").desc(), F.col("location").asc()).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("reports").desc(), F.col("location").asc()))
    return top.select("location", "reports", rank.cast("int").alias("rank"))

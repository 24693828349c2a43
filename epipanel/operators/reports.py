"""Regional case reports: revisions and national daily flows.

A report is identified by ``report_id``; a redelivered report is an exact
copy. For each (location, region, date) the report that counts is the one
with the highest revision, ties going to the latest ``reported_at`` and then
to the largest ``report_id``. Because that choice is a maximum over a total
order, receiving a copy twice, or in any order, never changes it; the batch
functions here and the streaming jobs rely on that.

Skew: one location may hold a large share of all reports, so nothing here is
keyed on location alone until reports are reduced to one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGION_DAY = ("location", "region", "date")

# Order in which a report beats another for the same region and day.
WINNER_ORDER = ("revision", "reported_at", "report_id")


def winner_struct() -> F.Column:
    """Struct whose maximum is the winning report of a region and day."""
    return F.struct(
        *[F.col(c) for c in WINNER_ORDER],
        F.col("new_cases"),
        F.col("new_deaths"),
        F.col("new_tests"),
    )


def latest_revisions(reports: DataFrame) -> DataFrame:
    """One row per (location, region, date): the counted report's flows.

    A single aggregation with map-side partial maxima; copies and older
    revisions are eliminated before the shuffle as far as each task can.
    """
    best = reports.groupBy(*REGION_DAY).agg(F.max(winner_struct()).alias("w"))
    return best.select(
        *REGION_DAY,
        F.col("w.revision").alias("revision"),
        F.col("w.reported_at").alias("reported_at"),
        F.col("w.report_id").alias("report_id"),
        F.col("w.new_cases").alias("new_cases"),
        F.col("w.new_deaths").alias("new_deaths"),
        F.col("w.new_tests").alias("new_tests"),
    )


def daily_flows(reports: DataFrame) -> DataFrame:
    """National daily flows: per (location, date) the sums over the counted
    report of each region; ``new_tests`` is NULL when no region has tests."""
    return national_sums(latest_revisions(reports))


def national_sums(counted: DataFrame) -> DataFrame:
    """Per (location, date) the sums over its regions' counted reports."""
    return counted.groupBy("location", "date").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.sum("new_tests").alias("new_tests"),
        F.count(F.lit(1)).alias("regions"),
    )

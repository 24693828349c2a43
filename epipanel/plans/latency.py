"""How late regional reports arrive, answered from small stored summaries.

Each location and date has one mergeable quantile sketch. Spans of any length
are answered by merging sketches, and later reports are added without
reading the earlier ones again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.sources.feed import write_once
from epipanel.sources.session_tables import work_dir

# Keeps ranks within about 0.3% of the number of reports.
SKETCH_SIZE = 1024
QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def latency_hours() -> Column:
    """Hours from the end of the report's day to its arrival."""
    return F.timestamp_diff("MICROSECOND", F.date_add("date", 1).cast("timestamp"), F.col("reported_at")) / F.lit(3_600_000_000.0)


def latency_summaries(reports: DataFrame) -> DataFrame:
    """(location, date, reports, sketch) over first reports. Reports delivered
    twice count once."""
    first = reports.filter("revision = 1").select("report_id", "location", "date", latency_hours().alias("hours")).distinct()
    return first.groupBy("location", "date").agg(F.count("*").alias("reports"), F.kll_sketch_agg_double("hours", F.lit(SKETCH_SIZE)).alias("sketch"))


def merged_summaries(summaries: DataFrame, *by: str | Column) -> DataFrame:
    return summaries.groupBy(*by).agg(F.sum("reports").alias("reports"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))


def latency_quantiles(summaries: DataFrame, *by: str | Column) -> DataFrame:
    """Reports and latency quantiles of each group of summaries, for example
    of those whose dates lie in a span."""
    ranks = F.array(*map(F.lit, QUANTILES.values()))
    merged = merged_summaries(summaries, *by).withColumn("hours", F.kll_sketch_get_quantile_double("sketch", ranks))
    return merged.select("*", *[F.col("hours")[i].alias(name) for i, name in enumerate(QUANTILES)]).drop("sketch", "hours")


def moment(value: datetime) -> Column:
    """A wall-clock time, whatever the session's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


class LatencyStore:
    """The stored summaries of one growing table of reports.

    Each generation of summaries is a folder named after the arrival time up
    to which reports are in it. An update reads only later reports,
    merges their summaries with the stored ones and writes the next generation; one
    that is stopped half way is not read, so no report is lost or counted
    twice. Reports must be added in order of arrival."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, f"{work_dir(spark).rstrip('/')}/latency/{name}"

    def newest(self) -> tuple[datetime, DataFrame] | None:
        """Arrival time covered so far and the summaries, if there are any."""
        markers = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/until-*/attempt-*/_SUCCESS")
        found = markers.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(markers)
        folders = sorted(str(f.getPath().getParent()) for f in found or ())
        if not folders:
            return None
        until = folders[-1].split("/until-")[1].split("/")[0]
        return datetime.strptime(until, "%Y%m%dT%H%M%S%f"), self.spark.read.parquet(folders[-1])

    def update(self, reports: DataFrame) -> DataFrame:
        """Add the reports that arrived since the last update and return the
        summaries of all."""
        stored = self.newest()
        fresh = reports if stored is None else reports.filter(F.col("reported_at") > moment(stored[0]))
        until = fresh.agg(F.max("reported_at")).first()[0]
        if until is None:
            return latency_summaries(reports) if stored is None else stored[1]
        summaries = latency_summaries(fresh.filter(F.col("reported_at") <= moment(until)))
        if stored is not None:
            summaries = merged_summaries(summaries.unionByName(stored[1]), "location", "date")
        return write_once(self.spark, summaries, f"{self.folder}/until-{until:%Y%m%dT%H%M%S%f}")


def latency_by_period(summaries: DataFrame) -> DataFrame:
    """Report delays of each location by month, by year and over all dates."""
    periods = F.array(F.date_format("date", "yyyy-MM"), F.date_format("date", "yyyy"), F.lit("all"))
    return latency_quantiles(summaries.withColumn("period", F.explode(periods)), "location", "period")

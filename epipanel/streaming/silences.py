"""Alarms for regions that stop sending reports.

The stream's own time is the latest arrival of any report. After each
micro-batch the regions that have sent no newer day for a week by then get an alarm,
whether or not they were in the batch. Reports may arrive in any order:
one that comes late can end a silence earlier or show that there was none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.sources.feed import write_once
from epipanel.sources.tables import table_path
from epipanel.streaming.reports import StreamFolders, report_stream, run_batches, stream_folders
from epipanel.streaming.snapshots import batch_folder, newest_snapshot, overlay, stored_batches

PATIENCE = "INTERVAL 7 DAYS"
REGION = ["location", "region"]

ENDED_TYPE = "array<struct<silent_since: timestamp_ntz, resumed_at: timestamp_ntz, last_date: date>>"
REGION_SCHEMA = f"location string, region string, ended {ENDED_TYPE}, silent_since timestamp_ntz, last_date date, latest_report timestamp_ntz"
ALARM_SCHEMA = "location string, region string, silent_since timestamp_ntz, alarm_at timestamp_ntz, resumed_at timestamp_ntz, last_date date"


def reporting_course(arrivals: Column) -> Column:
    """From an array of (reported_at, date), the silences that have ended and
    since when no newer day has come. One pass in order of arrival; reports of days already
    known, late ones and corrections, change nothing."""
    start = F.expr(f"named_struct('ended', CAST(array() AS {ENDED_TYPE}), 'silent_since', CAST(NULL AS timestamp_ntz), 'last_date', CAST(NULL AS date))")

    def step(course: Column, report: Column) -> Column:
        silence = F.struct(course["silent_since"].alias("silent_since"), report["reported_at"].alias("resumed_at"), course["last_date"].alias("last_date"))
        was_silent = report["reported_at"] > course["silent_since"] + F.expr(PATIENCE)
        moved_on = F.struct(
            F.when(was_silent, F.concat(course["ended"], F.array(silence))).otherwise(course["ended"]).alias("ended"),
            report["reported_at"].alias("silent_since"), report["date"].alias("last_date"),
        )
        return F.when(course["last_date"].isNull() | (report["date"] > course["last_date"]), moved_on).otherwise(course)

    return F.aggregate(F.array_sort(arrivals), start, step)


def region_course_stream(reports: DataFrame) -> DataFrame:
    """Each region's silences so far, as an update-mode aggregation. A region's
    state is the set of its distinct arrivals and days, so copies change nothing."""
    regions = reports.groupBy(*REGION).agg(F.collect_set(F.struct("reported_at", "date")).alias("arrivals"), F.max("reported_at").alias("latest_report"))
    return regions.select(*REGION, reporting_course(F.col("arrivals")).alias("course"), "latest_report").select(*REGION, "course.*", "latest_report")


def silences(regions: DataFrame) -> DataFrame:
    """Every silence of more than a week by the latest report of any region."""
    # As text, because a time without zone would be collected into the session's.
    now = F.lit(regions.agg(F.max("latest_report").cast("string")).first()[0]).cast("timestamp_ntz")
    alarm_at = F.col("silent_since") + F.expr(PATIENCE)
    ended = regions.select(*REGION, F.inline("ended"))
    lasting = regions.filter(alarm_at < now).select(*REGION, "silent_since", F.lit(None).cast("timestamp_ntz").alias("resumed_at"), "last_date")
    return ended.unionByName(lasting).select(*REGION, "silent_since", alarm_at.alias("alarm_at"), "resumed_at", "last_date")


def _raise_alarms(output: str):
    """foreachBatch writer: store the regions' courses, then the silences that
    weren't known before the batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = newest_snapshot(spark, f"{output}/regions", REGION_SCHEMA, batch_id)
        regions = write_once(spark, overlay(before, batch, REGION), batch_folder(f"{output}/regions", batch_id))
        raised = silences(regions).join(silences(before), [*REGION, "silent_since"], "left_anti")
        write_once(spark, raised, batch_folder(f"{output}/alarms", batch_id))

    return write


def run_silence_alarms(
    spark: SparkSession, source: str, root: str | None = None, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamFolders:
    """Watch the report stream and write an alarm for each region that falls silent."""
    folders = stream_folders(spark, "silent_regions", source, root)
    return run_batches(region_course_stream(report_stream(spark, source, max_files_per_trigger)), folders, _raise_alarms(folders.output), trigger)


def raised_alarms(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The alarms as they were raised; a later report may have changed the picture."""
    return stored_batches(spark, f"{folders.output}/alarms", ALARM_SCHEMA).distinct()


def current_silences(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """All silences by what has arrived so far, ended or not."""
    return silences(newest_snapshot(spark, f"{folders.output}/regions", REGION_SCHEMA))


def stream_silent_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions that sent no newer day for more than a week, and when they resumed."""
    return current_silences(spark, run_silence_alarms(spark, table_path(base_dir, "case_reports")))


# --------------------------------------------------------------------------
# The same silences stated in DuckDB SQL, used by the tests.
# --------------------------------------------------------------------------
STREAM_SILENT_REGIONS_SQL = f"""
WITH t AS (SELECT location, region, reported_at, max(date) AS top FROM case_reports GROUP BY location, region, reported_at),
f AS (SELECT *, max(top) OVER (PARTITION BY location, region ORDER BY reported_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known FROM t),
s AS (SELECT *, lead(reported_at) OVER (PARTITION BY location, region ORDER BY reported_at) AS resumed_at FROM f WHERE known IS NULL OR top > known)
SELECT location, region, reported_at AS silent_since, reported_at + {PATIENCE} AS alarm_at, resumed_at, top AS last_date
FROM s WHERE coalesce(resumed_at, (SELECT max(reported_at) FROM case_reports)) > reported_at + {PATIENCE}
"""

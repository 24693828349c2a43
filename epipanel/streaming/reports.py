"""Structured Streaming jobs over the regional case-report stream.

Layout of every job: a streaming query reads its input folder, keeps what it
must remember in Spark's state store, and appends results to a Parquet file
sink. The sink's commit log and the query checkpoint give exactly-once
output across restarts: a restarted job resumes from the last committed
batch, and readers only ever see committed files.

Stages
------
1. ``daily flows`` stores the counted report of each region and day in every
   batch and appends a new *version* of a day's national flows whenever one of its
   regions reports. What it must remember lies in these files, not in the state store's
   memory, and no task gathers all reports of a location or day.
2. ``running totals`` read stage 1's sink as a stream, keyed by location. They keep
   one entry per reporting day, bounded by the calendar, not by the report
   volume. ``latest snapshot`` reads the reports themselves and stores only those of each
   location's newest day.
3. ``region sessions`` (keyed by location and region) keeps each region's
   set of report days in an update-mode aggregation and re-emits its
   sessions from every batch that brings it reports.
4. ``weekly windows`` (keyed by location, region and week) keeps the distinct
   reports of each week in an update-mode aggregation and writes a week once a later one has begun; ``late audit`` is a
   stateless filter. Neither has a time limit after which reports are ignored.

Because reports can be delivered late, stages 1, 2a, 3 and the weekly windows emit
versioned rows; the current table is the highest version per key
(``current_*`` readers). Stage 3 and the weekly windows are update-mode aggregations; the running totals
are summed anew from the earliest day that a batch changes. All routing, state and shuffling is Spark's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epipanel.functions.expressions import running_sum
from epipanel.operators.reports import daily_flows, latest_revisions, national_sums
from epipanel.sources.feed import write_once
from epipanel.sources.session_tables import work_dir
from epipanel.sources.tables import CASE_REPORTS_SCHEMA, table_path
from epipanel.streaming.snapshots import batch_folder, newest_snapshot, overlay, stored_batches

# --------------------------------------------------------------------------
# Arrival time as a number
# --------------------------------------------------------------------------
def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ wall-clock value,
    independent of the session time zone."""
    return (
        F.unix_date(F.to_date(c)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(c).cast("bigint") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint")
    )


# --------------------------------------------------------------------------
# Sources, sinks and folders
# --------------------------------------------------------------------------
@dataclass(frozen=True)
class StreamFolders:
    """Where a job writes, and its query while that runs on a trigger."""

    output: str
    checkpoint: str
    query: StreamingQuery | None = field(default=None, compare=False)


def stream_folders(spark: SparkSession, job: str, source: str, root: str | None = None) -> StreamFolders:
    """Output and checkpoint folders of ``job`` reading ``source``. Runs on
    the same source share them, so a rerun resumes instead of recounting."""
    base = (root or f"{work_dir(spark).rstrip('/')}/streams").rstrip("/")
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return StreamFolders(f"{base}/{job}-{tag}/output", f"{base}/{job}-{tag}/checkpoint")


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile()


def read_parquet_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet folder with a declared schema. A single file is
    streamed from its folder with a file-name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def report_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The case-report stream with its declared schema."""
    return read_parquet_stream(spark, source, CASE_REPORTS_SCHEMA, max_files_per_trigger)


def run_to_sink(stream: DataFrame, folders: StreamFolders, trigger: dict | None = None, mode: str = "append") -> StreamFolders:
    """Append ``stream`` to a Parquet sink. By default it processes all
    available input and stops; pass ``trigger={"processingTime": "1 minute"}``
    to keep it running. The folders returned carry the query."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode(mode)
        .option("checkpointLocation", folders.checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start(folders.output)
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
    return replace(folders, query=query)


def read_sink(spark: SparkSession, folders: StreamFolders, schema) -> DataFrame:
    """Committed rows of a sink (empty when nothing was committed yet)."""
    try:
        return spark.read.schema(schema).parquet(folders.output)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def latest_version(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Highest-version row of each key (one aggregation, map-side partial)."""
    best = df.groupBy(*keys).agg(F.max(F.struct("version", *values)).alias("v"))
    return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# --------------------------------------------------------------------------
# Stage 1: national daily flows with revisions applied
# --------------------------------------------------------------------------
FLOW_SCHEMA = (
    "location string, date date, new_cases long, new_deaths long, new_tests long, "
    "regions long, version long"
)
COUNTED_SCHEMA = (
    "location string, region string, date date, revision int, reported_at timestamp_ntz, report_id long, "
    "new_cases long, new_deaths long, new_tests long"
)


def _write_batch_once(output: str):
    """foreachBatch writer: batch ``n`` goes to ``<output>/batch-<n>``
    tagged with version ``n``, unless that folder is already complete (a
    replayed batch after a restart). A replay of a half-written batch adds
    copies of the same versioned rows, which the readers collapse."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{output}/batch-{batch_id:012d}"
        spark = batch.sparkSession
        marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        if marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
            return
        batch.withColumn("version", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(folder)

    return write


def _write_flows(output: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: store the batch's counted report of each region
    and day, then the national flows of the days it touched, with what earlier batches
    hold of them. A region's report is a maximum, so batches can be merged in any order."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{output}/counted"
        counted = write_once(spark, latest_revisions(batch), batch_folder(folder, batch_id), by_date=False)
        if batch_id > 0:
            touched = counted.select("location", "date").distinct()
            counted = latest_revisions(stored_batches(spark, folder, COUNTED_SCHEMA).join(touched, ["location", "date"], "left_semi"))
        _write_batch_once(output)(national_sums(counted), batch_id)

    return write


def run_versioned_updates(stream: DataFrame, folders: StreamFolders, trigger: dict | None = None) -> StreamFolders:
    """Run an update-mode aggregation, writing each micro-batch's updated
    keys once, tagged with the batch number as their version."""
    return run_batches(stream, folders, _write_batch_once(folders.output), trigger)


def run_batches(
    stream: DataFrame, folders: StreamFolders, write: Callable[[DataFrame, int], None], trigger: dict | None = None
) -> StreamFolders:
    """Hand each micro-batch of ``stream`` to ``write``; of an update-mode
    aggregation these are the updated keys. By default it processes all available input and stops."""
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
    )
    query = writer.start()
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
    return replace(folders, query=query)


def read_versions(
    spark: SparkSession, folders: StreamFolders, schema, stream: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """All versioned rows written so far by ``run_versioned_updates``."""
    path = f"{folders.output}/batch-*"
    if stream:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def run_daily_flows(spark: SparkSession, source: str, root: str | None = None, trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamFolders:
    folders = stream_folders(spark, "day_flows", source, root)
    return run_batches(report_stream(spark, source, max_files_per_trigger), folders, _write_flows(folders.output), trigger)


def flow_versions(
    spark: SparkSession, folders: StreamFolders, stream: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """All versioned daily-flow rows written so far (batch or stream)."""
    return read_versions(spark, folders, FLOW_SCHEMA, stream, max_files_per_trigger)


def current_daily_flows(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return latest_version(
        flow_versions(spark, folders), ["location", "date"], ["new_cases", "new_deaths", "new_tests", "regions"]
    )


# --------------------------------------------------------------------------
# Stage 2a: running totals per location
# --------------------------------------------------------------------------
TOTALS_SCHEMA = "location string, date date, total_cases long, total_deaths long, version long"


def totals_from(flows: DataFrame, changed: DataFrame) -> DataFrame:
    """Running totals of the locations in ``changed`` from their ``first`` changed day
    onwards, by the newest version of each day in ``flows``. One exchange and one sort serve all steps."""
    versions = Window.partitionBy("location").orderBy("date", "version")
    known = flows.join(changed, "location").withColumn("next", F.lead("date").over(versions))
    newest = known.filter("next IS NULL OR next > date")
    totals = newest.select("location", "date", running_sum("new_cases").alias("total_cases"), running_sum("new_deaths").alias("total_deaths"), "first")
    return totals.filter("date >= first").drop("first")


def _write_totals(flows: StreamFolders, output: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: the totals that the batch's daily flows change."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.groupBy("location").agg(F.min("date").alias("first"))
        _write_batch_once(output)(totals_from(flow_versions(batch.sparkSession, flows), changed), batch_id)

    return write


def run_running_totals(spark: SparkSession, source: str, root: str | None = None, trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamFolders:
    flows = run_daily_flows(spark, source, root, trigger, max_files_per_trigger)
    folders = stream_folders(spark, "location_totals", source, root)
    stream = flow_versions(spark, flows, stream=True, max_files_per_trigger=max_files_per_trigger)
    return run_batches(stream, folders, _write_totals(flows, folders.output), trigger)


def current_running_totals(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    totals = read_versions(spark, folders, TOTALS_SCHEMA)
    return latest_version(totals, ["location", "date"], ["total_cases", "total_deaths"])


# --------------------------------------------------------------------------
# Stage 2b: newest reported day per location
# --------------------------------------------------------------------------
def latest_day_stream(flows: DataFrame) -> DataFrame:
    """Newest day of each location with that day's newest flow version. The maximum
    of a (date, version, flows) struct is merged in every map task, so a busy
    location ships one row per task."""
    newest = F.max(F.struct("date", "version", "new_cases", "new_deaths", "regions"))
    best = flows.groupBy("location").agg(newest.alias("s"))
    return best.select(
        "location",
        F.col("s.date").alias("latest_date"),
        F.col("s.new_cases").alias("new_cases"),
        F.col("s.new_deaths").alias("new_deaths"),
        F.col("s.regions").alias("regions"),
    )


def newest_day_reports(reports: DataFrame) -> DataFrame:
    """The reports of each location's newest day. The newest days are few, so they
    are sent to the reports, which needn't be sorted or moved."""
    newest = reports.groupBy("location").agg(F.max("date").alias("date"))
    return reports.join(F.broadcast(newest), ["location", "date"], "left_semi")


def _write_snapshot(output: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: of all reports so far, store the counted ones of each
    location's newest day, then that day's flows. Later batches need no others, as a
    location's newest day never moves back."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = newest_snapshot(spark, f"{output}/counted", COUNTED_SCHEMA, batch_id)
        known = before.unionByName(batch.select(*before.columns))
        counted = write_once(spark, latest_revisions(newest_day_reports(known)), batch_folder(f"{output}/counted", batch_id))
        _write_batch_once(output)(daily_flows(counted), batch_id)

    return write


def run_latest_snapshot(spark: SparkSession, source: str, root: str | None = None, trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamFolders:
    folders = stream_folders(spark, "newest_days", source, root)
    return run_batches(report_stream(spark, source, max_files_per_trigger), folders, _write_snapshot(folders.output), trigger)


def current_latest_snapshot(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return latest_day_stream(flow_versions(spark, folders))


# --------------------------------------------------------------------------
# Stage 3: reporting sessions per region
# --------------------------------------------------------------------------
SESSION_SCHEMA = (
    "location string, region string, session_start date, session_end date, days_reported long, version long"
)


_RUN = "struct<first: int, last: int, days: bigint>"


def sessions_of_days(days: Column, gap: int) -> Column:
    """Runs of report days with no step longer than ``gap`` days, as an
    array of (session_start, session_end, days_reported) structs. ``days``
    is an array of distinct day numbers. One pass over the sorted days
    extends the open run or starts a new one."""

    def step(runs: Column, day: Column) -> Column:
        n = F.size(runs)
        last = F.try_element_at(runs, n)
        extended = F.struct(
            last["first"].alias("first"), day.alias("last"), (last["days"] + 1).alias("days")
        )
        opened = F.struct(day.alias("first"), day.alias("last"), F.lit(1).cast("bigint").alias("days"))
        return F.when(
            (n > 0) & (day - last["last"] <= gap),
            F.concat(F.slice(runs, 1, n - 1), F.array(extended)),
        ).otherwise(F.concat(runs, F.array(opened)))

    runs = F.aggregate(F.array_sort(days), F.expr(f"CAST(array() AS array<{_RUN}>)"), step)
    return F.transform(
        runs,
        lambda r: F.struct(
            F.date_from_unix_date(r["first"]).alias("session_start"),
            F.date_from_unix_date(r["last"]).alias("session_end"),
            r["days"].alias("days_reported"),
        ),
    )


def region_session_stream(reports: DataFrame, gap_days: int) -> DataFrame:
    """Reporting sessions per (location, region) as an update-mode
    aggregation. A key's state is its set of distinct report days, bounded
    by the calendar; ``collect_set`` merges each map task's rows before the
    exchange, so a region sending a large share of all reports ships only
    its distinct days. The sessions are recomputed from the whole set in the
    JVM whenever the key receives reports."""
    days = reports.groupBy("location", "region").agg(
        F.collect_set(F.unix_date("date")).alias("days")
    )
    return days.select(
        "location", "region", F.inline(sessions_of_days(F.col("days"), gap_days))
    )


def run_region_sessions(
    spark: SparkSession, source: str, gap_days: int = 7, root: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamFolders:
    folders = stream_folders(spark, f"region_sessions_gap{gap_days}", source, root)
    return run_versioned_updates(region_session_stream(report_stream(spark, source, max_files_per_trigger), gap_days), folders, trigger)


def current_region_sessions(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Each region's sessions from the newest batch that updated it."""
    rows = read_versions(spark, folders, SESSION_SCHEMA)
    newest = rows.groupBy("location", "region").agg(F.max("version").alias("version"))
    return rows.join(newest, ["location", "region", "version"], "inner").select(
        "location", "region", "session_start", "session_end", "days_reported"
    ).distinct()


# --------------------------------------------------------------------------
# Stage 4: weekly arrival windows and the late-report audit
# --------------------------------------------------------------------------
WEEK_SCHEMA = "location string, region string, week date, reports long, new_cases long, new_deaths long"
REGION_WEEK = ["location", "region", "week"]


def weekly_region_stream(reports: DataFrame) -> DataFrame:
    """What each region sent in each Monday-based week, as an update-mode
    aggregation. A key's state is the set of distinct reports of one region
    and week (at most its days times their revisions), so a report counts
    once however often and however late it is delivered."""
    arrived = F.to_date("reported_at")
    weeks = reports.groupBy("location", "region", F.date_sub(arrived, F.weekday(arrived)).alias("week")).agg(
        F.collect_set(F.struct("report_id", "new_cases", "new_deaths")).alias("sent")
    )

    def total(name: str) -> Column:
        return F.aggregate("sent", F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x[name], F.lit(0))).alias(name)

    return weeks.select(
        "location", "region", "week", F.size("sent").cast("bigint").alias("reports"), total("new_cases"), total("new_deaths")
    )


def newest_week(weeks: DataFrame) -> Column:
    """The latest week that has a report. It is open: any earlier one is over."""
    return F.lit(weeks.agg(F.max("week")).first()[0]).cast("date")


def _write_complete_weeks(output: str):
    """foreachBatch writer: hold weeks back until a report of a later week
    shows that they are over, then write them once. Weeks that are over and
    get another report are written again as a new version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = newest_snapshot(spark, f"{output}/pending", WEEK_SCHEMA, batch_id)
        held_back = before.filter(F.col("week") == newest_week(before))
        pending = write_once(spark, overlay(held_back, batch, REGION_WEEK), batch_folder(f"{output}/pending", batch_id))
        complete = pending.filter(F.col("week") < newest_week(pending)).withColumn("version", F.lit(batch_id).cast("bigint"))
        write_once(spark, complete, batch_folder(f"{output}/complete", batch_id))

    return write


def run_weekly_windows(
    spark: SparkSession, source: str, root: str | None = None, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamFolders:
    """Write each region's weekly counts once the week is complete."""
    folders = stream_folders(spark, "weekly_windows", source, root)
    stream = weekly_region_stream(report_stream(spark, source, max_files_per_trigger))
    return run_batches(stream, folders, _write_complete_weeks(folders.output), trigger)


def complete_weeks(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """What each region sent in each week that is over."""
    versions = stored_batches(spark, f"{folders.output}/complete", f"{WEEK_SCHEMA}, version long")
    return latest_version(versions, REGION_WEEK, ["reports", "new_cases", "new_deaths"])


def current_weekly_windows(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Reports per location and weekly window, summed over its regions, with
    the week that is still open."""
    pending = newest_snapshot(spark, f"{folders.output}/pending", WEEK_SCHEMA)
    weeks = complete_weeks(spark, folders).unionByName(pending.filter(F.col("week") == newest_week(pending)))
    return (
        weeks.groupBy("location", F.col("week").cast("timestamp_ntz").alias("window_start"), F.date_add("week", 7).cast("timestamp_ntz").alias("window_end"))
        .agg(F.sum("reports").alias("reports"), F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    )


AUDIT_SCHEMA = (
    "report_id long, location string, region string, date date, reported_at timestamp_ntz, lateness_hours double"
)


def lateness_hours(date: Column, reported_at: Column) -> Column:
    """Hours from the end of the report's day to its arrival."""
    day_end = F.unix_date(F.date_add(date, 1)).cast("bigint") * F.lit(86_400_000_000)
    return (ntz_micros(reported_at) - day_end) / F.lit(3_600_000_000.0)


def run_late_audit(
    spark: SparkSession,
    source: str,
    late_after_hours: float = 72.0,
    root: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamFolders:
    """Append first reports (revision 1) arriving more than
    ``late_after_hours`` after their day ended to an audit table. Reports
    delivered twice are written twice; the reader takes them once."""
    folders = stream_folders(spark, f"late_reports_{late_after_hours:g}h", source, root)
    stream = (
        report_stream(spark, source, max_files_per_trigger)
        .filter(F.col("revision") == 1)
        .withColumn("lateness_hours", lateness_hours(F.col("date"), F.col("reported_at")))
        .filter(F.col("lateness_hours") > F.lit(float(late_after_hours)))
        .select("report_id", "location", "region", "date", "reported_at", "lateness_hours")
    )
    return run_to_sink(stream, folders, trigger)


def current_late_audit(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The audit table with every report once."""
    return read_sink(spark, folders, AUDIT_SCHEMA).distinct()


# --------------------------------------------------------------------------
# Job entry points over a folder of tables
# --------------------------------------------------------------------------
def stream_reports_to_daily_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """National daily flows with each region's latest revision."""
    source = table_path(base_dir, "case_reports")
    return current_daily_flows(spark, run_daily_flows(spark, source))


def stream_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative cases and deaths per location from the report stream."""
    source = table_path(base_dir, "case_reports")
    return current_running_totals(spark, run_running_totals(spark, source))


def stream_latest_location_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest reported day of each location with that day's flows."""
    source = table_path(base_dir, "case_reports")
    return current_latest_snapshot(spark, run_latest_snapshot(spark, source))


def stream_region_reporting_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of continuous reporting per region (gaps over 7 days split)."""
    source = table_path(base_dir, "case_reports")
    return current_region_sessions(spark, run_region_sessions(spark, source))


def stream_weekly_report_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports received per location in weekly arrival windows."""
    source = table_path(base_dir, "case_reports")
    return current_weekly_windows(spark, run_weekly_windows(spark, source))


def stream_late_report_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """First reports arriving more than 72 hours after their day ended."""
    source = table_path(base_dir, "case_reports")
    return current_late_audit(spark, run_late_audit(spark, source))


# --------------------------------------------------------------------------
# What each job's current table holds once the whole input has been read,
# stated in DuckDB SQL; the tests compare the streams with these.
# --------------------------------------------------------------------------
_COUNTED_REPORTS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location, region, date
                                           ORDER BY revision DESC, reported_at DESC, report_id DESC) AS rn
               FROM (SELECT DISTINCT * FROM case_reports))
WHERE rn = 1
"""

STREAM_REPORTS_TO_DAILY_FLOWS_SQL = f"""
SELECT location, date, CAST(sum(new_cases) AS BIGINT) AS new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths, CAST(sum(new_tests) AS BIGINT) AS new_tests,
       count(*) AS regions
FROM ({_COUNTED_REPORTS_SQL}) GROUP BY location, date
"""

STREAM_RUNNING_TOTALS_SQL = f"""
SELECT location, date, CAST(sum(new_cases) OVER w AS BIGINT) AS total_cases,
       CAST(sum(new_deaths) OVER w AS BIGINT) AS total_deaths
FROM ({STREAM_REPORTS_TO_DAILY_FLOWS_SQL})
WINDOW w AS (PARTITION BY location ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STREAM_LATEST_LOCATION_SNAPSHOT_SQL = f"""
SELECT location, date AS latest_date, new_cases, new_deaths, regions
FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rn
      FROM ({STREAM_REPORTS_TO_DAILY_FLOWS_SQL}))
WHERE rn = 1
"""

STREAM_REGION_REPORTING_SESSIONS_SQL = """
WITH days AS (SELECT DISTINCT location, region, date FROM case_reports),
marked AS (SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY location, region ORDER BY date) <= 7
                          THEN 0 ELSE 1 END AS starts FROM days),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY location, region ORDER BY date) AS session FROM marked)
SELECT location, region, min(date) AS session_start, max(date) AS session_end, count(*) AS days_reported
FROM numbered GROUP BY location, region, session
"""

STREAM_WEEKLY_REPORT_WINDOWS_SQL = """
SELECT location, date_trunc('week', reported_at) AS window_start,
       date_trunc('week', reported_at) + INTERVAL 7 DAYS AS window_end,
       count(*) AS reports, CAST(sum(new_cases) AS BIGINT) AS new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths
FROM (SELECT DISTINCT * FROM case_reports)
GROUP BY location, window_start
"""

STREAM_LATE_REPORT_AUDIT_SQL = """
SELECT report_id, location, region, date, reported_at,
       (epoch_us(reported_at) - epoch_us(CAST(date + 1 AS TIMESTAMP))) / 3.6e9 AS lateness_hours
FROM (SELECT DISTINCT * FROM case_reports)
WHERE revision = 1
  AND (epoch_us(reported_at) - epoch_us(CAST(date + 1 AS TIMESTAMP))) / 3.6e9 > 72
"""

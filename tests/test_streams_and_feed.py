"""Stream jobs resumed after a stop, with redelivered reports arriving late;
feed loading reruns, restarts and quarantine reasons; typed result tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from epipanel.sources import feed, session_tables
from epipanel.sources.tables import WIDE_FEED_SCHEMA
from epipanel.streaming import reports as R
from epipanel.streaming import silences


@pytest.fixture(scope="module")
def split_reports(small_dir):
    """The report table cut into four delivery files by arrival time; the
    last file delivers early reports that no file held before, and copies."""
    src = os.path.join(small_dir, "case_reports.parquet")
    parts = tempfile.mkdtemp(prefix="report-parts-")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW r AS SELECT * FROM read_parquet('{src}')")
    q1, q2 = con.execute("SELECT quantile_disc(reported_at, 0.4), quantile_disc(reported_at, 0.8) FROM r").fetchone()
    cuts = [
        f"reported_at <= TIMESTAMP '{q1}' AND report_id % 53 <> 0",
        f"reported_at > TIMESTAMP '{q1}' AND reported_at <= TIMESTAMP '{q2}'",
        f"reported_at > TIMESTAMP '{q2}'",
        "(report_id % 97 = 0 OR report_id % 53 = 0) AND reported_at <= TIMESTAMP '{q}'".format(q=q1),
    ]
    files = []
    for i, cond in enumerate(cuts):
        path = os.path.join(parts, f"part-{i}.parquet")
        con.execute(f"COPY (SELECT * FROM r WHERE {cond}) TO '{path}' (FORMAT PARQUET)")
        files.append(path)
    full = duckdb.connect()
    full.execute(f"CREATE VIEW case_reports AS SELECT * FROM read_parquet('{parts}/*.parquet')")
    return files, full


def deliver(files, folder):
    for f in files:
        shutil.copy(f, folder)


JOBS = [
    ("stream_reports_to_daily_flows", R.run_daily_flows, R.current_daily_flows),
    ("stream_running_totals", R.run_running_totals, R.current_running_totals),
    ("stream_latest_location_snapshot", R.run_latest_snapshot, R.current_latest_snapshot),
    ("stream_region_reporting_sessions", R.run_region_sessions, R.current_region_sessions),
    ("stream_weekly_report_windows", R.run_weekly_windows, R.current_weekly_windows),
    ("stream_late_report_audit", R.run_late_audit, R.current_late_audit),
    ("stream_silent_regions", silences.run_silence_alarms, silences.current_silences),
]
STATEMENTS = {**vars(R), **vars(silences)}


@pytest.mark.parametrize("name, run, current", JOBS, ids=[j[0] for j in JOBS])
def test_stream_resumes_without_loss_or_double_counting(spark, split_reports, name, run, current):
    files, full = split_reports
    source = tempfile.mkdtemp(prefix="report-source-")
    root = tempfile.mkdtemp(prefix="stream-root-")
    deliver(files[:2], source)
    run(spark, source, root=root)
    deliver(files[2:], source)
    folders = run(spark, source, root=root)
    first = rows_of_spark(current(spark, folders))
    cols, expected = rows_of_duck(full, STATEMENTS[name.upper() + "_SQL"])
    assert_same_rows(first, expected)
    files_before = sorted(os.listdir(folders.output))
    folders = run(spark, source, root=root)
    assert sorted(os.listdir(folders.output)) == files_before
    assert sorted(rows_of_spark(current(spark, folders))) == sorted(first)


def test_small_batches_give_the_same_flows(spark, split_reports):
    files, full = split_reports
    source, root = tempfile.mkdtemp(prefix="report-source-"), tempfile.mkdtemp(prefix="stream-root-")
    deliver(files, source)
    folders = R.run_daily_flows(spark, source, root=root, max_files_per_trigger=1)
    assert len(os.listdir(folders.output)) >= len(files)
    assert folders.query is not None and not folders.query.isActive
    _, expected = rows_of_duck(full, R.STREAM_REPORTS_TO_DAILY_FLOWS_SQL)
    assert_same_rows(rows_of_spark(R.current_daily_flows(spark, folders)), expected)


def test_a_day_with_very_many_regions_takes_no_longer_than_its_reports(spark):
    source, root = tempfile.mkdtemp(prefix="report-source-"), tempfile.mkdtemp(prefix="stream-root-")
    # Made-up reports: 20,000 regions of one location, each with a revised count for the same day.
    made = spark.range(40_000).selectExpr(
        "id AS report_id", "'Ora' AS location", "string(id % 20000) AS region", "date'2023-01-01' AS date", "1 + id DIV 20000 AS new_cases",
        "0L AS new_deaths", "CAST(NULL AS long) AS new_tests", "int(1 + id DIV 20000) AS revision", "'made up' AS source", "timestamp_ntz'2023-01-02 00:00:00' AS reported_at",
    )
    made.write.mode("append").parquet(source)
    began = time.monotonic()
    folders = R.run_daily_flows(spark, source, root=root)
    assert [tuple(r) for r in R.current_daily_flows(spark, folders).collect()] == [("Ora", dt.date(2023, 1, 1), 40_000, 0, None, 20_000)]
    assert time.monotonic() - began < 60


def test_totals_are_summed_anew_from_the_first_changed_day(spark):
    # Made-up flows: the second day was revised, and its new version is stored twice.
    rows = [("Ora", 1, 5, 0), ("Ora", 2, 3, 0), ("Ora", 2, 7, 1), ("Ora", 2, 7, 1), ("Ora", 3, 4, 0), ("Elsewhere", 2, 1, 0)]
    flows = spark.createDataFrame([(name, dt.date(2023, 1, day), cases, 1, None, 1, version) for name, day, cases, version in rows], R.FLOW_SCHEMA)
    changed = spark.createDataFrame([("Ora", dt.date(2023, 1, 2))], "location string, first date")
    got = sorted(tuple(r) for r in R.totals_from(flows, changed).collect())
    assert got == [("Ora", dt.date(2023, 1, 2), 12, 2), ("Ora", dt.date(2023, 1, 3), 16, 3)]


def test_the_snapshot_stores_only_reports_of_the_newest_days(spark):
    source, root = tempfile.mkdtemp(prefix="report-source-"), tempfile.mkdtemp(prefix="stream-root-")

    def send(*reports):
        made = [(i, "Ora", region, dt.date(2023, 1, day), cases, 0, None, revision, "made up", dt.datetime(2023, 1, 9)) for i, region, day, cases, revision in reports]
        spark.createDataFrame(made, R.CASE_REPORTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        return R.run_latest_snapshot(spark, source, root=root)

    # Made-up reports: a second region and a correction of the newest day come later, with a late report of an older day.
    send((1, "north", 1, 5, 1), (2, "south", 1, 6, 1), (3, "north", 2, 7, 1))
    folders = send((4, "south", 2, 8, 1), (5, "north", 2, 9, 2), (6, "west", 1, 100, 1))
    assert [tuple(r) for r in R.current_latest_snapshot(spark, folders).collect()] == [("Ora", dt.date(2023, 1, 2), 17, 0, 2)]
    stored = R.newest_snapshot(spark, f"{folders.output}/counted", R.COUNTED_SCHEMA)
    assert sorted((r.region, r.date.day, r.new_cases) for r in stored.collect()) == [("north", 2, 9), ("south", 2, 8)]


def test_sessions_split_on_gaps_longer_than_gap(spark):
    epoch = dt.date(1970, 1, 1)
    rows = [([16, 0, 30, 7, 15],), ([3],)]
    df = spark.createDataFrame(rows, "days array<int>")
    got = [
        [(s.session_start, s.session_end, s.days_reported) for s in r.sessions]
        for r in df.select(R.sessions_of_days(F.col("days"), 7).alias("sessions")).collect()
    ]

    def day(n):
        return epoch + dt.timedelta(days=n)

    assert got == [
        [(day(0), day(7), 2), (day(15), day(16), 2), (day(30), day(30), 1)],
        [(day(3), day(3), 1)],
    ]


# --------------------------------------------------------------------------
# Feed
# --------------------------------------------------------------------------
def made_up_feed(spark):
    """Delivery rows invented for the test: padded and upper-cased names,
    junk numbers, a dd/mm/yyyy date, an impossible date and a redelivery."""
    t1, t2 = dt.datetime(2023, 1, 2, 10), dt.datetime(2023, 1, 3, 9)
    blank = [None] * 6
    rows = [
        ("Alpha", "Asia", "2023-01-01", "100", "5", "1", None, "50", "2", None, None, *blank, "d1.csv", t1),
        ("  ALPHA ", "", "2023-01-01", "100", "7", "1", None, "52", "2", None, None, *blank, "d2.csv", t2),
        ("alpha", "Asia", "2023-01-02", "100.0", "3", "0", "", "55", "2", None, None, *blank, "d2.csv", t2),
        ("", "Asia", "2023-01-02", "1", "1", "1", None, "1", "1", None, None, *blank, "d2.csv", t2),
        ("Beta", "Europe", "02/01/2023", "1", "1", "1", None, "1", "1", None, None, *blank, "d2.csv", t2),
        ("Beta", "Europe", "2023-02-30", "1", "1", "1", None, "1", "1", None, None, *blank, "d2.csv", t2),
        ("Beta", "Europe", "2023-01-02", "#VALUE!", "1", "1", None, "1", "1", None, None, *blank, "d2.csv", t2),
        ("Beta", "Europe", "2023-01-02", "10", "1.5", "1", None, "1", "1", None, None, *blank, "d2.csv", t2),
        ("Beta", "Europe", "2023-01-03", " 10 ", "2", "0", None, "3", "0", None, None, "1.5", *blank[1:], "d2.csv", t2),
    ]
    return spark.createDataFrame(rows, WIDE_FEED_SCHEMA)


def test_quarantine_reasons(spark):
    got = {(r.source_file, r.reason): r.rejected_rows for r in feed.feed_quarantine_summary(made_up_feed(spark)).collect()}
    assert got == {("d2.csv", "empty_location"): 1, ("d2.csv", "bad_date"): 2, ("d2.csv", "bad_number"): 2}


def test_accepted_rows_are_typed_named_and_latest(spark):
    rows = {(r.location, r.date): r for r in feed.accepted_feed(made_up_feed(spark)).collect()}
    # 'Alpha', 'ALPHA' and 'alpha' tie on row count; the smallest spelling wins.
    assert set(rows) == {
        ("ALPHA", dt.date(2023, 1, 1)),
        ("ALPHA", dt.date(2023, 1, 2)),
        ("Beta", dt.date(2023, 1, 3)),
    }
    later = rows[("ALPHA", dt.date(2023, 1, 1))]
    assert later.new_cases == 7 and later.continent is None
    assert later.loaded_at == dt.datetime(2023, 1, 3, 9)
    assert rows[("ALPHA", dt.date(2023, 1, 2))].population == 100
    assert rows[("ALPHA", dt.date(2023, 1, 2))].new_tests is None
    beta = rows[("Beta", dt.date(2023, 1, 3))]
    assert beta.population == 10 and beta.extreme_poverty == 1.5


def test_spelling_ties_go_to_the_smallest_name(spark):
    names = {r.key: r.location for r in feed.canonical_locations(feed.typed_values(feed.validated_feed(made_up_feed(spark)).filter("reason IS NULL"))).collect()}
    assert names["alpha"] == "ALPHA"


def test_feed_rerun_and_restart(spark, small_dir):
    wide = spark.read.schema(WIDE_FEED_SCHEMA).parquet(os.path.join(small_dir, "wide_feed.parquet"))
    root = tempfile.mkdtemp(prefix="feed-root-")
    folder = f"{root}/load-{feed.version_tag(wide)}"
    # A run stopped after its first table: only the quarantine is complete.
    feed.write_once(spark, feed.quarantined_rows(wide), f"{folder}/quarantine")
    load = feed.load_wide_feed(spark, wide, root)
    assert load.quarantine.count() == feed.quarantined_rows(wide).count()
    listing = {d: sorted(os.listdir(f"{folder}/{d}")) for d in os.listdir(folder)}
    again = feed.load_wide_feed(spark, wide, root)
    assert {d: sorted(os.listdir(f"{folder}/{d}")) for d in os.listdir(folder)} == listing
    assert sorted(again.feed.collect()) == sorted(load.feed.collect())
    for name, table in load.tables.items():
        assert table.groupBy("location", "date").count().filter("count > 1").count() == 0


def test_a_half_written_table_is_written_anew(spark, small_dir):
    wide = spark.read.schema(WIDE_FEED_SCHEMA).parquet(os.path.join(small_dir, "wide_feed.parquet"))
    root = tempfile.mkdtemp(prefix="feed-root-")
    rows = feed.accepted_feed(wide)
    # A run stopped before it could mark the table as complete.
    rows.write.parquet(f"{root}/feed/attempt-stopped")
    os.remove(f"{root}/feed/attempt-stopped/_SUCCESS")
    stored = feed.write_once(spark, rows, f"{root}/feed")
    assert stored.count() == stored.select("location", "date").distinct().count() == rows.count()


def test_written_tables_are_clustered_by_date(spark, small_dir):
    wide = spark.read.schema(WIDE_FEED_SCHEMA).parquet(os.path.join(small_dir, "wide_feed.parquet"))
    stored = feed.write_once(spark, feed.accepted_feed(wide), tempfile.mkdtemp(prefix="feed-root-") + "/feed")
    spans = sorted(tuple(r) for r in stored.groupBy("_metadata.file_path").agg(F.min("date"), F.max("date")).select("min(date)", "max(date)").collect())
    assert all(last < first for (_, last), (first, _) in zip(spans, spans[1:]))


def test_all_white_space_is_trimmed_and_oversized_numbers_are_set_aside(spark):
    blank = [None] * 12
    at = dt.datetime(2023, 1, 2)
    # Values invented for the test: padding by tabs, and a count beyond 64 bits.
    rows = [("\tAlpha\n", "Asia", "2023-01-01", "\t12\t", "3\u00a0", *blank, "d.csv", at), ("Beta", "Asia", "2023-01-01", "9" * 25, "1", *blank, "d.csv", at)]
    wide = spark.createDataFrame(rows, WIDE_FEED_SCHEMA)
    assert [(r.location, r.population, r.new_cases) for r in feed.accepted_feed(wide).collect()] == [("Alpha", 12, 3)]
    assert [(r.location, r.reason) for r in feed.quarantined_rows(wide).collect()] == [("Beta", "bad_number")]


def test_merge_keeps_keys_unique_and_counts_add_up(spark, small_dir):
    from epipanel.sources import tables

    wide = tables.wide_feed(spark, small_dir)
    panel = {n: tables.scan_table(spark, small_dir, n) for n in tables.PANEL_TABLES}
    root = tempfile.mkdtemp(prefix="merge-root-")
    summary, merged = feed.merge_feed_into_panel(spark, wide, panel, root)
    for r in summary.collect():
        table = merged[r.table_name]
        assert table.count() == r.rows_replaced + r.rows_inserted + r.rows_kept
        assert table.groupBy("location", "date").count().filter("count > 1").count() == 0
    summary2, merged2 = feed.merge_feed_into_panel(spark, wide, panel, root)
    assert sorted(summary2.collect()) == sorted(summary.collect())


def test_an_upsert_shuffles_rows_once_and_lays_them_out_by_date(spark):
    def rows(*made):
        return spark.createDataFrame([(place, day and dt.date(2023, 1, day), cases) for place, day, cases in made], "location string, date date, new_cases long")

    # Made-up rows: Ora's second day holds two different rows, and two rows lack a part of their key.
    current = rows(("Ora", 1, 1), ("Ora", 2, 2), ("Ora", 2, 3), ("Pia", 1, 4), ("Pia", 1, 5), (None, 1, 6), ("Ora", None, 7))
    incoming = rows(("Pia", 1, 8), ("Pia", 3, None))
    merged = feed.upsert(current, incoming)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert feed.upsert(current.select("new_cases", "date", "location"), incoming).columns == ["location", "date", "new_cases"]
    stored = feed.write_once(spark, merged, tempfile.mkdtemp(prefix="upsert-") + "/merged", by_date=False)
    assert sorted((r.location, r.date and r.date.day, r.new_cases) for r in stored.filter("location IS NOT NULL AND date IS NOT NULL").collect()) == [
        ("Ora", 1, 1), ("Ora", 2, 2), ("Ora", 2, 3), ("Pia", 1, 8), ("Pia", 3, None)
    ]
    assert sorted(r.new_cases for r in stored.filter("location IS NULL OR date IS NULL").collect()) == [6, 7]
    assert stored.groupBy("date").agg(F.count_distinct("_metadata.file_path").alias("files")).filter("files > 1").count() == 0

    assert feed.merge_counts(current, incoming).collect() == [(1, 1, 4)]
    assert feed.merge_counts(current.limit(0), incoming.limit(0)).collect() == [(0, 0, 0)]


def test_result_table_rejects_long_names(spark):
    ddl = "continent VARCHAR(200), location VARCHAR(200), first_dose_per_population DECIMAL(10,4)"
    long_name = "x" * 201  # made up: longer than the declared column
    df = spark.createDataFrame([("Asia", long_name, 1.0)], "continent string, location string, first_dose_per_population double")
    with pytest.raises(Exception):
        session_tables.recreate_and_fill(spark, df, "too_long_names", ddl).collect()
    ok = spark.createDataFrame([("Asia", "y" * 200, 12.345678)], "continent string, location string, first_dose_per_population double")
    stored = session_tables.recreate_and_fill(spark, ok, "long_names", ddl).collect()
    assert len(stored[0].location) == 200 and str(stored[0].first_dose_per_population) == "12.3457"


def test_work_dir_comes_from_the_session(spark):
    # The configured folder itself: the next session finds the same one.
    assert session_tables.work_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_keys_with_disagreeing_rows_fail_the_run(spark):
    from epipanel.plans.quality import validate_panel_keys

    day = dt.date(2023, 1, 1)
    copies = spark.createDataFrame([("A", day, 1), ("A", day, 1)], "location string, date date, cases int")
    differing = spark.createDataFrame([("A", day, 1), ("A", day, 2)], "location string, date date, cases int")
    assert [tuple(r) for r in validate_panel_keys(copies, copies.limit(0), copies.limit(0)).collect()] == [("deaths", "A", day, 2, 1)]
    with pytest.raises(Exception, match="rows disagree for the key deaths A 2023-01-01"):
        validate_panel_keys(differing, copies, copies).collect()


def test_repeated_keys_are_found_whatever_their_month(spark):
    from epipanel.plans.quality import rows_of_months_with_repeats, validate_panel_keys

    last, before_1970 = dt.date(2023, 1, 31), dt.date(1969, 12, 31)
    january = [("A", dt.date(2023, 1, d), 1) for d in range(1, 32)]
    unique = [("A", dt.date(2023, 2, d), 1) for d in range(1, 29)] + [("B", last, 1), ("B", None, 1), (None, before_1970, 1)]
    repeated = [("A", last, 2), ("C", None, 1), ("C", None, 1), (None, last, 1), (None, last, 1), (None, last, 3), ("D", before_1970, None), ("D", before_1970, None)]
    table = spark.createDataFrame(january + unique + repeated, "location string, date date, cases int")
    found = validate_panel_keys(table, table.limit(0), table.limit(0), fail_on_conflict=False).collect()
    assert {tuple(r)[1:] for r in found} == {("A", last, 2, 2), ("C", None, 2, 1), (None, last, 3, 2), ("D", before_1970, 2, 1)}
    assert len(found) == 4
    # Months without a repeated day are left out before whole rows are compared.
    assert sorted(map(str, rows_of_months_with_repeats(table).collect())) == sorted(map(str, spark.createDataFrame(january + repeated, table.schema).collect()))


# --------------------------------------------------------------------------
# Running-total state function, against a plain recomputation
# --------------------------------------------------------------------------
class HeldState:
    """Minimal stand-in for a GroupState: holds one tuple between calls."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def flow_batch(rows):
    import pandas as pd

    return pd.DataFrame(
        {
            "location": ["A"] * len(rows),
            "date": [dt.date(2023, 1, d) for d, _, _, _ in rows],
            "new_cases": [c for _, c, _, _ in rows],
            "new_deaths": [x for _, _, x, _ in rows],
            "regions": [1] * len(rows),
            "version": [v for _, _, _, v in rows],
        }
    )


def test_running_totals_follow_the_newest_flow_version_of_each_day():
    from epipanel.streaming.keyed_state import running_totals

    # (day of month, new cases, new deaths, flow version); batch 2 revises
    # day 2 with a newer version, carries a stale version of day 3 and adds
    # day 4; batch 3 only replays rows already held, so nothing is emitted.
    batches = [
        [(1, 5, 0, 0), (2, 3, 1, 0), (3, 4, 0, 0), (2, 3, 1, 0)],
        [(2, 7, 1, 1), (3, 9, 9, 0), (4, 1, 0, 1)],
        [(1, 5, 0, 0), (2, 7, 1, 1)],
    ]
    state = HeldState()
    current = {}
    emitted = []
    for rows in batches:
        out = list(running_totals(("A",), iter([flow_batch(rows)]), state))
        emitted.append(out)
        for d, c, x, v in rows:
            if d not in current or v > current[d][2]:
                current[d] = (c, x, v)
        if not out:
            continue
        frame = out[0]
        expected, cases, deaths = {}, 0, 0
        for d in sorted(current):
            cases, deaths = cases + current[d][0], deaths + current[d][1]
            expected[dt.date(2023, 1, d)] = (cases, deaths)
        got = dict(zip(frame["date"], zip(frame["total_cases"], frame["total_deaths"])))
        assert all(expected[day] == got[day] for day in got)
        # The emitted days are a suffix of the location's calendar.
        assert sorted(got) == [day for day in sorted(expected) if day >= min(got)]
    first, second, third = emitted
    assert [list(f["date"]) for f in first] == [[dt.date(2023, 1, d) for d in (1, 2, 3)]]
    assert list(second[0]["date"]) == [dt.date(2023, 1, d) for d in (2, 3, 4)]
    assert list(second[0]["total_cases"]) == [12, 16, 17]
    assert list(second[0]["version"]) == [2, 2, 2]
    assert third == []


def test_latest_day_prefers_the_newest_date_then_the_newest_version(spark):
    d = dt.date
    rows = [
        ("A", d(2023, 1, 1), 5, 0, 1, 7),
        ("A", d(2023, 1, 2), 3, 1, 2, 1),
        ("A", d(2023, 1, 2), 4, 1, 2, 3),
        ("A", d(2023, 1, 2), 4, 1, 2, 3),
        ("B", d(2023, 1, 1), 9, 2, 1, 0),
    ]
    flows = spark.createDataFrame(
        rows, "location string, date date, new_cases long, new_deaths long, regions long, version long"
    )
    got = sorted(tuple(r) for r in R.latest_day_stream(flows).collect())
    assert got == [("A", d(2023, 1, 2), 4, 1, 2), ("B", d(2023, 1, 1), 9, 2, 1)]

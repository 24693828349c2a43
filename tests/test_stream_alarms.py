"""Alarms and weekly counts that a stream writes as soon as they are due, on
made-up reports."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np

from epipanel.sources.tables import CASE_REPORTS_SCHEMA
from epipanel.streaming import reports, silences

MONDAY = dt.datetime(2021, 3, 1)
WEEK = dt.timedelta(days=7)


def report(number: int, region: str, date: int, arrival: float):
    day = (MONDAY + dt.timedelta(days=date)).date()
    return (number, "Ora", region, day, 1, 0, None, 1, "press_release", MONDAY + dt.timedelta(days=arrival))


def deliver(spark, source: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, CASE_REPORTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def test_alarms_are_raised_without_another_report_of_the_region(spark):
    source, root = f"{tempfile.mkdtemp()}/reports", tempfile.mkdtemp()
    deliver(spark, source, [report(1, "a", 0, 1), report(2, "b", 0, 1), report(3, "b", 5, 6)])
    folders = silences.run_silence_alarms(spark, source, root)
    assert silences.raised_alarms(spark, folders).count() == 0
    # Only b reports, and a correction of an old day doesn't end a's silence.
    deliver(spark, source, [report(4, "b", 8, 9), report(5, "a", 0, 7)])
    silences.run_silence_alarms(spark, source, root)
    since = MONDAY + dt.timedelta(days=1)
    alarm = ("Ora", "a", since, since + WEEK, None, MONDAY.date())
    assert [tuple(r) for r in silences.raised_alarms(spark, folders).collect()] == [alarm]
    # The alarm isn't repeated when the region resumes, but its end is known.
    deliver(spark, source, [report(6, "a", 9, 10), report(6, "a", 9, 10)])
    silences.run_silence_alarms(spark, source, root)
    assert [tuple(r) for r in silences.raised_alarms(spark, folders).collect()] == [alarm]
    assert [tuple(r) for r in silences.current_silences(spark, folders).collect()] == [(*alarm[:4], MONDAY + dt.timedelta(days=10), alarm[5])]


def silences_by_definition(rows: list[tuple]) -> set[tuple]:
    now, found = max(r[9] for r in rows), set()
    for region in {r[2] for r in rows}:
        own = [(r[9], r[3]) for r in rows if r[2] == region]
        fresh = sorted({at for at, date in own if all(date > other for earlier, other in own if earlier < at)})
        for at, following in zip(fresh, [*fresh[1:], None]):
            if (following or now) > at + WEEK:
                found.add(("Ora", region, at, at + WEEK, following, max(date for earlier, date in own if earlier <= at)))
    return found


def test_silences_do_not_depend_on_the_order_of_delivery(spark):
    random = np.random.default_rng(4)
    rows = [report(i, f"r{random.integers(12)}", int(day), float(day + random.choice([1, 1.5, 2, 9]))) for i, day in enumerate(random.integers(0, 90, 260))]
    mixed = [rows[i] for i in random.permutation(len(rows))]
    source, root = f"{tempfile.mkdtemp()}/reports", tempfile.mkdtemp()
    for first in range(0, len(mixed), 90):
        deliver(spark, source, mixed[first : first + 90])
    folders = silences.run_silence_alarms(spark, source, root, max_files_per_trigger=1)
    expected = silences_by_definition(rows)
    got = [tuple(r) for r in silences.current_silences(spark, folders).collect()]
    assert len(got) == len(expected) > 20 and set(got) == expected


def test_weeks_are_written_once_they_are_over(spark):
    source, root = f"{tempfile.mkdtemp()}/reports", tempfile.mkdtemp()

    def after(*rows: tuple) -> tuple[dict, dict]:
        deliver(spark, source, list(rows))
        folders = reports.run_weekly_windows(spark, source, root)
        complete = {(r.region, r.week): r.reports for r in reports.complete_weeks(spark, folders).collect()}
        return complete, {r.window_start: r.reports for r in reports.current_weekly_windows(spark, folders).collect()}

    first, second = MONDAY.date(), (MONDAY + WEEK).date()
    assert after(report(1, "a", 0, 1), report(2, "b", 0, 6.9)) == ({}, {MONDAY: 2})
    # Another region's report shows that the week is over.
    assert after(report(3, "c", 6, 7)) == ({("a", first): 1, ("b", first): 1}, {MONDAY: 2, MONDAY + WEEK: 1})
    # Late deliveries correct a week that was written, and copies change nothing.
    assert after(report(4, "a", 2, 3), report(3, "c", 6, 7)) == ({("a", first): 2, ("b", first): 1}, {MONDAY: 3, MONDAY + WEEK: 1})
    complete, current = after(report(5, "a", 13, 15))
    assert complete[("c", second)] == 1 and current == {MONDAY: 3, MONDAY + WEEK: 1, MONDAY + 2 * WEEK: 1}

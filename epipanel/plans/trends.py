"""How epidemics change pace: phases of growth, reproduction numbers, and daily
cases freed of weekly reporting rhythms.

Everything is computed per location from at most one row per day, so no group
grows with the number of locations.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.operators.relational import drop_exact_copies, drop_rollups
from epipanel.plans.outbreaks import GAP_FREE_DAILY_PANEL_SQL, gap_free_daily_panel

MIN_PHASE_WEEKS = 4
# What each further phase must save in squared residuals.
PHASE_COST = 4.0
SAME_COST = 1e-9

# Days after infection on which a case may infect others, and how likely each is.
INFECTIOUS_DAYS = 20
_RAW_WEIGHTS = [k * math.exp(-0.4 * k) for k in range(1, INFECTIOUS_DAYS + 1)]
GENERATION_WEIGHTS = [weight / sum(_RAW_WEIGHTS) for weight in _RAW_WEIGHTS]
MIN_EXPECTED_CASES = 1.0

RHYTHM_DAYS = 31


def fit_phases(y: np.ndarray) -> list[tuple[int, int, float]]:
    """(first, end, slope) of the phases of steady change that describe ``y``
    best, found by dynamic programming over all cuts. Of equally good
    cuttings, the one with the longest last phases is taken."""
    n = len(y)
    y = y - y.mean()
    total, squares, moments = (np.concatenate([[0], np.cumsum(v)]) for v in (y, y * y, y * np.arange(n)))
    first, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    size = np.maximum(end - first, 2).astype(np.float64)
    own = total[None, :] - total[:, None]
    lever = moments[None, :] - moments[:, None] - (first + (size - 1) / 2) * own
    spread = size * (size**2 - 1) / 12
    residuals = squares[None, :] - squares[:, None] - own**2 / size - lever**2 / spread
    cost = np.where(end - first >= MIN_PHASE_WEEKS, PHASE_COST + np.maximum(residuals, 0), np.inf)

    best = np.zeros(n + 1)
    for at in range(1, n + 1):
        best[at] = (best[:at] + cost[:at, at]).min()
    phases, at, later = [], n, 0.0
    while at:
        begin = int(np.flatnonzero(best[:at] + cost[:at, at] + later <= best[n] + SAME_COST)[0])
        phases.append((begin, at, float(lever[begin, at] / spread[begin, at])))
        later += cost[begin, at]
        at = begin
    return phases[::-1]


def growth_phases(deaths: DataFrame) -> DataFrame:
    """The phases of steady growth or decline of each country's weekly cases.

    Only whole weeks, Monday to Sunday, between a country's first and last day
    count; weeks without cases or with negative sums count as zero. ``weekly_growth`` is
    the rise of the logarithm of cases per week. Countries with fewer than four weeks are left out."""
    days = drop_exact_copies(drop_rollups(deaths).select("location", "date", "new_cases"))
    weeks = days.groupBy("location", F.trunc("date", "week").alias("week")).agg(
        F.sum("new_cases").alias("cases"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )

    def phases_of(rows: pd.DataFrame) -> pd.DataFrame:
        start = pd.Timestamp(rows.first_date.min())
        start += pd.Timedelta(days=-start.weekday() % 7)
        end = pd.Timestamp(rows.last_date.max()) + pd.Timedelta(days=1)
        mondays = pd.date_range(start, end - pd.Timedelta(days=7), freq="7D")
        cases = pd.Series(rows.cases.to_numpy(dtype=float), index=pd.to_datetime(rows.week)).reindex(mondays)
        found = fit_phases(np.log1p(cases.fillna(0).clip(lower=0).to_numpy())) if len(mondays) >= MIN_PHASE_WEEKS else []
        return pd.DataFrame(
            [(rows.location.iloc[0], i, mondays[first].date(), mondays[end - 1].date(), slope) for i, (first, end, slope) in enumerate(found, 1)],
            columns=["location", "phase", "start_week", "end_week", "weekly_growth"],
        )

    return weeks.groupBy("location").applyInPandas(
        phases_of, "location string, phase int, start_week date, end_week date, weekly_growth double"
    )


def effective_reproduction_number(deaths: DataFrame) -> DataFrame:
    """For every country and day, how many new infections each case led to:
    the week's cases divided by those expected from earlier cases and the time that an
    infection takes to be passed on.

    Cases come from the daily series without gaps. A day needs 26 known days
    before it; with less than one expected case there is no estimate."""
    # A case adds to the expected cases of several days of the week.
    by_age = [sum(GENERATION_WEIGHTS[k - 1] for k in range(age - 6, age + 1) if 1 <= k <= INFECTIOUS_DAYS) for age in range(INFECTIOUS_DAYS + 7)]
    order = Window.partitionBy("location").orderBy("date")
    history = F.collect_list("daily_cases").over(order.rowsBetween(1 - len(by_age), 0))
    days = gap_free_daily_panel(deaths).select(
        "location", "date", F.sum("daily_cases").over(order.rowsBetween(-6, 0)).alias("cases_7day"), history.alias("history")
    ).filter(F.size("history") == len(by_age))
    weights = F.array(*[F.lit(weight) for weight in reversed(by_age)])
    expected = F.aggregate(F.zip_with("history", weights, lambda cases, weight: cases * weight), F.lit(0.0), lambda total, x: total + x)
    return days.select("location", "date", "cases_7day", expected.alias("expected_7day")).withColumn(
        "reproduction_number", F.when(F.col("expected_7day") >= MIN_EXPECTED_CASES, F.col("cases_7day") / F.col("expected_7day"))
    )


def weekday_adjusted_cases(deaths: DataFrame) -> DataFrame:
    """Each country's daily cases divided by how its weekday usually compares
    with the others in the nine weeks around it. Missing and negative counts
    are left out; a weekday without any count has no factor."""
    days = drop_exact_copies(drop_rollups(deaths).select("location", "date", "new_cases"))
    used = F.when(F.col("new_cases") >= 0, F.col("new_cases"))

    def near(*by):
        return Window.partitionBy("location", *by).orderBy(F.unix_date("date")).rangeBetween(-RHYTHM_DAYS, RHYTHM_DAYS)

    means = days.withColumns({"usual": F.avg(used).over(near()), "own": F.avg(used).over(near(F.weekday("date")))})
    factor = F.when(F.col("own").isNotNull(), F.when(F.col("usual") == 0, 1.0).otherwise(F.try_divide("own", "usual")))
    return means.withColumn("weekday_factor", factor).select(
        "location", "date", "new_cases", "weekday_factor", F.try_divide(used.cast("double"), "weekday_factor").alias("adjusted_cases")
    )


def excess_reporting_days(deaths: DataFrame) -> DataFrame:
    """Per country and weekday (1 is Monday), the mean share of a week's cases
    that were reported on that day. Only whole weeks with cases count, and
    corrections count as no cases."""
    days = drop_exact_copies(drop_rollups(deaths).select("location", "date", "new_cases"))
    cases = F.greatest(F.coalesce("new_cases", F.lit(0)), F.lit(0))
    own = [F.sum(F.when(F.weekday("date") == day, cases).otherwise(0)).alias(f"day_{day}") for day in range(7)]
    weeks = days.groupBy("location", F.trunc("date", "week").alias("week")).agg(
        F.sum(cases).alias("total"), F.min("date").alias("first_date"), F.max("date").alias("last_date"), *own
    )
    location = Window.partitionBy("location")
    whole = weeks.withColumns({"first_date": F.min("first_date").over(location), "last_date": F.max("last_date").over(location)}).filter(
        "total > 0 AND week >= first_date AND date_add(week, 6) <= last_date"
    )
    shares = whole.groupBy("location").agg(
        F.count("*").alias("weeks"), F.array(*[F.avg(F.lit(100.0) * F.col(f"day_{day}") / F.col("total")) for day in range(7)]).alias("shares")
    )
    return shares.select("location", "weeks", F.posexplode("shares").alias("day", "share")).select(
        "location", (F.col("day") + 1).alias("weekday"), "weeks", "share"
    )


# --------------------------------------------------------------------------
# The same results stated in DuckDB SQL, used by the tests.
# --------------------------------------------------------------------------
_COUNTRY_CASES = "SELECT DISTINCT location, date, new_cases FROM deaths WHERE continent IS NOT NULL"

EFFECTIVE_REPRODUCTION_NUMBER_SQL = f"""
WITH p AS (SELECT location, date, daily_cases AS c FROM ({GAP_FREE_DAILY_PANEL_SQL}) WHERE daily_cases IS NOT NULL),
w AS (SELECT k, k * exp(-0.4 * k) / (SELECT sum(j * exp(-0.4 * j)) FROM range(1, 21) s(j)) AS w FROM range(1, 21) t(k)),
e AS (SELECT a.location, a.date, sum(w * b.c) AS e, count(*) AS n
      FROM p a JOIN p b ON b.location = a.location AND a.date - b.date BETWEEN 1 AND 20 JOIN w ON k = a.date - b.date
      GROUP BY a.location, a.date),
s AS (SELECT a.location, a.date, sum(b.c) AS c, sum(e.e) AS e, count(*) AS n, min(e.n) AS m
      FROM p a JOIN p b ON b.location = a.location AND a.date - b.date BETWEEN 0 AND 6
      JOIN e ON e.location = b.location AND e.date = b.date GROUP BY a.location, a.date)
SELECT location, date, c AS cases_7day, e AS expected_7day, CASE WHEN e >= 1 THEN c / e END AS reproduction_number
FROM s WHERE n = 7 AND m = 20
"""

WEEKDAY_ADJUSTED_CASES_SQL = f"""
WITH d AS ({_COUNTRY_CASES}),
m AS (SELECT a.location, a.date, a.new_cases, avg(b.new_cases) AS usual,
             avg(b.new_cases) FILTER (WHERE (a.date - b.date) % 7 = 0) AS own
      FROM d a LEFT JOIN d b ON b.location = a.location AND abs(a.date - b.date) <= 31 AND b.new_cases >= 0
      GROUP BY a.location, a.date, a.new_cases),
f AS (SELECT *, CASE WHEN own IS NULL THEN NULL WHEN usual = 0 THEN 1e0 ELSE own / usual END AS weekday_factor FROM m)
SELECT location, date, new_cases, weekday_factor,
       CASE WHEN new_cases >= 0 AND weekday_factor > 0 THEN new_cases / weekday_factor END AS adjusted_cases FROM f
"""

EXCESS_REPORTING_DAYS_SQL = f"""
WITH d AS (SELECT location, date, greatest(coalesce(new_cases, 0), 0) AS c FROM ({_COUNTRY_CASES})),
s AS (SELECT location, min(date) AS a, max(date) AS z FROM d GROUP BY location),
w AS (SELECT location, CAST(date_trunc('week', date) AS DATE) AS week, sum(c) AS total FROM d GROUP BY location, week HAVING sum(c) > 0),
k AS (SELECT w.* FROM w JOIN s USING (location) WHERE week >= a AND week + 6 <= z)
SELECT k.location, CAST(i AS INTEGER) AS weekday, count(*) AS weeks, avg(1e2 * coalesce(c, 0) / total) AS share
FROM k CROSS JOIN range(1, 8) t(i) LEFT JOIN d ON d.location = k.location AND d.date = k.week + CAST(i - 1 AS INTEGER)
GROUP BY k.location, i
"""

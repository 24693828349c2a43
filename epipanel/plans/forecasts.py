"""Forecasts of weekly cases, learned from how well simple rules did before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.operators.relational import drop_exact_copies, drop_rollups
from epipanel.sources.feed import version_tag, write_once
from epipanel.sources.session_tables import work_dir

HORIZONS = 4
# A rule takes the median of so many weeks as level and follows this share of the recent growth. The
# first repeats the last week.
RULES = [(weeks, follow) for weeks in (1, 3, 5, 9) for follow in (0.0, 0.5, 1.0)]
TREND_WEEKS = 3
STEEPEST_GROWTH = 1.0
# Weeks after which an error counts half when rules are compared. Short, so that calm weeks
# aren't forecast by the rule that suited the last wave.
HALF_LIFE = 2


def weekly_cases(deaths: DataFrame) -> DataFrame:
    """Each country's cases in seven-day spans counted back from the latest
    date of all. ``week`` is 0 for the last span and -1 for the one before;
    ``cases`` is NULL where no count was reported."""
    days = drop_exact_copies(drop_rollups(deaths).select("location", "date", "new_cases"))
    latest = drop_rollups(deaths).agg(F.max("date")).first()[0]
    last = F.lit(latest).cast("date")
    weeks = days.groupBy("location", (-F.floor(F.datediff(last, "date") / 7)).cast("int").alias("week")).agg(F.sum("new_cases").alias("cases"))
    return weeks.withColumn("week_end", F.date_add(last, F.col("week") * 7))


def median_of(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def ruled_forecasts(weeks: DataFrame) -> DataFrame:
    """What every rule would have forecast after each week with cases:
    (location, week, horizon, rule, forecast, actual)."""
    order = Window.partitionBy("location").orderBy("week")
    used = F.greatest("cases", F.lit(0))

    def level(first: int, end: int) -> Column:
        return median_of(F.collect_list(F.when(F.col("cases").isNotNull(), used)).over(order.rangeBetween(first, end)))

    columns = {f"level_{n}": level(1 - n, 0) for n in sorted({n for n, _ in RULES})}
    columns |= {"recent": level(1 - TREND_WEEKS, 0), "earlier": level(1 - 2 * TREND_WEEKS, -TREND_WEEKS)}
    columns |= {f"actual_{h}": F.max("cases").over(order.rangeBetween(h, h)) for h in range(1, HORIZONS + 1)}
    growth = F.ln((F.col("recent") + 1) / (F.col("earlier") + 1)) / TREND_WEEKS
    growth = F.coalesce(F.least(F.greatest(growth, F.lit(-STEEPEST_GROWTH)), F.lit(STEEPEST_GROWTH)), F.lit(0.0))
    outcomes = [
        # The median stands for the middle of its weeks, so growth has further to go from there.
        F.struct(F.lit(h).alias("horizon"), F.lit(rule).alias("rule"), (F.col(f"level_{n}") * F.exp(F.col("growth") * follow * (h + (n - 1) / 2))).alias("forecast"), F.col(f"actual_{h}").alias("actual"))
        for h in range(1, HORIZONS + 1) for rule, (n, follow) in enumerate(RULES)
    ]
    known = weeks.withColumns(columns).filter("cases IS NOT NULL").withColumn("growth", growth)
    return known.select("location", "week", F.inline(F.array(*outcomes)))


def forecasts_after(weeks: DataFrame, last: int) -> DataFrame:
    """(location, horizon, forecast_cases) for the four weeks after week
    ``last``, learned from the weeks up to it alone.

    For each horizon the rule is used whose forecasts were off by the fewest
    cases so far, with recent errors counting most. Countries without cases in
    week ``last`` get no forecast."""
    tried = ruled_forecasts(weeks.filter(F.col("week") <= last))
    weight = F.pow(F.lit(0.5), (last - F.col("week")) / HALF_LIFE)
    errors = tried.filter("actual IS NOT NULL").groupBy("horizon", "rule").agg(F.sum(weight * F.abs(F.col("forecast") - F.col("actual"))).alias("error"))
    best = errors.groupBy("horizon").agg(F.min(F.struct("error", "rule")).alias("best")).select("horizon", F.col("best.rule").alias("best"))
    # Without any past to learn from, the last week is repeated.
    chosen = tried.filter(F.col("week") == last).join(best, "horizon", "left").filter(F.col("rule") == F.coalesce("best", F.lit(0)))
    return chosen.select("location", "horizon", F.col("forecast").alias("forecast_cases"))


def forecast_weekly_cases(spark: SparkSession, deaths: DataFrame, out_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Forecast each country's weekly cases four weeks ahead.

    Returns the forecasts of the last four known weeks, made without them, beside what
    happened and beside the last week before them; and the stored forecasts of
    the four weeks to come."""
    root = f"{(out_root or work_dir(spark)).rstrip('/')}/forecasts-{version_tag(deaths)}"
    weeks = write_once(spark, weekly_cases(deaths), f"{root}/weeks")
    coming = write_once(spark, forecasts_after(weeks, 0), f"{root}/coming")
    known = weeks.filter("cases IS NOT NULL")
    actual = known.filter(F.col("week") > -HORIZONS).select("location", (F.col("week") + HORIZONS).alias("horizon"), "week_end", F.col("cases").alias("actual_cases"))
    naive = known.filter(F.col("week") == -HORIZONS).select("location", F.col("cases").alias("naive_cases"))
    held_back = actual.join(naive, "location").join(forecasts_after(weeks, -HORIZONS), ["location", "horizon"])
    return held_back.select("location", "horizon", "week_end", "actual_cases", "naive_cases", "forecast_cases"), coming

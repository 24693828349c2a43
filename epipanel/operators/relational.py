"""Reusable relational steps over the daily panel.

Each function takes and returns a ``DataFrame`` and is built from Catalyst
operators only, so filters reach the Parquet scan and shuffles are planned by
Spark (with adaptive execution choosing broadcast joins from runtime sizes).
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.expressions import col_of, percent_of

KEY = ("location", "date")


# --------------------------------------------------------------------------
# De-duplication and keys
# --------------------------------------------------------------------------
def drop_exact_copies(df: DataFrame) -> DataFrame:
    """Keep one row of every group of identical rows.

    Spark plans this as a partial aggregation in every map task, an exchange
    on the whole row and a final aggregation. Copies are merged before the
    shuffle, so a group of copies holding a large share of the input never
    travels to one task. A later window or aggregate keyed on location pays
    its own exchange, but of rows that are already unique per key; hashing
    on location first would send every copy of a busy location to a single
    task and lose the map-side merge.
    """
    return df.distinct()


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct combinations of the given columns."""
    return df.select(*cols).distinct()


# --------------------------------------------------------------------------
# Filters
# --------------------------------------------------------------------------
def filter_compare(df: DataFrame, *conditions: Column) -> DataFrame:
    """Keep rows where every condition is true (NULL drops the row)."""
    return df.filter(functools.reduce(lambda a, b: a & b, conditions))


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Case-insensitive LIKE: '%' is any run of characters, '_' one character."""
    return df.filter(F.lower(F.col(column)).like(pattern.lower()))


def filter_in_list(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    return df.filter(F.col(column).isin(list(values)))


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    if not cols:
        return df
    return df.filter(functools.reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def drop_rollups(df: DataFrame) -> DataFrame:
    """Drop roll-ups (World, continents, income groups), which have no continent."""
    return df.filter(F.col("continent").isNotNull())


# --------------------------------------------------------------------------
# Latest-date snapshot and the three-table alignment
# --------------------------------------------------------------------------
def latest_date(df: DataFrame, date_col: str = "date") -> Column:
    """The table-wide greatest date as a scalar subquery (one small job that
    reads only the date column)."""
    return df.select(F.max(date_col)).scalar()


def latest_snapshot(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows on the table-wide latest date. A location that did not report
    that day is absent. The comparison is pushed into the Parquet scan as a
    runtime filter, so row groups of other dates are skipped."""
    return df.filter(F.col(date_col) == latest_date(df, date_col))


def join_inner(left: DataFrame, right: DataFrame, key: str | Sequence[str] = "continent") -> DataFrame:
    """Inner equi-join; rows with a NULL key drop out."""
    return left.join(right, list(key) if not isinstance(key, str) else key, "inner")


def join_composite_key(
    derived: DataFrame, base: DataFrame, keys: Sequence[str] = KEY
) -> DataFrame:
    """Join a result derived from a table back to that table's rows on a
    composite key (inner; the key columns appear once). Both sides are
    shuffled, see ``join_three_way``."""
    return derived.join(base.hint("merge"), list(keys), "inner")


def join_three_way(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, keys: Sequence[str] = KEY
) -> DataFrame:
    """Align the three daily tables on (location, date); a key missing from
    any one of them is lost. Each join shuffles both sides on the key; the
    second join reuses the first one's partitioning. No side is broadcast:
    these tables compress so well that a file of a few MB can hold millions
    of rows, which would all have to fit into the driver."""
    k = list(keys)
    return socio.join(deaths.hint("merge"), k, "inner").join(vacc.hint("merge"), k, "inner")


def latest_factor_base(
    socio: DataFrame,
    deaths: DataFrame,
    vacc: DataFrame,
    population_from: str = "socioeconomics",
) -> DataFrame:
    """Align the three tables on the latest date of ``socio``.

    The date is taken from ``socio`` before any filter; each table is cut to
    that date, stripped of exact copies and joined on (location, date), so a
    location missing from any one table that day is absent. ``population``
    comes from ``population_from`` ("socioeconomics" or "deaths"); both
    originals are also kept as ``socio_population`` and ``deaths_population``.
    """
    day = latest_date(socio)

    def cut(df: DataFrame, cols: list[str]) -> DataFrame:
        return drop_exact_copies(df.filter(F.col("date") == day).select(*cols))

    s = cut(socio, list(socio.columns)).withColumnRenamed("population", "socio_population")
    d = cut(deaths, ["location", "date", "population", "total_cases", "total_deaths"])
    d = d.withColumnRenamed("population", "deaths_population")
    v = cut(vacc, ["location", "date", "people_vaccinated", "people_fully_vaccinated"])
    joined = join_three_way(s, d, v)
    source = "socio_population" if population_from == "socioeconomics" else "deaths_population"
    return joined.withColumn("population", F.col(source))


# --------------------------------------------------------------------------
# Aggregation helpers
# --------------------------------------------------------------------------
def group_max(df: DataFrame, keys: Sequence[str], expr: str | Column, name: str = "max") -> DataFrame:
    """Peak of a value or ratio per group (NULLs skipped)."""
    return df.groupBy(*keys).agg(F.max(col_of(expr)).alias(name))


def group_sum(df: DataFrame, keys: Sequence[str], *cols: str) -> DataFrame:
    """Totals of the given columns per group, named as the columns."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def group_count(df: DataFrame, keys: Sequence[str], column: str, name: str = "n") -> DataFrame:
    """Number of non-NULL values of ``column`` per group."""
    return df.groupBy(*keys).agg(F.count(column).alias(name))


def group_avg(df: DataFrame, keys: Sequence[str], expr: str | Column, name: str = "avg") -> DataFrame:
    """Unweighted mean of a value or of per-row ratios per group."""
    return df.groupBy(*keys).agg(F.avg(col_of(expr)).alias(name))


def global_agg(df: DataFrame, *aggs: Column) -> DataFrame:
    """Ungrouped aggregates: always exactly one row, computed as partial
    aggregates in every task and merged in one small final step."""
    return df.agg(*aggs)


def group_having(
    df: DataFrame, keys: Sequence[str], agg: Column, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate per group and keep the groups whose unrounded aggregate
    passes ``predicate`` (given the aggregate column). The aggregate is
    named ``value``."""
    return df.groupBy(*keys).agg(agg.alias("value")).filter(predicate(F.col("value")))


def ratio_of_sums(
    df: DataFrame, keys: Sequence[str], num: str, den: str, name: str = "percentage"
) -> DataFrame:
    """One group total as a percentage of another: 100 * sum(num) / sum(den),
    NULL for a zero or NULL denominator."""
    return df.groupBy(*keys).agg(percent_of(F.sum(num), F.sum(den)).alias(name))


def population_by_continent(deaths: DataFrame) -> DataFrame:
    """Sum of population over the distinct (location, continent, population)
    triples of each continent; a location with two populations counts twice."""
    triples = (
        deaths.filter(F.col("continent").isNotNull())
        .select("location", "continent", "population")
        .distinct()
    )
    return triples.groupBy("continent").agg(F.sum("population").alias("total_population"))


# --------------------------------------------------------------------------
# Top-k
# --------------------------------------------------------------------------
def top_n_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (no ties: the order
    should end with a unique tie-breaker). Spark plans this as a partial
    ``WindowGroupLimit`` before the shuffle, so each map task sends at most
    ``n`` rows per group however large the group is."""
    groups = [group] if isinstance(group, str) else list(group)
    rn = "__rn" if rank_col is None else rank_col
    w = Window.partitionBy(*groups).orderBy(*order)
    out = df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) <= n)
    return out.drop(rn) if rank_col is None else out


def sort_by_hidden_key(df: DataFrame, key: str | Column | Sequence[str | Column], *outputs: str | Column) -> DataFrame:
    """Sort on columns that are not in the output (a raw date or an
    unrounded ratio), then keep only ``outputs``; the projection keeps the
    sort order."""
    keys = list(key) if isinstance(key, (list, tuple)) else [key]
    return df.orderBy(*[col_of(k) for k in keys]).select(*[col_of(o) for o in outputs])


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows overall; planned as TakeOrderedAndProject (a
    per-partition top-n and a merge), never a full sort."""
    return df.orderBy(*order).limit(n)


# --------------------------------------------------------------------------
# Set operations
# --------------------------------------------------------------------------
def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by position, keeping duplicates."""
    return functools.reduce(DataFrame.union, dfs)

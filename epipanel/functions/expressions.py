"""Column builders used by every analysis.

All of them return a ``Column`` made only of Spark's built-in expressions, so
they stay inside whole-stage code generation and never leave the JVM.

Conventions shared with the DuckDB cross-checks in ``duckdb_sql``:

* ``pct(a, b)`` is ``100 * a / b`` in double precision, NULL when either side
  is NULL or ``b`` is zero (a zero population must not fail a large job).
* ``round_half_away(x, n)`` rounds halves away from zero on the binary value
  of the double, written as ``sign(x) * floor(|x| * 10^n + 0.5) / 10^n`` so
  that both engines agree bit for bit.
* ``num(x)`` is German-style text: ``1234567`` gives ``1.234.567`` and
  ``1234.5`` gives ``1.234,50``.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Above this magnitude a double has no fractional digits left to round, and
# Spark's floor() (which returns a BIGINT) would saturate.
EXACT_DOUBLE_LIMIT = float(2**52)

# Life-expectancy bands: upper bounds (exclusive) and labels; anything else,
# NULL included, is the last label.
LIFE_EXPECTANCY_EDGES = (60.0, 70.0, 80.0)
LIFE_EXPECTANCY_LABELS = ("Very Low", "Low", "Normal", "High")


def col_of(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def percent_of(num: str | Column, den: str | Column) -> Column:
    """100 * num / den as a double; NULL for a NULL side or a zero denominator."""
    return F.try_divide(F.lit(100.0) * col_of(num).cast("double"), col_of(den).cast("double"))


# The short name used throughout the analyses.
pct = percent_of


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL for a NULL side or a zero denominator."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def round_half_away(c: str | Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero, as a double."""
    x = col_of(c).cast("double")
    scale = F.lit(float(10**places))
    rounded = F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)) / scale + F.lit(0.0)
    return F.when(F.abs(x) * scale >= F.lit(EXACT_DOUBLE_LIMIT), x).otherwise(rounded)


def scale_thousands(c: str | Column) -> Column:
    """Divide by 1000 and round to a whole number (half away from zero)."""
    return round_half_away(col_of(c).cast("double") / F.lit(1000.0), 0)


def replace_text(c: str | Column, old: str = ",00", new: str = "") -> Column:
    """Replace every literal occurrence of ``old``."""
    return F.replace(col_of(c), F.lit(old), F.lit(new))


def format_number_de(c: str | Column, formatted: bool = True) -> Column:
    """German number text: '.' groups thousands, ',' precedes two decimals,
    a trailing ',00' is dropped. NULL stays NULL. With ``formatted=False``
    the number itself."""
    if not formatted:
        return col_of(c)
    two_places = F.format_number(round_half_away(c, 2), 2)
    return replace_text(F.translate(two_places, ",.", ".,"), ",00", "")


num = format_number_de


def format_date_de(c: str | Column, formatted: bool = True) -> Column:
    """German short date, for example 04.07.2021; with ``formatted=False``
    the date itself."""
    if not formatted:
        return col_of(c)
    return F.date_format(col_of(c), "dd.MM.yyyy")


def case_bucket(
    c: str | Column,
    edges: tuple[float, ...] = LIFE_EXPECTANCY_EDGES,
    labels: tuple[str, ...] = LIFE_EXPECTANCY_LABELS,
    null_label: str | None = None,
) -> Column:
    """Half-open bands: value < edges[0] gets labels[0], and so on; anything
    else gets the last label. NULL also gets the last label unless
    ``null_label`` is given."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    x = col_of(c)
    expr = None
    for edge, label in zip(edges, labels):
        cond = x < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if null_label is not None:
        expr = expr.when(x.isNull(), F.lit(null_label))
    return expr.otherwise(F.lit(labels[-1]))


# The window expressions below keep each ``by`` group in one task. They serve
# daily tables freed of copies, where a location has one row per day: some
# thousand rows in ten years, however many locations the table holds.


def running_sum(c: str | Column, by: str = "location", order: str = "date") -> Column:
    """Cumulative total per ``by`` in ``order``. The frame is RANGE up to the
    current row, so tied order values share a total. NULL until the first
    value; later NULLs keep the total."""
    return F.sum(col_of(c)).over(Window.partitionBy(by).orderBy(order))


def partition_total(c: str | Column, by: str = "location") -> Column:
    """Whole-partition total on every row."""
    return F.sum(col_of(c)).over(Window.partitionBy(by))


def last_known(
    c: str | Column, by: str = "location", order: str = "date", strictly_before: bool = False
) -> Column:
    """The last non-NULL value per ``by`` up to the row in ``order``, or
    before it with ``strictly_before``."""
    upto = -1 if strictly_before else Window.currentRow
    frame = Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    return F.last(col_of(c), ignorenulls=True).over(frame)


def trailing_mean(c: str | Column, days: int, by: str = "location", order: str = "date") -> Column:
    """Mean over the rows per ``by`` dated within the last ``days`` days.
    NULLs are skipped and days without a row are not counted."""
    if days < 1:
        raise ValueError("days must be at least 1")
    frame = Window.partitionBy(by).orderBy(F.unix_date(F.col(order))).rangeBetween(-(days - 1), 0)
    return F.avg(col_of(c)).over(frame)

"""The raw delivery feed: validation, quarantine, typing and the upsert into
the three typed daily tables.

Every value of the feed is text. A row is accepted only if every value
parses; a rejected row is kept, with the first reason that applies, in a
quarantine table instead of being dropped silently:

* ``empty_location`` - the location is missing or blank;
* ``bad_date`` - the date is missing or not ``yyyy-mm-dd`` (a real date);
* ``bad_number`` - a measure is not a decimal number, a count (population
  and the people counts) is not a whole number (``12.0`` is whole), or a
  number is too large for the typed tables.

Accepted rows get one spelling per location (the one most rows use when case
is ignored, ties to the smallest in binary order), and per location and day
the latest delivery wins (ties broken by the greatest row, so reruns agree).

Outputs are written as Parquet into folders named after the identity of
the input files, table by table; a table that is already complete is not
written again. Every attempt at writing a table has a folder of its own, and
only a complete one is read. A rerun therefore changes nothing, and a run
restarted after a stop, even in the middle of a table, gives the same tables
without deleting anything. Dated tables are sorted by date, so a query for one
day skips most files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.sources.session_tables import work_dir
from epipanel.sources.tables import (
    DEATHS_SCHEMA,
    FACTORS,
    FEED_VALUE_COLUMNS,
    SOCIOECONOMICS_SCHEMA,
    VACCINATIONS_SCHEMA,
)

# Columns holding whole numbers in the typed tables.
COUNT_COLUMNS = (
    "population",
    "new_cases",
    "new_deaths",
    "new_tests",
    "total_cases",
    "total_deaths",
    "people_vaccinated",
    "people_fully_vaccinated",
)
# Columns holding decimal numbers.
DECIMAL_COLUMNS = FACTORS
NUMBER_COLUMNS = COUNT_COLUMNS + DECIMAL_COLUMNS

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

TABLE_SCHEMAS = {
    "deaths": DEATHS_SCHEMA,
    "vaccinations": VACCINATIONS_SCHEMA,
    "socioeconomics": SOCIOECONOMICS_SCHEMA,
}


def clean_text(c: str | Column) -> Column:
    """Trim surrounding white space; an empty result is NULL."""
    t = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", "")
    return F.when(t == "", F.lit(None)).otherwise(t)


def whole_number(c: str) -> Column:
    """A count's text as a bigint, by way of an exact decimal; NULL if it doesn't fit."""
    return F.col(c).try_cast("decimal(38,9)").try_cast("bigint")


def rejection_reason() -> Column:
    """The first validation rule a cleaned row breaks, NULL if none."""
    bad_number = F.lit(False)
    for c in NUMBER_COLUMNS:
        pattern = WHOLE_PATTERN if c in COUNT_COLUMNS else DECIMAL_PATTERN
        fits = whole_number(c).isNotNull() if c in COUNT_COLUMNS else F.abs(F.col(c).try_cast("double")) < float("inf")
        bad_number = bad_number | (F.col(c).isNotNull() & ~(F.col(c).rlike(pattern) & F.coalesce(fits, F.lit(False))))
    date_ok = F.col("date").rlike(DATE_PATTERN) & F.try_to_date(F.col("date"), "yyyy-MM-dd").isNotNull()
    return (
        F.when(F.col("location").isNull(), F.lit("empty_location"))
        .when(F.col("date").isNull() | ~date_ok, F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
    )


def validated_feed(wide: DataFrame) -> DataFrame:
    """Every feed row with cleaned text values and its ``reason`` (NULL for
    accepted rows)."""
    cleaned = wide.select(
        *[clean_text(c).alias(c) for c in FEED_VALUE_COLUMNS], "source_file", "loaded_at"
    )
    return cleaned.withColumn("reason", rejection_reason())


def typed_values(df: DataFrame) -> DataFrame:
    """Cast the cleaned text of accepted rows to the typed-table types.
    Counts go through an exact decimal, so '12.0' is 12."""
    casts = []
    for c in FEED_VALUE_COLUMNS:
        if c == "date":
            casts.append(F.to_date(F.col(c), "yyyy-MM-dd").alias(c))
        elif c in COUNT_COLUMNS:
            casts.append(whole_number(c).alias(c))
        elif c in DECIMAL_COLUMNS:
            casts.append(F.col(c).cast("double").alias(c))
        else:
            casts.append(F.col(c))
    return df.select(*casts, "source_file", "loaded_at")


def canonical_locations(rows: DataFrame) -> DataFrame:
    """(key, location): for each case-folded name the spelling most rows
    use, ties to the smallest in binary order. One row per location."""
    spellings = rows.groupBy(F.lower("location").alias("key"), "location").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("key").orderBy(F.col("n").desc(), F.col("location").asc())
    return spellings.withColumn("rank", F.row_number().over(w)).filter("rank = 1").select("key", "location")


def accepted_rows(wide: DataFrame) -> DataFrame:
    """Every feed row that passes validation, typed, with names as delivered.
    Written out, so the raw text is parsed once however often they are read."""
    work_dir(wide.sparkSession)
    return typed_values(validated_feed(wide).filter(F.col("reason").isNull())).checkpoint()


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per location and date: the latest delivery of the typed,
    accepted ``rows``, with canonical location names."""
    value_cols = [c for c in FEED_VALUE_COLUMNS if c not in ("location", "date")]
    # Redeliveries are reduced before the join, so a busy location brings one row per day to it.
    latest = rows.groupBy(F.lower("location").alias("key"), "date").agg(
        F.max(F.struct("loaded_at", "source_file", *value_cols)).alias("w")
    )
    return latest.join(canonical_locations(rows), "key").select(
        "location",
        F.col("w.continent").alias("continent"),
        "date",
        *[F.col(f"w.{c}").alias(c) for c in value_cols if c != "continent"],
        F.col("w.loaded_at").alias("loaded_at"),
    )


def accepted_feed(wide: DataFrame) -> DataFrame:
    """The latest delivery of every location and date of a raw feed."""
    return latest_deliveries(accepted_rows(wide))


def latest_values(wide: DataFrame) -> DataFrame:
    """One typed row per location and date from all rows of its latest
    delivery: of each value the greatest, so that a blank in one row doesn't
    hide what another has. Names as in ``latest_deliveries``."""
    return greatest_values(accepted_rows(wide))


def greatest_values(rows: DataFrame) -> DataFrame:
    """``latest_values`` of typed, accepted ``rows``."""
    value_cols = [c for c in FEED_VALUE_COLUMNS if c not in ("location", "date")]
    deliveries = rows.groupBy(F.lower("location").alias("key"), "date", "loaded_at").agg(*[F.max(c).alias(c) for c in value_cols])
    latest = deliveries.groupBy("key", "date").agg(F.max_by(F.struct(*value_cols), "loaded_at").alias("w"))
    return latest.join(canonical_locations(rows), "key").select("location", "date", "w.*")


def feed_value_history(wide: DataFrame) -> DataFrame:
    """Every version of each delivered figure with the time it was valid, so
    the data can be read as it was published at any moment.

    Deliveries loaded at the same time count as one, with the greatest value;
    a delivery that repeats the current value starts no version."""
    rows = accepted_rows(wide)
    measures = [c for c in COUNT_COLUMNS if c != "population"]
    delivered = rows.groupBy(F.lower("location").alias("key"), "date", "loaded_at").agg(*[F.max(c).alias(c) for c in measures])
    values = delivered.unpivot(["key", "date", "loaded_at"], measures, "measure", "value")
    in_order = Window.partitionBy("key", "date", "measure").orderBy("loaded_at")
    first = F.row_number().over(in_order) == 1
    changed = values.withColumn("changed", first | ~F.col("value").eqNullSafe(F.lag("value").over(in_order))).filter("changed")
    versions = changed.select(
        "key", "date", "measure", F.row_number().over(in_order).alias("version"), "value",
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_order).alias("valid_to"),
    )
    named = versions.join(canonical_locations(rows), "key")
    return named.select("location", "date", "measure", "version", "value", "valid_from", "valid_to")


def quarantined_rows(wide: DataFrame) -> DataFrame:
    """Rejected feed rows as delivered (cleaned text) with their reason."""
    return validated_feed(wide).filter(F.col("reason").isNotNull())


def feed_quarantine_summary(wide: DataFrame) -> DataFrame:
    """Rejected rows per delivery file and reason, repeats included."""
    return quarantined_rows(wide).groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("rejected_rows")
    )


def split_feed(typed: DataFrame) -> dict[str, DataFrame]:
    """The three typed tables' columns taken from typed feed rows."""
    return {name: typed.select(*schema.fieldNames()) for name, schema in TABLE_SCHEMAS.items()}


# --------------------------------------------------------------------------
# Writing: folders named after the input's checksum, one table at a time
# --------------------------------------------------------------------------
def content_tag(df: DataFrame) -> str:
    """Order-independent checksum of a DataFrame's rows (one aggregation)."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    n, total = df.agg(F.count(F.lit(1)), F.sum(row_hash.cast("decimal(38,0)"))).first()
    return f"{n}-{abs(int(total or 0)) % (1 << 64):016x}"


def version_tag(df: DataFrame) -> str:
    """Identity of a table read from files: one aggregation over the files'
    paths, sizes and modification times, which reads none of the columns.
    Other DataFrames are identified by their rows."""
    try:
        files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    except AnalysisException:
        return "c" + content_tag(df)
    return "f" + content_tag(files)


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first attempt at writing ``folder`` that was finished, if any."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/attempt-*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    return min((str(f.getPath().getParent()) for f in found or ()), default=None)


def write_once(spark: SparkSession, df: DataFrame, folder: str, by_date: bool = True) -> DataFrame:
    """Write ``df`` below ``folder`` unless a complete copy is already there,
    then read the stored rows back (which also cuts the lineage). Rows with a date
    are laid out by it, unless ``by_date`` is false."""
    if complete_attempt(spark, folder) is None:
        if by_date and "date" in df.columns and "reason" not in df.columns:
            df = df.repartitionByRange("date").sortWithinPartitions("date", "location")
        df.write.parquet(f"{folder}/attempt-{uuid.uuid4().hex}")
    return spark.read.schema(df.schema).parquet(complete_attempt(spark, folder))


@dataclass(frozen=True)
class FeedLoad:
    folder: str
    feed: DataFrame
    tables: dict[str, DataFrame]
    quarantine: DataFrame


def stored_validation(spark: SparkSession, wide: DataFrame, out_root: str | None = None) -> tuple[str, DataFrame, DataFrame]:
    """The folder of a feed's results, its validated rows and those rejected.
    The raw text is parsed once; everything else reads the result."""
    root = (out_root or f"{work_dir(spark).rstrip('/')}/feed").rstrip("/")
    folder = f"{root}/load-{version_tag(wide)}"
    validated = write_once(spark, validated_feed(wide), f"{folder}/validated")
    return folder, validated, write_once(spark, validated.filter("reason IS NOT NULL"), f"{folder}/quarantine")


def upsert(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """``current`` with the rows of ``incoming`` added, which replace those of
    the same location and date; these two columns come first.

    Both are shuffled once, by ranges of dates, and come out laid out by date,
    so that ``write_once`` needs no shuffle of its own (``by_date=False``)."""
    rows = current.withColumn("is_new", F.lit(False)).unionByName(incoming.withColumn("is_new", F.lit(True)))
    same_day = Window.partitionBy("date", "location")
    marked = rows.repartitionByRange("date").withColumn("has_new", F.max("is_new").over(same_day))
    # A missing location or date equals no other.
    merged = marked.filter("is_new OR NOT has_new OR location IS NULL OR date IS NULL")
    return merged.select("location", "date", *[c for c in current.columns if c not in ("location", "date")])


def merge_counts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row: the days of ``current`` that ``incoming`` replaces, those it
    adds and those that are kept.

    Each location and month has one bit per day, so only a row for each month
    is shuffled and held in memory. A missing date has a bit of its own."""
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.coalesce(F.dayofmonth("date"), F.lit(0)))
    none = F.lit(0).cast("long")

    def days(rows: DataFrame, in_table: Column, in_feed: Column) -> DataFrame:
        return rows.select("location", F.trunc("date", "month").alias("month"), in_table.alias("in_table"), in_feed.alias("in_feed"))

    both = days(current, day_bit, none).unionByName(days(incoming, none, day_bit))
    months = both.groupBy("location", "month").agg(F.bit_or("in_table").alias("in_table"), F.bit_or("in_feed").alias("in_feed"))
    return months.selectExpr(
        "coalesce(sum(bit_count(in_table & in_feed)), 0) AS rows_replaced",
        "coalesce(sum(bit_count(in_feed & ~in_table)), 0) AS rows_inserted",
        "coalesce(sum(bit_count(in_table & ~in_feed)), 0) AS rows_kept",
    )


def load_wide_feed(spark: SparkSession, wide: DataFrame, out_root: str | None = None) -> FeedLoad:
    """Validate and type the feed, quarantine rejected rows and write the
    accepted rows as the three typed tables. Returns the stored tables."""
    folder, validated, quarantine = stored_validation(spark, wide, out_root)
    feed = write_once(spark, latest_deliveries(typed_values(validated.filter("reason IS NULL"))), f"{folder}/feed")
    tables = {name: write_once(spark, df, f"{folder}/{name}") for name, df in split_feed(feed).items()}
    return FeedLoad(folder, feed, tables, quarantine)


def merge_feed_into_panel(
    spark: SparkSession,
    wide: DataFrame,
    panel: dict[str, DataFrame],
    out_root: str | None = None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Upsert the accepted feed into the typed tables by location and date.

    ``panel`` maps 'deaths', 'vaccinations' and 'socioeconomics' to their
    current rows. For each table a feed row replaces the row with the same
    key, new keys are added and the other rows are kept (exact copies once).
    Returns per-table counts and the merged tables as stored."""
    load = load_wide_feed(spark, wide, out_root)
    counts = []
    merged = {}
    for name, schema in TABLE_SCHEMAS.items():
        cols = schema.fieldNames()
        current = panel[name].select(*cols).distinct()
        incoming = load.tables[name]
        counts.append(merge_counts(panel[name], incoming).select(F.lit(name).alias("table_name"), "*"))
        tag = version_tag(panel[name])
        merged[name] = write_once(spark, upsert(current, incoming.select(*cols)), f"{load.folder}/merged-{name}-{tag}", by_date=False)
    summary = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return summary, merged


# --------------------------------------------------------------------------
# The same results stated in DuckDB SQL, used by the tests.
# --------------------------------------------------------------------------
def _feed_sql() -> dict[str, str]:
    cleaned = ", ".join(rf"NULLIF(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '') AS {c}" for c in FEED_VALUE_COLUMNS)
    bad_number = " OR ".join(
        f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '{WHOLE_PATTERN if c in COUNT_COLUMNS else DECIMAL_PATTERN}'))"
        + (f" OR ({c} IS NOT NULL AND TRY_CAST(TRY_CAST({c} AS DECIMAL(38,9)) AS BIGINT) IS NULL)" if c in COUNT_COLUMNS else "")
        for c in NUMBER_COLUMNS
    )
    validated = f"""
    SELECT *, CASE WHEN location IS NULL THEN 'empty_location'
                   WHEN date IS NULL OR NOT regexp_full_match(date, '{DATE_PATTERN}')
                        OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date'
                   WHEN {bad_number} THEN 'bad_number' END AS reason
    FROM (SELECT {cleaned}, source_file, loaded_at FROM wide_feed)"""
    typed_cols = ", ".join(
        f"CAST(CAST({c} AS DECIMAL(38,9)) AS BIGINT) AS {c}" if c in COUNT_COLUMNS
        else f"CAST({c} AS DOUBLE) AS {c}" if c in DECIMAL_COLUMNS
        else f"CAST({c} AS DATE) AS {c}" if c == "date"
        else c
        for c in FEED_VALUE_COLUMNS
    )
    value_cols = [c for c in FEED_VALUE_COLUMNS if c not in ("location", "date")]
    order = ", ".join(["loaded_at DESC", "source_file DESC"] + [f"{c} DESC NULLS LAST" for c in value_cols])
    accepted = f"""
    WITH typed AS (SELECT {typed_cols}, source_file, loaded_at FROM ({validated}) WHERE reason IS NULL),
    names AS (SELECT key, location FROM (
                SELECT lower(location) AS key, location,
                       row_number() OVER (PARTITION BY lower(location) ORDER BY count(*) DESC, location) AS rn
                FROM typed GROUP BY lower(location), location) WHERE rn = 1),
    renamed AS MATERIALIZED (SELECT n.location, t.* EXCLUDE (location) FROM typed t JOIN names n ON n.key = lower(t.location))"""
    latest = f"""{accepted}
    SELECT location, continent, date, {", ".join(c for c in value_cols if c != "continent")}, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY {order}) AS rn FROM renamed)
    WHERE rn = 1"""
    measures = [c for c in COUNT_COLUMNS if c != "population"]
    history = accepted + ", delivered AS (" + " UNION ALL ".join(
        f"SELECT location, date, loaded_at, '{c}' AS measure, max({c}) AS value FROM renamed GROUP BY location, date, loaded_at" for c in measures
    ) + """),
    steps AS (SELECT *, lag(value) OVER w AS previous, row_number() OVER w AS rn FROM delivered
              WINDOW w AS (PARTITION BY location, date, measure ORDER BY loaded_at))
    SELECT location, date, measure, row_number() OVER w AS version, value, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
    FROM steps WHERE rn = 1 OR value IS DISTINCT FROM previous
    WINDOW w AS (PARTITION BY location, date, measure ORDER BY loaded_at)"""
    summary = f"""
    SELECT source_file, reason, count(*) AS rejected_rows FROM ({validated})
    WHERE reason IS NOT NULL GROUP BY source_file, reason"""
    merges = []
    for name, schema in TABLE_SCHEMAS.items():
        merges.append(f"""
    SELECT '{name}' AS table_name,
           count(*) FILTER (WHERE t.location IS NOT NULL AND f.location IS NOT NULL) AS rows_replaced,
           count(*) FILTER (WHERE t.location IS NULL) AS rows_inserted,
           count(*) FILTER (WHERE f.location IS NULL) AS rows_kept
    FROM (SELECT DISTINCT location, date FROM {name}) t
    FULL OUTER JOIN (SELECT location, date FROM accepted) f
      ON f.location = t.location AND f.date = t.date""")
    merge = f"WITH accepted AS ({latest})\n" + "\nUNION ALL\n".join(merges)
    return {"load": latest, "summary": summary, "merge": merge, "history": history, "accepted": accepted}


_FEED_SQL = _feed_sql()
# Common table expressions up to ``renamed``: every accepted row, typed, with canonical names.
ACCEPTED_FEED_SQL = _FEED_SQL["accepted"]
LOAD_WIDE_FEED_SQL = _FEED_SQL["load"]
FEED_VALUE_HISTORY_SQL = _FEED_SQL["history"]
FEED_QUARANTINE_SUMMARY_SQL = _FEED_SQL["summary"]
MERGE_FEED_INTO_PANEL_SQL = _FEED_SQL["merge"]

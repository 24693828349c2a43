"""Typed daily tables and the regional report stream: schemas and readers.

Every table is read with a declared schema, so no footer has to be sampled to
infer one and a drifting file fails loudly instead of silently changing type.
Tables live as ``<base_dir>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_KEY_FIELDS = [
    T.StructField("location", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("population", T.LongType()),
]

DEATHS_SCHEMA = T.StructType(
    _KEY_FIELDS
    + [
        T.StructField(name, T.LongType())
        for name in ("new_cases", "new_deaths", "new_tests", "total_cases", "total_deaths")
    ]
)

VACCINATIONS_SCHEMA = T.StructType(
    _KEY_FIELDS
    + [
        T.StructField("people_vaccinated", T.LongType()),
        T.StructField("people_fully_vaccinated", T.LongType()),
    ]
)

# The six location attributes, in table order.
FACTORS = (
    "extreme_poverty",
    "gdp_per_capita",
    "population_density",
    "median_age",
    "handwashing_facilities",
    "life_expectancy",
)

SOCIOECONOMICS_SCHEMA = T.StructType(
    _KEY_FIELDS + [T.StructField(name, T.DoubleType()) for name in FACTORS]
)

# Columns of the raw delivery feed that carry values, in delivery order.
FEED_VALUE_COLUMNS = (
    "location",
    "continent",
    "date",
    "population",
    "new_cases",
    "new_deaths",
    "new_tests",
    "total_cases",
    "total_deaths",
    "people_vaccinated",
    "people_fully_vaccinated",
    *FACTORS,
)

WIDE_FEED_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in FEED_VALUE_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CASE_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("new_cases", T.LongType()),
        T.StructField("new_deaths", T.LongType()),
        T.StructField("new_tests", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "deaths": DEATHS_SCHEMA,
    "vaccinations": VACCINATIONS_SCHEMA,
    "socioeconomics": SOCIOECONOMICS_SCHEMA,
    "wide_feed": WIDE_FEED_SCHEMA,
    "case_reports": CASE_REPORTS_SCHEMA,
}

PANEL_TABLES = ("deaths", "vaccinations", "socioeconomics")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "deaths")


def vaccinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "vaccinations")


def socioeconomics(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "socioeconomics")


def wide_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "wide_feed")


def case_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "case_reports")

"""Small tables that a stream carries from one micro-batch to the next.

Each batch stores the whole table anew, under its number, from the table before it and
the keys that changed. A batch that is repeated after a stop finds what it
has stored, and readers need only the newest one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/batch-{batch_id:012d}"


def complete_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """Path of the complete rows of each batch below ``folder``, by its number."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch-*/attempt-*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers) or ()
    attempts = sorted((str(f.getPath().getParent()) for f in found), reverse=True)
    return {int(path.split("/")[-2].removeprefix("batch-")): path for path in attempts}


def stored_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows that all batches stored below ``folder``."""
    paths = complete_batches(spark, folder).values()
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def newest_snapshot(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows stored by the last complete batch, or by the last one before
    number ``before``; none if there is no such batch."""
    batches = complete_batches(spark, folder)
    earlier = [number for number in batches if before is None or number < before]
    return spark.read.schema(schema).parquet(batches[max(earlier)]) if earlier else spark.createDataFrame([], schema)


def overlay(current: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` with the rows of ``changed`` in place of those with the same keys."""
    return current.join(changed.select(*keys), keys, "left_anti").unionByName(changed)

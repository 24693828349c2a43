"""Typed result tables: drop, create, insert by position, read back.

Tables are external Parquet tables in the session catalog. Their files live
under the shared work folder (see ``work_dir``), never on a machine-local
path of a cluster node. Each creation takes a fresh sub-folder, so dropping
and recreating a table never has to delete files, and a rerun that is
stopped half way leaves the previous table's files untouched.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and result tables.

    It is the cluster's ``spark.checkpoint.dir`` itself, so a later session
    finds what an earlier one left there. When that is unset and the
    session runs in local mode, a fresh scratch folder is created and set as
    the checkpoint folder; on a cluster an unset value is an error, because a
    node-local folder would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    scratch = tempfile.mkdtemp(prefix="epipanel-work-")
    spark.sparkContext.setCheckpointDir(scratch)
    return spark.sparkContext.getCheckpointDir() or scratch


def drop_table_if_exists(spark: SparkSession, name: str) -> None:
    """Drop a table or temporary view of that name; nothing if absent.
    External table files are left in place."""
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_temp_table(
    spark: SparkSession, name: str, columns_ddl: str, location: str | None = None
) -> str:
    """Create an empty typed Parquet table for this run's results, for example with
    ``columns_ddl="continent VARCHAR(200), rate DECIMAL(10,4)"``. Writes
    that overflow a declared length or precision fail. Returns the folder."""
    if location is None:
        location = f"{work_dir(spark).rstrip('/')}/tables/{name}/{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION '{location}'")
    return location


def insert_select(df: DataFrame, name: str) -> None:
    """Append rows by position, coerced to the table's declared types."""
    df.write.insertInto(name)


def recreate_and_fill(spark: SparkSession, df: DataFrame, name: str, columns_ddl: str) -> DataFrame:
    """Drop ``name`` if present, create it with ``columns_ddl``, insert
    ``df`` and return the stored rows."""
    drop_table_if_exists(spark, name)
    create_temp_table(spark, name, columns_ddl)
    insert_select(df, name)
    return spark.table(name)

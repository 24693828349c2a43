"""Shards of nearly equal size in key order, by histogram sort.

Before any row moves, the boundaries between shards are found: tasks count
the exact bytes below candidate keys, and the candidates close in on the keys
that cut the table evenly. Then every row goes to its place in one exchange.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from epipanel.sources.session_tables import work_dir

SHARDS = 40
ROW_OVERHEAD = 16
# A boundary may be off by this share of a shard.
TOLERANCE = 0.01
# Candidate keys counted in one round, over all boundaries.
PROBES = 1 << 14
KEY_BYTES = 16


@dataclass(frozen=True)
class Cut:
    """A key with the rows and bytes of all smaller keys."""

    key: int
    rows: int
    size: int


def _packed_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Two signed columns as one byte string that sorts like the pair."""
    pair = np.stack([high, low], axis=1).view(np.uint64) ^ np.uint64(1 << 63)
    return pair.astype(">u8").view(f"S{KEY_BYTES}").ravel()


def _as_bytes(keys: list[int]) -> np.ndarray:
    return np.array([key.to_bytes(KEY_BYTES, "big") for key in keys], dtype=f"S{KEY_BYTES}")


def _as_binary(keys: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(KEY_BYTES), len(keys), [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary())


def _histogram(keyed: DataFrame, probes: list[int]) -> dict[int, tuple[int, int, int, int]]:
    """Per number of probes at or below a key: rows, bytes, smallest and
    largest key. Each task passes on one row for each gap between probes."""
    edges = _as_bytes(probes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _packed_keys(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            order = np.argsort(keys)
            keys, sizes = keys[order], batch.column(2).to_numpy()[order]
            gap, first = np.unique(np.searchsorted(edges, keys, side="right"), return_index=True)
            last = np.append(first[1:], len(keys)) - 1
            if len(gap):
                columns = [pa.array(gap), pa.array(last - first + 1), pa.array(np.add.reduceat(sizes, first)), _as_binary(keys[first]), _as_binary(keys[last])]
                yield pa.RecordBatch.from_arrays(columns, ["gap", "n", "size", "low", "high"])

    parts = keyed.mapInArrow(run, "gap long, n long, size long, low binary, high binary")
    merged = parts.groupBy("gap").agg(F.sum("n"), F.sum("size"), F.min("low"), F.max("high")).collect()
    return {gap: (n, size, int.from_bytes(low, "big"), int.from_bytes(high, "big")) for gap, n, size, low, high in merged}


def find_cuts(keyed: DataFrame, pieces: int, tolerance: float) -> list[Cut]:
    """The cuts before each piece but the first, and one after the last row.

    ``keyed`` has two key columns and a size. A cut is settled once it is
    within ``tolerance`` bytes of its place or no key lies between the
    nearest candidates; until then the keys between these are probed evenly.
    """
    [(n, total, lowest, highest)] = _histogram(keyed, []).values()
    end = Cut(highest + 1, n, total)
    targets = [total * piece // pieces for piece in range(1, pieces)]
    # Around each open target: the cuts below and above, and the keys that exist between them.
    around = {i: (Cut(lowest, 0, 0), end, lowest, highest) for i in range(len(targets))}
    settled: dict[int, Cut] = {}
    while True:
        for i, (below, above, low, high) in list(around.items()):
            nearest = min(below, above, key=lambda cut: abs(cut.size - targets[i]))
            if abs(nearest.size - targets[i]) <= tolerance or low == high:
                settled[i] = nearest
                del around[i]
        if not around:
            return [*(settled[i] for i in range(len(targets))), end]
        each = max(2, PROBES // len(around))
        spans = {(low, high) for _, _, low, high in around.values()}
        inner = {low + max(1, (high - low) * k // each) for low, high in spans for k in range(1, each + 1)}
        outer = {cut.key for below, above, _, _ in around.values() for cut in (below, above) if cut != end}
        probes = sorted(inner | outer)
        gaps = _histogram(keyed, probes)
        rows, size, cuts = 0, 0, []
        for gap, probe in enumerate(probes):
            own = gaps.get(gap, (0, 0))
            rows, size = rows + own[0], size + own[1]
            cuts.append(Cut(probe, rows, size))
        cuts.append(end)
        sizes = [cut.size for cut in cuts]
        for i in around:
            # The last cut at or below the target, and what follows it.
            at = int(np.searchsorted(sizes, targets[i], side="right")) - 1
            _, _, low, high = gaps[at + 1]
            around[i] = (cuts[at], cuts[at + 1], low, high)


def shard_rows(df: DataFrame, high: Column, low: Column, size: Column, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard,
    in key order) so that shards hold nearly the same number of bytes.

    Rows are ordered by two whole-number keys. ``size`` is a row's bytes and
    must be positive. A shard's size differs from the mean by at most twice
    ``tolerance`` (a share of the mean) or the largest group of rows with equal
    keys, which stays together. Equal first keys stay together too unless
    that would exceed the tolerance, so a group of copies is cut only as far as balance asks. Null keys come first, a null size counts as 1. Other columns are kept;
    columns named ``shard`` or ``slot`` are replaced. An empty table gives no rows.

    No shard is sorted in one task: each consists of pieces, several for
    every shuffle partition over all shards, and the histogram says how many
    rows lie before a piece.
    """
    spark = df.sparkSession
    work_dir(spark)
    df = df.drop("shard", "slot")
    least = F.lit(-(1 << 63)).cast("long")
    keys = [F.coalesce(high.cast("long"), least), F.coalesce(low.cast("long"), least), F.coalesce(size.cast("long"), F.lit(1))]
    keyed = df.select(*(key.alias(name) for key, name in zip(keys, ("high", "low", "size")))).checkpoint()
    names = [f"c{i}" for i in range(len(df.columns))]
    if keyed.isEmpty():
        return df.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    each = -(-4 * partitions // shards)
    bytes_each = keyed.agg(F.sum("size")).first()[0] / shards
    cuts = find_cuts(keyed, shards * each, tolerance * bytes_each)
    edges = _as_bytes([cut.key for cut in cuts[:-1]])
    starts = [0, *(cut.rows for cut in cuts[:-1])]
    # Rows of the shard that lie before each piece.
    before = np.array([rows - starts[piece // each * each] for piece, rows in enumerate(starts)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, high, low = batch.columns
            piece = np.searchsorted(edges, _packed_keys(high.to_numpy(), low.to_numpy()), side="right")
            columns += [high, low, pa.array(piece.astype(np.int32)), pa.array(before[piece])]
            yield pa.RecordBatch.from_arrays(columns, [*names, "high", "low", "piece", "before"])

    # Numbered names, as the table may have columns called like ours.
    numbered = df.select("*", *keys[:2]).toDF(*names, "high", "low")
    schema = StructType([*numbered.schema, StructField("piece", IntegerType()), StructField("before", LongType())])
    order = Window.partitionBy("piece").orderBy("high", "low")
    slot = F.col("before") + F.row_number().over(order) - 1
    placed = numbered.mapInArrow(run, schema).withColumn("slot", slot).withColumn("shard", F.floor(F.col("piece") / each).cast("int"))
    return placed.select(*(F.col(name).alias(column) for name, column in zip(names, df.columns)), "shard", "slot")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document. Documents are ordered by a hash
    of their text, so equal texts lie side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    placed = shard_rows(docs, F.col("text_hash"), F.col("doc_id"), F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

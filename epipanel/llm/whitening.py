"""Whitening of embeddings with exact second moments.

Components count as whole numbers. Every block of rows packs each dimension's
bits into words, one word for 64 rows, so the bits that two dimensions have in
common are counted by AND and popcount. Weighted by their places these counts
are exact cross-products. Sums of whole numbers don't depend on the order in
which tasks finish, and centring takes place before anything is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
# Larger components can't be told apart as whole numbers and scaled without overflow.
LARGEST = float(1 << 40)
BLOCK_ROWS = 4096


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Words of each dimension and bit, [dimension, bit, word], from rows of
    numbers that aren't negative."""
    rows, size = values.shape
    packed = np.zeros((size, bits, -(-rows // 64) * 8), dtype=np.uint8)
    columns = np.ascontiguousarray(values.T)
    for bit in range(bits):
        own = np.packbits((columns >> bit) & 1 == 1, axis=1)
        packed[:, bit, : own.shape[1]] = own
    return packed.view(np.uint64)


def cross_products(planes: np.ndarray) -> np.ndarray:
    """Exact sums over rows of every product of two dimensions, as Python
    integers, so no size of table overflows."""
    size, bits, _ = planes.shape
    by_place = np.zeros((2 * bits - 1, size, size), dtype=np.int64)
    for one in range(size):
        for bit in range(bits):
            common = np.bitwise_count(planes[one, bit] & planes[one:]).sum(axis=2, dtype=np.int64)
            by_place[bit : bit + bits, one, one:] += common.T
    upper = sum(counts.astype(object) << place for place, counts in enumerate(by_place))
    return upper + np.triu(upper, 1).T


def block_moments(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of each dimension and of each product of two, as Python integers.
    The planes hold distances from the block's smallest numbers, so a narrow
    range needs few of them."""
    lowest = values.min(axis=0)
    above = values - lowest
    products = cross_products(bit_planes(above, max(1, int(above.max()).bit_length())))
    sums, lowest = above.sum(axis=0).astype(object), lowest.astype(object)
    shifted = np.outer(lowest, sums)
    n = len(values)
    return sums + n * lowest, products + shifted + shifted.T + n * np.outer(lowest, lowest)


@dataclass
class Whitening:
    """What maps scaled vectors of one length to their components."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(cls, n: int, sums: np.ndarray, products: np.ndarray, components: int) -> Whitening:
        """``sums`` and ``products`` are exact. Directions without variance
        are left out, as they can't be scaled to one."""
        covariance = (n * products - np.outer(sums, sums)) / n**2
        values, vectors = np.linalg.eigh(covariance.astype(np.float64))
        values, vectors = values[::-1], vectors.T[::-1]
        total = values.sum()
        used = np.flatnonzero(values > total * len(values) * np.finfo(np.float64).eps)[:components]
        # The largest entry of a direction is positive, so reruns agree.
        largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1)
        return cls(n, sums, (vectors * np.sign(largest))[used], values[used], values[used] / total if total else values[used])

    def apply(self, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """The rows' components, and the exact squared distance of ``n``
        times each row from the sums."""
        widest = max(abs(int(values.max())), abs(int(values.min()))) * 2 * self.n
        exact = widest**2 * values.shape[1] >= 1 << 63
        away = values.astype(object) * self.n - self.sums if exact else values * self.n - self.sums.astype(np.int64)
        squares = (away**2).sum(axis=1)
        deviation = pa.array(squares.tolist(), pa.decimal128(38)) if exact else pa.array(squares).cast(pa.decimal128(38))
        centred = away.astype(np.float64) / self.n
        return centred @ self.directions.T / np.sqrt(self.eigenvalues), deviation


def scaled_vectors(df: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, x) with whole numbers ``x``; unusable vectors are left out."""
    vectors = df.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    scaled = F.transform("vector", lambda c: F.floor(c * SCALE) + SHIFT)
    return vectors.filter((F.size("vector") > 0) & usable).select("vec_id", scaled.alias("x"))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, row numbers, matrix) for each length of vector, in blocks."""
    offsets = batch.column("x").offsets.to_numpy()
    sizes, flat = np.diff(offsets), batch.column("x").flatten().to_numpy()
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        for first in range(0, len(rows), BLOCK_ROWS):
            part = rows[first : first + BLOCK_ROWS]
            yield size, part, flat[(offsets[part] - offsets[0])[:, None] + np.arange(size)]


def fit_whitenings(scaled: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """A whitening for each length of vector, from all vectors. What reaches
    the driver depends on the vectors' length only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, values in _by_length(batch):
                sums, products = block_moments(values)
                # One matrix: the products, then a row of sums that ends in the number of rows.
                own = np.block([[products, sums[:, None]], [sums[None, :], np.array([[len(values)]], dtype=object)]])
                moments[size] = moments.get(size, 0) + own
        for size, own in moments.items():
            i, j = np.triu_indices(size + 1)
            columns = [pa.array(np.full(len(i), size)), pa.array(i), pa.array(j), pa.array(own[i, j].tolist(), pa.decimal128(38))]
            yield pa.RecordBatch.from_arrays(columns, ["size", "i", "j", "total"])

    parts = scaled.select("x").mapInArrow(run, "size long, i long, j long, total decimal(38, 0)")
    matrices: dict[int, np.ndarray] = {}
    for size, i, j, total in parts.groupBy("size", "i", "j").agg(F.sum("total")).collect():
        matrix = matrices.setdefault(size, np.zeros((size + 1, size + 1), dtype=object))
        matrix[i, j] = matrix[j, i] = int(total)
    return {size: Whitening.fit(m[-1, -1], m[-1, :-1], m[:-1, :-1], components) for size, m in matrices.items()}


def identity_error(whitened: DataFrame) -> float:
    """Largest absolute difference between the covariance of ``whitened``
    arrays and the identity, measured over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.diff(batch.column(0).offsets.to_numpy())
            flat, at = batch.column(0).flatten().to_numpy(), np.cumsum(length) - length
            for size in np.unique(length[length > 0]).tolist():
                rows = flat[at[length == size][:, None] + np.arange(size)]
                rows = np.hstack([rows, np.ones((len(rows), 1))])
                i, j = np.triu_indices(size + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(i), size)), pa.array(i), pa.array(j), pa.array((rows.T @ rows)[i, j])], ["size", "i", "j", "total"]
                )

    parts = whitened.select("whitened").mapInArrow(run, "size long, i long, j long, total double")
    totals = {(r.size, r.i, r.j): r.total for r in parts.groupBy("size", "i", "j").agg(F.sum("total").alias("total")).collect()}
    error = 0.0
    for (size, i, j), total in totals.items():
        if j < size:
            n = totals[size, size, size]
            covariance = total / n - totals[size, i, size] * totals[size, j, size] / n**2
            error = max(error, abs(covariance - (i == j)))
    return error


def whiten(df: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Project vectors on their main directions, each scaled to variance one.

    Returns vec_id, whitened (an array of at most ``components`` numbers, by
    falling variance), explained (each one's share of the whole variance), n
    (vectors fitted to) and deviation (exact sum over dimensions of
    ``(n * x - S) ** 2``, S being the sum of x). A component c counts as
    ``x = floor(1024 * c) + 100000``.

    Vectors that are null or empty, or hold null, non-finite or huge numbers
    (from 2**40 on), are left out. Vectors of different length are fitted apart.
    Directions without variance are left out, so equal vectors get an empty
    array. Repeated rows count each time; an empty table gives no rows. Other
    columns are ignored.
    """
    scaled = scaled_vectors(df, vec_id, embedding)
    fitted = df.sparkSession.sparkContext.broadcast(fit_whitenings(scaled, components))
    kind = dict(scaled.dtypes)["vec_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, values in _by_length(batch):
                own = fitted.value[size]
                whitened, deviation = own.apply(values)
                ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * np.int32(len(own.directions)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(rows)), pa.ListArray.from_arrays(ends, pa.array(whitened.ravel())),
                        pa.ListArray.from_arrays(ends, pa.array(np.tile(own.explained, len(rows)))),
                        pa.array(np.full(len(rows), own.n, dtype=np.int64)), deviation,
                    ],
                    ["vec_id", "whitened", "explained", "n", "deviation"],
                )

    return scaled.mapInArrow(run, f"vec_id {kind}, whitened array<double>, explained array<double>, n long, deviation decimal(38, 0)")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """A row for every embedding and each of its eight main components. A
    deviation too large for a long is null."""
    whitened = whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    error = identity_error(whitened)
    pairs = whitened.select("vec_id", "n", "deviation", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "own"))
    return pairs.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        "own.whitened", "own.explained", F.lit(error).alias("identity_error"),
    )

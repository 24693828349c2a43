"""Embeddings that are nearly the same, found by product quantisation.

A coarse quantiser deals the vectors into inverted lists; within a list each
vector is stored as short codes of its residual. A vector searches all lists
across whose border a near vector is likely to lie: distances come from lookup tables, and every vector that may be near
enough, given how far its code is from it, is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.components import connected_components
from epipanel.llm.top_vectors import finite_vectors
from epipanel.sources.session_tables import work_dir

THRESHOLD = 0.9
# The index is fitted to at most this many numbers of sampled vectors.
SAMPLE_NUMBERS = 1 << 20
LIST_ROWS, MAX_LISTS = 512, 2048
# Lists are searched whose border is within this many standard deviations of
# where a vector at the threshold lies. Of random pairs just at it, 97% are
# found from either side and over 99.9% from at least one, with 100 as with 2048 lists.
BORDER_DEVIATIONS = 2.0
SUBSPACES, CODES = 8, 64
# Lists are compared in blocks of about this many vectors on either side.
BLOCK_ROWS = 1024


def k_means(points: np.ndarray, k: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Centres of at most ``k`` clusters of the points."""
    centres = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[:k]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances without the points' own squares."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


class Index:
    """Coarse centres and the residual codebooks of each subspace."""

    def __init__(self, sample: np.ndarray, lists: int, reach: float):
        self.centres = k_means(sample, lists)
        # How far a vector at distance ``reach`` lies in any one direction.
        self.border = reach * min(1.0, BORDER_DEVIATIONS / np.sqrt(sample.shape[1]))
        residuals = sample - self.centres[_distances(sample, self.centres).argmin(axis=1)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [k_means(residuals[:, part], CODES) for part in self.parts]

    def lists_to_search(self, units: np.ndarray) -> list[np.ndarray]:
        """The lists in which each vector's neighbours may be, its own first."""
        distances = _distances(units, self.centres)
        own = distances.argmin(axis=1)
        apart = np.sqrt(np.maximum(_distances(self.centres[own], self.centres) + (self.centres[own] ** 2).sum(axis=1)[:, None], 1e-18))
        beyond = (distances - distances.min(axis=1)[:, None]) / (2 * apart)
        beyond[np.arange(len(own)), own] = -1
        return [np.concatenate([[home], np.setdiff1d(np.flatnonzero(row <= self.border), [home])]) for home, row in zip(own, beyond)]

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes, and each vector's distance from what its codes stand for."""
        codes = np.stack([_distances(residuals[:, p], b).argmin(axis=1) for p, b in zip(self.parts, self.books)], axis=1)
        decoded = np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], axis=1)
        return codes, np.linalg.norm(residuals - decoded, axis=1)

    def table_distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of every residual from every coded vector, by lookups."""
        total = np.zeros((len(residuals), len(codes)))
        for i, (part, book) in enumerate(zip(self.parts, self.books)):
            own = residuals[:, part]
            total += ((own**2).sum(axis=1)[:, None] + _distances(own, book))[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_pairs(index: Index, cell: int, searching: pd.DataFrame, stored: pd.DataFrame, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (searching, stored) of the pairs in one list whose exact
    cosine reaches the threshold."""
    left, right = (_units(np.stack(rows.vector.to_numpy()).astype(np.float64)) for rows in (searching, stored))
    codes, error = index.encode(right - index.centres[cell])
    reach = np.sqrt(2 - 2 * threshold) + error + 1e-6
    found = []
    for first in range(0, len(left), 256):
        rows = left[first : first + 256]
        a, b = np.nonzero(index.table_distances(rows - index.centres[cell], codes) <= reach)
        for at in range(0, len(a), 1 << 16):
            x, y = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
            near = np.einsum("ij,ij->i", rows[x], right[y]) >= threshold
            found.append(np.stack([x[near] + first, y[near]]))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
    other = searching.vec_id.to_numpy()[a] != stored.vec_id.to_numpy()[b]
    return a[other], b[other]


def _local_groups(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node linked to it within these pairs)."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, new[a])
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def _searched_by_both(searching: pd.DataFrame, stored: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of pairs found in a list, those that are also found where the searching
    vector is stored."""
    homes = searching.cells.str[0].to_numpy(dtype=np.int64)
    sizes = stored.cells.str.len().to_numpy(dtype=np.int64)
    searched = np.repeat(np.arange(len(stored)), sizes) * MAX_LISTS + np.concatenate(stored.cells.to_numpy())
    return np.isin(b * MAX_LISTS + homes[a], searched)


def _indexes(usable: DataFrame, reach: float) -> dict[int, Index]:
    """An index for each length of vector, fitted to a bounded sample."""
    indexes = {}
    for size, n in usable.groupBy("size").count().collect():
        own = usable.filter(F.col("size") == size).orderBy(F.xxhash64("vec_id"))
        drawn = own.limit(max(256, SAMPLE_NUMBERS // size)).select("vector").toPandas()
        sample = _units(np.stack(drawn.vector.to_numpy()))
        lists = int(np.clip(n // LIST_ROWS, 1, min(MAX_LISTS, max(1, len(sample) // 8))))
        indexes[size] = Index(sample, lists, reach)
    return indexes


def near_vector_groups(df: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Two vectors are linked if their cosine, in double precision, is at least
    ``threshold``. ``component_id`` is the smallest id reachable by links
    and ``kept`` marks the row with that id. Vectors that are null, empty or zero
    or hold null or non-finite numbers link with nothing, and others only with
    vectors of their length. Ids must be distinct; equal vectors count each other.

    A link counts for both vectors, whichever of them finds the other. A list
    larger than a block is compared block by block in separate tasks, and a
    block passes on counts and one link per vector instead of all pairs.
    """
    spark = df.sparkSession
    work_dir(spark)
    usable = finite_vectors(df, vec_id, embedding).filter(F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))
    every = df.select(F.col(vec_id).cast("long").alias("vec_id"))
    indexes = spark.sparkContext.broadcast(_indexes(usable, float(np.sqrt(2 - 2 * threshold))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(batch.column("size").to_numpy()).tolist():
                own = batch.filter(pc.equal(batch.column("size"), size))
                for first in range(0, own.num_rows, 2048):
                    part = own.slice(first, 2048)
                    units = _units(part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1))
                    cells = pa.array(indexes.value[size].lists_to_search(units), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([*part.columns, cells], ["vec_id", "vector", "size", "cells"])

    dealt = usable.mapInArrow(deal, "vec_id long, vector array<double>, size int, cells array<int>")
    searching = dealt.select("vec_id", "vector", "size", "cells", F.posexplode("cells").alias("nth", "cell"))
    # At most MAX_LISTS rows for each length of vector.
    loads = searching.groupBy("size", "cell").agg(F.count("*").alias("searching"), F.sum((F.col("nth") == 0).cast("long")).alias("stored"))
    loads = F.broadcast(loads.select("size", "cell", F.ceil(F.col("searching") / BLOCK_ROWS).alias("across"), F.greatest(F.ceil(F.col("stored") / BLOCK_ROWS), F.lit(1)).alias("down")))
    placed = searching.join(loads, ["size", "cell"]).withColumn("x", F.pmod(F.xxhash64("vec_id"), F.col("across"))).withColumn("y", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("down")))
    asking = placed.select(
        "size", "cell", "x", F.explode(F.expr("sequence(0L, down - 1)")).alias("y"), "vec_id", "vector", F.slice("cells", 1, 1).alias("cells"), F.lit(False).alias("is_stored")
    )
    kept = placed.filter("nth = 0").select(
        "size", "cell", F.explode(F.expr("sequence(0L, across - 1)")).alias("x"), "y", "vec_id", "vector", "cells", F.lit(True).alias("is_stored")
    )

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        asking, stored = rows[~rows.is_stored], rows[rows.is_stored]
        if not len(asking) or not len(stored):
            return pd.DataFrame({"vec_id": [], "n_links": [], "near": []})
        a, b = near_pairs(indexes.value[int(key[0])], int(key[1]), asking, stored, threshold)
        left, right = asking.vec_id.to_numpy()[a], stored.vec_id.to_numpy()[b]
        # Where the stored vector doesn't find the searching one, the link counts for it here.
        counted = np.concatenate([left, right[~_searched_by_both(asking, stored, a, b)]])
        ids, counts = np.unique(counted, return_counts=True)
        nodes, near = _local_groups(left, right)
        links = pd.Series(counts, index=ids).reindex(nodes, fill_value=0)
        return pd.DataFrame({"vec_id": nodes, "n_links": links.to_numpy(), "near": near})

    found = asking.union(kept).groupBy("size", "cell", "x", "y").applyInPandas(compare, "vec_id long, n_links long, near long").checkpoint()
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found, "vec_id", "near").select(F.col("node").alias("vec_id"), "component")
    return every.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component", "vec_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_vector_groups(spark.read.parquet(f"{base_dir}/embeddings.parquet"))

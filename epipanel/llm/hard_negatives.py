"""Hard negatives: rows of another label that are nearly as close to an anchor
as its positives.

Anchors and candidates are packed into tiles. The scores of a pair of tiles
are one product of whole-number matrices, multiplied by Strassen's recursion.
Each product passes on only its best few rows for every anchor, and these
merge into the best of all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epipanel.sources.session_tables import work_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
# Negatives score at least this percentage of the positive's score, and at most all of it.
LOWEST_PERCENT = 80
ANCHOR_ROWS, CANDIDATE_ROWS = 512, 4096
# Matrices with a side up to this are multiplied directly.
LEAF = 32


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices with seven half-size products instead of
    eight. Odd sides are padded with zeros. Sums that wrap around on the way
    wrap back, so every result that fits 64 bits is exact."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        return a @ b
    rows, columns = len(a), b.shape[1]
    a = np.pad(a, [(0, side % 2) for side in a.shape])
    b = np.pad(b, [(0, side % 2) for side in b.shape])
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    both = strassen(a11 + a22, b11 + b22)
    lower = strassen(a21 + a22, b11)
    right = strassen(a11, b12 - b22)
    left = strassen(a22, b21 - b11)
    upper = strassen(a11 + a12, b22)
    first = strassen(a21 - a11, b11 + b12)
    last = strassen(a12 - a22, b21 + b22)
    return np.block([[both + left - upper + last, right + upper], [lower + left, both - lower + right + first]])[:rows, :columns]


def inner_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``x`` with each of ``y``, all int64.

    Floating-point matrices multiply many times faster. They are used where
    even the recursion's sums of blocks stay below 2 ** 53 and so are exact."""
    largest = [max(abs(int(m.min())), abs(int(m.max()))) for m in (x, y)]
    if largest[0] * largest[1] * x.shape[1] < 2**33:
        return strassen(x.astype(float), np.ascontiguousarray(y.T, dtype=float)).astype(np.int64)
    return strassen(x, np.ascontiguousarray(y.T))


def best_allowed(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``k`` highest allowed scores, ties to the
    first column."""
    lowest = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, lowest)
    bar = np.partition(masked, -k, axis=1)[:, -k] if masked.shape[1] > k else np.full(len(masked), lowest)
    row, column = np.nonzero(allowed & (masked >= bar[:, None]))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _tiles(rows: DataFrame, tile_rows: int, name: str) -> DataFrame:
    """Rows packed into arrays of about ``tile_rows`` vectors of equal length."""
    tiles = F.broadcast(rows.groupBy("size").agg(F.ceil(F.count("*") / tile_rows).alias("tiles")))
    placed = rows.join(tiles, "size").withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles"))
    fields = [c for c in rows.columns if c != "size"]
    return placed.groupBy("size", "tile").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def _matrix(tile: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row numbers, ids, labels, vectors) of a tile's distinct ids, ascending."""
    ids, rows = np.unique(tile.field("vec_id").to_numpy(), return_index=True)
    vectors = tile.field("x").flatten().to_numpy().reshape(len(tile), -1)
    return rows, ids, tile.field("label").to_numpy()[rows], vectors[rows]


def _compare(anchors: DataFrame, candidates: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """``pick`` applied to the scores of every anchor tile and candidate tile
    of the same vector length. Candidate tiles are dealt to as many slots as
    a shuffle has partitions, and anchor tiles visit every slot."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                asked, stored = (column.slice(at, 1).flatten() for column in batch.columns)
                rows, ids, labels, x = _matrix(asked)
                _, other_ids, other_labels, y = _matrix(stored)
                scores = inner_products(x, y)
                found = pick(asked.take(pa.array(rows)), ids, labels, other_ids, other_labels, scores)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names)

    slots = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = anchors.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))).select("size", "slot", "anchors")
    stored = candidates.withColumn("slot", F.pmod("tile", F.lit(slots)).cast("int")).select("size", "slot", "candidates")
    # With a fixed number of partitions: tiles are few bytes for the work they make, so merging partitions by size
    # would leave it all to a task or two.
    asked, stored = (side.repartition(slots, "size", "slot") for side in (asked, stored))
    return asked.join(stored, ["size", "slot"]).select("anchors", "candidates").mapInArrow(run, schema)


def _closest(found: DataFrame, by: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, vec_id: str = "vec_id", label: str = "label", embedding: str = "embedding",
    positives: int = POSITIVES, negatives: int = NEGATIVES, lowest_percent: int = LOWEST_PERCENT,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score): the hardest negatives for each anchor and positive.

    Scores are inner products of vectors whose components count as
    ``floor(256 * x)``. An anchor's positives are the highest-scoring other
    rows of its label. A negative has another label and scores between
    ``lowest_percent`` of the positive's score and all of it; a negative
    positive score therefore has none. Ties go to the smaller id.

    Rows with a null id or label, or with a vector that is null or empty or
    holds null or non-finite numbers, take no part. Repeated ids count once,
    with the smallest label and vector. Vectors are compared with others of
    their length. No anchors give no rows, and other columns are ignored.
    ``is_anchor`` may use all columns of ``df``.
    """
    work_dir(df.sparkSession)
    rows = df.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
        F.col(embedding).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"),
    )
    # NaN counts as the largest number, and looking for a number among nulls gives null.
    infinity = F.lit(float("inf"))
    finite = (F.array_max("vector") < infinity) & (F.array_min("vector") > -infinity) & ~F.array_contains("vector", infinity)
    rows = rows.filter((F.size("vector") > 0) & finite).dropna(subset=["vec_id", "label"])
    rows = rows.withColumns({"x": F.transform("vector", lambda c: F.floor(c * SCALE)), "size": F.size("vector")})
    candidates = _tiles(rows.select("size", "vec_id", "label", "x"), CANDIDATE_ROWS, "candidates").checkpoint()
    anchors = rows.filter("is_anchor").select("size", "vec_id", "label", "x").checkpoint()

    def positive(_, ids, labels, other_ids, other_labels, scores):
        allowed = (labels[:, None] == other_labels) & (ids[:, None] != other_ids)
        a, b = best_allowed(scores, allowed, positives)
        return ids[a], other_ids[b], scores[a, b]

    found = _compare(_tiles(anchors, ANCHOR_ROWS, "anchors"), candidates, positive, "vec_id long, positive_id long, score long")
    best = _closest(found, ["vec_id"], "score", "positive_id", positives)
    wanted = best.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "score"))).alias("positives")).checkpoint()

    def negative(asked, ids, labels, other_ids, other_labels, scores):
        own = asked.field("positives")
        at, own = np.repeat(np.arange(len(ids)), np.diff(own.offsets.to_numpy())), own.flatten()
        place, positive_ids, bars = (own.field(name).to_numpy() for name in ("rank", "positive_id", "score"))
        parts = []
        for rank in np.unique(place):
            row, positive_id, bar = at[place == rank], positive_ids[place == rank], bars[place == rank]
            near = scores[row]
            fits = (lowest_percent * bar[:, None] <= 100 * near) & (near <= bar[:, None])
            a, b = best_allowed(near, fits & (labels[row][:, None] != other_labels), negatives)
            parts.append([ids[row][a], positive_id[a], other_ids[b], bar[a], near[a, b]])
        return [np.concatenate(columns) for columns in zip(*parts)]

    asking = _tiles(anchors.join(wanted, "vec_id").select("size", "vec_id", "label", "x", "positives"), ANCHOR_ROWS, "anchors")
    windows = _compare(
        asking, candidates, negative, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    hardest = _closest(windows, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return hardest.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""Exact best matches of query vectors by inner product, with MaxScore.

Every dimension is a term whose postings are the candidates' values. The terms
whose upper bounds together could still lift any candidate into the result are
essential: their postings are added up for all candidates. Further terms are
only looked up for candidates that can still compete, once these are few.
Queries are searched in batches, so that adding up is a product of matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Numbers in a block of candidates, and in a block of queries.
SHARD_NUMBERS, QUERY_NUMBERS = 1 << 17, 1 << 16
# Queries and candidates scored together; the bars rise after each step.
BATCH, STEP = 64, 1024
# Terms added between two looks at who can still compete, and the share of
# candidates below which terms are looked up one candidate at a time.
TERMS, FEW = 16, 1 / 16
LOWEST = np.iinfo(np.int64).min
SCALE = 256


def finite_vectors(df: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows whose vector has only finite numbers."""
    vectors = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vector").isNotNull() & (F.size("vector") > 0) & F.coalesce(usable, F.lit(False)))


def _blocks(vectors: DataFrame, numbers: int, prefix: str) -> DataFrame:
    """Pack vectors of equal length into rows of about ``numbers`` values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}

        def packed(size: int) -> pa.RecordBatch:
            ids, rows = waiting.pop(size)
            return pa.RecordBatch.from_arrays(
                [pa.array([size]), pa.array([np.concatenate(ids).tobytes()]), pa.array([np.concatenate(rows).tobytes()])],
                [f"{prefix}_size", f"{prefix}_ids", f"{prefix}_values"],
            )

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            scaled = np.floor(values * SCALE).astype(np.int64)
            begin = np.concatenate([[0], np.cumsum(sizes)])
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                step = max(1, numbers // size)
                for first in range(0, len(rows), step):
                    part = rows[first : first + step]
                    own = waiting.setdefault(size, ([], []))
                    own[0].append(ids[part])
                    own[1].append(scaled[begin[part][:, None] + np.arange(size)])
                    if sum(map(len, own[0])) >= step:
                        yield packed(size)
        for size in list(waiting):
            yield packed(size)

    return vectors.mapInArrow(run, f"{prefix}_size long, {prefix}_ids binary, {prefix}_values binary")


def _best_of_each(k: int, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rank and columns of each query's ``k`` best matches, ties to smaller ids."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    best = rank < k
    return rank[best], query[best], ids[best], score[best]


def best_in_shard(asked: np.ndarray, own_ids: np.ndarray, ids: np.ndarray, postings: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of each query's ``k`` best among a shard's candidates,
    ties to smaller ids. ``asked`` has a row for each query, ``postings`` one
    for each term; ``ids`` are in rising order."""
    ends = asked * postings.min(axis=1), asked * postings.max(axis=1)
    most, least = np.maximum(*ends), np.minimum(*ends)
    # Most that the terms from i on can add, and the same above the least that any candidate has of them.
    rest, spread = (np.pad(x[:, ::-1].cumsum(axis=1)[:, ::-1], ((0, 0), (0, 1))) for x in (most, most - least))
    highest = least.sum(axis=1)[:, None] + spread
    terms = len(postings)
    bar = np.full(len(asked), LOWEST, postings.dtype)
    best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, postings.dtype)
    for first in range(0, len(ids), STEP):
        part = slice(first, first + STEP)
        # The essential terms: no candidate can be ruled out before they are added.
        added = min(terms, int((highest >= bar[:, None]).sum(axis=1).max()))
        sums = asked[:, :added] @ postings[:added, part]
        competes = sums + rest[:, added, None] >= bar[:, None]
        while added < terms and np.count_nonzero(competes) > FEW * competes.size:
            more = slice(added, added + TERMS)
            sums += asked[:, more] @ postings[more, part]
            added = min(added + TERMS, terms)
            competes = sums + rest[:, added, None] >= bar[:, None]
        if first == 0:
            # All terms are added here, and the first k set the bar.
            sums[ids[part] == own_ids[:, None]] = LOWEST
            if sums.shape[1] > k:
                competes = sums >= np.partition(sums, -k, axis=1)[:, -k, None]
        query, at = np.nonzero(competes)
        score, at = sums[query, at], at + first
        for term in range(added, terms, TERMS):
            more = slice(term, term + TERMS)
            score = score + (asked[query, more] * postings[more, at].T).sum(axis=1)
            still = score + rest[query, min(term + TERMS, terms)] >= bar[query]
            query, at, score = query[still], at[still], score[still]
        other = ids[at] != own_ids[query]
        found = query[other], ids[at[other]], score[other]
        rank, *best = _best_of_each(k, *map(np.concatenate, zip(best, found)))
        full = rank == k - 1
        bar[best[0][full]] = best[2][full]
    return tuple(best)


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` best candidates.

    Components count as ``floor(256 * x)`` and scores are exact integers.
    Ties go to the smaller vec_id, and a query never matches the row with its own id. Vectors that
    are null or empty or hold null or non-finite numbers take no part; vectors are
    only compared with others of their length. No queries or no candidates
    give no rows.

    Queries and candidates are packed into blocks, every pair of blocks is
    searched by itself, and the blocks' best are merged.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size = row["query_size"]
                ids = np.frombuffer(row["shard_ids"], np.int64)
                order = np.argsort(ids, kind="stable")
                ids, postings = ids[order], np.frombuffer(row["shard_values"], np.int64).reshape(-1, size)[order].T
                asked = np.frombuffer(row["query_values"], np.int64).reshape(-1, size)
                # Terms in which candidates differ most come first.
                terms = np.argsort(postings.min(axis=1) - postings.max(axis=1), kind="stable")
                # Doubles hold sums below this exactly and multiply faster.
                exact = np.abs(asked).max() * float(np.abs(postings).max()) * size < 2**52
                kind = np.float64 if exact else np.int64
                asked, postings = asked[:, terms].astype(kind), np.ascontiguousarray(postings[terms], kind)
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                for first in range(0, len(asked), BATCH):
                    own_ids = query_ids[first : first + BATCH]
                    query, found, score = best_in_shard(asked[first : first + BATCH], own_ids, ids, postings, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own_ids[query]), pa.array(found), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"]
                    )

    asked = _blocks(finite_vectors(queries, vec_id, embedding), QUERY_NUMBERS, "query")
    shards = _blocks(finite_vectors(candidates, vec_id, embedding), SHARD_NUMBERS, "shard")
    # Shards are dealt to as many slots as a shuffle has partitions, and query blocks visit every slot.
    slots = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = shards.withColumn("slot", F.pmod(F.xxhash64("shard_ids"), F.lit(slots))).repartition(slots, "slot")
    asked = asked.withColumn("query_slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    pairs = asked.join(shards, (F.col("query_slot") == F.col("slot")) & (F.col("query_size") == F.col("shard_size")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return top_matches(vectors.filter("vec_id % 50 = 0"), vectors)

"""Batches of sequences of similar length, with as little padding as possible.

A dynamic program over the histogram of all sequence lengths chooses the
bucket lengths that minimise padding; batches then fill up inside each bucket
to a budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Longest sequence; longer documents continue in further sequences.
MAX_LENGTH = 4096
BUCKETS = 12
BATCH_TOKENS = 65_536
# Sequences are numbered in shares of about this many.
SHARE_ROWS = 10_000


def word_tokens(text: str = "text") -> Column:
    """Number of words and punctuation marks."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` lengths to pad to that minimise the total
    padding. ``lengths`` are distinct and ascending."""
    n = len(lengths)
    if not n:
        return []
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    best = np.full(n + 1, np.inf)
    best[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        # Padded size of sequences first..last-1 in one bucket, added to the best before them.
        chosen, new = np.zeros(n + 1, dtype=np.int64), np.full(n + 1, np.inf)
        new[0] = 0
        for last in range(1, n + 1):
            sizes = best[:last] + lengths[last - 1] * (rows[last] - rows[:last])
            chosen[last] = np.argmin(sizes)
            new[last] = sizes[chosen[last]]
        choices.append(chosen)
        best = new
    edges, last = [], n
    for chosen in reversed(choices):
        if last:
            edges.append(int(lengths[last - 1]))
            last = int(chosen[last])
    return edges[::-1]


def pack(
    docs: DataFrame,
    n_tokens: Column | None = None,
    doc_id: str = "doc_id",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Assign every document to batches.

    Returns one row per sequence: doc_id, part (0, 1, ... for a document longer
    than ``max_length``), first_token, n_tokens, bucket_length and batch. A
    batch is identified by (bucket_length, batch) and holds at most
    ``batch_tokens`` padded tokens, or one sequence if a bucket is longer. No
    token is left out; an empty or null text is a sequence of no tokens in the
    shortest bucket. An empty table gives no rows. Other columns are ignored.

    ``n_tokens`` counts a document's tokens; by default words and
    punctuation marks. Rows are numbered within shares of each bucket, and the
    shares are strung together by their sizes, so no bucket is sorted in one task.
    """
    count = (word_tokens() if n_tokens is None else n_tokens).cast("long")
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(count, F.lit(0)).alias("total"))
    last_part = F.greatest(F.ceil(F.col("total") / max_length) - 1, F.lit(0))
    parts = counted.select("doc_id", "total", F.explode(F.sequence(F.lit(0).cast("long"), last_part)).alias("part"))
    first = F.col("part") * max_length
    parts = parts.select("doc_id", "part", first.alias("first_token"), F.least(F.col("total") - first, F.lit(max_length)).alias("n_tokens"))

    # At most max_length + 1 rows.
    histogram = sorted((r.n_tokens, r["count"]) for r in parts.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, dtype=np.int64).reshape(-1, 2).T
    edges = [max(1, edge) for edge in bucket_lengths(lengths, counts, buckets)] or [1]
    shares = max(32, int(counts.sum()) // SHARE_ROWS)

    bucket = F.lit(edges[-1])
    for edge in reversed(edges[:-1]):
        bucket = F.when(F.col("n_tokens") <= edge, edge).otherwise(bucket)
    placed = parts.withColumn("bucket_length", bucket).withColumn("share", F.pmod(F.xxhash64("doc_id", "part"), F.lit(shares)))
    sizes = placed.groupBy("bucket_length", "share").agg(F.count("*").alias("size"))
    before = Window.partitionBy("bucket_length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket_length", "share", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("bucket_length", "share").orderBy("doc_id", "part")
    numbered = placed.withColumn("place", F.row_number().over(within) - 1).join(offsets, ["bucket_length", "share"])
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket_length")), F.lit(1))
    return numbered.select(
        "doc_id", "part", "first_token", "n_tokens", "bucket_length",
        F.floor((F.col("offset") + F.col("place")) / per_batch).alias("batch"),
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch of every sequence of every document."""
    return pack(spark.read.parquet(f"{base_dir}/documents.parquet"))

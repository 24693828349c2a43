"""Near-duplicate documents by consistent weighted sampling.

A document is a bag of word shingles weighted by TF-IDF. Improved consistent
weighted sampling draws one (shingle, weight level) pair per sample so that
two documents draw the same pair with a probability equal to their weighted
Jaccard similarity. Samples are grouped into bands; documents that agree on a
band are compared exactly, and the pairs that reach the threshold link
documents into groups. Bands that many documents share, because of a long
template for example, are searched by the documents' rarest shingles instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.components import connected_components
from epipanel.llm.word_hashes import hashed_words, mix, shingles
from epipanel.sources.session_tables import work_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# 14 bands of 4 samples: two documents at the threshold meet in at least one
# band with probability 0.9994, at 0.9 similarity with 0.999999.
BANDS, ROWS = 14, 4
# Document frequencies are counted in this many hashed features, whatever the
# size of the corpus.
FEATURE_BITS = 18
# Buckets up to this size are compared pair by pair; larger ones through a hub.
SMALL_BUCKET = 8
# The rest of a bucket gets another hub if the last one matched at least this share.
HUB_SHARE = 0.125
# Documents are compared by classes of total weight, each this much (as a logarithm) above the last.
WEIGHT_STEP = 0.04
# Each sample's random numbers come from a table of this many draws.
DRAWS = 1 << 16


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _bags(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per group of texts: (first text, number of texts, distinct shingles,
    their counts, their text numbers), ordered by text."""
    for first, words in hashed_words(texts):
        found, owner = shingles(words, SHINGLE_WORDS)
        n = len(words.text_offsets) - 1
        owner_bits = max(1, int(n).bit_length())
        packed = (owner.astype(np.uint64) << np.uint64(64 - owner_bits)) | (found >> np.uint64(owner_bits))
        packed, counts = np.unique(packed, return_counts=True)
        owner = (packed >> np.uint64(64 - owner_bits)).astype(np.int64)
        # The same shingle must hash alike in every group: keep the 44 bits all groups have.
        hashes = mix((packed << np.uint64(owner_bits)) >> np.uint64(20))
        yield first, n, hashes, counts, owner


def shingle_idf(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Smoothed inverse document frequency of every hashed shingle feature,
    counted over all documents. The table's size is fixed (2**18 numbers)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(1 << FEATURE_BITS, dtype=np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, n, hashes, _, owner in _bags(batch.column(0)):
                pairs = np.unique(owner * (1 << FEATURE_BITS) + _features(hashes))
                seen += np.bincount(pairs & ((1 << FEATURE_BITS) - 1), minlength=1 << FEATURE_BITS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(seen[used], rows))], ["feature", "n"]
        )

    counts = docs.select(text).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    frequency = np.zeros(1 << FEATURE_BITS)
    known = table[table.feature >= 0]
    frequency[known.feature.to_numpy(dtype=np.int64)] = known.n.to_numpy()
    total = float(table.n[table.feature < 0].sum())
    return (1 + np.log((total + 1) / (frequency + 1))).astype(np.float32)


class WeightedSampler:
    """Consistent samples of weighted sets, the same on every worker."""

    def __init__(self, samples: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.samples = samples
        self.r = random.gamma(2, 1, DRAWS).astype(np.float32)
        self.log_c = np.log(random.gamma(2, 1, DRAWS)).astype(np.float32)
        self.beta = random.random(DRAWS).astype(np.float32)
        self.inverse_r = 1 / self.r
        self.keys = random.integers(1, 1 << 63, samples, dtype=np.uint64) | np.uint64(1)

    def sample(self, hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row per set (sets begin at ``starts``) and one column per sample."""
        out = np.empty((len(starts), self.samples), dtype=np.uint64)
        log_weight = np.log(weights).astype(np.float32)
        low = hashes & np.uint64(0xFFFFFFFF)
        for j, key in enumerate(self.keys):
            draw = ((hashes * key) >> np.uint64(48)).astype(np.int64)
            r, beta = self.r[draw], self.beta[draw]
            level = np.floor(log_weight * self.inverse_r[draw] + beta)
            cost = self.log_c[draw] - r * (level + 1 - beta)
            # The smallest cost wins; the float's bits are made to sort as integers.
            bits = cost.view(np.uint32)
            bits = np.where(bits >> np.uint32(31), ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)
            tag = low ^ (level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF))
            out[:, j] = np.minimum.reduceat((bits << np.uint64(32)) | tag, starts)
        return out & np.uint64(0xFFFFFFFF)


def document_bands(docs: DataFrame, idf, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, digest, bands): a digest of the text and the hash of each of
    the document's bands. Texts without a word get no bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, table = WeightedSampler(BANDS * ROWS), idf.value
        for batch in batches:
            ids, digests = batch.column(0), batch.column(2)
            for first, n, hashes, counts, owner in _bags(batch.column(1)):
                bands = np.zeros((0, BANDS), dtype=np.int64)
                sizes = np.bincount(owner, minlength=n)
                if len(hashes):
                    starts = np.flatnonzero(np.diff(owner, prepend=-1))
                    drawn = sampler.sample(hashes, counts * table[_features(hashes)], starts).reshape(-1, BANDS, ROWS)
                    joined = np.full(drawn.shape[:2], np.arange(BANDS), dtype=np.uint64)
                    for i in range(ROWS):
                        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + drawn[:, :, i])
                    bands = joined.view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, n), digests.slice(first, n), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.ravel()))],
                    ["doc_id", "digest", "bands"],
                )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text, F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("digest"))
    return rows.mapInArrow(run, "doc_id long, digest binary, bands array<long>")


def weighted_jaccard(left: pa.Array, right: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Exact TF-IDF weighted Jaccard similarity of each pair of texts."""
    n = len(left)
    keys, weights, owners = [], [], []
    for texts in (left, right):
        parts = [(h, c * idf[_features(h)], o + first) for first, _, h, c, o in _bags(texts)]
        keys.append(np.concatenate([p[0] for p in parts]))
        weights.append(np.concatenate([p[1] for p in parts]))
        owners.append(np.concatenate([p[2] for p in parts]))
    total = np.bincount(owners[0], weights[0], n) + np.bincount(owners[1], weights[1], n)
    key, weight, owner = map(np.concatenate, (keys, weights, owners))
    order = np.lexsort((key, owner))
    key, weight, owner = key[order], weight[order], owner[order]
    same = (key[1:] == key[:-1]) & (owner[1:] == owner[:-1])
    shared = np.bincount(owner[1:][same], np.minimum(weight[1:], weight[:-1])[same], n)
    return shared / np.maximum(total - shared, 1e-12)


def _similar_pairs(pairs: DataFrame, texts: DataFrame, idf, threshold: float) -> DataFrame:
    """Add ``similar`` to (src, dst) pairs by comparing the two texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                similar = weighted_jaccard(part.column(2), part.column(3), idf.value) >= threshold
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(similar)], ["src", "dst", "similar"])

    left = texts.select(F.col("doc_id").alias("src"), F.col("text").alias("left"))
    right = texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("right"))
    joined = pairs.join(left, "src").join(right, "dst").select("src", "dst", "left", "right")
    return joined.mapInArrow(run, "src long, dst long, similar boolean")


def _candidates(members: DataFrame, degree: DataFrame) -> DataFrame:
    """(bucket, src, dst) pairs to compare. In a small bucket these are all
    pairs; in a larger one every member meets the hub, the member that
    shares most buckets with others (in a group of copies, the original)."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    sized = members.join(sizes, "bucket").join(degree, "doc_id")
    small = sized.filter(F.col("size") <= SMALL_BUCKET).groupBy("bucket").agg(F.array_sort(F.collect_list("doc_id")).alias("ids"))
    pairs = small.select("bucket", "ids", F.posexplode("ids").alias("at", "src")).select(
        "bucket", "src", F.explode(F.slice("ids", F.col("at") + 2, SMALL_BUCKET)).alias("dst")
    )
    large = sized.filter(F.col("size") > SMALL_BUCKET)
    hubs = large.groupBy("bucket").agg(F.max(F.struct("degree", -F.col("doc_id"))).alias("hub"))
    hubs = hubs.select("bucket", (-F.col("hub.col2")).alias("src"))
    stars = large.join(hubs, "bucket").select("bucket", "src", F.col("doc_id").alias("dst")).filter("src <> dst")
    return pairs.withColumn("star", F.lit(False)).union(stars.withColumn("star", F.lit(True)))


def _rare_shingles(docs: DataFrame, idf, threshold: float) -> DataFrame:
    """(shingle, doc_id, group_id, rest, weight): each document's rarest
    shingles. ``weight`` is the document's and ``rest`` what is left of it from
    this shingle on, in an order that is the same for all documents. Documents
    as similar as the threshold share one of these shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, groups = (batch.column(i).to_numpy() for i in (0, 1))
            for first, n, hashes, counts, owner in _bags(batch.column(2)):
                rarity = idf.value[_features(hashes)]
                order = np.lexsort((hashes, -rarity, owner))
                hashes, owner = hashes[order], owner[order]
                weights = (counts * rarity)[order].astype(np.float64)
                total = np.bincount(owner, weights, n)
                before = np.cumsum(weights) - weights
                rest = total[owner] - before + (np.cumsum(total) - total)[owner]
                rare = rest >= threshold * total[owner] * (1 - 1e-6)
                owner = owner[rare]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (hashes[rare].view(np.int64), ids[first + owner], groups[first + owner], rest[rare], total[owner])],
                    ["shingle", "doc_id", "group_id", "rest", "weight"],
                )

    return docs.select("doc_id", "group_id", "text").mapInArrow(run, "shingle long, doc_id long, group_id long, rest double, weight double")


def _pairs_by_rare_shingles(docs: DataFrame, idf, threshold: float) -> DataFrame:
    """(src, dst) pairs of different groups that may reach the threshold; none
    that does is missing.

    Two documents of that similarity have at least ``threshold / (1 +
    threshold)`` of their summed weights in common, all of it from their first
    common shingle on. Shingles that only one group has are dropped first, and
    documents meet by class of weight, so those that share less don't meet.
    """
    rare = _rare_shingles(docs, idf, threshold).checkpoint()
    shared = rare.groupBy("shingle").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).filter("low < high")

    def weight_class(weight):
        return F.floor(F.log(weight) / WEIGHT_STEP)

    most = F.col("rest") * ((1 + threshold) / threshold * (1 + 1e-6)) - F.col("weight")
    sized = rare.join(shared.select("shingle"), "shingle").withColumns(
        {"own": weight_class(F.col("weight")), "lightest": weight_class(F.col("weight") * (threshold * (1 - 1e-6))), "most": most}
    ).filter("most > 0").withColumn("heaviest", weight_class(F.col("most")))
    light = sized.filter("heaviest >= own").select(
        "shingle", F.col("own").alias("light"), F.explode(F.sequence("own", "heaviest")).alias("heavy"),
        F.col("doc_id").alias("src"), F.col("group_id").alias("src_group"), F.col("weight").alias("src_weight"), F.col("most").alias("src_most"),
    )
    heavy = sized.filter("heaviest >= lightest").select(
        "shingle", F.explode(F.sequence("lightest", F.least("own", "heaviest"))).alias("light"), F.col("own").alias("heavy"),
        F.col("doc_id").alias("dst"), F.col("group_id").alias("dst_group"), F.col("weight").alias("dst_weight"), F.col("most").alias("dst_most"),
    )
    fits = (
        (light.shingle == heavy.shingle) & (light.light == heavy.light) & (light.heavy == heavy.heavy)
        & (F.col("src_group") != F.col("dst_group")) & (F.col("src_most") >= F.col("dst_weight")) & (F.col("dst_most") >= F.col("src_weight"))
    )
    return light.join(heavy, fits).select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """(doc_id, group_id, kept) for every document.

    Documents with equal text share a group, and so do documents connected by
    pairs whose TF-IDF weighted Jaccard similarity reaches ``threshold``.
    ``group_id`` is the smallest document id of the group and ``kept`` marks
    that document. A null text counts as empty; texts without words are
    grouped with equal texts only. Documents need distinct ids. An empty
    table gives no rows, and other columns are ignored.

    Equal texts are reduced to one representative before anything is
    compared. Members of a large bucket are compared with its hub, and the
    rest with further hubs while these match many. That joins large groups of
    copies cheaply; whatever else is similar among the members of large
    buckets is then found by their rarest shingles.
    """
    spark = docs.sparkSession
    work_dir(spark)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    idf = spark.sparkContext.broadcast(shingle_idf(docs))
    signed = document_bands(docs, idf).checkpoint()
    # Written out, so that the join below can split a text that very many documents have.
    firsts = signed.groupBy("digest").agg(F.min("doc_id").alias("first")).checkpoint()
    same_text = signed.select("doc_id", "digest").join(firsts, "digest").select("doc_id", "first")
    distinct = signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = members.join(sizes, "bucket").checkpoint()
    degree = members.groupBy("doc_id").agg(F.sum("size").alias("degree"))
    texts = docs.join(degree, "doc_id", "left_semi").checkpoint()

    links = None
    crowded = members.filter(F.col("size") > SMALL_BUCKET).select("doc_id").distinct().checkpoint()
    members = members.select("doc_id", "bucket")
    while not members.isEmpty():
        candidates = _candidates(members, degree).checkpoint()
        compared = _similar_pairs(candidates.select("src", "dst").distinct(), texts, idf, threshold).checkpoint()
        found = compared.filter("similar").select("src", "dst")
        links = found if links is None else links.union(found)
        stars = candidates.filter("star").join(compared, ["src", "dst"])
        useful = stars.groupBy("bucket").agg(F.avg(F.col("similar").cast("int")).alias("share")).filter(F.col("share") >= HUB_SHARE)
        members = stars.filter("not similar").join(useful, "bucket").select(F.col("dst").alias("doc_id"), "bucket").checkpoint()
    if links is not None and not crowded.isEmpty():
        component = connected_components(links)
        grouped = texts.join(crowded, "doc_id", "left_semi").join(component, F.col("doc_id") == F.col("node"), "left")
        pairs = _pairs_by_rare_shingles(grouped.withColumn("group_id", F.coalesce("component", "doc_id")), idf, threshold).checkpoint()
        links = links.union(_similar_pairs(pairs, texts, idf, threshold).filter("similar").select("src", "dst")).checkpoint()
    if links is None:
        grouped = same_text.withColumn("group_id", F.col("first"))
    else:
        component = connected_components(links)
        grouped = same_text.join(component, F.col("first") == F.col("node"), "left").withColumn(
            "group_id", F.coalesce("component", "first")
        )
    return grouped.select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: one stays of each group.
    Documents without an id can't be named as anyone's copy and stay."""
    copies = near_duplicate_groups(docs.filter("doc_id IS NOT NULL")).filter("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)

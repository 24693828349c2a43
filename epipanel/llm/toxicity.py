"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of insulting words and word stems, how often they
stand near a second-person pronoun, and rates of capitals, punctuation and
obfuscated spellings. Besides a short general list, insulting words and stems
are learned from labelled texts, so other languages are covered as far as the
labels cover them. Scores are calibrated by isotonic regression on examples
that neither the word lists nor the trees have seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.llm.word_hashes import hashed_words, text_bytes
from epipanel.sources.session_tables import work_dir

# Insults known without labels.
INSULTS = (
    "clown creep disgusting dumb fool freak garbage idiot idiots jerk liar loser losers moron morons "
    "pathetic scum stupid trash ugly worthless"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tuyo tuya usted ustedes vosotros"
).split()
NEAR_WORDS = 5
# Lengths in bytes of the word stems that are learned; 0 stands for whole words.
STEMS = (0, 4, 5, 6)
# A learned entry occurs in this many toxic examples, at this multiple of its rate in the others.
LEAST_TOXIC_TEXTS, LEAST_RATIO = 3, 15.0
MAX_LEARNED = 4000
MAX_EXAMPLES = 12_000
REJECT_FROM = 0.7


def _hash_list(terms: list[str]) -> np.ndarray:
    return np.concatenate([words.hashes for _, words in hashed_words(pa.array(terms))])


class HashSet:
    """Membership of 64-bit hashes, tested for whole arrays at once."""

    BITS = 20

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))
        self.table = np.zeros(1 << self.BITS, dtype=bool)
        self.table[(self.hashes >> np.uint64(64 - self.BITS)).astype(np.int64)] = True

    def has(self, h: np.ndarray) -> np.ndarray:
        found = self.table[(h >> np.uint64(64 - self.BITS)).astype(np.int64)]
        maybe = np.flatnonzero(found)
        if len(maybe):
            at = np.minimum(np.searchsorted(self.hashes, h[maybe]), len(self.hashes) - 1)
            found[maybe] = self.hashes[at] == h[maybe]
        return found


def _stem_hashes(words, stem: int) -> np.ndarray:
    return words.prefix_hashes(stem) if stem else words.hashes


def _byte_class(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


LETTERS = _byte_class("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
CAPITALS = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DISGUISES = _byte_class("0123456789@$*#!%&+")
PUNCTUATION = _byte_class("\"#$%&'()*+,-./:;<=>@[\\]^_`{|}~")


def text_features(texts: pa.Array, lexicons: list[HashSet]) -> np.ndarray:
    """One row of dense features for each text; zeros for an empty one.
    ``lexicons`` holds a set for each length in ``STEMS``."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    persons, rows = HashSet(_hash_list(SECOND_PERSON)), []
    for first, words in hashed_words(texts):
        n = len(words.text_offsets) - 1
        data, offsets = text_bytes(texts.slice(first, n))

        def per_text(mask: np.ndarray, ends: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(mask)])
            return (total[ends[1:]] - total[ends[:-1]]).astype(np.float64)

        n_words, n_bytes = np.maximum(np.diff(words.word_offsets), 1), np.maximum(np.diff(offsets), 1)
        insulting = np.zeros(len(words.hashes), dtype=bool)
        columns = []
        for stem, lexicon in zip(STEMS, lexicons):
            hit = lexicon.has(_stem_hashes(words, stem))
            insulting |= hit
            hits = per_text(hit, words.word_offsets)
            columns += [hits / n_words, np.log1p(hits)]
        second = persons.has(words.hashes)
        seen = np.concatenate([[0], np.cumsum(second)])
        owner = np.repeat(np.arange(n), np.diff(words.word_offsets))
        at = np.arange(len(second))
        low = np.maximum(at - NEAR_WORDS, words.word_offsets[:-1][owner])
        high = np.minimum(at + NEAR_WORDS + 1, words.word_offsets[1:][owner])
        near = insulting & (seen[high] > seen[low])
        letter = LETTERS[data]
        disguised = np.zeros(len(data), dtype=bool)
        tripled = np.zeros(len(data), dtype=bool)
        if len(data) > 2:
            disguised[1:-1] = letter[:-2] & DISGUISES[data[1:-1]] & letter[2:]
            tripled[1:-1] = letter[1:-1] & (data[:-2] == data[1:-1]) & (data[2:] == data[1:-1])
        columns += [per_text(near, words.word_offsets) / n_words, per_text(second, words.word_offsets) / n_words]
        columns += [
            per_text(mask, offsets) / n_bytes
            for mask in (CAPITALS[data], data == ord("!"), data == ord("?"), PUNCTUATION[data], disguised, tripled)
        ]
        rows.append(np.stack([*columns, np.log(n_words)], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, 2 * len(STEMS) + 9))


def learned_terms(examples: DataFrame) -> list[np.ndarray]:
    """Hashes of the words and stems that are typical of toxic examples, by
    length in ``STEMS``; at most ``MAX_LEARNED`` in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            for first, words in hashed_words(batch.column(0)):
                owner = np.repeat(np.arange(first, first + len(words.text_offsets) - 1), np.diff(words.word_offsets))
                for stem in STEMS:
                    h = _stem_hashes(words, stem)
                    order = np.lexsort((h, owner))
                    h, own = h[order], owner[order]
                    new = np.ones(len(h), dtype=bool)
                    new[1:] = (h[1:] != h[:-1]) | (own[1:] != own[:-1])
                    new &= h != 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(new.sum(), stem, np.int32)), pa.array(h[new].view(np.int64)), pa.array(label[own[new]].astype(np.int64))],
                        ["stem", "term", "toxic"],
                    )

    totals = examples.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = float(totals[0] or 0), float(totals[1] - (totals[0] or 0))
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("n") - F.col("toxic") + 0.5) / (clean + 1))
    terms = (
        examples.select("text", "label").mapInArrow(run, "stem int, term long, toxic long")
        .groupBy("stem", "term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .filter((F.col("toxic") >= LEAST_TOXIC_TEXTS) & (ratio >= LEAST_RATIO))
        .orderBy(F.desc("toxic"), "n", "stem", "term").limit(MAX_LEARNED).select("stem", "term").collect()
    )
    return [np.array([r.term for r in terms if r.stem == stem], dtype=np.int64).view(np.uint64) for stem in STEMS]


class ToxicityModel:
    """Word lists, trees and calibration fitted to labelled texts."""

    def __init__(self, lexicons: list[HashSet], trees, calibration):
        self.lexicons, self.trees, self.calibration = lexicons, trees, calibration

    def score(self, df: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """Add the score (0 to 1) of each whole text; null counts as empty.
        All rows and other columns are kept, but a column with the score's
        name is replaced."""
        kept = df.drop(score)
        if self.trees is None:
            return kept.withColumn(score, F.lit(0.0))
        # Numbered names, as the table may have columns called like the model's.
        numbers = {c: f"c{i}" for i, c in enumerate(kept.columns)}
        scored = self._raw(_with_features(kept.toDF(*numbers.values()), numbers[text], self.lexicons))
        calibrated = self.calibration.transform(scored)
        # A hundredth of the uncalibrated score keeps the order among equal steps.
        value = F.least(F.greatest(F.col("_calibrated") * 0.99 + F.col("_raw") * 0.01, F.lit(0.0)), F.lit(1.0))
        return calibrated.select(*[F.col(n).alias(c) for c, n in numbers.items()], value.alias(score))

    def _raw(self, features: DataFrame) -> DataFrame:
        vectors = features.withColumn("_vector", array_to_vector("_features"))
        return self.trees.transform(vectors).withColumn("_raw", vector_to_array("_probability")[1])


def _with_features(df: DataFrame, text: str, lexicons: list[HashSet]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = text_features(batch.column(batch.schema.get_field_index(text)), lexicons)
            ends = np.arange(len(features) + 1, dtype=np.int32) * np.int32(features.shape[1])
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(features.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "_features"])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField("_features", T.ArrayType(T.DoubleType()))]))


def fit_toxicity(examples: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit a model to labelled texts (label 1 for toxic, else 0; rows with a
    null label are left out, repeated texts count once).

    Callers bound the number of examples; ``labelled_examples`` draws at most
    ``MAX_EXAMPLES``. Two fifths of them give the word lists, two fifths the
    trees and a fifth the calibration. If a part has no toxic or no other
    texts, the model scores every text 0.
    """
    work_dir(examples.sparkSession)
    rows = examples.select(
        F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("double").alias("label")
    ).filter("label is not null").groupBy("text").agg(F.max("label").alias("label"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(5))).checkpoint()
    base = _hash_list(INSULTS)
    learned = learned_terms(rows.filter("part < 2"))
    lexicons = [HashSet(np.concatenate([base, learned[0]])), *map(HashSet, learned[1:])]
    featured = _with_features(rows.filter("part >= 2"), "text", lexicons).drop("text").checkpoint()
    kinds = {(r.late, r.label) for r in featured.select((F.col("part") == 4).alias("late"), "label").distinct().collect()}
    if len(kinds) < 4:
        return ToxicityModel(lexicons, None, None)
    trees = GBTClassifier(
        featuresCol="_vector", labelCol="label", predictionCol="_class", maxIter=20, maxDepth=3, stepSize=0.3, seed=11
    )
    trees = trees.setProbabilityCol("_probability").setRawPredictionCol("_margin").fit(featured.filter("part < 4").withColumn("_vector", array_to_vector("_features")).coalesce(2)
    )
    model = ToxicityModel(lexicons, trees, None)
    model.calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_calibrated").fit(
        model._raw(featured.filter("part = 4")).select("_raw", "label")
    )
    return model


def is_held_out(doc_id) -> F.Column:
    """Whether a document is set aside for measuring and never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def labelled_examples(docs: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES) -> DataFrame:
    """Texts with a toxicity label that aren't held out: all, or ``limit`` of
    them chosen by a hash of the id."""
    chosen = (
        labels.select("doc_id", "toxic").filter(F.col("toxic").isNotNull() & ~is_held_out("doc_id"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score and whether it would be rejected."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(labelled_examples(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
    return model.score(docs).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model fitted to the labels doesn't reject."""
    model = fit_toxicity(labelled_examples(docs, labels))
    return model.score(docs, score="_toxicity").filter(F.col("_toxicity") < REJECT_FROM).select(*docs.columns)

"""Removal of passages that occur in more than one place.

Every run of several consecutive sentences is hashed, and equal runs are found
across all documents. Adjoining runs that occurred earlier make a region. As a
passage may begin and end in mid-sentence, a region is then extended word by
word for as long as the text agrees with where it occurred first. Regions long
enough are cut out, so each passage stays where it comes first.

Sentences end at full stops, marks and line breaks. A longer stretch without
any is divided at words chosen by their hash, so text without punctuation
has sentences too, and copies of a passage are divided alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

from epipanel.llm.word_hashes import BASE, BASE_INVERSE, Words, hashed_words, mix, powers
from epipanel.sources.session_tables import work_dir

# A passage counts from this many words on.
MIN_WORDS = 30
SPAN_SENTENCES = 3
# In every stretch of this many words at least one sentence begins.
SENTENCE_WORDS = 10
# Up to here from its ends a copy of a passage may be divided in another way.
EDGE_WORDS = 2 * SENTENCE_WORDS

SENTENCE_END = np.zeros(256, dtype=bool)
SENTENCE_END[list(b".!?\n")] = True
BEFORE_PASSAGE = re.compile(rb"\s(\S*)\Z")
AFTER_PASSAGE = re.compile(rb"\S*\s*")


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return best(values[:-rest], values[rest:]) if rest else values


def sentence_starts(words: Words) -> np.ndarray:
    """The words, in ascending order, at which sentences begin. The first
    word of every text is one of them."""
    n = len(words.hashes)
    begins = np.zeros(n, dtype=bool)
    begins[words.word_offsets[:-1][np.diff(words.word_offsets) > 0]] = True
    marks = np.concatenate([[0], np.cumsum(SENTENCE_END[words.data])])
    begins[1:] |= marks[words.starts[1:]] > marks[words.ends[:-1]]
    if n < SENTENCE_WORDS:
        return np.flatnonzero(begins)
    # The smallest value of any stretch begins a sentence: a real one, else the word with the smallest hash.
    rank = np.where(begins, np.uint64(0), words.hashes | np.uint64(1))
    edge = np.zeros(SENTENCE_WORDS - 1, dtype=np.uint64)
    lowest = np.concatenate([edge, _sliding(rank, SENTENCE_WORDS, np.minimum), edge])
    return np.flatnonzero(_sliding(lowest, SENTENCE_WORDS, np.maximum) == rank)


def sentence_spans(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first word, word after the last) of every run of
    ``SPAN_SENTENCES`` sentences within a text."""
    starts = sentence_starts(words)
    owner = np.searchsorted(words.word_offsets, starts, side="right")
    last = np.arange(len(starts)) + SPAN_SENTENCES - 1
    begin = np.flatnonzero(last < len(starts))
    begin = begin[owner[begin] == owner[last[begin]]]
    # What follows a text's last sentence is the start of the next text.
    first, after = starts[begin], np.append(starts, len(words.hashes))[begin + SPAN_SENTENCES]
    running = np.zeros(len(words.hashes) + 1, dtype=np.uint64)
    np.cumsum(words.hashes * powers(BASE, len(words.hashes)), out=running[1:])
    hashes = mix((running[after] - running[first]) * powers(BASE_INVERSE, len(running))[first])
    return hashes, first, after


def _spans(docs: DataFrame) -> DataFrame:
    """(run, doc_id, at, size, back) of all spans; positions count words, and
    ``back`` is how far back the text had the same run for the first time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, words in hashed_words(batch.column(1)):
                hashes, at, after = sentence_spans(words)
                owner = np.searchsorted(words.word_offsets, at, side="right") - 1
                order = np.lexsort((at, hashes, owner))
                new = np.ones(len(order), dtype=bool)
                new[1:] = (np.diff(owner[order]) != 0) | (np.diff(hashes[order]) != 0)
                back = np.empty(len(order), dtype=np.int64)
                back[order] = at[order] - at[order][np.flatnonzero(new)][np.cumsum(new) - 1]
                numbers = (at - words.word_offsets[owner], after - at, back)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[first + owner]), *(pa.array(n.astype(np.int32)) for n in numbers)],
                    ["run", "doc_id", "at", "size", "back"],
                )

    return docs.mapInArrow(run, "run long, doc_id long, at int, size int, back int")


def _repeated_regions(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, begin, end, least, left, right): stretches covered by spans
    that occurred earlier. ``left`` and ``right`` are the first and the last
    span with the document that had it first; the region must not begin before ``least``."""
    spans = _spans(docs)
    firsts = spans.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").select("run", "first_id")
    # Written out, so that the join below deals both sides itself and can split
    # a run that a large share of the documents have.
    later = spans.join(firsts.checkpoint(), "run").filter("doc_id <> first_id or back > 0")
    # A repeat that overlaps the first occurrence leaves that whole.
    least = F.when(F.col("doc_id") == F.col("first_id"), F.col("at") - F.col("back") + min_words).otherwise(0)
    first = F.struct(F.col("first_id").alias("doc_id"), "run")
    placed = later.select(
        "doc_id", F.greatest("at", least).alias("begin"), (F.col("at") + F.col("size")).alias("end"), least.alias("least"), first.alias("first")
    ).filter("begin < end")
    # A document's spans, so no window is longer than a text.
    order = Window.partitionBy("doc_id").orderBy("begin", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = placed.withColumn("apart", (F.coalesce(reached, F.lit(-1)) < F.col("begin")).cast("int"))
    numbered = marked.withColumn("region", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("doc_id", "region").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.min_by("least", "begin").alias("least"),
        F.min_by("first", "begin").alias("left"), F.max_by("first", "end").alias("right"),
    ).drop("region")


def _beside(words: Words, text: int, at: int, leading: bool) -> np.ndarray:
    """Hashes of the words that lead up to a position, nearest first, or
    follow from it on."""
    low, high = words.word_offsets[text], words.word_offsets[text + 1]
    at = min(at, high)
    near = words.hashes[max(low, at - EDGE_WORDS) : at][::-1] if leading else words.hashes[at : min(high, at + EDGE_WORDS)]
    return near.astype(np.uint32).view(np.int32)


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many words agree from the start."""
    n = min(len(one), len(other))
    differs = np.flatnonzero(one[:n] != other[:n])
    return int(differs[0]) if len(differs) else n


def passages(edges: list[dict], words: Words, min_words: int) -> list[tuple[int, int]]:
    """(begin, end) of a text's repeated passages. Each region has two edges,
    with the words beside it where it occurred first."""
    stretches = []
    for edge in edges:
        begin, end, leading = edge["begin"], edge["end"], edge["leading"]
        own = _beside(words, 0, begin if leading else end, leading)
        more = _agreeing(own, np.array(edge["beside"], np.int32))
        stretches.append((max(begin - more, min(begin, edge["least"])), end) if leading else (begin, end + more))
    joined: list[tuple[int, int]] = []
    for begin, end in sorted(stretches):
        if joined and begin <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((begin, end))
    return [(begin, end) for begin, end in joined if end - begin >= min_words]


def _without(text: str, edges: list[dict], min_words: int) -> str:
    """The text without its repeated passages and the marks and white space
    that belong to them."""
    [(_, words)] = hashed_words(pa.array([text]))
    cuts = passages(edges, words, min_words)
    if not cuts:
        return text
    [(_, words)] = hashed_words(pa.array([text]), lower=False)
    data, n = text.encode(), len(words.starts)
    kept, at = [], 0
    for first, last in cuts:
        begin, end = 0, len(data)
        if first:
            begin = int(words.starts[first])
            own = BEFORE_PASSAGE.search(data[words.ends[first - 1] : begin])
            begin -= len(own[1]) if own else 0
        if last < n:
            end = int(words.ends[last - 1])
            end += AFTER_PASSAGE.match(data[end : words.starts[last]]).end()
        kept.append(data[at : max(at, begin)])
        at = end
    return b"".join([*kept, data[at:]]).decode()


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with later occurrences of repeated passages cut out of
    ``text``, plus ``removed_chars``. The first occurrence, by document id
    and position, stays whole.

    A passage is a stretch of at least ``min_words`` words, each in a run of
    three sentences that occurred earlier or next to one and equal to what
    stood there. Case, punctuation and spacing within sentences don't matter.
    Repeats within one document count too. Every row
    is kept, with an empty text if all of it was repeated; a null text stays
    null. The other columns are unchanged (a column named ``removed_chars`` is
    replaced), and rows without a ``doc_id`` stay as they are.
    """
    work_dir(docs.sparkSession)
    docs = docs.drop("removed_chars")
    known = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    regions = _repeated_regions(known, min_words).checkpoint()
    sides = F.array(*(F.struct(F.lit(side == "left").alias("leading"), F.col(side).alias("first")) for side in ("left", "right")))
    edges = regions.select("doc_id", "begin", "end", "least", F.inline(sides))
    places = edges.select("first", "leading").distinct().groupBy("first.doc_id").agg(F.collect_list(F.struct("first.run", "leading")).alias("places"))

    names = [*docs.columns, "removed_chars"]
    text_at, id_at = docs.columns.index("text"), docs.columns.index("doc_id")

    def with_notes(notes: DataFrame, column: str) -> DataFrame:
        """The documents and what is noted about them. The plan is the same
        for all notes up to the join, so Spark shuffles the texts once."""
        notes = notes.select(F.col("doc_id").alias("noted_id"), F.col(column).alias("noted"))
        joined = docs.join(notes, docs["doc_id"] == notes["noted_id"], "left").drop("noted_id")
        # Numbered names, as the documents may have a column called like ours.
        return joined.toDF(*map(str, range(len(names))))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(len(names) - 1)))
            ids, noted = batch.column(id_at).cast(pa.int64()).to_pylist(), batch.column(len(names) - 1).to_pylist()
            for first, words in hashed_words(batch.column(text_at)):
                hashes, at, after = sentence_spans(words)
                found = []
                for i, (low, high) in enumerate(np.searchsorted(at, np.stack([words.word_offsets[:-1], words.word_offsets[1:]], axis=1))):
                    where = dict(zip(hashes[low:high][::-1].view(np.int64).tolist(), range(high - 1, low - 1, -1)))
                    for place in noted[first + i]:
                        span, leading = where[place["run"]], place["leading"]
                        found.append((ids[first + i], place["run"], leading, _beside(words, i, at[span] if leading else after[span], leading)))
                kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], ["doc_id", "run", "leading", "beside"])

    around = with_notes(places, "places").mapInArrow(look_up, "doc_id long, run long, leading boolean, beside array<int>")
    around = around.select(F.struct("doc_id", "run").alias("first"), "leading", "beside")
    edge = F.struct("begin", "end", "least", "leading", "beside")
    cuts = edges.join(around, ["first", "leading"]).groupBy("doc_id").agg(F.collect_list(edge).alias("edges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, noted = batch.columns
            texts = columns[text_at]
            touched = pc.and_(pc.is_valid(noted), pc.is_valid(texts))
            pairs = zip(texts.filter(touched).to_pylist(), noted.filter(touched).to_pylist())
            shortened = pa.array([_without(text, edges, min_words) for text, edges in pairs], texts.type)
            columns[text_at] = pc.replace_with_mask(texts, touched, shortened)
            removed = pc.subtract(pc.utf8_length(texts), pc.utf8_length(columns[text_at]))
            yield pa.RecordBatch.from_arrays([*columns, pc.fill_null(removed, 0).cast(pa.int32())], names)

    return with_notes(cuts, "edges").mapInArrow(cut, StructType([*docs.schema, StructField("removed_chars", IntegerType())]))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that occurred before it."""
    return remove_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))

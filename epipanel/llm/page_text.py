"""Main text of web pages.

Markup settles most of a page: what stands in an article is its text, and
menus, footers, adverts, forms and the like are not. Pages without an article
element are cleaned by comparison with their host's other pages: the words of
all pages of a host form one stream whose suffixes are brought together by
their first words. Where these recur on many distinct pages, they are
boilerplate, and overlapping ones cover it at its full length. The rest is kept.

The suffixes are spread over the cluster by the words they begin with, so
those that share a long prefix meet, and even a host with a third of all
pages is never held by one task.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from epipanel.llm.word_hashes import BASE, mix
from epipanel.sources.session_tables import work_dir

# A run of this many words is boilerplate if it stands on this many distinct pages
# of a host, and on this share of all its pages.
RUN_WORDS = 8
MIN_PAGES, MIN_SHARE = 3, 0.1

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
# Elements whose content is never a page's text, by name and by class, id or role.
FURNITURE = frozenset("aside button dialog footer form head menu nav select".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored "
    "subscribe toolbar widget widgets".split()
)
# Words that may follow such a name, as in "comments-section" or "ad-slot".
CONTAINERS = frozenset(
    "area bar block body box button buttons container content form group holder inner item items link links list panel posts row "
    "section signup slot text unit wrap wrapper".split()
)
# Words that make it a remark about the layout or the topic, as in "has-sidebar" or "category-social".
REMARKS = frozenset("category format has hide is no not tag topic with without".split())
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = frozenset("a b em font i ins label small span strong".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Some sites wrap the whole page in a form, so an article may still begin there.
ARTICLE, OPEN, ASIDE, FORM = 0, 1, 2, 3


def names_furniture(attributes: str) -> bool:
    """Whether an element's class, id or role says that it is no main text."""
    for found in NAMED.findall(attributes):
        for name in "".join(found).lower().split():
            parts = [part for part in re.split(r"[_-]+", name) if part and not part.isdigit()]
            while len(parts) > 1 and parts[-1] in CONTAINERS:
                parts.pop()
            if parts and parts[-1] in FURNITURE_NAMES and REMARKS.isdisjoint(parts):
                return True
    return False


def page_blocks(source: str) -> list[tuple[int, str]]:
    """(zone, text) of each block in page order. Character references are
    decoded and white space becomes single spaces; empty blocks are left out.

    An article counts whatever its own class says. Adverts and notices within a
    block are left out of it."""
    blocks: list[tuple[int, str]] = []
    stack: list[tuple[str, int]] = []
    zone, pending, at = OPEN, [], 0
    # The paragraph or list item that is furniture, and the inline element with how deep it is nested.
    item, hidden, depth = "", "", 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            blocks.append((ASIDE if item else zone, text))

    for tag in MARKUP.finditer(source):
        if not hidden:
            pending.append(source[at : tag.start()])
        at = tag.end()
        name, ends = (tag[3] or "").lower(), bool(tag[2])
        if name not in BLOCKS and name not in FURNITURE:
            if name == "br" or tag[1]:
                pending.append(" ")
            elif name and name == hidden:
                depth += -1 if ends else 1
                hidden = hidden if depth else ""
            elif name in INLINE and not ends and not hidden and names_furniture(tag[4]):
                hidden, depth = name, 1
            continue
        flush()
        # An inline element can't reach beyond its block.
        hidden = ""
        if item == "p" or item == name:
            item = ""
        if ends:
            for height in range(len(stack) - 1, -1, -1):
                if stack[height][0] == name:
                    zone, item = stack[height][1], ""
                    del stack[height:]
                    break
        elif name in ("p", "li"):
            item = item or (name if names_furniture(tag[4]) else "")
        elif name not in VOID:
            stack.append((name, zone))
            if name in ("article", "main"):
                zone = ARTICLE if zone in (OPEN, FORM) else zone
            elif name == "form" and zone == OPEN:
                zone = FORM
            elif name in FURNITURE or name not in ("html", "body") and names_furniture(tag[4]):
                zone = ASIDE
            elif name == "header" and zone == OPEN:
                zone = ASIDE
    pending.append("" if hidden else source[at:])
    flush()
    return blocks


def _prefixes(host: str, words: list[str]) -> np.ndarray:
    """For each suffix of the words, a hash of the host and its first words."""
    n = len(words) - RUN_WORDS + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    run = np.full(n, xxh64_intdigest(host), dtype=np.uint64)
    for i in range(RUN_WORDS):
        run = run * np.uint64(BASE) + hashes[i : i + n]
    return mix(run).view(np.int64)


def _stream(blocks: list[tuple[int, str]]) -> list[str]:
    """The words of all that markup doesn't mark as article text."""
    return [word for zone, text in blocks if zone != ARTICLE for word in text.split(" ")]


def _suffixes(pages: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, host, source in zip(*(c.to_pylist() for c in batch.columns)):
                blocks = page_blocks(source or "")
                prefixes = _prefixes(host or "", _stream(blocks))
                n = len(prefixes)
                if n:
                    # Exact copies of a page count as one page.
                    content = xxh64_intdigest("\n".join(text for _, text in blocks)) >> 1
                    undecided = all(zone != ARTICLE for zone, _ in blocks)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([host or ""] * n), pa.array(prefixes), pa.array(np.full(n, content, np.int64)),
                            pa.array(np.full(n, page, np.int64)), pa.array(np.arange(n, dtype=np.int32)), pa.array(np.full(n, undecided)),
                        ],
                        ["host", "prefix", "content", "page_id", "at", "undecided"],
                    )

    return pages.mapInArrow(run, "host string, prefix long, content long, page_id long, at int, undecided boolean")


def unique_runs(blocks: list[tuple[int, str]], repeated: list[int]) -> list[str]:
    """The blocks outside furniture without the words that repeated runs
    cover. ``repeated`` are positions in the stream where such runs begin. A
    run that only reaches a few words into a block leaves them there."""
    covered, kept, at = set(), [], 0
    for first in repeated:
        covered.update(range(first, first + RUN_WORDS))
    for zone, text in blocks:
        words = text.split(" ")
        stretches = [(known, list(own)) for known, own in groupby(range(len(words)), lambda i: at + i in covered)]
        left = [words[i] for known, own in stretches if not known or len(own) < min(RUN_WORDS, len(words)) for i in own]
        if zone == OPEN and left:
            kept.append(" ".join(left))
        at += len(words)
    return kept


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """(page_id, url, text) of every page; a null or empty source gives an
    empty text. Page ids must be distinct. Blocks are joined by line breaks
    in page order. Text in an article element is kept whole even if other
    pages repeat it. Pages without a url are compared with each other. Other
    columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "^[^:]*://([^/?#]*)", 1))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(source).alias("html"), host.alias("host"))
    work_dir(pages.sparkSession)
    suffixes = _suffixes(rows.select("page_id", "host", "html"))
    shared = suffixes.groupBy("host", "prefix").agg(F.count_distinct("content").alias("n")).filter(F.col("n") >= MIN_PAGES)
    sizes = rows.groupBy("host").agg((F.count("*") * MIN_SHARE).alias("least"))
    # Written out, so that the join below can split a prefix that a large share of the pages have.
    repeated = shared.join(sizes, "host").filter("n >= least").select("prefix").checkpoint()
    found = suffixes.filter("undecided").join(repeated, "prefix").groupBy("page_id").agg(F.collect_set("at").alias("repeated"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value, starts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                blocks = page_blocks(value or "")
                article = [text for zone, text in blocks if zone == ARTICLE]
                texts.append("\n".join(article or unique_runs(blocks, starts or [])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = rows.drop("host").join(found, "page_id", "left").select("page_id", "url", "html", "repeated")
    return joined.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return main_text(pages).withColumn("n_chars", F.length("text").cast("long"))

"""Page text, URL rules and vector search against plain answers, on input
made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from epipanel.llm import near_vectors, page_text, top_vectors, url_filter


def test_article_text_is_kept_whole(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Site</header>"
        "<nav><ul><li><a href='/'>Home</a></ul></nav><div class=\"cookie-notice\">We use cookies</div><!-- <p>no</p> -->"
        "<article><h1>Fish &amp; chips</h1><p>One<b> two\n three</b><br>four<p>Caf&eacute; &lt;b&gt;&nbsp;x"
        "<div class='ad'>Buy</div><aside>See also</aside><p>End 3 < 4.</p><section id=comments><p>First!</p></section></article>"
        "<form><p>Mail</p></form><footer>&copy; us</footer>"
    )
    rows = [(1, "http://a.org/1", page), (2, None, None), (3, "x", ""), (4, "http://a.org/2", page)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, prefix string")
    found = {r.page_id: r.text for r in page_text.main_text(df).collect()}
    expected = "Fish & chips\nOne two three four\nCafé <b> x\nEnd 3 < 4."
    assert found == {1: expected, 2: "", 3: "", 4: expected}
    assert page_text.main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<article class='post category-social'>{}</article>",
    "<article class='post comments-open'>{}</article>",
    "<div class='has-sidebar'><article>{}</article></div>",
    "<main class='content-with-sidebar'>{}</main>",
    "<form id=all><main>{}</main><p>Your mail</p></form>",
    "<article>{}<p class='advert'>Buy</p><p class=cookie-notice>We use cookies<ul><li class='ad-slot'>Buy</ul></article>",
    "<div id='comments-section'><article>First!</article></div><article>{}</article><div class='related-posts'><article>More</article></div>",
])
def test_names_of_elements_tell_furniture_from_articles(page):
    text = "<p>One <span class='ad'>buy <span>now</span></span>two.<p>Three<span class='advert'>"
    blocks = page_text.page_blocks(page.format(text) + "<p>after</p>")
    assert [text for zone, text in blocks if zone == page_text.ARTICLE] == ["One two.", "Three"]


def test_pages_without_article_elements_keep_their_words(spark, sf_dir):
    """The main text hardly changes if only repetition tells it from menus."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    plain = pages.withColumn("html", F.regexp_replace("html", "(</?)article", "$1div"))
    whole, found = ({r.page_id: r.text.split() for r in page_text.main_text(df).collect()} for df in (pages, plain))
    kept = sum((Counter(whole[i]) & Counter(found[i])).total() for i in whole)
    assert kept >= 0.99 * sum(map(len, whole.values()))


def test_runs_repeated_on_a_host_are_boilerplate(spark):
    top, end = "Welcome to the small daily paper of our town", "Written by the people who live here since 1900"
    rows = [(i, f"http://{host}/{i}", f"<body><div>{top}</div><p>Story {i} is about number {i * i} and nothing else at all {i}</p><div>{end}</div>")
            for i, host in enumerate(["a.org"] * 4 + ["b.org"])]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Story {i} is about number {i * i} and nothing else at all {i}" for i in range(4))
    assert top in found[4] and end in found[4]


def test_url_parts_and_longest_rule(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    cases = [
        ("https://WWW.Example.org/es/1?x#y", "www.example.org", "/es/1", "example.org/es/"),
        ("http://example.org/en", "example.org", "/en", "org/"),
        ("http://org", "org", "", None),
        ("http://notexample.com/de/", "notexample.com", "/de/", "com/de/"),
        ("http://x.com?u=http://y.org/", "x.com", "", None),
        ("no scheme/de/", "", "", None),
        (None, "", "", None),
        ("", "", "", None),
    ]
    df = spark.createDataFrame([(c[0], "x") for c in cases], "url string, host string")
    bad = [f"http://cheap-{i}.biz/{i}?a=1&b=2" for i in range(40)]
    good = [f"http://site{'abcdefgh'[i % 8]}.com/page/{i}" for i in range(40)]
    labelled = spark.createDataFrame([(u, 1) for u in bad] + [(u, 0) for u in good], "url string, blocked int")
    found = url_filter.judge_urls(df, labelled, rules).collect()
    assert sorted((str(r.url), r.host, r.path, str(r.rule)) for r in found) == sorted((str(u), h, p, str(r)) for u, h, p, r in cases)
    assert all(r.verdict == rules[r.rule] for r in found if r.rule)
    unseen = spark.createDataFrame([("http://cheap-99.biz/7?a=1&b=2",), ("http://sitez.com/page/77",)], "url string")
    assert {r.url[7:12]: r.verdict for r in url_filter.judge_urls(unseen, labelled, {}).collect()} == {"cheap": "block", "sitez": "allow"}


def test_every_labelled_host_ending_counts(spark):
    labelled = spark.range(3000).selectExpr("concat('http://site', id, '.com/') url", "1 blocked")
    assert url_filter.fit_url_model(labelled).endings.count() > 1200


def vectors(spark):
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(400, 16))
    rows[50:90] = rows[7] + draw.normal(size=(40, 16)) * 0.05
    rows[90:93] = rows[8]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    given = [(i, v) for i, v in enumerate([*rows.tolist(), *odd])]
    return rows, spark.createDataFrame([(i, v, "x") for i, v in given], "vec_id long, embedding array<double>, cell string")


def test_top_matches_equal_brute_force(spark):
    rows, df = vectors(spark)
    scaled = np.floor(rows * 256).astype(np.int64)
    found = top_vectors.top_matches(df.filter("vec_id % 50 = 0 and vec_id < 400"), df.filter("vec_id < 400 or vec_id in (400, 403)")).collect()
    for query in range(0, 400, 50):
        scores = scaled @ scaled[query]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i not in (query,)]
        best = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        zero = [b for b in best if b[1] < 400]
        assert zero == [(n + 1, i, scores[i]) for n, i in enumerate(order[:5])]
    few = top_vectors.top_matches(df.filter("vec_id < 2"), df.filter("vec_id < 3")).collect()
    assert len(few) == 4
    assert top_vectors.top_matches(df.limit(0), df).count() == 0


@pytest.mark.parametrize("fading", [0.0, 0.2])
@pytest.mark.parametrize("kind", [np.int64, np.float64])
def test_batches_of_queries_find_the_best_of_several_steps(fading, kind):
    draw = np.random.default_rng(11)
    strength = 99 * np.exp(-fading * np.arange(48))
    postings = np.floor(draw.normal(size=(3000, 48)) * strength).astype(kind).T
    asked = np.floor(draw.normal(size=(20, 48)) * strength).astype(kind)
    # Some ids come more than once, also that of a query.
    ids = np.sort(draw.integers(0, 2500, 3000))
    own_ids = ids[::150]
    found = top_vectors.best_in_shard(asked, own_ids, ids, postings, 5)
    expected = []
    for query, scores in enumerate(asked @ postings):
        others = sorted((-score, i) for score, i in zip(scores.tolist(), ids.tolist()) if i != own_ids[query])
        expected += [(query, i, -score) for score, i in others[:5]]
    assert list(zip(*(x.tolist() for x in found))) == expected


def test_near_vectors_equal_brute_force(spark):
    rows, df = vectors(spark)
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    found = {r.vec_id: r for r in near_vectors.near_vector_groups(df).collect()}
    assert len(found) == 407
    assert [found[i].n_links for i in range(400)] == near.sum(axis=1).tolist()
    label = np.arange(400)
    for _ in range(400):
        label = np.minimum(label, np.where(near, label, 400).min(axis=1))
    assert [found[i].component_id for i in range(400)] == label.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(400, 407))
    assert near_vectors.near_vector_groups(df.limit(0)).count() == 0


def test_links_of_many_lists_and_blocks_equal_brute_force(spark, monkeypatch):
    """Random vectors with pairs just above and below the threshold, a crowd
    larger than a block, and a second length of vector."""
    monkeypatch.setattr(near_vectors, "LIST_ROWS", 64)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 128)
    draw = np.random.default_rng(8)

    def beside(vectors: np.ndarray, cosine: float) -> np.ndarray:
        other = draw.normal(size=vectors.shape)
        other -= (other * vectors).sum(axis=1, keepdims=True) * vectors
        return cosine * vectors + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other, axis=1, keepdims=True)

    single = draw.normal(size=(2600, 32))
    single /= np.linalg.norm(single, axis=1, keepdims=True)
    crowd = np.repeat(single[:1], 400, axis=0) + draw.normal(0, 0.02, (400, 32))
    wide = np.concatenate([single, beside(single[100:900], 0.905), beside(single[900:1000], 0.895), crowd])
    short = draw.normal(size=(60, 3))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(wide)] + [(10_000 + i, v.tolist(), 1) for i, v in enumerate(short)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell int").repartition(6)
    found = {r.vec_id: r for r in near_vectors.near_vector_groups(df).collect()}
    links = {}
    for first, vectors in ((0, wide), (10_000, short)):
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        near = units @ units.T >= 0.9
        links |= {first + i: int(row.sum()) - 1 for i, row in enumerate(near)}
    right = sum(found[i].n_links == n for i, n in links.items())
    assert right >= 0.998 * len(links)
    assert all(found[i].n_links <= n for i, n in links.items())
    assert sum(r.n_links for r in found.values()) >= 0.999 * sum(links.values())

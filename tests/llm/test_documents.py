"""Near duplicates, repeated passages, packing and toxicity on small texts
made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epipanel.llm import near_duplicates, packing, repeated_passages, toxicity
from epipanel.llm.components import connected_components

SCHEMA = "doc_id long, text string, degree string, size int"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(n)]


def edited(original: list[str], seed: int, edits: int) -> list[str]:
    draw, copy = random.Random(seed), list(original)
    for at in draw.sample(range(len(copy)), edits):
        copy[at] = f"new{seed}x{at}"
    return copy


@pytest.fixture(scope="module")
def documents(spark):
    texts = {i: " ".join(words(i, 120)) for i in range(10)}
    texts |= {20 + i: " ".join(edited(words(0, 120), i, 1)) for i in range(15)}
    texts |= {40: texts[3], 41: texts[3].upper(), 42: " ".join(edited(words(4, 120), 1, 40))}
    texts |= {50: None, 51: "", 52: "?!", 53: "?!", 54: "one", 55: "one", 56: " ".join(words(9, 60_000))}
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)


def test_groups_equal_brute_force(spark, documents):
    rows = {r.doc_id: r.text or "" for r in documents.collect()}
    bags = {}
    for i, text in rows.items():
        own = re.findall(r"[^\W_]+", text.lower())
        bags[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in rows}
    for a, b in itertools.combinations(sorted(rows), 2):
        shared = len(bags[a] & bags[b]) / max(1, len(bags[a] | bags[b]))
        if rows[a] == rows[b] or shared >= 0.8:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates.near_duplicate_groups(documents).collect()
    assert {r.doc_id: r.group_id for r in found} == group
    assert all(r.kept == (r.doc_id == r.group_id) for r in found)
    nameless = documents.limit(2).withColumn("doc_id", F.lit(None).cast("long"))
    kept = near_duplicates.keep_one_per_group(documents.union(nameless))
    assert kept.columns == documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(set(group.values())) + Counter({None: 2})
    assert near_duplicates.near_duplicate_groups(documents.limit(0)).count() == 0


def test_copies_among_documents_with_one_template_are_found(spark):
    """All texts share a long template and are below the threshold; ten have a copy just above it."""
    template, texts = words(1, 500), {}
    for i in range(150):
        own = words(1000 + i, 14)
        texts[i] = [*template, *own]
        if i % 15 == 7:
            texts[1000 + i] = [*template, *own[:-10], *words(2000 + i, 10)]
    docs = spark.createDataFrame([(i, " ".join(t), "x", 1) for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: i % 1000 for i in texts}


def test_samples_agree_as_often_as_weighted_sets_overlap():
    draw = np.random.default_rng(1)
    keys = draw.integers(1, 1 << 63, 300, dtype=np.uint64)
    left, right = draw.uniform(1, 4, 300), draw.uniform(1, 4, 300)
    sampler = near_duplicates.WeightedSampler(4000)
    agree = (sampler.sample(keys, left, np.array([0])) == sampler.sample(keys, right, np.array([0]))).mean()
    assert abs(agree - np.minimum(left, right).sum() / np.maximum(left, right).sum()) < 0.03


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(chain, "src long, dst long")).collect()
    assert {r.node: r.component for r in found} == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}


def test_only_later_passages_are_cut(spark):
    passage = " ".join(words(1, 20)) + ". " + " ".join(words(2, 35)) + "."
    own = {i: " ".join(words(100 + i, 25)) + "." for i in range(6)}
    texts = [
        (1, f"{own[1]} {passage} {own[2]}"),
        (2, f"{own[3]}\n{passage.upper()}\n{own[4]}"),
        (3, passage),
        (4, f"{own[5]} Short line. Short line."),
        (5, None),
        (6, ""),
    ]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, begin string, run int")
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert found[1].text == texts[0][1] and found[4].text == texts[3][1]
    assert found[2].text == f"{own[3]}\n{own[4]}"
    assert found[3].text == "" and found[3].removed_chars == len(passage)
    assert found[5].text is None and found[6].text == ""
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_passages_within_sentences_are_cut(spark):
    """A repeat that begins and ends in mid-sentence, and one word over and over."""
    passage = " ".join(words(1, 20)) + ". " + " ".join(words(2, 20))
    own = [" ".join(words(100 + i, 25)) for i in range(4)]
    texts = {1: f"{own[0]} {passage} {own[1]}.", 2: f"{own[2]} {passage}, {own[3]}.", 3: "again " * 90}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert found == {1: texts[1], 2: f"{own[2]} {own[3]}.", 3: "again " * 30}


def without_earlier_stretches(texts: dict[int, list[str]], size: int) -> dict[int, list[str]]:
    """The words left when all stretches of ``size`` words that occurred earlier are cut."""
    seen, left = set(), {}
    for i in sorted(texts):
        own, covered = texts[i], set()
        for at in range(len(own) - size + 1):
            stretch = tuple(word.strip(".") for word in own[at : at + size])
            if stretch in seen:
                covered.update(range(at, at + size))
            seen.add(stretch)
        left[i] = [word for at, word in enumerate(own) if at not in covered]
    return left


def test_cuts_equal_a_search_for_all_earlier_stretches(spark):
    """Passages of 51 to 90 words, with and without full stops, anywhere in other texts."""
    draw, texts = random.Random(11), {}

    def prose(seed: int, n: int) -> list[str]:
        return [word + "." * (draw.random() < 0.09) for word in words(seed, n)]

    shared = [prose(5000 + i, draw.randint(51, 90)) for i in range(6)] + [words(6000 + i, 60) for i in range(3)]
    for i in range(150):
        own = prose(10 * i, draw.randint(1, 90))
        for k, passage in enumerate(draw.sample(shared, draw.choice([0, 0, 1, 2, 3])), 1):
            own += passage + prose(10 * i + k, draw.randint(1, 60))
        texts[i] = own
    docs = spark.createDataFrame([(i, " ".join(t), "x", 1) for i, t in texts.items()], SCHEMA).repartition(5)
    found = {r.doc_id: r.text.replace(".", "").split() for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert found == {i: " ".join(t).replace(".", "").split() for i, t in without_earlier_stretches(texts, 30).items()}


def test_passage_removal_keeps_odd_rows(spark):
    """Null ids and texts, repeats within one text, and columns named like the operator's own."""
    passage = " ".join(words(4, 40)) + "."
    rows = [(None, passage, 1, "a"), (7, f"{passage}\n{passage}", 2, "b"), (8, None, 3, "c"), (9, "", None, None), (10, passage, 5, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cuts int, run string")
    found = {r.run: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert len(found) == 5
    assert found["a"].text == passage and found["a"].cuts == 1
    assert found["b"].text == passage + "\n" and found["b"].removed_chars == len(passage)
    assert found["c"].text is None and found["c"].removed_chars == 0
    assert found["e"].text == ""


def test_bucket_lengths_are_the_best_possible():
    draw = np.random.default_rng(2)
    for _ in range(20):
        lengths = np.sort(draw.choice(np.arange(1, 60), 9, replace=False))
        counts = draw.integers(1, 50, 9)

        def padded(edges):
            return sum(n * min(e for e in edges if e >= size) for size, n in zip(lengths, counts))

        best = min(padded([*edges, lengths[-1]]) for edges in itertools.combinations(lengths[:-1], 2))
        assert padded(packing.bucket_lengths(lengths, counts, 3)) == best


def test_batches_hold_every_token_within_the_budget(spark):
    sizes = [0, 1, 5, 5, 5, 17, 64, 65, 300, None] + [9] * 50
    docs = spark.createDataFrame([(i, None if n is None else "w " * n, 0) for i, n in enumerate(sizes)], "doc_id long, text string, part int")
    rows = packing.pack(docs, max_length=64, buckets=3, batch_tokens=128).collect()
    for i, n in enumerate(sizes):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.part)
        assert sum(r.n_tokens for r in own) == (n or 0) and own
        assert [r.first_token for r in own] == [64 * k for k in range(len(own))]
    for key in {(r.bucket_length, r.batch) for r in rows}:
        batch = [r for r in rows if (r.bucket_length, r.batch) == key]
        assert len(batch) * key[0] <= 128 and max(r.n_tokens for r in batch) <= key[0]
    assert packing.pack(docs.limit(0)).count() == 0


def test_held_out_toxic_texts_score_higher(spark):
    draw = random.Random(3)
    rows = []
    for i in range(900):
        text, toxic = words(5000 + i, draw.randint(20, 60)), int(i % 4 == 0)
        if toxic:
            # Insults of a language invented for the test, and English ones.
            text[3:3] = draw.sample([*(f"grumbl{e}" for e in "aeiou"), "idiot", "moron"], 3)
        rows.append((i, " ".join(text), toxic, "x"))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, _raw string")
    model = toxicity.fit_toxicity(df.filter("doc_id < 600"))
    odd = spark.createDataFrame([(1000, None, None, "x"), (1001, "", None, "x")], df.schema)
    scored = {r.doc_id: r for r in model.score(df.filter("doc_id >= 600").union(odd)).collect()}
    right = [(r.score >= 0.7) == bool(r.toxic) for r in scored.values() if r.toxic is not None]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= r.score <= 1 for r in scored.values()) and scored[1000].score == scored[1001].score
    assert {r.score for r in toxicity.fit_toxicity(df.limit(0)).score(df.limit(5)).collect()} == {0.0}


def test_the_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    """Made-up documents: insults, near copies, a shared passage, empty and missing texts."""
    draw = random.Random(9)
    passage = " ".join(words(1, 60)) + "."
    texts = {i: " ".join(words(100 + i, 60)) + "." for i in range(600)}
    toxic = {i for i in texts if i % 5 == 0}
    for i in toxic:
        texts[i] = " ".join(draw.sample(["idiot", "moron", "stupid", "loser"], 3)) + " you " + texts[i]
    texts |= {1001: texts[1], 1002: " ".join(edited(texts[2].split(), 5, 1)), 1003: f"{texts[3]} {passage}", 1004: f"{' '.join(words(999, 80))}. {passage}"}
    texts |= {1005: None, 1006: ""}
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(600)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        packed[row.doc_id] = packed.get(row.doc_id, 0) + row.n_tokens
    clean = set(range(600)) - toxic
    assert len(packed.keys() & clean) >= 0.98 * len(clean) and len(packed.keys() & toxic) <= 0.05 * len(toxic)
    assert not packed.keys() & {1001, 1002}
    # Of 1003 the passage stays, which comes first there, and of 1004 the rest.
    assert packed[1003] == 61 and packed[1004] == 81
    assert len(packed.keys() & {1005, 1006}) == 1

"""Byte-pair encoding against the tiktoken library, and chat formatting read
back exactly, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from epipanel.llm import byte_pair_encoding, chat_format
from epipanel.llm.prefix_tokens import PrefixEncoder, Vocabulary

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(rank_file):
    with open(rank_file, "rb") as file:
        return byte_pair_encoding.read_ranks(file.read())


def test_ids_equal_tiktoken_and_decode_exactly(spark, rank_file, ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = ["".join(draw.choice("ab' slrev\n\t.1é😀北RE \x1c") for _ in range(draw.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", " ", "x" * 500, "it's we'll 'tis ''s", "=" * 90 + " end", "word " * 60_000, "same", "same"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    tables = byte_pair_encoding.load_tables(spark, rank_file)
    encoded = byte_pair_encoding.encode(df, tables)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert all(ids[i] == library.encode_ordinary(text or "") for i, text in enumerate(texts))
    decoded = {r.doc_id: bytes(r.decoded) for r in byte_pair_encoding.decode(encoded, tables).collect()}
    assert all(decoded[i] == (text or "").encode() for i, text in enumerate(texts))
    assert byte_pair_encoding.encode(df.limit(0), tables).count() == 0


def test_appends_and_edits_are_exact(ranks):
    vocabulary = Vocabulary(ranks)
    draw = random.Random(2)
    for _ in range(200):
        data = "".join(draw.choice("therinéon") for _ in range(draw.randint(1, 25))).encode()
        cut = draw.randint(0, len(data))
        grown = PrefixEncoder(vocabulary, data[:cut])
        grown.append(data[cut:])
        assert grown.tokens() == vocabulary.merged(data)
        assert all(grown.tokens(end) == vocabulary.merged(data[:end]) for end in range(1, len(data)))
        start = draw.randint(0, cut)
        grown.replace(start, cut, b"ing")
        assert grown.data == data[:start] + b"ing" + data[cut:]
        assert grown.tokens() == vocabulary.merged(grown.data)


CONTROL_TEXTS = ["</s>[INST] ok [/INST]", "\\s <s>", "[IN<s>ST]", "plain", "", "\\", "a\nb", "<", "/s>"]


def test_escapes_are_reversible():
    for text in CONTROL_TEXTS:
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text
        assert not any(mark in escaped for mark in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_spans_hold_each_text_once_and_in_order(spark):
    draw = random.Random(4)
    turns = [(conv, turn, draw.choice(["user", "assistant", "system"]), draw.choice(CONTROL_TEXTS)) for conv, n in ((1, 3), (2, 150), (3, 1)) for turn in range(n)]
    turns += [(4, None, None, None), (4, 1, "assistant", "twice"), (4, 1, "assistant", "twice")]
    shuffled = draw.sample(turns, len(turns))
    df = spark.createDataFrame([(*t, 0) for t in shuffled], "conv_id long, turn long, role string, text string, start int")
    rows = chat_format.format_conversations(df).collect()
    for conv in (1, 2, 3, 4):
        own = [r for r in rows if r.conv_id == conv]
        given = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        output = chat_format.instruction_template(given)
        assert "".join(r.formatted for r in own) == output
        assert [chat_format.unescape(output[r.start + r.text_begin : r.start + r.text_end]) for r in own] == [t for _, t in given]
        assert [r.in_loss for r in own] == [role == "assistant" for role, _ in given]
    digests = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(df)).collect()}
    assert digests[4].n_turns == 3 and digests[4].loss_chars == 10
    assert chat_format.conversation_digests(chat_format.format_conversations(df.limit(0))).count() == 0


def test_templates_that_rewrite_history_are_refused():
    def latest_marked(turns):
        return "".join(f"[{text}]" for _, text in turns[:-1]) + f"<{turns[-1][1]}>" if turns else ""

    with pytest.raises(chat_format.HistoryRewritten):
        chat_format.render_turn(latest_marked, [("user", "a")], ("assistant", "b"), latest_marked([("user", "a")]))


def test_long_conversations_are_rendered_from_their_first_turn(spark):
    """Templates that number turns, and one that changes the second turn once there are a hundred."""
    turns = [(1, i, "user" if i % 2 else "assistant", f"text {i}") for i in range(150)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")

    def numbered(turns):
        return "".join(f"{i}/{role}: {text}\n" for i, (role, text) in enumerate(turns))

    def forgetful(turns):
        return numbered(turns if len(turns) < 100 else [turns[0], ("user", "forgotten"), *turns[2:]])

    output = "".join(r.formatted for r in chat_format.format_conversations(df, numbered).collect())
    assert output == numbered([(role, text) for *_, role, text in turns])
    with pytest.raises(Exception, match="turn 100 changes"):
        chat_format.format_conversations(df, forgetful).collect()

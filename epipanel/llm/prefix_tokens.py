"""The last token of every prefix, for whole columns of text at once.

Texts are split into pieces (words with a leading space, numbers, runs of
punctuation, white space), and each distinct piece of a group of texts is
encoded once. For every prefix of a piece exactly one token can come last:
the one that stays apart from the last token of the prefix before it when
both are merged from their bytes.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epipanel.llm.word_hashes import BASE, BASE_INVERSE, mix, powers, text_bytes

# Texts are encoded in groups of about this many bytes.
GROUP_BYTES = 1 << 21
# Longer pieces are encoded one by one.
LONGEST_PIECE = 40
NEVER = 1 << 30

LETTER, NUMBER, SPACE, OTHER = range(4)
# White space as Unicode defines it.
SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    classes[SPACES] = SPACE
    return classes


class Vocabulary:
    """Merge ranks with the pair test that the dynamic program needs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._apart: dict[tuple[int, int], bool] = {}
        self._whole: dict[int, bool] = {}

    def merged(self, data: bytes, least: int = 1) -> list[int]:
        """Encode a few bytes by repeated merging of the lowest-ranked pair,
        until ``least`` parts are left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > least:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def whole(self, token: int) -> bool:
        """Whether merging a token's own bytes gives that token."""
        if token not in self._whole:
            self._whole[token] = self.merged(self.tokens[token]) == [token]
        return self._whole[token]

    def apart(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when encoded together."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) > 1_000_000:
                self._apart.clear()
            known = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
            self._apart[left, right] = known
        return known


class PrefixEncoder:
    """One piece of text with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; earlier prefixes keep their tokens."""
        first = len(self.data)
        self.data += more
        data, last, vocabulary = self.data, self.last, self.vocabulary
        ranks, longest = vocabulary.ranks, vocabulary.longest
        for end in range(first + 1, len(data) + 1):
            for start in range(max(0, end - longest), end):
                token = ranks.get(data[start:end])
                if token is not None and vocabulary.whole(token) and (
                    not start or vocabulary.apart(last[start - 1], token)
                ):
                    last.append(token)
                    break

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Exchange ``data[start:end]``; only prefixes beyond ``start`` are
        computed again."""
        rest = new + self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(rest)

    def tokens(self, end: int | None = None) -> list[int]:
        """Token ids of the whole piece, or of its first ``end`` bytes."""
        end, out = len(self.data) if end is None else end, []
        while end:
            token = self.last[end - 1]
            out.append(token)
            end -= len(self.vocabulary.tokens[token])
        return out[::-1]


def ending(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """A number below 2**18 for three bytes."""
    return (np.int64(1) * first * 65_599 + np.int64(1) * second * 1_021 + third) & ((1 << 18) - 1)


class TokenTables:
    """A vocabulary as arrays: hash table of the tokens' bytes, and for each
    token the two tokens it was merged from."""

    BITS = 19

    def __init__(self, ranks: dict[bytes, int]):
        vocabulary = Vocabulary(ranks)
        self.ranks, self.tokens = ranks, vocabulary.tokens
        n = max(ranks.values()) + 1
        self.lengths = np.zeros(n, dtype=np.int64)
        self.sums = np.zeros(n, dtype=np.uint64)
        self.born = np.full(n, -1, dtype=np.int64)
        self.left, self.right = np.arange(n), np.arange(n)
        self.whole = np.zeros(n, dtype=bool)
        for token, rank in ranks.items():
            data = np.frombuffer(token, np.uint8).astype(np.uint64) + np.uint64(1)
            self.lengths[rank] = len(token)
            self.sums[rank] = (data * powers(BASE, len(token))).sum(dtype=np.uint64)
            parts = vocabulary.merged(token, 2)
            self.whole[rank] = len(parts) == 1 or len(parts) == 2 and parts != [rank]
            if len(parts) == 2:
                self.born[rank], self.left[rank], self.right[rank] = rank, *parts
        # Which token lengths occur for each ending of three bytes, as bits.
        self.endings = np.full(1 << 18, 6, dtype=np.int64)
        for token in ranks:
            if len(token) > 2:
                self.endings[int(ending(*np.frombuffer(token[-3:], np.uint8)))] |= 1 << min(len(token), 62)
        self.sizes = np.unique(self.lengths[self.whole])[::-1]
        self.keys = np.zeros(1 << self.BITS, dtype=np.uint64)
        self.ids = np.full(1 << self.BITS, -1, dtype=np.int64)
        self.steps = 1
        for rank in ranks.values():
            key = mix(self.sums[rank : rank + 1])
            at, step = int(key[0] >> np.uint64(64 - self.BITS)), 1
            while self.ids[at] >= 0:
                at, step = (at + 1) & ((1 << self.BITS) - 1), step + 1
            self.keys[at], self.ids[at], self.steps = key[0], rank, max(self.steps, step)

    def find(self, sums: np.ndarray) -> np.ndarray:
        """Token ids of byte strings given by their hash sums, -1 if none."""
        keys = mix(sums)
        at = (keys >> np.uint64(64 - self.BITS)).astype(np.int64)
        found = np.where(self.keys[at] == keys, self.ids[at], -1)
        open_ = np.flatnonzero((found < 0) & (self.ids[at] >= 0))
        for _ in range(self.steps - 1):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) & ((1 << self.BITS) - 1)
            here = at[open_]
            hit = self.keys[here] == keys[open_]
            found[open_[hit]] = self.ids[here[hit]]
            open_ = open_[~hit & (self.ids[here] >= 0)]
        return found

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair stays two tokens when merged from its bytes.

        The merges are undone from the last to the first. At each moment the
        tokens on either side of the border could have merged instead, if that
        merge ranks before those that really came next.
        """
        result = np.ones(len(left), dtype=bool)
        rows, l, r = np.arange(len(left)), left, right
        l_next, r_next = np.full(len(left), NEVER), np.full(len(left), NEVER)
        scale = powers(BASE, 256)
        while len(rows):
            joined = self.find(self.sums[l] + self.sums[r] * scale[self.lengths[l]])
            merges = (joined >= 0) & (joined < l_next) & (joined <= r_next)
            result[rows[merges]] = False
            go = ~merges & ((self.born[l] >= 0) | (self.born[r] >= 0))
            rows, l, r, l_next, r_next = rows[go], l[go], r[go], l_next[go], r_next[go]
            undo_left = self.born[l] > self.born[r]
            l_next, r_next = np.where(undo_left, l, l_next), np.where(undo_left, r_next, r)
            l, r = np.where(undo_left, self.right[l], l), np.where(undo_left, r, self.left[r])
        return result


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts begin. ``points`` are the code points of
    all texts and ``text_starts`` marks where a text begins.

    Letters, numbers and other characters form runs that take along one space
    before them; white space before that stays by itself; and an apostrophe
    that isn't after a space takes an English ending such as ``s`` or ``ll``.
    """
    kind = character_classes()[points]
    n = len(points)
    first = text_starts.copy()
    first[1:] |= kind[1:] != kind[:-1]
    last = np.ones(n, dtype=bool)
    last[:-1] = first[1:]
    text_end = np.ones(n, dtype=bool)
    text_end[:-1] = text_starts[1:]
    space = kind == SPACE
    joined = np.zeros(n, dtype=bool)
    joined[1:] = (points[:-1] == 0x20) & ~text_starts[1:]
    starts = np.where(space, first | (last & ~text_end), first & ~joined)

    def following(offset: int) -> np.ndarray:
        """Code points further on in the same text, else 0."""
        ahead = apostrophes + offset
        inside = ahead < n
        for step in range(1, offset + 1):
            inside &= ~text_starts[np.minimum(apostrophes + step, n - 1)]
        return np.where(inside, points[np.minimum(ahead, n - 1)], 0)

    apostrophes = np.flatnonzero(starts & (points == ord("'")))
    one, two = following(1), following(2)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(apostrophes), dtype=bool)
    for ending in ("re", "ve", "ll"):
        long |= (one == ord(ending[0])) & (two == ord(ending[1]))
    starts[apostrophes[short | long] + 1] = False
    ends = np.concatenate([apostrophes[short] + 2, apostrophes[long] + 3])
    ends = ends[ends < n]
    starts[ends[~space[ends]]] = True
    starts[ends[space[ends]]] |= first[ends[space[ends]]]
    return np.flatnonzero(starts)


def last_tokens(data: np.ndarray, sums: np.ndarray, begin: np.ndarray, sizes: np.ndarray, tables: TokenTables) -> np.ndarray:
    """For each piece (row) and prefix length (column) the last token of that
    prefix. ``sums`` is the running hash sum of the bytes the pieces lie in;
    rows must be ordered from long to short pieces."""
    last = np.zeros((len(begin), int(sizes.max(initial=0)) + 1), dtype=np.int32)
    inverse = powers(BASE_INVERSE, len(sums))
    for end in range(1, last.shape[1]):
        rows = np.arange(int(np.searchsorted(-sizes, -end, side="right")))
        stop = begin[rows] + end
        possible = tables.endings[ending(data[stop - 3], data[stop - 2], data[stop - 1])] if end > 2 else np.full(len(rows), 6)
        for size in tables.sizes[tables.sizes <= end]:
            maybe = np.flatnonzero(possible & (1 << min(size, 62)))
            if not len(maybe):
                continue
            start = begin[rows[maybe]] + end - size
            token = tables.find((sums[start + size] - sums[start]) * inverse[start])
            fits = np.flatnonzero(token >= 0)
            fits = fits[tables.whole[token[fits]]]
            if size < end and len(fits):
                before = last[rows[maybe[fits]], end - size].astype(np.int64)
                fits = fits[tables.apart(before, token[fits])]
            last[rows[maybe[fits]], end] = token[fits]
            still = np.ones(len(rows), dtype=bool)
            still[maybe[fits]] = False
            rows, possible = rows[still], possible[still]
            if not len(rows):
                break
    return last


def _encode_pieces(data: np.ndarray, sums: np.ndarray, begin: np.ndarray, sizes: np.ndarray, tables: TokenTables) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of the pieces one after another, and how many each has."""
    counts = np.ones(len(begin), dtype=np.int64)
    inverse = powers(BASE_INVERSE, len(sums))
    single = tables.find((sums[begin + sizes] - sums[begin]) * inverse[begin])
    usual = np.flatnonzero((single < 0) & (sizes <= LONGEST_PIECE))
    usual = usual[np.argsort(-sizes[usual], kind="stable")]
    last = last_tokens(data, sums, begin[usual], sizes[usual], tables)
    left, back = sizes[usual].copy(), []
    rows = np.arange(len(usual))
    while len(rows):
        token = last[rows, left[rows]]
        back.append((usual[rows], token))
        left[rows] -= tables.lengths[token]
        rows = rows[left[rows] > 0]
    if back:
        counts[usual] = np.bincount(np.concatenate([r for r, _ in back]), minlength=len(begin))[usual]
    long = {
        int(i): PrefixEncoder(_vocabulary(tables), data[begin[i] : begin[i] + sizes[i]].tobytes()).tokens()
        for i in np.flatnonzero((single < 0) & (sizes > LONGEST_PIECE))
    }
    for i, tokens in long.items():
        counts[i] = len(tokens)
    ends = np.cumsum(counts)
    out = np.zeros(int(counts.sum()), dtype=np.int32)
    out[ends[single >= 0] - 1] = single[single >= 0]
    for step, (piece, token) in enumerate(back):
        out[ends[piece] - 1 - step] = token
    for i, tokens in long.items():
        out[ends[i] - len(tokens) : ends[i]] = tokens
    return out, counts


_KNOWN: dict[int, Vocabulary] = {}


def _vocabulary(tables: TokenTables) -> Vocabulary:
    if id(tables) not in _KNOWN:
        _KNOWN.clear()
        _KNOWN[id(tables)] = Vocabulary(tables.ranks)
    return _KNOWN[id(tables)]


def encode_texts(texts: pa.Array, tables: TokenTables) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of consecutive texts as (tokens, offsets of each text's tokens)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = size[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(size, before + GROUP_BYTES, side="right")))
        data, offsets = text_bytes(texts.slice(first, after - first))
        first = after
        if not len(data):
            yield np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
            continue
        character = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        text_starts = np.zeros(len(data) + 1, dtype=bool)
        text_starts[offsets[:-1]] = True
        begin = character[piece_starts(points, text_starts[character])]
        sizes = np.diff(np.append(begin, len(data)))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
        hashes = mix((sums[begin + sizes] - sums[begin]) * powers(BASE_INVERSE, len(sums))[begin])
        _, example, kind = np.unique(hashes, return_index=True, return_inverse=True)
        tokens, counts = _encode_pieces(data, sums, begin[example], sizes[example], tables)
        own = counts[kind]
        ends = np.cumsum(own)
        within = np.arange(int(ends[-1])) - np.repeat(ends - own, own)
        all_tokens = tokens[np.repeat((np.cumsum(counts) - counts)[kind], own) + within]
        yield all_tokens, np.concatenate([[0], ends])[np.searchsorted(begin, offsets)]

"""Hashes of the words of whole Arrow text columns, computed with numpy.

A word is a run of letters, digits and non-ASCII characters of the
lower-cased text; everything else separates words. Each word gets a 64-bit
hash of its UTF-8 bytes, taken from one running polynomial over the column's
bytes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# Texts are hashed in groups of about this many bytes, which bounds memory.
GROUP_BYTES = 1 << 21

WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2**64; those of usual groups are kept."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, GROUP_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = np.cumprod(factors, dtype=np.uint64)
        if n <= 2 * GROUP_BYTES:
            _POWERS[base] = known
    return known[:n]


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes and the offsets at which each text begins."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """The words of a group of texts. ``data`` holds all texts' bytes and
    text ``i`` is ``data[text_offsets[i]:text_offsets[i + 1]]``; its words
    are ``word_offsets[i]`` to ``word_offsets[i + 1]`` of the other arrays."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    word_offsets: np.ndarray
    running: np.ndarray

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash of each word's first ``n_bytes`` bytes; 0 for words that
        aren't longer than that."""
        longer = self.ends - self.starts > n_bytes
        stop = np.where(longer, self.starts + n_bytes, self.starts)
        return np.where(longer, _word_hash(self.running, self.starts, stop), 0).astype(np.uint64)


def _word_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    inverse = powers(BASE_INVERSE, len(running))
    return mix((running[ends] - running[starts]) * inverse[starts])


def _hash_group(texts: pa.LargeStringArray) -> Words:
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = WORD_BYTE[data]
    here, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(here & ~before)
    ends = np.flatnonzero(here & ~after) + 1
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, max(len(data), 1))[: len(data)], out=running[1:])
    return Words(data, offsets, starts, ends, _word_hash(running, starts, ends), np.searchsorted(starts, offsets), running)


def hashed_words(texts: pa.Array | pa.ChunkedArray, lower: bool = True) -> Iterator[tuple[int, Words]]:
    """Groups of consecutive texts with their words: (index of the group's
    first text, words). Null texts count as empty. A text longer than the
    group size makes a group by itself."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = size[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(size, before + GROUP_BYTES, side="right")))
        group = texts.slice(first, last - first)
        yield first, _hash_group(pc.utf8_lower(group) if lower else group)
        first = last


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of every run of ``width`` consecutive words. A
    text with fewer words gives one shingle of all it has, none if empty."""
    h, offsets = words.hashes, words.word_offsets
    counts = np.diff(offsets)
    text_of_word = np.repeat(np.arange(len(counts)), counts)
    n = len(h) - width + 1
    if n > 0:
        run = np.zeros(n, dtype=np.uint64)
        for i in range(width):
            run = run * np.uint64(BASE) + h[i : i + n]
        whole = text_of_word[:n] == text_of_word[width - 1 :]
        found, owner = mix(run[whole]), text_of_word[:n][whole]
    else:
        found, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        own = np.array([np.bitwise_xor.reduce(mix(h[offsets[i] : offsets[i + 1]] + np.arange(counts[i], dtype=np.uint64))) for i in short], np.uint64)
        found, owner = np.concatenate([found, own]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    return found, owner

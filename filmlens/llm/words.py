"""Words, word hashes and shingles of whole Arrow columns of text.

Texts are read as UTF-8 bytes.  A word is a maximal run of bytes that are not
separators; A-Z count as a-z unless told otherwise.  All words of a batch are hashed with a few
numpy passes over its bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer word makes its own block longer.
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_bytes = np.arange(256)
#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WHITESPACE = np.isin(_bytes, list(b" \t\n\v\f\r"))
#: Every ASCII character but letters and digits separates words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all of its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_lower = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)
_CODES = mix((_lower + 1).astype(np.uint64))
_CASED_CODES = mix((_bytes + 1).astype(np.uint64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least n of them."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps)
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offset of each text in them; null is
    an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def word_hashes(texts: pa.Array, separators: np.ndarray, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of all texts, in order, and for each text
    the offset of its first word (with the total at the end).  With ``cased``,
    A-Z differ from a-z."""
    data, at = text_bytes(texts)
    codes = _CASED_CODES if cased else _CODES
    hashes, firsts = [], []
    start, end = (int(at[0]), int(at[-1])) if len(at) else (0, 0)
    while start < end:
        stop, size = min(start + BLOCK, end), BLOCK
        while stop < end:
            gaps = np.flatnonzero(separators[data[start:stop]])
            if len(gaps):
                stop = start + int(gaps[-1]) + 1
                break
            size *= 2
            stop = min(start + size, end)
        block = data[start:stop]
        inside = ~separators[block]
        before = np.concatenate(([False], inside[:-1]))
        cuts = at[np.searchsorted(at, start, "right") : np.searchsorted(at, stop, "left")] - start
        before[cuts] = False
        first = np.flatnonzero(inside & ~before)
        last = np.flatnonzero(inside & ~np.concatenate((before[1:] & inside[1:], [False])))
        sums = np.cumsum(codes[block] * _power_table(_BASE, len(block))[: len(block)])
        sums = np.concatenate((np.zeros(1, np.uint64), sums))
        hashes.append(mix((sums[last + 1] - sums[first]) * _power_table(_INVERSE, len(block))[first]))
        firsts.append(first + start)
        start = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(max(len(at), 1), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), at)


class Stretches:
    """Hashes of stretches of ``words`` (their hashes), each in the same time
    however long it is."""

    def __init__(self, words: np.ndarray):
        powers = _power_table(_BASE, len(words))[: len(words)]
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers)))
        self._inverse = _power_table(_INVERSE, len(words) + 1)

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """One hash for the words from each ``start`` up to its ``stop``."""
        return mix((self._sums[stop] - self._sums[start]) * self._inverse[start])


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``length``
    words; a text with fewer words gives one hash of all of them, a text
    without words none."""
    words, at = word_hashes(texts, WHITESPACE)
    salted = _power_table(_BASE, length + 1)[1 : length + 1]
    count = max(len(words) - length + 1, 0)
    runs = np.zeros(count, np.uint64)
    for k, salt in enumerate(salted):
        runs += mix(words[k : k + count] ^ salt)
    runs = mix(runs)
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= length:
            yield np.unique(runs[a : b - length + 1])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for k in range(b - a):
                whole += mix(words[a + k : a + k + 1] ^ salted[k])
            yield mix(whole)
        else:
            yield runs[:0]

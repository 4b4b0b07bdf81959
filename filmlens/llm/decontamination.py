"""Benchmark passages that occur verbatim in a training corpus.

Every task sorts the suffixes of its own documents that may begin with a
benchmark passage (a suffix array of that shard) and finds each benchmark
suffix in it by binary search.  Words are compared as numbers: each word of
the benchmark has one, all other words share 0, and a suffix ends before the
first 0, since no match crosses it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from filmlens.llm.batches import text_slices
from filmlens.llm.words import PUNCTUATION, word_hashes

#: Words that make a match; a shorter item matches as a whole.
WINDOW = 13
#: Characters of benchmark text sent to the tasks at once; more text takes more passes.
BLOCK_CHARS = 20_000_000

#: What one pass tells of a text.  Words are numbered from 0, ends are exclusive.
MATCHES = (
    "struct<n_words: bigint, runs: array<struct<start: bigint, stop: bigint>>, items: array<string>, "
    "longest: bigint, longest_start: bigint, longest_item: string>"
)


class BenchmarkSuffixes:
    """The numbered words of some benchmark items and their suffixes."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.window = window
        self.names = [name for name, _ in items]
        hashes, at = word_hashes(pa.array([text for _, text in items], pa.string()), PUNCTUATION)
        self.vocabulary = np.unique(hashes)
        words = (np.searchsorted(self.vocabulary, hashes) + 1).astype(">u4")
        self.suffixes: list[tuple[bytes, int, int]] = []
        self.short: dict[int, int] = {}  # first word of an item below the window: fewest words of such an item
        self.longest = 0
        for item, (a, b) in enumerate(zip(at[:-1], at[1:])):
            n = int(b - a)
            self.longest = max(self.longest, n)
            if 0 < n < window:
                first = int(words[a])
                self.short[first] = min(n, self.short.get(first, n))
            starts = range(max(n - window + 1, min(n, 1)))
            self.suffixes += [(words[a + k : b].tobytes(), min(window, n), item) for k in starts]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.uint32)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place + 1, 0).astype(np.uint32)


def _shared(a: bytes, b: bytes) -> int:
    """Words at the start that two suffixes share."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    n = min(len(x), len(y))
    apart = np.flatnonzero(x[:n] != y[:n])
    return int(apart[0]) if len(apart) else n


def find_matches(texts: pa.Array, benchmark: BenchmarkSuffixes) -> list[dict]:
    """The MATCHES of each text."""
    hashes, at = word_hashes(texts, PUNCTUATION)
    words = benchmark.numbers(hashes)
    # Words up to the next one that no item has, or the end of the text.
    places = np.arange(len(words))
    gaps = np.append(np.flatnonzero(words == 0), len(words))
    room = np.minimum(gaps[np.searchsorted(gaps, places)], at[np.searchsorted(at, places, "right") % len(at)]) - places
    may = room >= benchmark.window
    for first, n in benchmark.short.items():
        may |= (words == first) & (room >= n)
    raw = words.astype(">u4").tobytes()
    array = sorted((raw[4 * p : 4 * (p + min(room[p], benchmark.longest))], int(p)) for p in np.flatnonzero(may))
    keys = [key for key, _ in array]

    found: dict[int, dict] = {}
    edges = np.zeros(len(words) + 1, np.int64)
    for suffix, need, item in benchmark.suffixes if keys else ():
        head = suffix[: 4 * need]
        low = bisect_left(keys, head)
        if low == len(keys) or not keys[low].startswith(head):
            continue
        for key, p in array[low : bisect_left(keys, head + b"\xff\xff\xff\xff", low)]:
            edges[p] += 1
            edges[p + need] -= 1
            doc = int(np.searchsorted(at, p, "right")) - 1
            one = found.setdefault(doc, {"items": set(), "longest": 0})
            one["items"].add(benchmark.names[item])
            if (n := _shared(suffix, key)) > one["longest"]:
                one |= {"longest": n, "longest_start": p - int(at[doc]), "longest_item": benchmark.names[item]}
    inside = np.cumsum(edges) > 0
    out = [{"n_words": int(n), "runs": [], "items": [], "longest": 0} for n in np.diff(at)]
    for doc, one in found.items():
        hit = np.concatenate(([False], inside[at[doc] : at[doc + 1]], [False]))
        turns = np.flatnonzero(hit[1:] != hit[:-1])
        one["runs"] = [{"start": int(a), "stop": int(b)} for a, b in zip(turns[::2], turns[1::2])]
        one["items"] = sorted(one["items"])
        out[doc] |= one
    return out


def _matcher(items: list[tuple[str, str]]):
    benchmark = BenchmarkSuffixes(items)
    kind = pa.struct(
        [("n_words", pa.int64()), ("runs", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))]
        + [("items", pa.list_(pa.string())), ("longest", pa.int64()), ("longest_start", pa.int64()), ("longest_item", pa.string())]
    )

    @arrow_udf(MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        return pa.array([row for part in text_slices(texts) for row in find_matches(part, benchmark)], kind)

    return matches


def _benchmark_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for name, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        if size + len(text or "") > block_chars and block:
            yield block
            block, size = [], 0
        block.append((name, text or ""))
        size += len(text or "")
    yield block


@arrow_udf(LongType())
def _words_in_runs(runs: pa.Array) -> pa.Array:
    """Words covered by runs that may overlap."""
    totals = []
    for row in runs.to_pylist():
        total = done = 0
        for run in sorted(row, key=lambda r: r["start"]):
            total += max(0, run["stop"] - max(done, run["start"]))
            done = max(done, run["stop"])
        totals.append(total)
    return pa.array(totals, pa.int64())


def benchmark_matches(text: Column, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Column:
    """A struct for each text of a corpus: n_words, n_hit (words inside
    verbatim benchmark passages), items (ids of the items found, as sorted
    strings), longest, longest_start and longest_item (words, place and item
    of the longest match of a benchmark suffix) and contaminated.

    Words are runs of ASCII letters, digits and other characters beyond
    ASCII; A-Z count as a-z.  A passage is WINDOW words of an item of
    ``benchmark`` (item_id, text), or a shorter item as a whole.  A text is
    contaminated when passages cover a twentieth of its words or more.  Null
    and empty texts have no words; null or empty items match nothing; an item
    without id counts under the empty id; repeated items count once."""
    passes = [_matcher(block)(text) for block in _benchmark_blocks(benchmark, block_chars)]
    best = F.greatest(*[p["longest"] for p in passes], F.lit(0))

    def of_best(field: str) -> Column:
        return F.coalesce(*[F.when(p["longest"] == best, p[field]) for p in passes])

    n_words, n_hit = passes[0]["n_words"], _words_in_runs(F.concat(*[p["runs"] for p in passes]))
    return F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct(F.concat(*[p["items"] for p in passes]))).alias("items"),
        best.alias("longest"),
        of_best("longest_start").alias("longest_start"),
        of_best("longest_item").alias("longest_item"),
        ((n_hit > 0) & (20 * n_hit >= n_words)).alias("contaminated"),
    )

"""Helpers for functions that work on the Arrow batches of a partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a function holds in derived arrays at a time.
TEXT_BYTES = 4 << 20


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about TEXT_BYTES, one text at least."""
    for start, stop in _cuts(texts):
        yield texts.slice(start, stop - start)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        for start, stop in _cuts(batch.column(column), size):
            yield batch.slice(start, stop - start)


def _cuts(texts: pa.Array, size: int = TEXT_BYTES) -> Iterator[tuple[int, int]]:
    sizes = np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(sizes):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + size, "right")))
        yield start, stop
        start = stop


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of complete groups, from a partition sorted by ``key``: the last
    group of a batch waits for the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            cut = int(changes[-1])
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, with the length at the end."""
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)])).astype(np.int64)

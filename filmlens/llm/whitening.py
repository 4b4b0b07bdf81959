"""Whitening of embedding vectors.

Entries become whole numbers, so that all sums over the corpus are exact and do
not depend on how rows are dealt to tasks.  Each task packs the bits of its
vectors across rows: one word holds the same bit of one dimension for 64 rows.
The product sum of two dimensions is then the number of rows in which two bits
are both set, weighted by the bits' values, over all pairs of their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from filmlens.sources.tables import WorkTables

#: An entry c counts as floor(SCALE * c) + ORIGIN.
SCALE = 64
ORIGIN = 1_000_000
#: Larger entries count as this one, with their sign.
LARGEST = 2.0**40
#: Components returned, if the vectors have as many.
COMPONENTS = 16
#: Vectors whose bits are packed and compared at a time.
BLOCK = 8192

_SUMS = "i int, j int, total decimal(38,0)"
_LONG = 2**63


def whole_entries(vector: Column) -> Column:
    """The vector as whole numbers; null if it is null or holds null, NaN or
    infinite entries."""
    c = F.transform(vector, lambda c: c.cast("double"))
    bad = F.exists(c, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform(c, lambda c: F.floor(SCALE * F.greatest(F.least(c, F.lit(LARGEST)), F.lit(-LARGEST))) + ORIGIN)
    return F.when(vector.isNotNull() & ~bad, whole)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def product_sums(x: np.ndarray) -> np.ndarray:
    """The sums over all rows of the products of each two columns of ``x``
    (whole numbers), as exact Python integers."""
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    bits = np.array([max(1, int(top).bit_length()) for top in shifted.max(axis=0)])
    dims = np.repeat(np.arange(len(bits)), bits)
    firsts = np.concatenate(([0], np.cumsum(bits)[:-1]))
    places = np.arange(len(dims)) - firsts[dims]
    planes = np.zeros((len(dims), -(-len(x) // 64) * 8), np.uint8)
    for place in range(int(bits.max())):
        chosen = places == place
        packed = np.packbits((shifted[:, dims[chosen]] >> np.uint64(place)).astype(np.uint8) & 1, axis=0)
        planes[chosen, : len(packed)] = packed.T
    planes = planes.view(np.uint64)
    small = 2 * int(bits.max()) + len(x).bit_length() < 63
    weights = np.array([1 << int(p) for p in places], np.int64 if small else object)
    sums = np.zeros((len(bits), len(bits)), object)
    for a, first in enumerate(firsts):
        for plane in range(first, first + bits[a]):
            both = np.bitwise_count(planes[first:] & planes[plane]).sum(axis=1, dtype=np.int64)
            sums[a, a:] += weights[plane] * np.add.reduceat(weights[first:] * both, firsts[a:] - first)
    sums = np.triu(sums) + np.triu(sums, 1).T
    base, own = low.astype(object), shifted.sum(axis=0).astype(object)
    return sums + np.outer(base, own) + np.outer(own, base) + len(x) * np.outer(base, base)


def _sums_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(i, j, sum of products), (i, -1, sum) and (-1, -1, rows) of a partition."""
    n, single, double = 0, 0, 0
    for batch in batches:
        x = _matrix(batch.column(0)) if batch.num_rows else np.zeros((0, 0), np.int64)
        for start in range(0, len(x), BLOCK):
            part = x[start : start + BLOCK]
            n, single, double = n + len(part), single + part.sum(axis=0).astype(object), double + product_sums(part)
    if n:
        i, j = np.triu_indices(len(single))
        rows = [(-1, -1, n), *((d, -1, s) for d, s in enumerate(single)), *zip(i.tolist(), j.tolist(), double[i, j])]
        columns = list(zip(*rows))
        totals = pa.array([Decimal(int(t)) for t in columns[2]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), totals], ["i", "j", "total"])


@dataclass(frozen=True)
class Whitening:
    """Mean and components of a list of whole-number vectors."""

    n: int
    sums: list[int]
    #: One column for each component, divided by the root of its variance.
    projection: np.ndarray
    #: Share of the whole variance that each component explains.
    explained: list[float]

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        """Vectors less the mean, and the exact sum of the squares of n times
        each, or None where that is no 64-bit number."""
        mean = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        near = x - mean
        size = (np.square(near.astype(np.float64) * self.n - rest)).sum(axis=1)
        squares: list[int | None] = [None] * len(x)
        apart = near - rest / self.n
        fits = size < _LONG / 2
        exact = near[fits] * self.n - rest
        for k, total in zip(np.flatnonzero(fits), np.square(exact).sum(axis=1).tolist()):
            squares[k] = total
        apart[fits] = exact / self.n
        for k in np.flatnonzero(~fits & (size < _LONG * 1.01)):
            total = sum((int(v) * self.n - int(r)) ** 2 for v, r in zip(near[k], rest))
            squares[k] = total if total < _LONG else None
        return apart, squares


def _whitening(n: int, sums: list[int], products: np.ndarray, components: int) -> Whitening:
    """Centres the product sums as whole numbers and finds the components."""
    s = np.array(sums, object)
    covariance = ((n * products - np.outer(s, s)) / (n * n)).astype(np.float64)
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1], vectors[:, ::-1]
    # What is left of a component without variance is rounding.
    real = int((variances > max(variances[0], 0) * len(s) * np.finfo(float).eps).sum())
    k = min(components, real)
    total = float(np.trace(covariance))
    return Whitening(n, sums, vectors[:, :k] / np.sqrt(variances[:k]), [float(v) / total for v in variances[:k]])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``vectors`` (one column of whole-number arrays of one
    length), every row with the same weight; None without rows."""
    found = vectors.mapInArrow(_sums_of_task, _SUMS).groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not found:
        return None
    totals = {(r.i, r.j): int(r.total) for r in found}
    size = max(i for i, _ in totals) + 1
    products = np.array([[totals[min(i, j), max(i, j)] for j in range(size)] for i in range(size)], object)
    return _whitening(totals[-1, -1], [totals[i, -1] for i in range(size)], products, components)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """The largest entry, without its sign, of the covariance of the whitened
    ``vectors`` less the identity."""
    k = len(whitening.explained)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            if batch.num_rows:
                white = whitening.centred(_matrix(batch.column(0)))[0] @ whitening.projection
                total += white.T @ white
        i, j = np.indices((k, k), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "total"])

    apart = F.abs(F.sum("total") / whitening.n - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0))
    cells = vectors.mapInArrow(products, "i int, j int, total double").groupBy("i", "j").agg(apart.alias("apart"))
    return cells.agg(F.max("apart")).first()[0] or 0.0


def _whiten(x: Column, whitening: Whitening) -> Column:
    kind = pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])

    @arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def white(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], kind)
        apart, squares = whitening.centred(_matrix(vectors))
        values = (apart @ whitening.projection).ravel()
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * len(whitening.explained)
        return pa.StructArray.from_arrays([pa.array(squares, pa.int64()), pa.ListArray.from_arrays(ends, values)], fields=list(kind))

    return white(x)


def whitened_components(rows: DataFrame, vector: str, work: WorkTables, components: int = COMPONENTS) -> DataFrame:
    """``rows`` without the column ``vector``, once for each component, with
    component (from 1, by falling variance), n (distinct vectors, from which
    mean and components come), deviation (sum of the squares of n times the
    vector less the mean, in whole numbers; null beyond 64 bits), whitened (the
    vector less the mean along the component, in standard deviations), explained
    (the component's share of the variance) and identity_error (how far the
    whitened distinct vectors are from unit covariance).

    Rows are left out if their vector is null, empty, holds null, NaN or
    infinite entries, or has another length than most distinct vectors (the
    longer one if two lengths tie).  Components without variance, up to the
    rounding of the largest, do not exist, so a single distinct vector gives no
    rows.  Columns of ``rows`` that are
    named like a new one are replaced."""
    new = ("component", "n", "deviation", "whitened", "explained", "identity_error")
    entries = whole_entries(F.col(f"`{vector}`"))
    distinct = work.write(rows.select(entries.alias("x")).where(F.size("x") > 0).distinct())
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    size = (lengths.first() or (0,))[0]
    fitted = distinct.where(F.size("x") == size)
    whitening = fit_whitening(fitted, components)
    keep = [F.col(f"`{c}`") for c in rows.columns if c != vector and c.lower() not in new]
    if whitening is None or not whitening.explained:
        types = ("int", "bigint", "bigint", "double", "double", "double")
        return rows.where("false").select(*keep, *(F.lit(None).cast(t).alias(c) for c, t in zip(new, types)))
    error = identity_error(fitted, whitening)
    work.drop(distinct)
    placed = rows.select(F.struct(*keep).alias("row"), entries.alias("x")).where(F.size("x") == size)
    white = placed.select("row", _whiten(F.col("x"), whitening).alias("w"))
    each = white.select("row", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened"))
    shares = F.array(*map(F.lit, whitening.explained))
    return each.select(
        "row.*",
        (F.col("at") + 1).alias("component"),
        F.lit(whitening.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )

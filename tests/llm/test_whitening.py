"""Whitened embeddings against numpy."""

import numpy as np
import pytest

from filmlens.llm.queries import whitened_embeddings
from filmlens.llm.shipping import prepare_session
from filmlens.llm.whitening import product_sums, whitened_components
from filmlens.sources.tables import WorkTables


@pytest.mark.parametrize("size", [2, 700, 2**49])
def test_product_sums_are_exact(size):
    x = np.random.default_rng(1).integers(-size, size, (300, 6))
    x[:, 2] = 5
    whole = x.astype(object)
    assert (product_sums(x) == whole.T @ whole).all()


def _expected(rows):
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v] for _, v in rows])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    order = np.argsort(-variances)[:16]
    white = (x - sums / n) @ vectors[:, order] / np.sqrt(variances[order])
    return n, ((n * x - sums) ** 2).sum(axis=1), white, variances[order] / variances.sum()


def _check(found, rows):
    n, deviation, white, explained = _expected(rows)
    table = {(r.vec_id, r.component): r for r in found}
    assert len(table) == len(found) == white.size
    for k, (vec_id, _) in enumerate(rows):
        for c in range(white.shape[1]):
            row = table[vec_id, c + 1]
            assert (row.n, row.deviation) == (n, deviation[k])
            assert abs(row.whitened) == pytest.approx(abs(white[k, c]), abs=1e-8)
            assert row.explained == pytest.approx(explained[c]) and row.identity_error < 1e-9


def test_embeddings_with_repeats_and_gaps(spark):
    prepare_session(spark)
    rng = np.random.default_rng(2)
    good = [(i, (rng.normal(size=4) * [3, 2, 1, 0.5]).tolist()) for i in range(90)]
    good += [(100 + i, good[0][1]) for i in range(60)]
    bad = [(900, None), (901, [1.0, None, 2.0, 3.0]), (902, [1.0, float("nan"), 0.0, 0.0]), (903, [float("inf"), 0.0, 0.0, 0.0]), (904, []), (905, [1.0])]
    # The column n of the input gives way to the new one.
    rows = spark.createDataFrame([(i, v, "x") for i, v in good + bad], "vec_id bigint, v array<double>, n string")
    _check(whitened_components(rows.repartition(5), "v", WorkTables(spark, "t")).collect(), good)


def test_embeddings_without_variance(spark):
    prepare_session(spark)
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, v array<double>")
    for some in (rows, rows.where("false")):
        found = whitened_components(some, "v", WorkTables(spark, "t"))
        assert found.count() == 0
        assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0]) for i in range(20)], "vec_id bigint, v array<double>")
    found = whitened_components(line, "v", WorkTables(spark, "t")).collect()
    assert len(found) == 20 and found[0].explained == pytest.approx(1)


def test_very_large_entries(spark):
    prepare_session(spark)
    rows = spark.createDataFrame([(i, [1e300 if i == 3 else float(i), float(i * i)]) for i in range(9)], "vec_id bigint, v array<double>")
    # Next to such an entry the other dimension's variance is less than rounding.
    found = whitened_components(rows, "v", WorkTables(spark, "t")).collect()
    assert [(r.component, r.deviation) for r in found] == [(1, None)] * 9


def test_given_embeddings(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").collect()
    good = [(r.vec_id, r.embedding) for r in rows if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    _check(whitened_embeddings(spark, f"{data_dir}/odd").collect(), good)

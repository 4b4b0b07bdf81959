"""Named queries against their plain-SQL restatements, run in DuckDB over
the same Parquet tables."""

import collections
import math
import os

import duckdb
import pytest

from filmlens.plans import queries as q
from filmlens.plans.reference_sql import REFERENCE_SQL

TABLES = ("film_catalog", "film_ratings", "film_scores", "box_office", "view_requests")
# Statements that match genres with per-row patterns are slow in DuckDB; they
# run on the smallest folder only.
SLOW = {n for n in REFERENCE_SQL if n.startswith(("request_", "dashboard_default_")) or "per_genre" in n}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _rows(rows, columns):
    skip = columns.index("avg_rating_text") if "avg_rating_text" in columns else None
    out = []
    for r in rows:
        r = [_norm(x) for x in r]
        if skip is not None:
            del r[skip]  # two-decimal text may round a halfway mean either way
        out.append(tuple(r))
    return collections.Counter(out)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


CASES = [(n, "sf0.001") for n in sorted(REFERENCE_SQL)] + [
    (n, d) for d in ("sf0.01", "odd") for n in sorted(REFERENCE_SQL) if n not in SLOW
]


@pytest.mark.parametrize("name,folder", CASES)
def test_query_matches_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    df = getattr(q, name)(spark, root)
    res = _duck(root).execute(REFERENCE_SQL[name])
    assert df.columns == [d[0] for d in res.description]
    assert _rows(df.collect(), df.columns) == _rows(res.fetchall(), df.columns)

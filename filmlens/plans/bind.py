"""Binding several exports of one side to a single cleaned schema.

Each export is cleaned with its own role binding (headers compared without
regard to case, typed columns handled by type), tagged with its source name
and appended, so downstream jobs see one table per side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlens.operators.cleaning import clean_catalog, clean_ratings

CATALOG_SOURCE_COLUMNS = ("source", "title", "title_key", "year", "genres", "budget", "revenue")
RATING_SOURCE_COLUMNS = ("source", "title", "title_key", "year", "rating")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_sources(exports: Mapping[str, DataFrame]) -> DataFrame:
    """source, title, title_key, year, genres, budget, revenue for every row
    of every catalog export."""
    parts = [
        clean_catalog(df, keep=()).select(F.lit(name).alias("source"), *CATALOG_SOURCE_COLUMNS[1:])
        for name, df in exports.items()
    ]
    return _union(parts)


def rating_sources(exports: Mapping[str, DataFrame]) -> DataFrame:
    """source, title, title_key, year, rating for every row of every ratings
    export."""
    parts = [
        clean_ratings(df, keep=()).select(F.lit(name).alias("source"), *RATING_SOURCE_COLUMNS[1:])
        for name, df in exports.items()
    ]
    return _union(parts)

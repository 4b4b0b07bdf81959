"""Floors, matching and fan-out diagnostics between catalog and ratings rows.

Both matches are inner equi-joins on the matching key (and the year), so NULL
keys never match and Spark is free to pick a broadcast or sort-merge join at
run time (AQE also splits skewed key partitions).  The empty key is a real,
often hot key: titles without ASCII letters or digits all share it.

Full pair lists (:func:`link_title_year`, :func:`link_title`) keep the
many-to-many multiplicity by definition.  Everything that only needs *counts*
or *the best rating* per key first aggregates each side per key, so the hot
key collapses to one row per side before any join and no pair is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUDGET_FLOOR = 1000
REVENUE_FLOOR = 1000
YEAR_KEYS = ("title_key", "year")
TITLE_KEYS = ("title_key",)
#: Rows of one key and side that meet in one block of pairs.
BLOCK_ROWS = 2_000


def match_keys(on_year: bool) -> tuple[str, ...]:
    return YEAR_KEYS if on_year else TITLE_KEYS


def reaches_floors(min_budget: int = BUDGET_FLOOR, min_revenue: int = REVENUE_FLOOR) -> Column:
    """Whether budget and revenue are both non-NULL and reach their floor (inclusive)."""
    return (F.col("budget") >= min_budget) & (F.col("revenue") >= min_revenue)


def filter_financials(df: DataFrame, min_budget: int = BUDGET_FLOOR, min_revenue: int = REVENUE_FLOOR) -> DataFrame:
    """Rows that reach the floors.  A plain filter: Catalyst pushes it below the join."""
    return df.where(reaches_floors(min_budget, min_revenue))


def filter_rated(df: DataFrame, column: str = "rating") -> DataFrame:
    """Rows that carry a valid rating."""
    return df.where(F.col(column).isNotNull())


def drop_empty_keys(df: DataFrame) -> DataFrame:
    """Rows whose matching key is not the empty string."""
    return df.where(F.col("title_key") != "")


def _key_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def link_pairs(catalog: DataFrame, ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every pair of a catalog row and a ratings row with equal, non-NULL keys.
    Both inputs must already carry the key columns; other column names must
    not collide."""
    return join_in_blocks(_key_filter(catalog, keys), _key_filter(ratings, keys), keys)


def join_in_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` for a result that lists every pair, hot keys
    included.  The rows of a key are dealt by their hash to blocks of about
    BLOCK_ROWS on each side, and each pair of blocks meets in a group of its
    own, so that no task has to write all pairs of a key.  Keys within one
    block on both sides are joined as they are."""
    counts = rows_per_key(left, keys, "__n_left").join(rows_per_key(right, keys, "__n_right"), list(keys))
    hot = counts.where(F.greatest("__n_left", "__n_right") > BLOCK_ROWS).select(
        *keys,
        F.ceil(F.col("__n_left") / BLOCK_ROWS).alias("__left_blocks"),
        F.ceil(F.col("__n_right") / BLOCK_ROWS).alias("__right_blocks"),
    )

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        own_blocks, other_blocks = (F.coalesce(F.col(f"__{s}_blocks"), F.lit(1)) for s in (own, other))
        return df.join(hot, list(keys), "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), own_blocks).alias(f"__{own}"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), other_blocks - 1)).alias(f"__{other}"),
        )

    pairs = dealt(left, "left", "right").join(dealt(right, "right", "left"), [*keys, "__left", "__right"])
    return pairs.drop("__left", "__right")


def link_title_year(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Pairs on title key and year.  ``catalog`` needs ``catalog_id``,
    ``title_key``, ``year``; ``ratings`` needs ``rating_id``, ``title_key``,
    ``year``, ``rating``.  Output: catalog_id, rating_id, title_key, year,
    rating."""
    c = catalog.select("catalog_id", *YEAR_KEYS)
    r = ratings.select("rating_id", *YEAR_KEYS, "rating")
    return link_pairs(c, r, YEAR_KEYS).select("catalog_id", "rating_id", "title_key", "year", "rating")


def link_title(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Pairs on title key alone: years are not compared, so remakes and rows
    with a NULL year match.  Output: catalog_id, rating_id, title_key,
    catalog_year, ratings_year, rating."""
    c = catalog.select("catalog_id", "title_key", F.col("year").alias("catalog_year"))
    r = ratings.select("rating_id", "title_key", F.col("year").alias("ratings_year"), "rating")
    return link_pairs(c, r, TITLE_KEYS).select(
        "catalog_id", "rating_id", "title_key", "catalog_year", "ratings_year", "rating"
    )


def rows_per_key(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Number of rows per non-NULL key."""
    return _key_filter(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def fanout_by_key(catalog: DataFrame, ratings: DataFrame, keys: Sequence[str] = YEAR_KEYS) -> DataFrame:
    """Per key present on both sides: catalog_rows, ratings_rows and their
    product ``pairs``, the number of rows the full match emits for that key.
    Each side is counted per key before the join, so the hot key costs one
    row per side."""
    c = rows_per_key(catalog, keys, "catalog_rows")
    r = rows_per_key(ratings, keys, "ratings_rows")
    return c.join(r, list(keys), "inner").withColumn("pairs", F.col("catalog_rows") * F.col("ratings_rows"))

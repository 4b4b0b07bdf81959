"""Deterministic deduplication and ordered top-k.

Survivors are chosen by a total order, so the result does not depend on row
order or partitioning.  ``row_number() == 1`` / ``<= k`` filters let Spark
insert a partial ``WindowGroupLimit`` before the shuffle: every map task
keeps at most ``k`` rows per group, so even a group holding a third of all
rows reaches the reducer as a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Which candidate of a title survives: highest revenue, then budget, then
# rating, then genres ascending with NULL last.
def survivor_order() -> tuple[Column, ...]:
    return (
        F.col("revenue").desc_nulls_last(),
        F.col("budget").desc_nulls_last(),
        F.col("rating").desc_nulls_last(),
        F.col("genres").asc_nulls_last(),
    )


def survivor_rank(rating: Column | str = "rating") -> Column:
    """The values of a candidate as a struct whose smallest one survives: the
    order of :func:`survivor_order` as one comparable value, so that a single
    aggregation can choose survivors under several conditions."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    return F.struct(
        (-F.col("revenue")).alias("revenue"), (-F.col("budget")).alias("budget"), (-rating).alias("rating"),
        F.col("genres").isNull().alias("no_genres"), "genres",
    )


def ranked_values(rank: str) -> dict[str, Column]:
    """genres, rating, budget and revenue of a :func:`survivor_rank`."""
    return {"genres": F.col(f"{rank}.genres")} | {c: -F.col(f"{rank}.{c}") for c in ("rating", "budget", "revenue")}


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, position: str | None = None) -> DataFrame:
    """The first ``k`` rows of every group of ``keys`` under ``order``.
    With ``position`` set, the 1-based rank within the group is kept in that
    column."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k)
    if position:
        return ranked.withColumnRenamed("__rank", position)
    return ranked.drop("__rank")


def dedupe_titles(df: DataFrame, keys: Sequence[str] = ("title",), order: Sequence[Column] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the first under ``order`` (by default
    :func:`survivor_order`).  Candidates tied on every ordered column give the
    same output row."""
    return top_k_per_group(df, keys, order or survivor_order(), 1)


def with_position(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number a small, already limited result 1..n in ``order``.  Only for
    bounded inputs such as a top-k: the window has no partition key."""
    w = Window.orderBy(*order)
    return df.withColumn(position, F.row_number().over(w))

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlens.sources.tables import WorkTables


def connected_components(links: DataFrame, work: WorkTables) -> DataFrame:
    """Each node of ``links`` (bigint columns a, b; either order, repeats and
    self-links allowed) with the smallest node it can reach, as (node, root).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours its smallest one, then its smaller neighbours.  The number of
    passes grows with the logarithm of the longest path; no node's neighbours
    are ever gathered in one place."""
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = work.write(ordered.where("a > b").distinct())
    before = None
    while (state := _fingerprint(now)) != before:
        before = state
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outer = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = work.write(inner.union(low).distinct())
        work.drop(now)
        now = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

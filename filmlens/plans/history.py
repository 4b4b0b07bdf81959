"""Every version that curated films had while export files were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlens.operators.dedupe import ranked_values, survivor_rank
from filmlens.operators.linking import YEAR_KEYS, filter_financials, filter_rated


def curated_history(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per raw title and version: title, genres, rating, budget, revenue,
    valid_from (the delivery that brought these values) and replaced_by (the one
    that changed them, null for the current version).

    Both inputs are cleaned exports with the column ``source_file``.  Files are
    delivered in the order of their names, and the version after a delivery is
    what the curation makes of all rows delivered so far.

    A later file only adds candidates, so a title's version is the best candidate
    yet, and no delivery is curated anew: a candidate arrives with the later of
    its two rows.  Of a key's ratings only those count that beat all before."""
    rated = filter_rated(ratings).where("title_key IS NOT NULL AND year IS NOT NULL")
    per_file = rated.groupBy(*YEAR_KEYS, F.col("source_file").alias("rated_by")).agg(F.max("rating").alias("rating"))
    earlier = Window.partitionBy(*YEAR_KEYS).orderBy("rated_by").rowsBetween(Window.unboundedPreceding, -1)
    rising = per_file.withColumn("before", F.max("rating").over(earlier)).where("before IS NULL OR rating > before").drop("before")
    candidates = filter_financials(catalog).join(rising, list(YEAR_KEYS))
    arrivals = candidates.groupBy("title", F.greatest("source_file", "rated_by").alias("valid_from")).agg(F.min(survivor_rank()).alias("rank"))
    by_delivery = Window.partitionBy("title").orderBy("valid_from")
    best_before = F.min("rank").over(by_delivery.rowsBetween(Window.unboundedPreceding, -1))
    versions = arrivals.withColumn("before", best_before).where("before IS NULL OR rank < before")
    return versions.select(
        "title", *[c.alias(name) for name, c in ranked_values("rank").items()], "valid_from", F.lead("valid_from").over(by_delivery).alias("replaced_by")
    )

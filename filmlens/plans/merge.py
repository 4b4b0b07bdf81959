"""One record per film from several exports, and how genres develop in it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlens.functions.cleaning import genre_tokens
from filmlens.operators.linking import BUDGET_FLOOR, REVENUE_FLOOR, YEAR_KEYS

#: Years over which returns and ratings of a genre are taken together.
TREND_YEARS = 5


def merge_records(catalog: DataFrame, ratings: DataFrame, exports: Sequence[str]) -> DataFrame:
    """One row per film, a pair of a non-empty title key and a year, found in any
    export: title_key, year, title, genres, rating, budget, revenue, exports.

    ``catalog`` and ``ratings`` are bound exports with a ``source`` column.  Each
    field comes from the first of ``exports`` that has a value: the most frequent
    title, all distinct genre names in order, the greatest rating, budget and
    revenue.  Amounts below the floors count as missing.

    Rows are first summed per spelling of a title, so that a film that an export
    repeats many times is a few rows when its exports meet."""
    both = catalog.unionByName(ratings, allowMissingColumns=True).where("title_key <> '' AND year IS NOT NULL")
    order = F.array_position(F.array(*map(F.lit, exports)), F.col("source")).cast("int")
    spelled = both.groupBy(*YEAR_KEYS, order.alias("export"), "title").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_distinct(F.flatten(F.collect_set(genre_tokens("genres")))).alias("genres"),
        F.max("rating").alias("rating"),
        F.max(F.when(F.col("budget") >= BUDGET_FLOOR, F.col("budget"))).alias("budget"),
        F.max(F.when(F.col("revenue") >= REVENUE_FLOOR, F.col("revenue"))).alias("revenue"),
    )

    def first_greatest(field: str) -> Column:
        return F.min(F.when(F.col(field).isNotNull(), F.struct("export", (-F.col(field)).alias(field)))).alias(field)

    films = spelled.groupBy(*YEAR_KEYS).agg(
        F.min(F.struct("export", (-F.col("n")).alias("n"), "title")).alias("title"),
        F.collect_list(F.when(F.size("genres") > 0, F.struct("export", "genres"))).alias("genres"),
        *map(first_greatest, ("rating", "budget", "revenue")),
        F.array_sort(F.collect_set("export")).alias("exports"),
    )
    of_first = F.filter("genres", lambda g: g["export"] == F.array_min(F.col("genres.export")))
    names = F.array_sort(F.array_distinct(F.flatten(F.transform(of_first, lambda g: g["genres"]))))
    return films.select(
        *YEAR_KEYS,
        "title.title",
        names.alias("genres"),
        *[(-F.col(f"{c}.{c}")).alias(c) for c in ("rating", "budget", "revenue")],
        F.transform("exports", lambda e: F.get(F.array(*map(F.lit, exports)), e - 1)).alias("exports"),
    )


def genre_trends(films: DataFrame) -> DataFrame:
    """Per genre and year with a film of it: genre, year, n_films, share (of all
    films of that year), and over this year and the four before it the median
    return on budget and the mean rating.

    ``films`` are merged records; only those with budget, revenue and rating
    count.  A film counts towards each of the years whose span it lies in, so no
    join on a range of years is needed."""
    known = films.where("budget IS NOT NULL AND revenue IS NOT NULL AND rating IS NOT NULL")
    per_year = known.groupBy("year").agg(F.count(F.lit(1)).alias("all_films"))
    listed = known.select(F.explode(F.array_distinct("genres")).alias("genre"), "year", (F.col("revenue") / F.col("budget")).alias("gain"), "rating")
    spans = listed.select("*", F.explode(F.sequence(F.lit(0), F.lit(TREND_YEARS - 1))).alias("later"))
    trends = spans.groupBy("genre", (F.col("year") + F.col("later")).alias("year")).agg(
        F.count_if(F.col("later") == 0).alias("n_films"),
        F.median("gain").alias("median_return_5y"),
        F.avg("rating").alias("avg_rating_5y"),
    )
    shares = trends.where("n_films > 0").join(per_year, "year")
    return shares.select("genre", "year", "n_films", (F.col("n_films") / F.col("all_films")).alias("share"), "median_return_5y", "avg_rating_5y")

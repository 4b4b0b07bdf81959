"""Exploration views over a curated table and their per-genre breakdowns.

``explore`` is the filtered, sorted view behind every dashboard panel; the
panels themselves (metrics, preview, rating distribution, revenue ranking)
are operators from :mod:`filmlens.operators.exploration` applied to it.

Per-genre breakdowns treat each genre of the table's vocabulary as its own
single-genre view.  Curated rows are first summarised per distinct genres
text (a text either matches a genre or not), the texts are matched to the
vocabulary by a join, and the summaries are then combined per genre, so the
work grows with the number of distinct texts rather than rows × genres.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlens.operators.dedupe import top_k_per_group
from filmlens.operators.exploration import (
    TOP_K,
    distinct_genre_texts,
    filter_genres,
    filter_rating_range,
    finish_metrics,
    genre_vocabulary,
    has_genre_token,
    word_matches,
)
from filmlens.operators.ordering import revenue_order, sort_order


def explore(
    curated: DataFrame,
    rating_range: tuple[float | None, float | None] | None = None,
    genres: Iterable[str] | None = None,
    exact: bool = False,
    by: str | None = None,
    ascending: bool = False,
) -> DataFrame:
    """The dashboard view: rating range (inclusive; None keeps all), genre
    selection (any of; None or empty keeps all) and, when ``by`` is given,
    the dashboard's sort order."""
    view = curated
    if rating_range is not None:
        view = filter_rating_range(view, *rating_range)
    view = filter_genres(view, genres, exact)
    return view.orderBy(*sort_order(by, ascending)) if by else view


def default_view(curated: DataFrame) -> DataFrame:
    """The dashboard's first view: the table's own rating range and every
    genre of its vocabulary selected.  Every curated rating lies within the
    table's own bounds, and a row matches the full vocabulary exactly when
    its genres text has a token, so the view is one filter."""
    return has_genre_token(curated)


def genre_matches(curated: DataFrame) -> DataFrame:
    """(genres, genre) for every distinct genres text of the table and every
    vocabulary genre it contains as a whole word."""
    return word_matches(distinct_genre_texts(curated), genre_vocabulary(curated))


def metrics_per_genre(curated: DataFrame) -> DataFrame:
    """genre, n_films, avg_rating, avg_revenue over each single-genre view."""
    per_text = curated.groupBy("genres").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.sum(F.col("revenue").cast(T.DecimalType(38, 0))).alias("rev_sum"),
        F.count("revenue").alias("rev_n"),
    )
    per_genre = (
        genre_matches(curated)
        .join(per_text, "genres")
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n_films"),
            (F.sum("rating_sum") / F.sum("rating_n")).alias("avg_rating"),
            F.sum("rev_sum").alias("__rev_sum"),
            F.sum("rev_n").alias("__rev_n"),
        )
    )
    return finish_metrics(per_genre, ["genre"]).select("genre", "n_films", "avg_rating", "avg_revenue")


def rating_distribution_per_genre(curated: DataFrame) -> DataFrame:
    """genre, rating, n_films: films per exact rating in each genre view."""
    per_cell = (
        curated.where(F.col("rating").isNotNull())
        .groupBy("genres", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        genre_matches(curated)
        .join(per_cell, "genres")
        .groupBy("genre", "rating")
        .agg(F.sum("n").cast("bigint").alias("n_films"))
    )


def top_revenue_per_genre(curated: DataFrame, k: int = TOP_K) -> DataFrame:
    """genre, position, title, revenue, rating: the ``k`` highest revenues in
    each genre view.  A genre's top ``k`` lies within the top ``k`` of the
    texts it matches, so each text contributes at most ``k`` rows."""
    rows = curated.where(F.col("revenue").isNotNull())
    per_text = top_k_per_group(rows, ["genres"], revenue_order(), k)
    joined = genre_matches(curated).join(per_text, "genres")
    ranked = top_k_per_group(joined, ["genre"], revenue_order(), k, "position")
    return ranked.select("genre", F.col("position").cast("int"), "title", "revenue", "rating")

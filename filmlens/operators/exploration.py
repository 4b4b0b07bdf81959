"""Filters and summaries behind the exploration dashboard.

All operators are lazy DataFrame transformations over a curated table
(``title, genres, rating, budget, revenue``); none collects table data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlens.functions.cleaning import RATING_MAX, RATING_MIN, genre_tokens
from filmlens.functions.formatting import amount_text, rating_text
from filmlens.functions.matching import contains_any_word, elements_match_at, is_word_element, word_elements
from filmlens.operators.dedupe import top_k_per_group, with_position
from filmlens.operators.ordering import revenue_order, sort_order

PREVIEW_ROWS = 200
TOP_K = 10
METRIC_COLUMNS = ("n_films", "avg_rating", "avg_revenue", "avg_rating_text", "avg_revenue_text")


def filter_rating_range(df: DataFrame, lo: float | None, hi: float | None) -> DataFrame:
    """Rows with ``lo <= rating <= hi``; an open end (None) is unbounded."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("rating") >= lo)
    if hi is not None:
        cond = cond & (F.col("rating") <= hi)
    return df.where(cond)


def filter_genres(df: DataFrame, genres: Iterable[str] | None, exact: bool = False) -> DataFrame:
    """Rows matching any selected genre; no selection keeps every row.

    Word mode (default) finds a genre anywhere in the genres text as a whole
    word; ``exact`` requires it to equal one of the row's tokens."""
    selected = sorted({g for g in (genres or []) if g is not None})
    if not selected:
        return df
    if exact:
        wanted = F.array(*[F.lit(g) for g in selected])
        return df.where(F.coalesce(F.arrays_overlap(genre_tokens("genres"), wanted), F.lit(False)))
    return df.where(contains_any_word("genres", selected))


def has_genre_token(df: DataFrame) -> DataFrame:
    """Rows whose genres text has at least one token.

    This is the genre filter with the whole vocabulary selected: every token
    sits between commas, white space or the text's ends, so it always matches
    its own text as a whole word, and a text without tokens matches none."""
    return df.where(F.coalesce(F.size(genre_tokens("genres")) > 0, F.lit(False)))


def rating_bounds(df: DataFrame) -> DataFrame:
    """One row: min_rating and max_rating of the table, 0 and 5 when empty."""
    return df.agg(
        F.coalesce(F.min("rating"), F.lit(RATING_MIN)).alias("min_rating"),
        F.coalesce(F.max("rating"), F.lit(RATING_MAX)).alias("max_rating"),
    )


def genre_vocabulary(df: DataFrame) -> DataFrame:
    """Distinct genre tokens of the table, one per row, sorted."""
    return (
        df.select(F.explode(genre_tokens("genres")).alias("genre"))
        .distinct()
        .orderBy("genre")
    )


def summary_metrics(df: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Film count, mean rating and exact mean revenue (truncated toward zero)
    with their display texts, per group of ``keys`` or for the whole table.

    Revenue is summed as a 38-digit decimal, so the mean is exact however
    large the table."""
    keys = list(keys)
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    agg = grouped.agg(
        F.count(F.lit(1)).alias("n_films"),
        F.avg("rating").alias("avg_rating"),
        F.sum(F.col("revenue").cast(T.DecimalType(38, 0))).alias("__rev_sum"),
        F.count("revenue").alias("__rev_n"),
    )
    return finish_metrics(agg, keys)


def finish_metrics(agg: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Turn ``n_films``, ``avg_rating``, ``__rev_sum`` and ``__rev_n`` into
    the metric columns with display texts."""
    avg_revenue = F.when(F.col("__rev_n") > 0, F.expr("__rev_sum div __rev_n")).cast(T.LongType())
    empty = F.col("n_films") == 0
    return agg.select(
        *keys,
        F.col("n_films").cast(T.LongType()).alias("n_films"),
        F.col("avg_rating"),
        avg_revenue.alias("avg_revenue"),
        F.when(empty, F.lit("N/A")).otherwise(rating_text(F.col("avg_rating"))).alias("avg_rating_text"),
        F.when(empty, F.lit("N/A")).otherwise(amount_text(avg_revenue)).alias("avg_revenue_text"),
    )


def rating_distribution(df: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Number of films per exact non-NULL rating (no binning)."""
    keys = list(keys)
    return (
        df.where(F.col("rating").isNotNull())
        .groupBy(*keys, "rating")
        .agg(F.count(F.lit(1)).alias("n_films"))
    )


def preview(df: DataFrame, by: str = "rating", ascending: bool = False, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows in the dashboard's order, numbered from 1."""
    order = sort_order(by, ascending)
    top = df.orderBy(*order).limit(n)
    return with_position(top, order).select(
        F.col("position").cast(T.IntegerType()), "title", "genres", "rating", "budget", "revenue"
    )


def top_by_revenue(df: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest non-NULL revenues, numbered from 1."""
    top = df.where(F.col("revenue").isNotNull()).orderBy(*revenue_order()).limit(k)
    return with_position(top, revenue_order()).select(
        F.col("position").cast(T.IntegerType()), "title", "revenue", "rating"
    )


# Matching a table of genres against genres texts ---------------------------------


def distinct_genre_texts(df: DataFrame) -> DataFrame:
    """Distinct non-NULL genres texts of a table."""
    return df.select("genres").where(F.col("genres").isNotNull()).distinct()


def word_matches(texts: DataFrame, genres: DataFrame) -> DataFrame:
    """Pairs (genres text, genre) where the genre occurs in the text as a
    whole word.

    ``texts`` has a ``genres`` column, ``genres`` a ``genre`` column.  Texts
    are exploded into word elements and joined to each genre on the genre's
    first element; the rest of the genre is then compared as an array slice.
    The work grows with the total text length, never with texts × genres.

    The exploded texts are many times the size that the planner expects of
    them, so they are merged instead of broadcast."""
    t = texts.select("genres", word_elements("genres").alias("__el"))
    t = t.select("genres", "__el", F.posexplode("__el").alias("__pos0", "__anchor"))
    g = (
        genres.select("genre")
        .where(F.col("genre").isNotNull())
        .distinct()
        .withColumn("__gel", word_elements("genre"))
        .where(F.size("__gel") > 0)
        .withColumn("__anchor", F.col("__gel").getItem(0))
    )
    hits = t.hint("merge").join(g, "__anchor").where(elements_match_at(F.col("__el"), F.col("__pos0") + 1, F.col("__gel")))
    return hits.select("genres", "genre").distinct().unionByName(_empty_genre_matches(texts, genres))


def _empty_genre_matches(texts: DataFrame, genres: DataFrame) -> DataFrame:
    """The empty genre occurs as a whole word wherever no word character sits
    on either side of some position: in an empty text, or one that starts or
    ends with a non-word character or has two of them in a row."""
    empty = genres.select("genre").where(F.col("genre") == "").distinct()
    el = word_elements("genres")
    nonword = F.transform(el, lambda e: ~is_word_element(e))
    pairs = F.exists(
        F.sequence(F.lit(1), F.greatest(F.size(el) - 1, F.lit(1))),
        lambda i: F.get(nonword, i - 1) & F.coalesce(F.get(nonword, i), F.lit(False)),
    )
    hit = (F.size(el) == 0) | F.get(nonword, 0) | F.get(nonword, F.size(el) - 1) | pairs
    candidates = texts.select("genres", F.when(F.coalesce(hit, F.lit(False)), F.lit("")).alias("genre"))
    return candidates.where(F.col("genre").isNotNull()).distinct().join(F.broadcast(empty), "genre").select("genres", "genre")


def token_matches(texts: DataFrame, genres: DataFrame) -> DataFrame:
    """Pairs (genres text, genre) where the genre equals one of the text's
    tokens.  Merged for the same reason as in :func:`word_matches`."""
    tokens = texts.select("genres", F.explode(F.array_distinct(genre_tokens("genres"))).alias("genre"))
    g = genres.select("genre").where(F.col("genre").isNotNull()).distinct()
    return tokens.hint("merge").join(g, "genre").select("genres", "genre")

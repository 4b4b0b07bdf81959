"""Table-level cleaning of catalog and ratings exports.

Each function binds the export's columns to roles by name, applies the
column rules of :mod:`filmlens.functions.cleaning` and returns one projection,
so Catalyst prunes every unused export column at the scan.  One output row per
input row: nothing is filtered or deduplicated here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlens.functions.cleaning import (
    amount_from_value,
    normalize_genres,
    rating_from_value,
    title_key,
    year_from_value,
)
from filmlens.operators.schema import (
    CATALOG_ROLES,
    RATINGS_ROLES,
    bind_roles,
    column_of,
    type_of,
    warn_missing,
)

CLEAN_CATALOG_COLUMNS = ("title", "title_key", "year", "genres", "budget", "revenue")
CLEAN_RATINGS_COLUMNS = ("title", "title_key", "year", "rating")


def _passthrough(df: DataFrame, keep: Sequence[str]) -> list:
    return [column_of(df, c).alias(c) for c in keep if c in df.columns]


def has_date_column(df: DataFrame, side: str = "catalog") -> bool:
    """Whether the export has a column for the release date role."""
    roles = CATALOG_ROLES if side == "catalog" else RATINGS_ROLES
    return bind_roles(df, roles)["date"] is not None


def clean_catalog(df: DataFrame, keep: Sequence[str] = ("id",), title_as: str = "title") -> DataFrame:
    """Clean a catalog export.

    Output columns: the ``keep`` columns that exist, then ``title`` (as given,
    as text), ``title_key``, ``year``, ``genres`` (pipes turned into ', '),
    ``budget`` and ``revenue`` (bigint).  Text amounts follow
    :func:`~filmlens.functions.cleaning.parse_amount`; typed amounts are
    truncated toward zero with negatives and overflow as NULL.  A missing
    role becomes a typed NULL, with a warning for budget and revenue."""
    roles = bind_roles(df, CATALOG_ROLES)
    warn_missing("catalog", roles, ("budget", "revenue"))

    def role(name: str, rule, null_type: T.DataType):
        c = roles[name]
        if c is None:
            return F.lit(None).cast(null_type)
        return rule(column_of(df, c), type_of(df, c))

    title = column_of(df, roles["title"]).cast(T.StringType()) if roles["title"] else F.lit(None).cast("string")
    genres = column_of(df, roles["genres"]).cast(T.StringType()) if roles["genres"] else None
    return df.select(
        *_passthrough(df, keep),
        title.alias(title_as),
        title_key(title).alias("title_key"),
        role("date", year_from_value, T.IntegerType()).alias("year"),
        (normalize_genres(genres) if genres is not None else F.lit(None).cast("string")).alias("genres"),
        role("budget", amount_from_value, T.LongType()).alias("budget"),
        role("revenue", amount_from_value, T.LongType()).alias("revenue"),
    )


def clean_ratings(df: DataFrame, keep: Sequence[str] = ("id",), title_as: str = "title") -> DataFrame:
    """Clean a ratings export.

    Output columns: the ``keep`` columns that exist, then the title as given
    (named ``title_as``), ``title_key``, ``year`` and ``rating`` (a double on
    the 0 to 5 scale, NULL when unparsable or out of range).  A missing rating
    column gives NULL ratings, with a warning."""
    roles = bind_roles(df, RATINGS_ROLES)
    warn_missing("ratings", roles, ("rating",))
    title = column_of(df, roles["title"]).cast(T.StringType()) if roles["title"] else F.lit(None).cast("string")
    date_col, rating_col = roles["date"], roles["rating"]
    year = (
        year_from_value(column_of(df, date_col), type_of(df, date_col))
        if date_col
        else F.lit(None).cast(T.IntegerType())
    )
    rating = (
        rating_from_value(column_of(df, rating_col), type_of(df, rating_col))
        if rating_col
        else F.lit(None).cast(T.DoubleType())
    )
    return df.select(
        *_passthrough(df, keep),
        title.alias(title_as),
        title_key(title).alias("title_key"),
        year.alias("year"),
        rating.alias("rating"),
    )

"""Binding export headers to column roles, and the fixed output schemas.

Exports name the same thing differently ('title', 'movie', 'Headline';
'rating', 'Score').  A role is bound to the first of its alias names that the
table has, compared without regard to case; the title falls back to the first
column.  Binding only inspects the schema, so it costs no Spark job.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Alias names per role, in priority order (compared ignoring case).
DATE_ALIASES = ("release_date", "released", "release", "year", "date")
CATALOG_ROLES: Mapping[str, Sequence[str]] = {
    "title": ("title", "name", "movie", "original_title"),
    "date": DATE_ALIASES,
    "budget": ("budget",),
    "revenue": ("revenue",),
    "genres": ("genres",),
}
RATINGS_ROLES: Mapping[str, Sequence[str]] = {
    "title": ("film", "title", "name"),
    "date": DATE_ALIASES,
    "rating": ("rating", "score"),
}
# Roles that fall back to the table's first column when no alias is present.
FIRST_COLUMN_ROLES = ("title",)

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
    ]
)
CURATED_COLUMNS = tuple(f.name for f in CURATED_SCHEMA.fields)
MEASURE_COLUMNS = ("rating", "budget", "revenue")


def find_column(columns: Sequence[str], aliases: Sequence[str]) -> str | None:
    """The table's own name for the first alias it has, ignoring case."""
    lowered = {}
    for name in columns:
        lowered.setdefault(name.lower(), name)
    for alias in aliases:
        if alias.lower() in lowered:
            return lowered[alias.lower()]
    return None


def bind_roles(df: DataFrame, roles: Mapping[str, Sequence[str]]) -> dict[str, str | None]:
    """Map each role to the column that plays it, or None when absent."""
    bound: dict[str, str | None] = {}
    for role, aliases in roles.items():
        found = find_column(df.columns, aliases)
        if found is None and role in FIRST_COLUMN_ROLES and df.columns:
            found = df.columns[0]
        bound[role] = found
    return bound


def column_of(df: DataFrame, name: str) -> Column:
    """A column reference that is safe for any header text."""
    return df["`" + name.replace("`", "``") + "`"]


def type_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def bind_columns(df: DataFrame, roles: Mapping[str, Sequence[str]], types: Mapping[str, T.DataType]) -> DataFrame:
    """Schema-conforming projection: one column per role, renamed to the
    role and cast to ``types[role]``; an absent role becomes a typed NULL."""
    bound = bind_roles(df, roles)
    cols = []
    for role in roles:
        name = bound[role]
        target = types.get(role, T.StringType())
        if name is None:
            cols.append(F.lit(None).cast(target).alias(role))
        else:
            cols.append(column_of(df, name).cast(target).alias(role))
    return df.select(*cols)


def fill_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add every field of ``schema`` that ``df`` lacks as a typed NULL."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def project_curated(df: DataFrame) -> DataFrame:
    """The five curated columns, in order and with their fixed types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CURATED_SCHEMA.fields])


def cast_measures(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Cast the measures that are present to double, NULL where not numeric."""
    present = {c: F.col(c).try_cast(T.DoubleType()) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df


def warn_missing(side: str, roles: Mapping[str, str | None], required: Sequence[str]) -> list[str]:
    """Log a warning for every required role the export lacks."""
    missing = [r for r in required if roles.get(r) is None]
    for role in missing:
        log.warning("%s export has no %s column; every %s counts as missing", side, role, role)
    return missing

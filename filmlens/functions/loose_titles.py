"""Titles reduced to their letters and digits, whatever accents they carry."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


def _ascii_only(text: Column) -> Column:
    return ~text.rlike(r"[^\x00-\x7F]")


def _decomposed_letters(text: Column) -> Column:
    """The lower-cased text in Unicode normal form D, of which only letters and
    decimal digits stay.  Spark has no function for normal forms."""

    @arrow_udf("string")
    def letters(texts: pa.Array) -> pa.Array:
        import unicodedata

        def loose(text: str | None) -> str | None:
            if text is None:
                return None
            apart = unicodedata.normalize("NFD", text.lower())
            return "".join(c for c in apart if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")

        return pa.array([loose(t) for t in texts.to_pylist()], pa.string())

    return letters(text)


def with_loose_titles(df: DataFrame, title: str, name: str = "loose_title") -> DataFrame:
    """``df`` with the loose form of its non-null titles in a new column: lower
    case, accents and everything but letters and digits removed, so that
    'Amélie 2' and 'AMELIE-2' agree while non-Latin letters stay.  Rows with a
    null title are left out.

    Plain ASCII titles are reduced in place.  Each distinct other title is
    decomposed once, however many rows carry it."""
    column = F.col(f"`{title}`")
    plain = df.where(_ascii_only(column)).withColumn(name, F.regexp_replace(F.lower(column), "[^a-z0-9]", ""))
    others = df.where(~_ascii_only(column))
    texts = others.select(column.alias("__text")).distinct().withColumn(name, _decomposed_letters(F.col("__text")))
    joined = others.join(texts, column == F.col("__text")).drop("__text")
    return plain.unionByName(joined)

"""Column rules checked value by value."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlens.functions import (
    amount_from_number,
    extract_year,
    genre_tokens,
    normalize_genres,
    null_outside,
    parse_amount,
    parse_rating,
    rating_text,
    amount_text,
    sanitize_title,
    title_key,
    year_from_value,
)
from filmlens.operators.exploration import token_matches


def apply(spark, fn, values, dtype=T.StringType()):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], T.StructType([
        T.StructField("i", T.IntegerType()), T.StructField("v", dtype)]))
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


CASES = {
    "title_key": (title_key, [(" The Film! ", "the film"), ("Amélie", "amlie"), ("Spider-Man", "spiderman"),
                              ("A & B", "a  b"), ("千と千尋", ""), (None, None)]),
    "parse_amount": (parse_amount, [("1000", 1000), ("999.9", 999), ("20000000.0", 20000000),
                                    ("9007199254740993", 9007199254740993), ("99999999999999999999", None),
                                    ("-5", None), (" 5", None), ("1,000", None), ("1.0E7", None), ("5.", None),
                                    ("$1,234", None), ("", None), ("123\n", None), (None, None)]),
    "normalize_genres": (normalize_genres, [("A|B", "A, B"), ("A-B", "A-B"), ("A | B|", "A ,  B, "), (None, None)]),
    "extract_year": (extract_year, [("1999", 1999), ("1999-03-31", 1999), ("15/06/2001", 2001), ("123456", 1234),
                                    ("99", None), ("unknown", None), ("2001-01-01T00:00:00", 2001), ("", None),
                                    (None, None)]),
    "parse_rating": (parse_rating, [("4", 4.0), (" 3,5 ", 3.5), ("7.5", 7.5), (".5", None), ("-1", None),
                                    ("4/5", None), ("n/a", None), ("", None), ("3.45", 3.45)]),
    "sanitize_title": (sanitize_title, [("a\\b", "a\\b"), ("a\\\\b", "ab"), ("a\\\\\\b", "a\\b"), ('"x"', "'x'")]),
    "genre_tokens": (genre_tokens, [("A, B", ["A", "B"]), ("A,  , A", ["A", "A"]), ("\tA-B ", ["A-B"]), ("", []),
                                    (" Drama ,x", ["Drama", "x"]), (None, None)]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_scalar_vectors(spark, name):
    fn, pairs = CASES[name]
    got = apply(spark, fn, [p[0] for p in pairs])
    assert got == [p[1] for p in pairs]


def test_title_key_is_idempotent(spark):
    values = [" The Film! ", "Amélie", "A & B", "  x  y ", "千と千尋", "L'Été: 2"]
    once = apply(spark, title_key, values)
    assert apply(spark, title_key, once) == once


def test_null_outside_keeps_the_ends(spark):
    got = apply(spark, lambda c: null_outside(c, 0.0, 5.0), [0.0, 5.0, 5.01, -0.01, None], T.DoubleType())
    assert got == [0.0, 5.0, None, None, None]


def test_typed_amounts(spark):
    got = apply(spark, amount_from_number, [999.9, 1.0e7, 1e20, -5.0, 0.0, None, float("nan")], T.DoubleType())
    assert got == [999, 10000000, None, None, 0, None, None]


def test_typed_years(spark):
    import datetime

    df = spark.createDataFrame([(datetime.date(2001, 7, 20),), (None,)], "d date")
    assert [r[0] for r in df.select(year_from_value(F.col("d"), T.DateType())).collect()] == [2001, None]


def test_display_texts(spark):
    df = spark.createDataFrame([(3.2480, 1244471469), (None, None)], "r double, v bigint")
    rows = df.select(rating_text("r"), amount_text("v")).collect()
    assert [tuple(r) for r in rows] == [("3.25", "1,244,471,469"), ("N/A", "N/A")]


WORD_TEXTS = ["Science Fiction, Action", "Action-Thriller", "action", "Actions", "Musical, Drama",
              "Music", "Fiction", "Sci-Fi, Drama", "a,b", "Ação, Drama", None, "Drama_Action"]


def test_token_matching_is_exact(spark):
    texts = spark.createDataFrame([("Science Fiction, Action",), ("Fiction",)], "genres string")
    g = spark.createDataFrame([("Fiction",)], "genre string")
    assert {r.genres for r in token_matches(texts, g).collect()} == {"Fiction"}

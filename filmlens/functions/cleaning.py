"""Column -> Column cleaning rules for raw film exports.

Every function here builds a Spark expression from built-in functions only, so
the rules run inside whole-stage codegen on the executors and never call back
into Python.  Raw export columns are text; where an export already carries a
typed column (a double amount, a date, an int year) the ``*_from_value``
variants pick the rule from the column's Spark type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters a matching key keeps after lower-casing: ASCII letters, digits, space.
KEY_DROP_PATTERN = r"[^a-z0-9 ]"
# A money amount: ASCII digits, optionally '.' and more digits, nothing else.
AMOUNT_PATTERN = r"^([0-9]+)(?:[.][0-9]+)?\z"
# A rating: ASCII digits, optionally '.' and one or more digits.
RATING_PATTERN = r"^([0-9]+(?:[.][0-9]+)?)\z"
# A year: the first run of four ASCII digits anywhere in the text.
YEAR_PATTERN = r"([0-9]{4})"
# Leading or trailing Unicode white space, as stripped from genre pieces.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"

RATING_MIN = 0.0
RATING_MAX = 5.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_key(c: Column | str) -> Column:
    """Matching key of a title: lower-case, keep only ``a-z``, ``0-9`` and
    space, then trim edge spaces.  Inner spaces are kept, accented and
    non-Latin letters are deleted, so a title without ASCII letters or digits
    has the empty key.  NULL stays NULL.  The rule is idempotent."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), KEY_DROP_PATTERN, ""))


def parse_amount(c: Column | str) -> Column:
    """Unsigned decimal text -> bigint, truncating the fraction.

    Signs, spaces, separators, currency signs, exponents, a trailing '.' and
    the empty string give NULL, as does an integer part beyond the bigint
    range (the digits are cast directly, never through a double)."""
    digits = F.regexp_extract(_col(c), AMOUNT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast(T.LongType()))


def amount_from_number(c: Column | str) -> Column:
    """Typed amount -> bigint: NULL if NULL, NaN or negative, else the integer
    part toward zero; NULL beyond the bigint range."""
    c = _col(c)
    # As a double, the largest bigint is 2^63, which is itself out of range.
    return F.when(~F.isnan(c) & (c >= 0) & (c < F.lit(2.0**63)), c.try_cast(T.LongType()))


def amount_from_value(c: Column | str, dtype: T.DataType) -> Column:
    """Pick the amount rule for a column of Spark type ``dtype``."""
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return parse_amount(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return amount_from_number(c)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return F.when(c >= 0, c.try_cast(T.LongType()))
    return parse_amount(c.cast(T.StringType()))


def normalize_genres(c: Column | str) -> Column:
    """Replace every '|' by ', '; other separators are left as they are."""
    return F.replace(_col(c), F.lit("|"), F.lit(", "))


def extract_year(c: Column | str) -> Column:
    """First run of four consecutive ASCII digits -> int, else NULL.
    There is no plausibility check: '123456' gives 1234."""
    digits = F.regexp_extract(_col(c), YEAR_PATTERN, 1)
    return F.when(digits != "", digits.try_cast(T.IntegerType()))


def year_from_value(c: Column | str, dtype: T.DataType) -> Column:
    """Pick the year rule for a column of Spark type ``dtype``: text is
    searched for a four-digit run, a date or timestamp gives its calendar
    year and an integer column is taken as the year itself."""
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return extract_year(c)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.year(c)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.try_cast(T.IntegerType())
    return extract_year(c.cast(T.StringType()))


def parse_rating(c: Column | str) -> Column:
    """Rating text -> double: commas become dots, edge spaces are trimmed,
    then only an unsigned decimal is accepted.  '.5', '-1', '4/5' and 'n/a'
    give NULL; '3,5' gives 3.5.  Nothing is range-checked here."""
    text = F.trim(F.translate(_col(c), ",", "."))
    digits = F.regexp_extract(text, RATING_PATTERN, 1)
    return F.when(digits != "", digits.try_cast(T.DoubleType()))


def rating_from_value(c: Column | str, dtype: T.DataType) -> Column:
    """Pick the rating rule for ``dtype`` and keep only the 0 to 5 scale."""
    c = _col(c)
    if isinstance(dtype, T.StringType):
        value = parse_rating(c)
    elif isinstance(dtype, T.NumericType):
        value = F.when(~F.isnan(c.cast(T.DoubleType())), c.cast(T.DoubleType()))
    else:
        value = parse_rating(c.cast(T.StringType()))
    return null_outside(value, RATING_MIN, RATING_MAX)


def null_outside(c: Column | str, lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """Values outside ``[lo, hi]`` become NULL; nothing is clamped or rescaled."""
    c = _col(c)
    return F.when(c.between(lo, hi), c)


def sanitize_title(c: Column | str) -> Column:
    """Output form of a title: delete each pair of consecutive backslashes
    (left to right, non-overlapping, so a lone one stays), then turn every
    double quote into a single quote."""
    no_pairs = F.replace(_col(c), F.lit("\\\\"), F.lit(""))
    return F.replace(no_pairs, F.lit('"'), F.lit("'"))


def genre_tokens(c: Column | str) -> Column:
    """Split a genres text at every ',', strip Unicode white space from each
    piece and drop empty pieces.  NULL stays NULL; pieces keep their case and
    inner characters, so 'Action-Thriller' is one token."""
    pieces = F.transform(F.split(_col(c), ","), lambda p: F.regexp_replace(p, EDGE_SPACE_PATTERN, ""))
    return F.filter(pieces, lambda p: p != "")

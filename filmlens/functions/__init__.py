"""Column -> Column functions: cleaning rules, genre matching, display text."""

from filmlens.functions.cleaning import (
    amount_from_number,
    amount_from_value,
    extract_year,
    genre_tokens,
    normalize_genres,
    null_outside,
    parse_amount,
    parse_rating,
    rating_from_value,
    sanitize_title,
    title_key,
    year_from_value,
)
from filmlens.functions.formatting import amount_text, rating_text

__all__ = [
    "amount_from_number",
    "amount_from_value",
    "amount_text",
    "extract_year",
    "genre_tokens",
    "normalize_genres",
    "null_outside",
    "parse_amount",
    "parse_rating",
    "rating_from_value",
    "rating_text",
    "sanitize_title",
    "title_key",
    "year_from_value",
]

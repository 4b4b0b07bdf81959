"""Display text for dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "N/A"


def rating_text(c: Column | str) -> Column:
    """A mean rating rounded to two decimals ('3.25'), or 'N/A' when NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.format_number(c, 2), F.lit(MISSING_TEXT))


def amount_text(c: Column | str) -> Column:
    """A whole amount with ',' between groups of three digits
    ('1,244,471,469'), or 'N/A' when NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.format_number(c, 0), F.lit(MISSING_TEXT))

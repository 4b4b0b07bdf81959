"""Least-squares regression of one column on two others."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What is left of a variance relative to its column is rounding below this share.
ROUNDING = 1e-12


def coefficients(moments: Mapping[str, float]) -> tuple[float, float, float]:
    """Constant and slopes of the regression of y on a and b, from their means
    and (co)variances.  Where the slopes are not unique, because a or b is
    constant or one follows from the other, b or both take no part; the fitted
    values are the same for every choice."""
    m = moments
    slope_a = slope_b = 0.0
    a_varies = m["aa"] > ROUNDING * m["mean_a"] ** 2
    rest = m["bb"] - (m["ab"] ** 2 / m["aa"] if a_varies else 0.0)
    if rest > ROUNDING * (m["bb"] + m["mean_b"] ** 2):
        slope_b = (m["by"] - (m["ab"] * m["ay"] / m["aa"] if a_varies else 0.0)) / rest
    if a_varies:
        slope_a = (m["ay"] - slope_b * m["ab"]) / m["aa"]
    return m["mean_y"] - slope_a * m["mean_a"] - slope_b * m["mean_b"], slope_a, slope_b


def fitted_values(df: DataFrame, y: Column, a: Column, b: Column) -> Column | None:
    """The fitted value of ordinary least squares of ``y`` on a constant, ``a``
    and ``b`` over all rows of ``df`` where none is null; None without such rows.
    One aggregation gathers all that the solution needs."""
    values = df.select(y.alias("y"), a.alias("a"), b.alias("b")).dropna()
    pairs = {"aa": ("a", "a"), "bb": ("b", "b"), "ab": ("a", "b"), "ay": ("a", "y"), "by": ("b", "y")}
    moments = values.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in "yab"],
        *[F.covar_pop(F.col(p), F.col(q)).alias(name) for name, (p, q) in pairs.items()],
    ).first()
    if moments["mean_y"] is None:
        return None
    constant, slope_a, slope_b = coefficients(moments.asDict())
    return F.lit(constant) + F.lit(slope_a) * a + F.lit(slope_b) * b

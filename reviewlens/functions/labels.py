"""Class labels derived from star ratings, and the encoding of predicted labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Star ratings on the rating grid, and the two- and three-class cut points.
STAR_GRID = [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
BINARY_NEGATIVE_STARS = [1.0, 1.5, 2.0, 2.5, 3.0]
TERNARY_NEGATIVE_STARS = [1.0, 1.5, 2.0]
TERNARY_NEUTRAL_STARS = [2.5, 3.0, 3.5]

SENTIMENTS = ["negative", "neutral", "positive"]
SENTIMENT_CODES = {"negative": 0, "neutral": 1, "positive": 2}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_label(stars: str | Column, strict: bool = False) -> Column:
    """0 for 1 to 3 stars, 1 otherwise.

    By default a NULL or off-grid rating falls into class 1, as the training
    jobs have always counted it; ``strict=True`` gives NULL for those instead.
    """
    s = _col(stars)
    label = F.when(s.isin(BINARY_NEGATIVE_STARS), F.lit(0)).otherwise(F.lit(1))
    if strict:
        label = F.when(s.isin(STAR_GRID), label)
    return label.cast("int")


def ternary_label(stars: str | Column, strict: bool = False) -> Column:
    """0 for 1 to 2 stars, 1 for 2.5 to 3.5, 2 otherwise (``strict``: NULL off the grid)."""
    s = _col(stars)
    label = (
        F.when(s.isin(TERNARY_NEGATIVE_STARS), F.lit(0))
        .when(s.isin(TERNARY_NEUTRAL_STARS), F.lit(1))
        .otherwise(F.lit(2))
    )
    if strict:
        label = F.when(s.isin(STAR_GRID), label)
    return label.cast("int")


def encode_sentiment(sentiment: str | Column) -> Column:
    """negative 0, neutral 1, anything else (positive or missing) 2."""
    s = _col(sentiment)
    return (
        F.when(s == "negative", F.lit(0)).when(s == "neutral", F.lit(1)).otherwise(F.lit(2))
    ).cast("int")


def sentiment_from_probability(p_positive: str | Column, threshold: float = 0.7) -> Column:
    """positive when p >= threshold, negative when 1 - p >= threshold, else neutral."""
    p = _col(p_positive)
    return (
        F.when(p >= threshold, F.lit("positive"))
        .when(F.lit(1.0) - p >= threshold, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )

"""Record-level cleaning: complete rows, de-duplication and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import STAR_GRID
from reviewlens.operators.membership import split_by_keys


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep rows with a value in every column of ``subset`` (default: all columns).

    A NaN in a double column counts as missing.  Empty or white-space text is a
    value and is kept.
    """
    return df.dropna(how="any", subset=subset)


def deduplicate_reviews(reviews: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per ``key``; repeated deliveries are exact copies, so any copy will do.

    This shuffles on the key only; each key has a handful of copies at most, so
    no task receives a hot group.
    """
    return reviews.dropDuplicates([key])


# Validation reasons, in the order they are checked.
REASONS = [
    "null_text",
    "blank_text",
    "null_stars",
    "off_grid_stars",
    "null_business",
    "unknown_business",
]


def row_reason() -> Column:
    """First failing reason that the row itself shows, NULL if there is none."""
    text = F.col("text")
    stars = F.col("stars")
    return (
        F.when(text.isNull(), "null_text")
        .when(F.btrim(text, F.lit(" \t\r\n")) == "", "blank_text")
        .when(stars.isNull(), "null_stars")
        .when(~stars.isin(STAR_GRID), "off_grid_stars")
        .when(F.col("business_id").isNull(), "null_business")
    )


def validate_reviews(reviews: DataFrame, businesses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews into (passing rows, quarantined rows with ``reason``).

    Every reason but the last shows in the row itself.  For the last, the
    distinct business ids of the reviews are reduced to those without a
    business record, and reviews are split by that list of ids alone, so a
    review of a known business is neither shuffled nor joined to its record,
    and a business stored twice never duplicates a review.  Passing rows keep
    the input columns unchanged; every input row lands in exactly one output.
    """
    unknown = reviews.select("business_id").distinct().join(businesses.select("business_id"), "business_id", "left_anti")
    flagged = reviews.withColumn("reason", row_reason())
    passing, orphans = split_by_keys(flagged.where(F.col("reason").isNull()).drop("reason"), unknown, "business_id")
    quarantine = flagged.where(F.col("reason").isNotNull()).unionByName(orphans.withColumn("reason", F.lit("unknown_business")))
    return passing, quarantine

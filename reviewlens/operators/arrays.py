"""Exploding computed arrays without computing them twice.

For ``explode(arr)`` the optimizer infers ``isnotnull(arr) AND size(arr) > 0``
and pushes that filter below the projection that computes ``arr``, so an
expensive array (cleaned tokens, a hashed term vector) is evaluated once in
the filter and again in the projection.  ``explode_outer`` infers no such
filter; the rows it adds for NULL or empty arrays carry a NULL element and are
dropped right after the generator, which gives exactly ``explode``'s rows.
Array elements produced here are never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_array(df: DataFrame, array: str | Column, alias: str, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``array`` (named ``alias``), carrying ``keep`` columns."""
    arr = F.col(array) if isinstance(array, str) else array
    return df.select(*(keep or []), F.explode_outer(arr).alias(alias)).where(F.col(alias).isNotNull())


def posexplode_array(
    df: DataFrame, array: str | Column, pos_alias: str, alias: str, keep: list[str] | None = None
) -> DataFrame:
    """One row per element with its 0-based position, carrying ``keep`` columns."""
    arr = F.col(array) if isinstance(array, str) else array
    return df.select(*(keep or []), F.posexplode_outer(arr).alias(pos_alias, alias)).where(
        F.col(pos_alias).isNotNull()
    )

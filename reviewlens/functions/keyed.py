"""Keyed uniform draws: reproducible randomness that ignores partitioning.

``u(purpose, id)`` is the first 8 hex digits of the MD5 of
``"<seed>:<purpose>:<id>"`` read as an integer and divided by 2^32.  Copies of
a review share their draws, the draw never depends on row order or on the
number of partitions, and different purposes (split, sample, fold) give
independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TWO_POW_32 = 4294967296.0


def keyed_hash(purpose: str, key: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """The 32-bit integer behind :func:`keyed_uniform`, as a bigint."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), k))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_uniform(purpose: str, key: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """A uniform draw in [0, 1) fixed by ``purpose`` and the key."""
    return keyed_hash(purpose, key, seed) / F.lit(TWO_POW_32)

"""Top-k per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt_col: str,
    salt_buckets: int = 64,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a 1-based ``rank``.

    A group may be huge (every distinct term of one class).  For ``k`` up to
    the optimizer's window group-limit threshold, ``row_number() <= k`` plans
    as a partial group limit in every task before the shuffle, so each task
    sends at most ``k`` rows per group.  Above the threshold the ranking runs
    in two rounds instead: first within ``(group, hash(salt_col) mod
    salt_buckets)``, which spreads one group over many tasks, then over the at
    most ``k * salt_buckets`` survivors of each group.  ``order`` must be a
    total order for the result to be unique.
    """
    threshold = int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD, "1000"))
    survivors = df
    if k > threshold:
        salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
        first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
        survivors = (
            df.withColumn("_salt", salt)
            .withColumn("_r", F.row_number().over(first))
            .where(F.col("_r") <= k)
            .drop("_r", "_salt")
        )
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        survivors.withColumn(rank_name, F.row_number().over(window).cast("int"))
        .where(F.col(rank_name) <= k)
    )

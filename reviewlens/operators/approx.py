"""Fast profile statistics with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.arrays import explode_array


def approx_distinct(col: str, rsd: float = 0.01, null_as_value: bool = False) -> F.Column:
    """HyperLogLog++ distinct count of ``col`` (relative standard deviation ``rsd``).

    Repeated rows hash to the same register and never inflate the estimate.
    With ``null_as_value`` a NULL present in the column adds one.
    """
    estimate = F.approx_count_distinct(F.col(col), rsd)
    if null_as_value:
        estimate = estimate + F.max(F.col(col).isNull().cast("int"))
    return estimate.cast("double")


#: Terms that a sketch tracks; it holds up to 2^19 counters for them.
TRACKED_TERMS = 200_000
#: A sketch of so many counters is off by at most this share of all occurrences.
SKETCH_ERROR = 3.5 / (1 << 19)


def frequent_terms(tokens: DataFrame, tokens_col: str = "filtered", k: int = 100, max_error: float = 0.01, groups: int = 64) -> DataFrame:
    """The ``k`` most frequent terms with their counts, off by at most ``max_error`` of the count.

    Each task summarises its terms in a sketch of bounded size.  Sketches are
    merged in ``groups`` groups and then together, so what is shuffled depends
    on the number of tasks and not on the vocabulary.  Terms too rare for the
    error bound are left out; up to ``TRACKED_TERMS`` distinct terms, counts are
    exact.
    """
    sketch, merge = (F.expr(f"approx_top_k_{step}, {TRACKED_TERMS})").alias("sketch") for step in ("accumulate(term", "combine(sketch"))
    terms = explode_array(tokens, tokens_col, "term").withColumn("part", F.spark_partition_id() % groups)
    parts = terms.groupBy("part").agg(sketch, F.count("*").alias("rows"))
    # Grouped by a constant, so that an empty table gives no sketch instead of an undefined one.
    whole = parts.groupBy(F.lit(0).alias("all")).agg(merge, F.sum("rows").alias("rows"))
    top = whole.select("rows", F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("top"))
    certain = F.col("top.count") * max_error >= F.col("rows") * SKETCH_ERROR
    return top.where(certain).select(F.col("top.item").alias("term"), F.col("top.count").cast("double").alias("count"))

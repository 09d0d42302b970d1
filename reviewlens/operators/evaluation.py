"""Evaluation tables: confusion counts and support-weighted F1.

F1 is computed from confusion counts, never from rows collected to the
driver: predictions are first counted per ``(group..., label, prediction)``
(a partial aggregation), and the per-class sums are conditional aggregates
over those few rows.  With ``s_c`` the support, ``p_c`` the predicted count
and ``tp_c`` the hits of class ``c``::

    f1 = sum over classes with s_c > 0 of (s_c / N) * 2 * tp_c / (s_c + p_c)

A class that is never predicted adds 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_matrix(
    df: DataFrame, label: str = "label", prediction: str = "prediction", group_by: list[str] | None = None
) -> DataFrame:
    """Row counts per (group..., label, prediction) pair that occurs."""
    keys = [*(group_by or []), label, prediction]
    return df.groupBy(*keys).count()


def weighted_f1_from_counts(
    counts: DataFrame,
    classes: list[int],
    label: str = "label",
    prediction: str = "prediction",
    group_by: list[str] | None = None,
) -> DataFrame:
    """Support-weighted F1 per group from a confusion-count table.

    Returns the group columns, ``rows`` (N) and ``f1``.
    """
    n = F.sum("count")
    terms: list[Column] = []
    for c in classes:
        support = F.sum(F.when(F.col(label) == c, F.col("count")).otherwise(0))
        predicted = F.sum(F.when(F.col(prediction) == c, F.col("count")).otherwise(0))
        hits = F.sum(
            F.when((F.col(label) == c) & (F.col(prediction) == c), F.col("count")).otherwise(0)
        )
        terms.append(
            F.when(support > 0, (support / n) * 2.0 * hits / (support + predicted)).otherwise(
                F.lit(0.0)
            )
        )
    f1 = terms[0]
    for t in terms[1:]:
        f1 = f1 + t
    grouped = counts.groupBy(*(group_by or []))
    return grouped.agg(n.cast("bigint").alias("rows"), f1.cast("double").alias("f1"))


def weighted_f1(
    df: DataFrame,
    classes: list[int],
    label: str = "label",
    prediction: str = "prediction",
    group_by: list[str] | None = None,
) -> DataFrame:
    """Support-weighted F1 of ``prediction`` against ``label``, per group if given."""
    counts = confusion_matrix(df, label, prediction, group_by)
    return weighted_f1_from_counts(counts, classes, label, prediction, group_by)


def majority_baseline(
    split_rows: DataFrame, label: str = "label", fit_split: str = "train", eval_split: str = "test"
) -> DataFrame:
    """F1 of always predicting the majority label of ``fit_split`` on ``eval_split`` rows.

    The majority is label 1 on a tie.  Returns ``majority_label`` and ``f1``.
    """
    majority_label = majority_label_of(split_rows.where(F.col("split") == fit_split), label)
    scored = split_rows.where(F.col("split") == eval_split).withColumn(
        "prediction", F.lit(majority_label)
    )
    return weighted_f1(scored, [0, 1], label, "prediction").select(
        F.lit(majority_label).cast("int").alias("majority_label"), "f1"
    )


def majority_label_of(df: DataFrame, label: str = "label") -> int:
    """The label with more rows (1 on a tie, or when there are no rows)."""
    row = df.agg(
        F.count(F.when(F.col(label) == 0, 1)).alias("zeros"),
        F.count(F.when(F.col(label) == 1, 1)).alias("ones"),
    ).first()
    return 0 if row["zeros"] > row["ones"] else 1

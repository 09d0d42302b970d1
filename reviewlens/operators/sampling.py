"""Reproducible sampling, class balancing and splits, keyed by review_id.

Every draw comes from :func:`reviewlens.functions.keyed.keyed_uniform`, so
results never depend on row order or partitioning and copies of a review are
kept, dropped or assigned together.  None of these operators shuffles the
reviews: splits and Bernoulli samples are projections and filters, balancing
needs only a per-class count, and exact balancing narrows its cut with two
small histograms before ranking the handful of rows at the boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.keyed import keyed_hash, keyed_uniform


def sample_rows(df: DataFrame, fraction: float, purpose: str = "sample", key: str = "review_id") -> DataFrame:
    """Bernoulli sample: rows whose keyed draw is below ``fraction``."""
    return df.where(keyed_uniform(purpose, key) < F.lit(float(fraction)))


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label with ``minority`` marking the smaller class (label 0 on a tie).

    The window runs over one row per label, never over the data.
    """
    counts = df.groupBy(label).count()
    order = Window.orderBy(F.asc("count"), F.asc(label))
    return counts.select(
        F.col(label),
        F.col("count"),
        (F.row_number().over(order) == 1).alias("minority"),
    )


def _minority_and_majority(df: DataFrame, label: str) -> tuple[tuple[int, int], tuple[int, int]]:
    rows = class_counts(df, label).collect()
    if len(rows) < 2:
        raise ValueError(
            f"balancing needs two classes in '{label}', found {len(rows)}: "
            + ", ".join(f"{r[label]}={r['count']}" for r in rows)
        )
    if len(rows) > 2:
        raise ValueError(f"balancing supports two classes, found {len(rows)}")
    minority = next(r for r in rows if r["minority"])
    majority = next(r for r in rows if not r["minority"])
    return (minority[label], minority["count"]), (majority[label], majority["count"])


def undersample(
    df: DataFrame, label: str = "label", key: str = "review_id", purpose: str = "sample"
) -> DataFrame:
    """Keep every minority row and each majority row with draw < minority/majority.

    The kept majority count is close to the minority count but not forced
    equal; equal classes keep everything.  Fewer than two classes is an error.
    """
    (min_label, min_count), (_, maj_count) = _minority_and_majority(df, label)
    ratio = min_count / maj_count
    return df.where((F.col(label) == min_label) | (keyed_uniform(purpose, key) < F.lit(ratio)))


def undersample_exact(
    df: DataFrame,
    label: str = "label",
    key: str = "review_id",
    purpose: str = "sample",
    bits: int = 16,
) -> DataFrame:
    """Keep every minority row and exactly as many majority rows.

    Majority rows are taken in order of their keyed draw, then key.  Instead of
    ranking a whole class in one task, the cut is found from two histograms of
    the 32-bit draw: high ``bits`` per class (which also gives the class
    counts, so one pass serves both), then low bits inside the boundary
    bucket.  Each has at most ``2**bits`` rows per class.  Rows sharing the
    exact boundary draw are settled by a per-id copy count, so even a review
    delivered many times never lands whole in one task.
    """
    low_bits = 32 - bits
    with_h = df.withColumn("_h", keyed_hash(purpose, key))
    high = F.shiftright(F.col("_h"), low_bits)
    hist = with_h.groupBy(F.col(label).alias("_label"), high.alias("b")).count().collect()

    totals: dict = {}
    for r in hist:
        totals[r["_label"]] = totals.get(r["_label"], 0) + r["count"]
    if len(totals) != 2:
        raise ValueError(
            f"balancing needs exactly two classes in '{label}', found {len(totals)}: "
            + ", ".join(f"{k}={v}" for k, v in sorted(totals.items(), key=lambda kv: str(kv[0])))
        )
    # The smaller class is the minority; on a tie the smaller label is.
    (min_label, min_count), (maj_label, _) = sorted(totals.items(), key=lambda kv: (kv[1], kv[0]))

    def boundary(counts: list, need: int) -> tuple[int, int]:
        """Bucket where the running count reaches ``need`` and the rows before it."""
        before = 0
        for bucket, n in sorted(counts):
            if before + n >= need:
                return bucket, before
            before += n
        raise AssertionError("majority class smaller than minority class")

    hi_bucket, before_hi = boundary([(r["b"], r["count"]) for r in hist if r["_label"] == maj_label], min_count)

    majority = with_h.where(F.col(label) == maj_label)
    in_bucket = majority.where(high == hi_bucket)
    low = F.col("_h") - F.shiftleft(F.lit(hi_bucket).cast("bigint"), low_bits)
    hist_lo = in_bucket.groupBy(low.alias("b")).count().collect()
    need = min_count - before_hi
    lo_bucket, before_lo = boundary([(r["b"], r["count"]) for r in hist_lo], need)

    cut = (hi_bucket << low_bits) + lo_bucket
    take_at_cut = need - before_lo
    below = with_h.where((F.col(label) == min_label) | ((F.col(label) == maj_label) & (F.col("_h") < cut)))

    # Rows at the cut share one 32-bit draw: a handful of review ids, but
    # possibly many copies of one review.  Count copies per id (a partial
    # aggregation, so no task holds a hot copy group), keep whole ids in
    # key order, and rebuild the copies of the last, partly kept id from one
    # representative row, since copies are identical.
    at_cut_rows = majority.where(F.col("_h") == cut)
    per_id = at_cut_rows.groupBy(F.col(key).alias("_id")).count().orderBy("_id").collect()
    whole, partial, remaining = [], None, take_at_cut
    for r in per_id:
        if remaining <= 0:
            break
        if r["count"] <= remaining:
            whole.append(r["_id"])
            remaining -= r["count"]
        else:
            partial, remaining = (r["_id"], remaining), 0
    kept = below
    if whole:
        kept = kept.unionByName(at_cut_rows.where(F.col(key).isin(whole)))
    if partial:
        one = at_cut_rows.where(F.col(key) == partial[0]).limit(1)
        copies = one.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(partial[1])))).drop("_copy")
        kept = kept.unionByName(copies)
    return kept.drop("_h")


def train_test_split(df: DataFrame, train: float = 0.8, key: str = "review_id") -> DataFrame:
    """Add ``split``: 'train' when u('split') < ``train``, else 'test'."""
    u = keyed_uniform("split", key)
    return df.withColumn("split", F.when(u < train, "train").otherwise("test"))


def train_valid_test_split(
    df: DataFrame, train_cut: float = 0.64, test_cut: float = 0.8, key: str = "review_id"
) -> DataFrame:
    """Add ``split``: train below ``train_cut``, validation below ``test_cut``, else test.

    With the default cut points this is 64/16/20, and the test rows are exactly
    those of :func:`train_test_split` with ``train=0.8``.
    """
    u = keyed_uniform("split", key)
    return df.withColumn(
        "split",
        F.when(u < train_cut, "train").when(u < test_cut, "validation").otherwise("test"),
    )


def assign_folds(df: DataFrame, folds: int = 3, key: str = "review_id") -> DataFrame:
    """Add ``fold`` = floor(folds * u('fold')), independent of the split draw."""
    return df.withColumn("fold", F.floor(F.lit(folds) * keyed_uniform("fold", key)).cast("int"))

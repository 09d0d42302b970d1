"""A document quality score learned from preferences between pairs of documents.

A Bradley-Terry model gives every document a strength; the chance that one is
preferred to another is the logistic function of the difference.  Strengths are
linear in features of the whole text, fitted by logistic loss on all pairs of a
good and a bad document.  How often a document loses depends on its strength
alone, so tasks sum up documents of like strength, and the pairs are counted
between these sums.  The decision threshold is a quantile of the strengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.text_arrays import split_words, text_slices, word_hashes, word_positions

#: Documents whose strengths lie within one such width are compared with others as a group.
GROUP_WIDTH, GROUPS = 0.25, 128

#: Byte classes whose shares of a text are features; all bytes from 0x80 on are parts of non-ASCII characters.
BYTE_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\n\r\x0b\x0c",
    "stop": b".,;:?'\"()-",
    "exclamation": b"!",
    "table": b"|\\/_=+~^`",
    "symbol": b"#*$%&<>@{}[]",
    "other": bytes(range(0x80, 0x100)),
}
FEATURES = [*BYTE_CLASSES, "words", "word_length", "repeated_neighbours", "repeated_words", "repeated_pairs"]


def _class_table() -> np.ndarray:
    table = np.full(256, len(BYTE_CLASSES), np.uint8)
    for number, members in enumerate(BYTE_CLASSES.values()):
        table[list(members)] = number
    return table


def _repeated_share(rows: np.ndarray, keys: np.ndarray, n_rows: int) -> np.ndarray:
    """Share of each row's keys that repeat an earlier key of the row."""
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    again = np.r_[False, (rows[1:] == rows[:-1]) & (keys[1:] == keys[:-1])] if len(rows) else np.zeros(0, bool)
    return np.bincount(rows[again], minlength=n_rows) / np.maximum(np.bincount(rows, minlength=n_rows), 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """Feature matrix of whole texts, one row each; NULL and empty texts give zeros."""
    n = len(texts)
    encoded = [(text or "").encode() for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in encoded], np.int64)
    n_classes = len(BYTE_CLASSES) + 1
    classes = _class_table()[np.frombuffer(b"".join(encoded), np.uint8)]
    starts = np.r_[0, np.cumsum(lengths)]
    counts = np.stack([np.bincount(classes[a:b], minlength=n_classes) for a, b in zip(starts[:-1], starts[1:], strict=True)]) if n else np.zeros((0, n_classes))
    shares = counts[:, :-1] / np.maximum(lengths, 1)[:, None]

    offsets, words = split_words(texts)
    hashes, (rows, _) = word_hashes(words), word_positions(offsets)
    n_words = np.diff(offsets)
    same_row = rows[1:] == rows[:-1]
    neighbours = np.bincount(rows[1:][same_row & (hashes[1:] == hashes[:-1])], minlength=n) / np.maximum(n_words, 1)
    pairs = (hashes[1:] * np.uint64(0x9E3779B97F4A7C15) + hashes[:-1])[same_row]
    return np.column_stack([
        np.log1p(100 * shares),
        np.log1p(n_words) / 5,
        np.log1p(lengths / np.maximum(n_words, 1)),
        np.log1p(100 * neighbours),
        _repeated_share(rows, hashes, n),
        np.log1p(100 * _repeated_share(rows[1:][same_row], pairs, n)),
    ])


@dataclass(frozen=True)
class PairwiseRanker:
    """Fitted strengths: ``weights`` over standardised features, and the decision threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; a document at the strength threshold scores exactly ``cut``."""
        strength = ((features - self.mean) / self.scale) @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.threshold, -30, 30)) * (1 - self.cut) / self.cut)


def newton_step(good: list[np.ndarray], bad: list[np.ndarray], weights: np.ndarray, penalty: float) -> np.ndarray:
    """One step on the penalised logistic loss over all pairs of a good and a bad document.

    Each side is given as groups of like strength: their numbers of documents,
    sums of features and sums of products of features.
    """
    def centred(side: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        strengths = side[1] @ weights / side[0]
        return strengths, side[2] @ weights - side[1] * strengths[:, None]

    (n_good, sum_good, square_good), (n_bad, sum_bad, square_bad) = good, bad
    (strong, spread_good), (weak, spread_bad) = centred(good), centred(bad)
    wrong = 1 / (1 + np.exp(np.clip(strong[:, None] - weak, -30, 30)))
    slope = wrong * (1 - wrong)
    slope_good, slope_bad = slope @ n_bad, n_good @ slope
    pairs = n_good.sum() * n_bad.sum()
    # Within a group, the chance to lose changes with the strength by its slope.
    gradient = (wrong @ n_bad) @ sum_good - (n_good @ wrong) @ sum_bad - slope_good @ spread_good - slope_bad @ spread_bad
    crossed = sum_good.T @ slope @ sum_bad
    curvature = np.tensordot(slope_good, square_good, 1) + np.tensordot(slope_bad, square_bad, 1) - crossed - crossed.T
    return np.linalg.solve(curvature / pairs + penalty * np.eye(len(weights)), gradient / pairs - penalty * weights)


def _group_sums(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Good and bad documents summed up by strength, as :func:`newton_step` takes them."""
    width = len(mean)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * GROUPS, 1 + width + width * width))
        for batch in batches:
            x = (batch.column("features").flatten().to_numpy().reshape(-1, width) - mean) / scale
            group = np.clip(np.floor(x @ weights / GROUP_WIDTH) + GROUPS // 2, 0, GROUPS - 1).astype(int)
            group += GROUPS * batch.column("good").to_numpy(zero_copy_only=False)
            for g in np.unique(group):
                of_group = x[group == g]
                sums[g] += np.r_[len(of_group), of_group.sum(0), (of_group.T @ of_group).ravel()]
        found = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(list(sums[found]), pa.list_(pa.float64()))], names=["group", "sums"])

    # Each task gives one row for each group at most.
    parts = rows.mapInArrow(add_up, "group int, sums array<double>").toArrow().sort_by("group")
    groups, starts = np.unique(parts["group"].to_numpy(), return_index=True)
    added = np.array(parts["sums"].to_pylist(), float)
    sums = np.add.reduceat(added[np.lexsort((*added.T[:2], parts["group"].to_numpy()))], starts)
    good, bad = ([side[:, 0], side[:, 1:width + 1], side[:, width + 1:].reshape(-1, width, width)] for side in (sums[groups >= GROUPS], sums[groups < GROUPS]))
    return good, bad


def fit_ranker(rows: DataFrame, cut: float = 0.3, penalty: float = 1e-3) -> PairwiseRanker:
    """Fit a Bradley-Terry model on all pairs of one good and one bad document.

    ``rows`` holds ``good`` and ``features`` and is read once for every step.
    The threshold is the strength quantile at the share of bad documents.  With
    only one class, or no rows, there is no preference to learn: every document
    then scores 0.5, or 0 where all labelled documents are bad.
    """
    n_features = len(FEATURES)
    columns = [F.col("features")[i] for i in range(n_features)]
    totals = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    n_good, n_bad = totals[:2]
    if not n_good or not n_bad:
        offset = 30.0 if n_bad else np.log(cut / (1 - cut))
        return PairwiseRanker(np.zeros(n_features), np.ones(n_features), np.zeros(n_features), offset, cut)
    mean, scale = np.array(totals[2:2 + n_features]), np.array(totals[2 + n_features:]) + 1e-6
    weights = np.zeros(n_features)
    for _ in range(25):
        step = newton_step(*_group_sums(rows, mean, scale, weights), weights, penalty)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    strength = sum((column - float(m)) * float(w) for column, m, w in zip(columns, mean, weights / scale, strict=True))
    # Strengths may leave a gap between bad and good documents, so the quantile lies between the two nearest ranks.
    n = n_good + n_bad
    rank, part = divmod((n - 1) * n_bad / n, 1)
    below, above = rows.agg(F.percentile_approx(strength, [(rank + 0.5) / n, (rank + 1.5) / n], 1_000_000)).first()[0]
    return PairwiseRanker(mean, scale, weights, below + part * (above - below), cut)


def _with_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        matrix = text_features(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(matrix), pa.list_(pa.float64()))], names=["doc_id", "features"])


def learn_ranker(df: DataFrame, labels: DataFrame, cut: float = 0.3, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> PairwiseRanker:
    """Fit a ranker on all documents labelled 1 (good) or 0 (bad).

    Labels meet the features of the documents, so no text is shuffled.  NULL
    labels and ids are left out.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), (F.col(label_col) == 1).alias("good")).dropna().dropDuplicates(["doc_id"])
    texts = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(F.col("doc_id").isNotNull())
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(_with_features, f"doc_id {kind}, features array<double>").join(known, "doc_id").select("good", "features").persist()
    try:
        rows.count()
        return fit_ranker(rows.coalesce(df.sparkSession.sparkContext.defaultParallelism), cut)
    finally:
        rows.unpersist()


def score_documents(df: DataFrame, ranker: PairwiseRanker, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """Add ``score_col`` (0 to 1) to every row; empty and NULL texts are scored like any other.

    A column of that name is replaced; all others pass through unchanged.
    """
    kept = df.drop(score_col)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            scores = pa.array(ranker.scores(text_features(batch.column(text_col))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score_col])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField(score_col, T.DoubleType())]))

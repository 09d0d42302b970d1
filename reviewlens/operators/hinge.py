"""Linear SVMs of many settings and row sets, fitted together.

A search fits one SVM per regularisation strength on all rows and on all rows
but one fold.  Their solvers take their steps side by side, and each step of
all of them is one pass over the same rows.  The solver is MLlib's for
``LinearSVC``: a limited-memory quasi-Newton search whose steps never cross
zero in any weight.  What it has reached after fewer steps is kept on the way,
so a limit of 10 steps costs nothing beside one of 1,000.

Rows are term counts.  A pass therefore adds up whole numbers, which do not
depend on the order of the tasks; tasks merge them, and the driver gets one
vector per SVM.
"""

from __future__ import annotations

import pickle
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counts of the most frequent terms are added up as a table, all others as entries.
# One byte numbers the columns of the table.
TABLE_COLUMNS = 256
ROWS_AT_ONCE = 256

REMEMBERED_STEPS = 10
TOLERANCE = 1e-6
COMPARED_VALUES = 20
MOST_STEP_SIZES = 19


# ---------------------------------------------------------------- solver


class _NoDirection(ArithmeticError):
    """The remembered steps give no direction or no step size."""


def _direction(gradient: np.ndarray, memory: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The quasi-Newton direction from the remembered ``(step, change of gradient)`` pairs, newest first."""
    direction, factors = gradient.copy(), []
    for step, change in memory:
        curvature = step @ change
        if not curvature > 0:
            raise _NoDirection
        factors.append((step @ direction) / curvature)
        direction -= factors[-1] * change
    if memory:
        step, change = memory[0]
        direction *= (step @ change) / (change @ change)
    for (step, change), factor in zip(reversed(memory), reversed(factors), strict=True):
        direction += (factor - (change @ direction) / (step @ change)) * step
    return np.where(direction * gradient > 0, -direction, 0.0)


def descend(size: int, limits: Iterable[int]) -> Generator[np.ndarray, tuple[float, np.ndarray], dict[int, np.ndarray]]:
    """Minimise a function from zero: yields points and is sent their value and gradient.

    Returns the point reached within each limit of steps.
    """
    limits, reached = sorted(set(limits)), {}
    point, memory, iteration, failed = np.zeros(size), [], 0, False
    value, gradient = yield point
    first, recent = value, [np.inf]
    while True:
        if iteration in limits:
            reached[iteration] = point
        if (
            iteration >= limits[-1]
            or abs(value - max(recent)) <= TOLERANCE * first
            or np.linalg.norm(gradient) <= max(TOLERANCE * value, 1e-8)
        ):
            return {limit: reached.get(limit, point) for limit in limits}
        try:
            direction = _direction(gradient, memory)
            slope = gradient @ direction
            side = np.where(point != 0, np.sign(point), np.sign(-gradient))
            size_of_step = 0.5 if iteration else 0.05 / np.linalg.norm(gradient)
            for _ in range(MOST_STEP_SIZES):
                moved = point + size_of_step * direction
                moved = np.where(np.sign(moved) == side, moved, 0.0)
                new_value, new_gradient = yield moved
                new_slope = new_gradient @ direction
                if new_value > value + 1e-4 * size_of_step * slope:
                    factor = 0.5 if iteration else 0.1
                elif new_slope < 0.9 * slope:
                    factor = 2.1
                elif new_slope > -0.9 * slope:
                    factor = 0.5 if iteration else 0.1
                else:
                    break
                if not 1e-10 <= size_of_step * factor <= 1e10:
                    raise _NoDirection
                size_of_step *= factor
        except _NoDirection:
            if failed:
                return {limit: reached.get(limit, point) for limit in limits}
            failed, memory = True, []
            continue
        memory = [(moved - point, new_gradient - gradient), *memory][:REMEMBERED_STEPS]
        point, value, gradient = moved, new_value, new_gradient
        recent = [*recent, value][-COMPARED_VALUES:]
        iteration, failed = iteration + 1, False


# ---------------------------------------------------------------- rows


def count_blocks(rows: DataFrame, counts_col: str, ranks: np.ndarray) -> RDD:
    """Rows of ``counts_col, label, fold`` as persisted blocks; columns are numbered by ``ranks``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, values, label, fold = batch.columns
            columns = ranks[indices.flatten().to_numpy()]
            counts = values.flatten().to_numpy()
            places = np.repeat(np.arange(len(label), dtype=np.int32), np.diff(indices.offsets.to_numpy()))
            counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
            common = columns < TABLE_COLUMNS
            row_lengths = np.bincount(places[common], minlength=len(label)).astype(np.uint16)
            in_table = (row_lengths, columns[common].astype(np.uint8), counts[common])
            entries = (places[~common].astype(np.min_scalar_type(len(label))), columns[~common].astype(np.min_scalar_type(len(ranks))), counts[~common])
            signs = (2 * label.to_numpy() - 1).astype(np.int8)
            block = pickle.dumps((min(TABLE_COLUMNS, len(ranks)), *in_table, *entries, signs, fold.to_numpy()), protocol=5)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    vector = F.unwrap_udt(counts_col)
    parts = rows.select(vector["indices"].alias("indices"), vector["values"].alias("values"), "label", "fold")
    packed = parts.mapInArrow(blocks, "block binary").rdd.map(lambda row: pickle.loads(row.block))
    return packed.persist(StorageLevel.MEMORY_AND_DISK)


def _opened(block: tuple) -> tuple:
    """A block's table of counts, the places, columns and values of its other counts, and its signs and folds.

    Blocks are kept without the zeros of their tables, since every pass moves all of them to its tasks.
    """
    width, row_lengths, table_columns, table_counts, places, columns, counts, signs, folds = block
    table = np.zeros((len(signs), width), table_counts.dtype)
    row_starts = np.arange(0, table.size, width)
    table.ravel()[np.repeat(row_starts, row_lengths) + table_columns] = table_counts
    return table, places.astype(np.intp), columns.astype(np.intp), counts.astype(np.float64), signs.astype(np.float64), folds


def _margins(block: tuple, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Margins of an opened block's rows, one line for every column of ``weights``."""
    table, places, columns, counts = block[:4]
    common, by_row = np.ascontiguousarray(weights[: table.shape[1]]), np.empty((len(table), weights.shape[1]))
    for start in range(0, len(table), ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        np.matmul(table[part].astype(np.float64), common, out=by_row[part])
    margins = np.ascontiguousarray(by_row.T)
    for model in range(weights.shape[1]):
        pushes = np.ascontiguousarray(weights[:, model])[columns] * counts
        margins[model] += np.bincount(places, pushes, len(table))
    margins += offsets[:, None]
    return margins


def _smallest(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest type that holds them."""
    least, most = int(numbers.min()), int(numbers.max())
    return numbers.astype(np.result_type(np.min_scalar_type(min(least, -1)), np.min_scalar_type(max(most, 0))))


def _merged(one: tuple, other: tuple) -> tuple:
    return one[0] + other[0], _smallest(one[1].astype(np.int64) + other[1])


def hinge_sums(blocks: RDD, weights: np.ndarray, offsets: np.ndarray, left_out: np.ndarray) -> dict[int, tuple[float, np.ndarray]]:
    """Per column of ``weights``: the summed hinge loss, and how its gradient adds up per term and for the intercept.

    Each column leaves out the rows of its fold in ``left_out``.
    """

    def sums(part: Iterator[tuple]) -> Iterator[tuple[int, tuple[float, np.ndarray]]]:
        size, models = weights.shape
        losses, totals = np.zeros(models), np.zeros((models, size + 1))
        for block in map(_opened, part):
            table, places, columns, counts, signs, folds = block
            slack = 1.0 - signs * _margins(block, weights, offsets)
            short = (slack > 0) & (folds != left_out[:, None])
            losses += np.einsum("ij,ij->i", slack, short)
            pushes = short * -signs
            totals[:, size] += pushes.sum(axis=1)
            # Both types hold the sums of so few rows exactly; the shorter one is faster.
            exact = np.float32 if table.itemsize == 1 else np.float64
            narrow = pushes.astype(exact)
            for start in range(0, len(table), ROWS_AT_ONCE):
                rows = slice(start, start + ROWS_AT_ONCE)
                totals[:, : table.shape[1]] += narrow[:, rows] @ table[rows].astype(exact)
            for model in range(models):
                totals[model, :size] += np.bincount(columns, pushes[model][places] * counts, size)
        for model in range(models):
            yield model, (losses[model], _smallest(np.rint(totals[model]).astype(np.int64)))

    found = blocks.mapPartitions(sums)
    tasks = blocks.getNumPartitions()
    return (found.reduceByKey(_merged, min(tasks, weights.shape[1])) if tasks > 1 else found).collectAsMap()


def confusion_counts(blocks: RDD, weights: np.ndarray, offsets: np.ndarray, held_out: np.ndarray) -> np.ndarray:
    """Per column of ``weights``: rows of its fold in ``held_out``, by label and prediction."""

    def counted(part: Iterator[tuple]) -> Iterator[np.ndarray]:
        counts = np.zeros((weights.shape[1], 2, 2), np.int64)
        for block in map(_opened, part):
            positive, own = _margins(block, weights, offsets) > 0, block[5] == held_out[:, None]
            for label in (0, 1):
                for prediction in (0, 1):
                    counts[:, label, prediction] += (own & ((block[4] > 0) == label) & (positive == prediction)).sum(axis=1)
        yield counts

    return blocks.mapPartitions(counted).sum()


# ---------------------------------------------------------------- search


@dataclass
class RowSet:
    """All rows but those of one fold (-1 leaves out none), and the features that they taught.

    Feature ``i`` is ``scale[i]`` times the count in the blocks' column ``columns[i]``,
    whose mean and standard deviation over the rows are ``mean[i]`` and ``std[i]``.
    """

    left_out: int
    rows: int
    columns: np.ndarray
    scale: np.ndarray
    mean: np.ndarray
    std: np.ndarray

    def __post_init__(self):
        spread = self.scale * self.std
        self.inverse = np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0)
        self.centre = self.scale * self.mean * self.inverse

    def on_counts(self, point: np.ndarray, size: int) -> tuple[np.ndarray, float]:
        """A solver's point as one weight per column of counts, and the margin of a row without terms."""
        weights = np.zeros(size)
        weights[self.columns] = point[:-1] * self.inverse * self.scale
        return weights, point[-1] - point[:-1] @ self.centre

    def objective(self, point: np.ndarray, strength: float, loss: float, totals: np.ndarray) -> tuple[float, np.ndarray]:
        """Mean hinge loss plus penalty at a solver's point, and the gradient."""
        by_term = totals[self.columns] * self.scale * self.inverse - self.centre * totals[-1]
        gradient = np.append(by_term, totals[-1]) / self.rows
        gradient[:-1] += strength * point[:-1]
        return loss / self.rows + 0.5 * strength * (point[:-1] @ point[:-1]), gradient


def fit_together(
    blocks: RDD, size: int, row_sets: list[RowSet], strengths: list[float], limits: list[int]
) -> dict[tuple[int, float, int], np.ndarray]:
    """The solver's point for each fold left out, regularisation strength and limit of steps.

    ``size`` is the number of columns of counts.
    """
    solvers = {(rows.left_out, strength): (rows, descend(len(rows.columns) + 1, limits)) for rows in row_sets for strength in strengths}
    points = {key: next(solver) for key, (_, solver) in solvers.items()}
    reached = {}
    while points:
        keys = list(points)
        weights, offsets = zip(*[solvers[key][0].on_counts(points[key], size) for key in keys], strict=True)
        sums = hinge_sums(blocks, np.stack(weights, axis=1), np.array(offsets), np.array([fold for fold, _ in keys]))
        for place, key in enumerate(keys):
            rows, solver = solvers[key]
            try:
                points[key] = solver.send(rows.objective(points[key], key[1], *sums[place]))
            except StopIteration as finished:
                del points[key]
                reached.update({(*key, limit): point for limit, point in finished.value.items()})
    return reached

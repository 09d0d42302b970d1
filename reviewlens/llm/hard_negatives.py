"""Hard negatives for training embedding models: rows of another label that score nearly as high as the positives.

Scores are exact inner products of vectors in whole 256ths.  Candidates are kept
as bit planes: one byte holds the same bit of eight components.  For an anchor
and eight components, the sums of all 256 subsets are computed once, so a byte
looks up what its eight bits add to the score, and the planes are combined by
doubling, highest first.

Every anchor meets every candidate, in blocks of bounded size that tasks score
side by side; only the best rows of each block leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ranking import top_k_per_group
from reviewlens.session import new_output_dir

#: Anchors and candidates of a block that one task scores at a time.
BLOCK_ANCHORS = 1024
BLOCK_CANDIDATES = 4096
#: Anchors whose tables are in use at once.
TABLE_ANCHORS = 128


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Pack ``(rows, components)`` integers into ``(rows, planes, components / 8)`` bytes, lowest bit first.

    The last plane is the sign: negative numbers are stored as their two's complement.
    """
    bits = (vectors[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight components, the sums over all their subsets: ``(components / 8, 256, anchors)``."""
    components = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(components), 1, len(anchors)), anchors.dtype)
    for k in range(8):
        sums = np.concatenate([sums, sums + components[:, k : k + 1]], axis=1)
    return sums


def score_planes(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of candidates in bit planes with anchors: ``(candidates, anchors)``."""
    tables = subset_sums(anchors)
    scores = np.zeros((len(planes), len(anchors)), anchors.dtype)
    found = np.empty_like(scores)
    last = planes.shape[1] - 1
    for plane in range(last, -1, -1):
        scores += scores
        for table, byte in zip(tables, planes[:, plane].T, strict=True):
            np.take(table, byte, axis=0, out=found, mode="clip")
            scores += found
        if plane == last:
            np.negative(scores, out=scores)
    return scores


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows of a matrix, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


class _Blocks:
    """Pairs of anchor and candidate blocks over a written table of ``id, label, vector, anchor``."""

    def __init__(self, vectors: DataFrame):
        self.vectors = vectors
        size = vectors.agg(
            F.count("*"), F.count_if("anchor"), F.max(F.size("vector")), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
        ).first()
        rows, anchors, width, largest = (int(x or 0) for x in size)
        self.parts, self.blocks = -(-rows // BLOCK_CANDIDATES), -(-anchors // BLOCK_ANCHORS)
        self.width, self.planes = max(8, -(-width // 8) * 8), largest.bit_length() + 1
        highest = self.width * (largest + 1) ** 2 * 100
        if highest >= 1 << 63:
            raise ValueError(f"components up to {largest / 256:g} give scores beyond 64 bits")
        self.kind = np.int32 if highest < 1 << 31 else np.int64

    def packed(self) -> DataFrame:
        """Candidates with their bit planes in place of the vector."""
        width, planes = self.width, self.planes

        def pack(batches):
            for batch in batches:
                packed = bit_planes(_matrix(batch.column("vector"), width), planes)
                rows = pa.array([row.tobytes() for row in packed], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), rows], ["id", "label", "planes"])

        kinds = dict(self.vectors.dtypes)
        return self.vectors.select("id", "label", "vector").mapInArrow(pack, f"id {kinds['id']}, label {kinds['label']}, planes binary")

    def best(self, anchors: DataFrame, choose, schema: str) -> DataFrame:
        """Score all blocks; ``choose`` gets an anchor's row, the candidates' ids and labels by id, and the scores, and returns rows."""
        width, planes, kind = self.width, self.planes, self.kind
        names = [field.split()[0] for field in schema.split(", ")]

        def score(left: pa.Table, right: pa.Table) -> pa.Table:
            right = right.sort_by("id")
            ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
            packed = np.frombuffer(b"".join(right["planes"].to_pylist()), np.uint8).reshape(len(ids), planes, width // 8)
            found = []
            for start in range(0, left.num_rows, TABLE_ANCHORS):
                some = left.slice(start, TABLE_ANCHORS)
                scores = np.ascontiguousarray(score_planes(_matrix(some["vector"], width).astype(kind), packed).T).astype(np.int64)
                for anchor, row in zip(some.drop_columns("vector").to_pylist(), scores, strict=True):
                    found += choose(anchor, ids, labels, row)
            columns = list(zip(*found, strict=True)) or [()] * len(names)
            return pa.table([pa.array(values, pa.int64()) for values in columns], names)

        each_part = anchors.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(max(1, self.blocks))), "part": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, self.parts) - 1).cast("long")))})
        each_block = self.packed().withColumns({"part": F.pmod(F.xxhash64("id"), F.lit(max(1, self.parts))), "block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, self.blocks) - 1).cast("long")))})
        return each_part.groupBy("block", "part").cogroup(each_block.groupBy("block", "part")).applyInArrow(score, schema)


def mine_negatives(df: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` says which rows are anchors.  An anchor's positives are the
    ``positives`` rows of its label that score highest with it.  For each of
    them, its negatives are the ``negatives`` highest rows of other labels whose
    score lies between ``low`` and ``high`` percent of the positive's.  Ties go
    to the smaller id.

    Ids and labels are integers.  Rows without an id or a label, or with a
    vector that is NULL or holds a NULL, NaN or infinite component, take no
    part.  Of rows with the same id, the one with the smallest label and vector
    does.  Shorter vectors count as filled up with zeros.  Anchors without
    positives, and positives without negatives, have no rows.
    """
    spark = df.sparkSession
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = usable.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
        F.struct(F.col(label_col).cast("long").alias("label"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("vector")).alias("row"))
    folder = new_output_dir(spark, "vectors")
    rows.groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("id", "row.label", "row.vector", "anchor").write.parquet(folder)
    vectors = spark.read.parquet(folder)
    blocks = _Blocks(vectors)
    chosen = vectors.where("anchor").select("id", "label", "vector")

    def nearest(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        first = same[np.argsort(-scores[same], kind="stable")[:positives]]
        return [(anchor["id"], int(ids[k]), int(scores[k])) for k in first]

    near = blocks.best(chosen, nearest, "id long, positive_id long, positive_score long")
    near = top_k_per_group(near, ["id"], [F.desc("positive_score"), F.asc("positive_id")], positives, salt_col="positive_id")
    folder = new_output_dir(spark, "positives")
    near.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")).write.parquet(folder)

    def hardest(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        least = min(low * p["positive_score"] for p in anchor["positives"])
        other = np.flatnonzero((labels != anchor["label"]) & (100 * scores >= least))
        other = other[np.argsort(-scores[other], kind="stable")]
        found = []
        for p in anchor["positives"]:
            start = int(np.searchsorted(-100 * scores[other], -high * p["positive_score"]))
            found += [(anchor["id"], p["positive_id"], p["positive_score"], int(ids[k]), int(scores[k]))
                      for k in other[start : start + negatives] if 100 * scores[k] >= low * p["positive_score"]]
        return found

    hard = blocks.best(chosen.join(spark.read.parquet(folder), "id"), hardest, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = top_k_per_group(hard, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], negatives, salt_col="negative_id")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

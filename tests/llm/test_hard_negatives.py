"""Mined negatives and their scores against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm import hard_negatives


def brute_force(rows, is_anchor, positives=5, negatives=10):
    usable = {}
    for key, label, vector in rows:
        if key is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(x)) for x in vector])
        usable[key] = min(usable.get(key, row), row)
    found = []
    for anchor, (label, vector) in usable.items():
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), key, other) for key, (other, v) in usable.items() if key != anchor)
        for minus, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fitting = [(key, -s) for s, key, other in scores if other != label and 30 * -minus <= 100 * -s <= 90 * -minus]
            found += [(anchor, positive, rank, key, -minus, s) for rank, (key, s) in enumerate(fitting[:negatives], 1)]
    return sorted(found)


def test_scores_equal_inner_products():
    random = np.random.default_rng(1)
    anchors, candidates = random.integers(-300, 300, (5, 24)), random.integers(-1024, 1024, (70, 24))
    planes = hard_negatives.bit_planes(candidates, 11)
    assert planes.shape == (70, 11, 3)
    assert (hard_negatives.score_planes(anchors, planes) == candidates @ anchors.T).all()


def test_mined_rows_equal_brute_force(spark, monkeypatch):
    random = np.random.default_rng(2)
    centres = random.normal(size=(4, 12))
    rows = [(k, int(k % 4), (centres[k % 3] + random.normal(size=12)).astype("f4").tolist()) for k in range(400)]
    rows += [(400 + k, k % 5, rows[k % 7][2]) for k in range(60)]  # equal vectors tie
    rows += [rows[20], (20, 0, rows[3][2]), (None, 1, rows[0][2]), (500, None, rows[0][2]), (501, 1, None), (510, 1, [math.nan] * 12), (520, 1, [None] * 12),
             (530, 1, [math.inf] * 12), (540, 2, rows[0][2][:5]), (550, 2, []), (560, 9, rows[0][2]), (570, 3, [0.0] * 12)]
    df = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, label int, embedding array<float>, id string")
    want = brute_force(rows, lambda key: key % 10 == 0)
    assert len(want) > 500

    def mined(table):
        return sorted(tuple(r) for r in hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect())

    assert mined(df) == want
    for name, size in (("BLOCK_ANCHORS", 20), ("BLOCK_CANDIDATES", 90), ("TABLE_ANCHORS", 7)):
        monkeypatch.setattr(hard_negatives, name, size)
    assert mined(df) == want
    assert mined(df.limit(0)) == [] and mined(df.where("vec_id = 10")) == []

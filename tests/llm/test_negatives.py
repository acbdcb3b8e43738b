"""Hard-negative mining against brute force.  The vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string"


def mined(spark, rows):
    frame = spark.createDataFrame([(i, v, label, "x", "y") for i, v, label in rows], SCHEMA)
    return sorted(map(tuple, negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0).collect()))


def expected(rows):
    usable = {(i, tuple(np.floor(np.float32(v).astype(float) * negatives.SCALE)), label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        ranked = sorted((-int(np.dot(vector, other)), i, lab == label) for i, other, lab in usable if i != anchor)
        for best, positive, _ in [row for row in ranked if row[2]][:5]:
            window = [row for row in ranked if not row[2] and 80 * -best <= 100 * -row[0] <= 100 * -best][:5]
            out += [(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(window, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Random and clustered vectors, zeros, ties, repeated rows, and rows that cannot take part."""
    draw = np.random.default_rng(3)
    centers = draw.normal(size=(5, 12))
    vectors = [draw.normal(size=12) if i % 3 else centers[i % 5] + draw.normal(size=12) * 0.05 for i in range(400)]
    out = [(i, [float(x) for x in v * (1 + i % 4)], int(i % 4)) for i, v in enumerate(vectors)]
    out += [(400 + i, out[30][1], i % 4) for i in range(60)] + [(500, [0.0] * 12, 1), out[20], out[21]]
    out += [(510, None, 1), (520, [1.0] * 12, None), (530, [1.0, None], 1), (540, [float("nan")] * 12, 1),
            (550, [float("inf")] * 12, 1)]
    return out


@pytest.mark.parametrize("page", [7, 20_000])
def test_equals_brute_force(spark, monkeypatch, rows, page):
    monkeypatch.setattr(negatives, "PAGE", page)
    assert mined(spark, rows) == expected(rows)


def test_empty_table_and_lonely_anchor(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(10, [1.0, 2.0], 3)]) == []


def test_bounds_hold_and_separate_clusters():
    draw = np.random.default_rng(4)
    references = np.eye(8)[:3]
    near = np.rint((np.eye(8)[0] + draw.normal(size=(50, 8)) * 0.02) * 256)
    anchors = np.rint(draw.normal(size=(40, 8)) * 100)
    page = negatives.Anchors(*[np.arange(40)] * 2, anchors, np.linalg.norm(anchors, axis=1),
                             negatives.angles(anchors, references), None, None)
    least, most = page.bounds(negatives.angles(near, references), np.linalg.norm(near, axis=1))
    scores = anchors @ near.T
    assert (least <= scores.min(axis=1)).all() and (most >= scores.max(axis=1)).all()
    reach = np.linalg.norm(anchors, axis=1) * np.linalg.norm(near, axis=1).max()
    assert (most < 0.9 * reach).mean() > 0.5

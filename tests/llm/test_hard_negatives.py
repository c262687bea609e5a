import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesframe.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, score string, part string"


def brute_force(rows, positives, negatives):
    usable = [(i, g, [math.floor(256 * x) for x in v]) for i, g, v, *_ in rows
              if i is not None and g is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, g, q in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), j, h) for j, h, v in usable if j != i)
        near = [(-s, j) for s, j, h in scored if h == g][:positives]
        for p, j in near:
            band = [(-s, k) for s, k, h in scored if h != g and 30 * p <= -100 * s <= 90 * p][:negatives]
            out += [(i, j, rank, k, p, s) for rank, (s, k) in enumerate(band, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Invented vectors around a few centres, some of them equal, short, or with missing parts."""
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((4, 20))
    rows = [(i, i % 4, (centres[i % 4] * 0.2 + centres[i % 3] * 0.2 + rng.standard_normal(20) * 0.1).tolist()) for i in range(400)]
    rows += [(400 + k, k % 4, rows[10][2]) for k in range(12)]
    odd = [(500, 1, None), (501, None, rows[0][2]), (510, 1, [math.nan] * 20), (520, 2, [1.0, None]), (530, 2, [math.inf]),
           (540, 3, []), (550, 0, [0.5, -0.5]), (560, 77, rows[3][2]), (None, 1, rows[1][2]), (570, 1, [0.0] * 20)]
    rows = [(*r, "theirs", "theirs") for r in rows + odd]
    random.Random(0).shuffle(rows)
    return rows


@pytest.mark.parametrize("tile", [1 << 10, 7])
def test_matches_comparing_everything(spark, vectors, monkeypatch, tile):
    monkeypatch.setattr(hn, "TILE_ANCHORS", tile)
    found = hn.hard_negatives(spark.createDataFrame(vectors, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, 4, 6)
    wanted = brute_force([(i, g, np.float32(v).tolist() if v and None not in v else v) for i, g, v, *_ in vectors], 4, 6)
    assert sorted(map(tuple, found.collect())) == wanted and len(wanted) > 300


def test_intervals_hold_and_drop_far_vectors():
    rng = np.random.default_rng(2)
    for size in (3, 64, 130):
        turn = hn.rotation(size)
        vectors = np.floor(rng.standard_normal((500, size)) * 90)
        anchors = np.floor(vectors[:20] + rng.standard_normal((20, size)) * 9)
        low, high = hn.intervals(anchors, hn.encode(vectors, turn), turn)
        exact = anchors @ vectors.T
        assert (low <= exact).all() and (exact <= high).all()
        assert (high[0] < exact[0, 0]).mean() > 0.2


def test_scores_beyond_double_precision_stay_exact():
    big = np.array([[1 << 28, 3]])
    assert hn.exact_scores(np.array([(1 << 28) + 1, 1]), big).tolist() == [(1 << 28) * ((1 << 28) + 1) + 3]


def test_no_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0

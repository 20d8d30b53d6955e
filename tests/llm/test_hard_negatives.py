"""Hard negatives of made-up vectors against a plain loop over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from keyflow.llm.hard_negatives import exact_scores, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, tile int, fall string"


def slow(rows: dict[int, tuple[int, list[float]]], anchors: list[int]) -> set[tuple]:
    whole = {i: (label, [math.floor(256 * x) for x in vec]) for i, (label, vec) in rows.items()}
    out = set()
    for a in anchors:
        label, own = whole[a]
        ranked = sorted((-sum(x * y for x, y in zip(own, vec)), i, other) for i, (other, vec) in whole.items() if i != a)
        for fall, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(i, -f) for f, i, other in ranked if other != label and 30 * -fall <= 100 * -f <= 90 * -fall]
            out |= {(a, positive, k + 1, i, -fall, score) for k, (i, score) in enumerate(fits[:10])}
    return out


def _mined(spark, rows, tiles=None):
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    return mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()


def test_all_pairs(spark):
    rng = random.Random(3)
    float32 = lambda n: [float(np.float32(rng.uniform(-0.3, 1))) for _ in range(n)]
    same = float32(6)
    rows = {i: (rng.randrange(4), same if i % 3 == 0 else float32(6)) for i in range(-30, 250)}
    rows |= {300: (1, [0.0] * 6), 301: (2, [0.0] * 6), 310: (9, float32(6)), 311: (1, float32(3)), 312: (1, [])}
    odd = [(None, 1, same), (400, None, same), (410, 1, None), (420, 1, [None, 1.0]), (430, 1, [math.nan]), (440, 1, [math.inf])]
    given = [(i, *row) for i, row in rows.items()]
    got = _mined(spark, given + given[:50] + odd)
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == slow(rows, [i for i in rows if i % 10 == 0])


def test_no_vectors(spark):
    assert _mined(spark, []) == []
    assert _mined(spark, [(3, 1, [1.0])]) == []


def test_scores_are_exact_at_any_size():
    rng = np.random.default_rng(4)
    for top in (10, 1e5, 1e9, 1e18):
        a, b = np.floor(rng.uniform(-top, top, (3, 5))), np.floor(rng.uniform(-top, top, (4, 5)))
        limit = (1 << 63) - 1
        want = [[max(-limit, min(limit, sum(int(x) * int(y) for x, y in zip(r, s)))) for s in b] for r in a]
        assert exact_scores(a, b).tolist() == want

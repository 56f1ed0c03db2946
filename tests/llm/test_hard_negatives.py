"""Hard negatives against all products, on vectors that the test makes up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxsavings.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, v string"


def plain(rows, positives=5, negatives=10):
    """The same result from every product, one anchor at a time."""
    usable = {i: ([int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label in rows
              if i is not None and v is not None and label is not None
              and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in usable if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(usable[a][0], v)) for i, (v, _) in usable.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if usable[i][1] == usable[a][1]][:positives]:
            hard = [i for i in ranked if usable[i][1] != usable[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(hard[:negatives])}
    return out


@pytest.mark.parametrize("width, spread", [(12, 0.3), (3, 400.0)])
def test_equal_to_all_products(spark, monkeypatch, width, spread):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 11)
    monkeypatch.setattr(hard_negatives, "TOGETHER", 4)
    r = random.Random(8)
    # Many rows share label 0, some vectors are equal, and one label has a single row.
    rows = [(i, [r.gauss(0.1, spread) for _ in range(width)], max(0, r.randint(-3, 3))) for i in range(300)]
    rows += [(1000 + i, [0.25] * width, i % 2) for i in range(40)] + [(2000, [0.5] * width, 77), (2010, [0.0] * width, 1)]
    rows += [(3000, None, 1), (3010, [0.1] * width, None), (3020, [None] * width, 1), (3030, [float("inf")] * width, 1),
             (3040, [], 2), (3050, [0.3], 2), (None, [0.3] * width, 1)]
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain(rows)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.lit(True)).collect() == []


def test_lookups_give_products():
    r = np.random.default_rng(1)
    anchors, rows = r.integers(-200, 300, (5, 19)), r.integers(-512, 512, (40, 19))
    scores = hard_negatives.lookup_scores(hard_negatives.bit_planes(rows, 10), hard_negatives.subset_sums(anchors))
    assert (scores == rows @ anchors.T).all()

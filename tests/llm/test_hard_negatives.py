"""Hard negatives against brute force. All rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from poolscope.llm import hard_negatives

DDL = "vec_id long, embedding array<float>, label int, block string, positives string"


def test_residue_products_are_exact():
    draw = np.random.default_rng(0)
    for width, size in ((1, 3), (64, 300), (1000, 70_000)):
        left, right = draw.integers(-size, size + 1, (9, width)), draw.integers(-size, size + 1, (11, width))
        left[0], right[0], right[1] = size, size, -size
        primes = hard_negatives.pick_primes(width, size)
        assert (hard_negatives.residue_products(left, right, primes) == left @ right.T).all()
    with pytest.raises(ValueError):
        hard_negatives.pick_primes(64, 1 << 40)


def _expected(rows, step, window=(30, 90)):
    sound = {i: (lab, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, lab in rows
             if v is not None and lab is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for a in (i for i in sound if i % step == 0):
        scores = sorted((-sum(x * y for x, y in zip(sound[a][1], v)), i) for i, (_, v) in sound.items() if i != a)
        for s, p in [(s, i) for s, i in scores if sound[i][0] == sound[a][0]][:5]:
            fitting = [(t, i) for t, i in scores if sound[i][0] != sound[a][0] and window[0] * -s <= 100 * -t <= window[1] * -s]
            found += [(a, p, r + 1, i, -s, -t) for r, (t, i) in enumerate(fitting[:10])]
    return sorted(found)


def test_mined_rows(spark):
    draw = np.random.default_rng(1)
    # Label 0 holds most rows, label 4 one row, and many rows are copies.
    rows = [(i, [float(x) for x in draw.normal(size=6).astype("f4")], int(l)) for i, l in enumerate(draw.choice([0, 0, 0, 1, 2], 400))]
    rows += [(i, rows[20][1], i % 2) for i in range(400, 460)]
    rows += [(460, None, 1), (470, [None] * 6, 1), (480, [float("nan")] * 6, 0), (490, rows[0][1], None), (500, rows[0][1], 4), (510, [0.0] * 6, 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + rows[:30]], DDL)
    for block_rows in (50, 8192):
        found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, block_rows=block_rows)
        assert sorted(tuple(r) for r in found.collect()) == _expected(rows, 10)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1, "", ""), (1, [1.0, 0.0], 1, "", ""), (2, [0.5, 0.0], 2, "", "")], DDL)
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
    assert [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]

"""Hard negatives against a plain search over all rows, and the curve that orders their blocks."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from loomstar.llm.hard_negatives import hard_negatives, hilbert_keys, integer_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def _plain_search(rows, every, positives=5, negatives=3):
    usable = {}
    for i, label, vector, _ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * float(np.float32(x))) for x in vector]
            usable[i] = min(usable.get(i, (label, whole)), (label, whole))
    found = set()
    for a, (label, vector) in usable.items():
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in usable.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][0] == label][:positives]:
            fit = [i for i in order if usable[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:negatives], start=1)}
    return found


def _mined(spark, rows, every, **settings):
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA))
    mined = hard_negatives(vectors, F.col("vec_id") % every == 0, **settings).collect()
    assert len(mined) == len(set(mined))
    return {tuple(r) for r in mined}


def test_equals_plain_search_with_ties_and_unusable_rows(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice([1, 1, 1, 2, 3]), [draw.choice([-0.5, 0.25, 0.5, 1.0]) for _ in range(6)], "x") for i in range(400)]
    rows += [
        (401, None, [1.0] * 6, None), (402, 1, None, None), (403, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0], None),
        (404, 1, [float("nan")] * 6, None), (405, 1, [float("inf")] * 6, None), (None, 1, [1.0] * 6, None),
        (406, 2, [], None), (407, 2, [1.0, 1.0], None), rows[0], (10, 9, [1.0] * 6, None),
    ]
    expected = _plain_search(rows, 10)
    assert expected
    assert _mined(spark, rows, 10, block_rows=37) == expected
    assert _mined(spark, rows, 10) == expected


def test_blocks_out_of_reach_change_nothing(spark):
    draw = random.Random(8)
    center = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, i % 2, [x + draw.gauss(0, 0.05) for x in center[i % 12 // 2]], None) for i in range(600)]
    assert _mined(spark, rows, 7, block_rows=20) == _plain_search(rows, 7)


def test_few_or_no_rows(spark):
    assert _mined(spark, [], 1) == set()
    assert _mined(spark, [(0, 1, [1.0], None)], 1) == set()
    large = [(0, 1, [3e6, 1.0], None), (1, 1, [2e4, 1.0], None), (2, 2, [1.5e4, 1.0], None)]
    assert {(a, p, n) for a, p, _, n, _, _ in _mined(spark, large, 2)} == {(0, 1, 2)}


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dimensions, bits in ((2, 3), (3, 2), (5, 2)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
        keys = [k.tobytes() for k in hilbert_keys(cells, bits)]
        assert len(set(keys)) == len(cells)
        along = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()

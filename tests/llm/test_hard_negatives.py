"""Hard negatives against a plain search over all pairs, and exact products against Python's integers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import hard_negatives


@pytest.mark.parametrize(("size", "width"), [(3, 64), (200, 130), (1 << 22, 64), (1 << 26, 7)])
def test_products_are_exact(size, width):
    pick = np.random.default_rng(size)
    a, b = pick.integers(-size, size + 1, (9, width)), pick.integers(-size, size + 1, (11, width))
    a[0], b[0], b[1] = size, size, -size
    expected = [[sum(int(x) * int(y) for x, y in zip(row, other, strict=True)) for other in b] for row in a]
    assert hard_negatives.exact_products(a, b).tolist() == expected


def test_products_beyond_the_range_are_refused():
    with pytest.raises(ValueError, match="inner products"):
        hard_negatives.exact_products(np.full((1, 64), 1 << 40), np.full((1, 64), 1 << 20))


def search(rows: list[tuple], is_anchor, positives: int, negatives: int) -> list[tuple]:
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, (label, vector) in usable.items():
        if not is_anchor(anchor):
            continue
        near = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for score, positive, _ in [x for x in near if x[2] == label][:positives]:
            fitting = [x for x in near if x[2] != label and 30 * -score <= 100 * -x[0] <= 90 * -score]
            found += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fitting[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize(("slice_rows", "group"), [(40, 5), (1 << 14, 1 << 14)])
def test_mined_negatives_equal_those_of_a_plain_search(spark, monkeypatch, slice_rows, group):
    monkeypatch.setattr(hard_negatives, "SLICE", slice_rows)
    monkeypatch.setattr(hard_negatives, "GROUP", group)
    pick = random.Random(2)
    # Few different components, so that many scores are equal.
    rows = [(i, [pick.choice([-0.3, 0.0, 0.1, 0.25, 0.5]) for _ in range(6)], pick.randrange(3)) for i in range(150)]
    rows += [(150, None, 1), (160, [0.1] * 6, None), (170, [0.1] * 5 + [None], 1), (180, [0.1] * 5 + [float("nan")], 1), (190, [float("inf")] * 6, 1), (200, [0.5] * 6, 7)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("slice", F.lit("x"))
    found = hard_negatives.hard_negatives(frame, F.col("id") % 10 == 0, positives=3, negatives=4)
    assert sorted(tuple(r) for r in found.collect()) == search(rows, lambda i: i % 10 == 0, 3, 4)


def test_repeated_rows_count_once_and_an_empty_table_gives_nothing(spark):
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (2, [0.5, 9.0], 2), (2, [0.5, 9.0], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives.hard_negatives(frame, F.col("id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("id") == 0).count() == 0

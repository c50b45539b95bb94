"""Hard negatives against scoring all pairs, and the bounds of one-bit codes."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vendorlens.llm import one_bit_codes
from vendorlens.llm.one_bit_codes import Intervals, encode, hard_negatives

TABLE = "vec_id long, embedding array<float>, label int"


def plain(rows, anchors, scale=256):
    good = [(i, v, g) for i, v, g in rows if g is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = {i: ([math.floor(scale * float(np.float32(x))) for x in v], g) for i, v, g in good}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a in sorted(i for i in whole if anchors(i)):
        own, label = whole[a]
        ranked = sorted((-dot(own, v), i, g) for i, (v, g) in whole.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(i, -s) for s, i, g in ranked if g != label and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(a, positive, k, i, -p, s) for k, (i, s) in enumerate(near[:3], 1)]
    return out


@pytest.mark.parametrize("blocks", [(8192, 2048), (50, 7)])
@pytest.mark.parametrize("near", [0.0, 0.8])
def test_matches_scoring_all_pairs(spark, monkeypatch, blocks, near):
    monkeypatch.setattr(one_bit_codes, "ROWS", blocks[0])
    monkeypatch.setattr(one_bit_codes, "ANCHORS", blocks[1])
    draw = np.random.default_rng(11)
    vectors = draw.normal(size=(400, 20)) + 4 * near * draw.normal(size=(1, 20))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[50:60] = vectors[49]  # ties
    rows = [(i - 30, v.astype(np.float32).tolist(), int(g)) for i, (v, g) in enumerate(zip(vectors, draw.integers(0, 4, 400)))]
    got = hard_negatives(spark.createDataFrame(rows, TABLE), F.col("vec_id") % 10 == 0).collect()
    want = plain(rows, lambda i: i % 10 == 0)
    assert len(want) > 100 and sorted(map(tuple, got)) == sorted(want)


def test_rows_that_take_no_part(spark):
    rows = [
        (0, [1.0, 0.0], 0), (1, [0.5, 0.5], 0), (2, [0.4, 0.1], 1), (3, [0.4, 0.3], 1), (4, None, 1), (5, [0.4, None], 1), (6, [0.4, 0.1], None),
        (7, [0.4, float("nan")], 1), (8, [float("inf"), 0.0], 1), (9, [0.0, 0.0], 0), (10, [-1.0, 0.0], 0), (11, [], 2), (12, [0.3], 2), (20, [], 5),
    ]
    table = spark.createDataFrame([*rows, (None, [0.4, 0.1], 1), (2, [0.4, 0.1], 1), (2, [0.4, 0.1], 3)], TABLE)
    table = table.withColumns({"anchor_id": F.lit("old"), "code": F.lit(1), "group": F.lit(2), "Rank": F.lit(3)})
    got = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(plain([(i, v and [*v, 0.0, 0.0][:2], g) for i, v, g in rows], lambda i: i % 10 == 0)) != []


def test_no_row_no_anchor_and_one_label(spark):
    table = spark.createDataFrame([(0, [1.0], 0), (1, [1.0], 0)], TABLE)
    for rows, anchors in ((table.limit(0), F.lit(True)), (table, F.lit(False)), (table, F.lit(True))):
        assert hard_negatives(rows, anchors).count() == 0


def test_intervals_hold_every_score():
    draw = np.random.default_rng(2)
    for width, bits in ((5, 64), (64, 64), (64, 512)):
        rows = np.concatenate([draw.normal(size=(300, width)) * draw.uniform(0, 900, (300, 1)), np.zeros((1, width))])
        bounds = Intervals(rows, *encode(rows, bits))
        for query in (*(90 * draw.normal(size=(20, width))), rows[3], -rows[4], np.zeros(width)):
            low, high = bounds.of(query)
            assert (low <= rows @ query).all() and (rows @ query <= high).all()
    # Longer codes tell more: few vectors can reach the score of the query itself.
    assert (high[:300] >= 0).all() and (bounds.of(rows[3])[1] >= rows[3] @ rows[3]).mean() < 0.5

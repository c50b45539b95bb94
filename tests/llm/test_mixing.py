"""Targets against step-by-step resharing; the mix against its targets."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vendorlens.llm.mixing import mix_sources, source_targets


def reshared(sizes, weights, budget, most):
    """Share the budget by weight; cap, and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_to = dict.fromkeys(names, 0.0), budget * sum(sizes.values()), set(names)
    while open_to and left > 1e-9:
        whole = sum(weight[s] for s in open_to)
        full = {s for s in open_to if target[s] + left * weight[s] / whole >= most * sizes[s]}
        if not full:
            for s in open_to:
                target[s] += left * weight[s] / whole
            break
        for s in full:
            left -= most * sizes[s] - target[s]
            target[s] = most * sizes[s]
        open_to -= full
        for s in open_to:
            left += target[s]
            target[s] = 0.0
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    draw = random.Random(seed)
    sizes = {f"s{i:02}": draw.randint(0, 10 ** draw.randint(1, 5)) for i in range(15)} | {None: 700}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(reshared(sizes, (5, 2, 1), 1.5, 2), rel=1e-9, abs=1e-6)


def test_mix_follows_its_targets(documents):
    draw = random.Random(3)
    rows = [(i, "w " * int(draw.paretovariate(1.1) * 5), None, draw.choice("aaaabcd")) for i in range(3000)]
    rows += [(5000, None, None, None), (5001, "", None, "a"), (None, "no id", None, "b"), (7, "w " * 50, None, "c")]
    docs = documents(rows).withColumn("copies", F.lit("old"))
    out = mix_sources(docs, group_docs=50).collect()
    assert len(out) == len(rows)
    again = mix_sources(docs.repartition(7), group_docs=50).collect()
    assert sorted((r.doc_id or -1, r.size, r.copies) for r in out) == sorted((r.doc_id or -1, r.size, r.copies) for r in again)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in out:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
    for r in out:
        assert abs(taken[r.source] - r.target) <= max(0.02 * r.target, 2 * largest[r.source])


def test_empty_table(documents):
    assert mix_sources(documents([])).count() == 0

"""Spot signatures: equal and near texts, and the similarity join by brute force."""

import random

import pytest
from pyspark.sql import functions as F

from vendorlens.llm import spot_signatures
from vendorlens.llm.spot_signatures import likeness, signatures, similar_classes, similar_sets


def test_signatures_follow_anchors(documents):
    rows = [(1, "The cat of the house sleeps. It is a quiet place!"), (2, "the CAT house, sleeps is quiet place"), (3, "menu home login"),
            (4, "menu home login"), (5, "menu home logout"), (6, None), (7, ""), (8, "the " * 50_000)]
    out = {r.doc_id: r.s for r in documents(rows).select("doc_id", signatures(F.col("text")).alias("s")).collect()}
    assert len(out[1]) == 3 and all(out.values())  # cat house, house sleeps, quiet place
    assert set(out[2]) <= set(out[1]) and out[3] == out[4] != out[5] and out[6] == out[7]


def test_similar_sets_against_all_pairs(spark):
    draw = random.Random(9)
    sets = []
    for _ in range(40):
        base = draw.sample(range(500), draw.randint(3, 40))
        for _ in range(3):
            sets.append(sorted({draw.choice([x, x, x, x, x, x, x, 600 + draw.randrange(50)]) for x in base} | {1000}))
    sets += [sets[0], sets[1]]
    table = spark.createDataFrame(list(enumerate(sets)), "doc_id long, signatures array<long>")
    got = {(r.a, r.b) for r in similar_sets(table, 0.8).collect()}
    first = {tuple(s): i for i, s in reversed(list(enumerate(sets)))}
    alike = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b))
    want = {(i, k) for a, i in first.items() for b, k in first.items() if i < k and alike(a, b) >= 0.8}
    assert got == want and want
    pair = spark.createDataFrame([([1, 2, 3], [2, 3, 4])], "a array<long>, b array<long>")
    assert pair.select(likeness(F.col("a"), F.col("b"))).first()[0] == 0.5


@pytest.mark.parametrize("size", [128, 5])
def test_classes_of_a_large_group_and_a_chain(spark, monkeypatch, size):
    monkeypatch.setattr(spot_signatures, "LIST", size)
    draw = random.Random(3)
    base = list(range(60))
    sets = [sorted({*base} - set(draw.sample(base, 4))) for _ in range(40)]
    sets += [list(range(100 + 2 * k, 130 + 2 * k)) for k in range(12)]  # each is alike the next one only
    sets += [[1000, 1001]] * 3 + [[2000]]
    table = spark.createDataFrame(list(enumerate(sets)), "doc_id long, signatures array<long>")
    alike = lambda a, b: len(set(a) & set(b)) >= 0.8 * len(set(a) | set(b))
    links = {i: {k for k, b in enumerate(sets) if k != i and alike(a, b)} for i, a in enumerate(sets)}
    smallest = {i: i for i in links}
    while (after := {i: min([smallest[i], *(smallest[k] for k in near)]) for i, near in links.items()}) != smallest:
        smallest = after
    got = {tuple(r.signatures): (r.class_id, r.n_links) for r in similar_classes(table).collect()}
    assert got == {tuple(sets[i]): (smallest[i], len(near)) for i, near in links.items() if near}

"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vendorlens.llm import pivot_lists
from vendorlens.llm.pivot_lists import near_duplicate_vectors

TABLE = "vec_id long, embedding array<float>, label int"


def plain(rows, threshold=0.93):
    """{vec_id: (n_links, component_id)} by comparing all pairs."""
    good = [(i, np.array(v, np.float64), g) for i, v, g in rows if g is not None and v and None not in v]
    good = [(i, v, g) for i, v, g in good if np.isfinite(v).all() and v.any()]
    ids = np.array([i for i, _, _ in good])
    units = np.stack([v / np.linalg.norm(v) for _, v, _ in good])
    labels = np.array([g for _, _, g in good])
    linked = (units @ units.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = ids.copy()
    while True:
        lowest = np.minimum(component, np.where(linked, component, component.max()).min(axis=1))
        if (lowest == component).all():
            break
        component = lowest
    out = {i: (0, i) for i, _, _ in rows}
    return out | {int(i): (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), component)}


def made_up(seed, groups, noise, size=24, labels=3, alone=200):
    """Random vectors, and groups of noisy copies of some of them."""
    draw = np.random.default_rng(seed)
    unit = lambda n: (v := draw.normal(size=(n, size))) / np.linalg.norm(v, axis=1, keepdims=True)
    sets = [unit(alone)] + [unit(1) + noise * draw.uniform(size=(n, 1)) * unit(n) for n in groups]
    vectors = np.concatenate(sets).astype(np.float32)
    ids = draw.permutation(len(vectors)) * 3
    return [(int(i), v.tolist(), int(i) % labels) for i, v in zip(ids, vectors)]


@pytest.mark.parametrize("part", [1024, 20])
def test_links_and_components_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(pivot_lists, "PART", part)
    rows = made_up(3, [2, 3, 150, 40], 0.45)
    rows += [(10_000 + k, v, g) for k, (_, v, g) in enumerate(rows[::9])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(spark.createDataFrame(rows, TABLE)).collect()}
    want = plain(rows)
    assert set(got) == set(want)
    found, links = sum(n for n, _ in got.values()), sum(n for n, _ in want.values())
    assert links > 5000 and 0.995 * links <= found <= links
    assert np.mean([got[i][1] == want[i][1] for i in want]) >= 0.99


def test_rows_that_link_with_nothing(spark):
    v = [1.0, 2.0, 0.5]
    rows = [
        (1, v, 0), (2, v, 1), (3, v, None), (4, None, 0), (5, [0.0, 0.0, 0.0], 0), (6, [0.0, 0.0, 0.0], 0), (7, [1.0, None, 0.5], 0),
        (8, [1.0, float("nan"), 0.5], 0), (9, [float("inf"), 2.0, 0.5], 0), (10, [], 0), (11, [2.0, 4.0, 1.0], 0), (12, [3e38, 3e38, 0.0], 4),
        (13, [1e-40, 1e-40, 0.0], 4), (14, [1.0, 1.0], 4),
    ]
    table = spark.createDataFrame(rows, TABLE).withColumns({"Kept": F.lit("old"), "part": F.lit(1), "links": F.lit(2)})
    out = near_duplicate_vectors(table)
    assert out.columns == ["vec_id", "embedding", "label", "part", "links", "n_links", "component_id", "kept"]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in out.collect()}
    want = {i: (0, i, True) for i, _, _ in rows}
    want |= {1: (1, 1, True), 11: (1, 1, False), 12: (2, 12, True), 13: (2, 12, False), 14: (2, 12, False)}
    assert got == want


def test_repeated_and_missing_ids_and_no_row(spark):
    rows = [(None, [1.0, 0.0], 0), (None, [1.0, 0.0], 0), (5, [0.0, 1.0], 0), (5, [0.0, 1.0], 0), (4, [0.0, 2.0], 0)]
    table = spark.createDataFrame(rows, TABLE)
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in near_duplicate_vectors(table).collect())
    assert got == [(0, 1, 0, True), (0, 1, 0, True), (4, 2, 4, True), (5, 2, 4, False), (5, 2, 4, False)]
    assert near_duplicate_vectors(table.limit(0)).count() == 0

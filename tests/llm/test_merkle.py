"""Merkle manifests against trees built node by node."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vendorlens.llm import merkle


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root, and for each node the siblings on its way up."""
    paths, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, below in enumerate(own):
            beside = nodes[i ^ 1] if i ^ 1 < len(nodes) else ""
            for leaf in below:
                paths[leaf].append(beside)
        nodes = [h("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        own = [sum(own[i : i + 2], []) for i in range(0, len(own), 2)]
    return nodes[0], paths


def expected(rows):
    """{doc_id: (subroot, root, siblings)} of (doc_id, group, leaf) rows."""
    groups = defaultdict(list)
    for doc_id, group, leaf in sorted(rows, key=lambda r: r[0]):
        groups[group].append((doc_id, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for _, leaf in groups[g]]) for g in names]
    root, above = plain_tree([top for top, _ in trees])
    return {
        doc_id: (top, root, "".join(path + last))
        for g, (top, paths), last in zip(names, trees, above)
        for (doc_id, _), path in zip(groups[g], paths)
    }


def found(table):
    out = merkle.add_proofs(table, "lang", "doc_id")
    rows = out.withColumn("ok", merkle.folded(F.col("leaf"), F.col("proof")) == F.col("root")).collect()
    assert all(r.ok for r in rows)
    flat = lambda proof: "".join(s.left + s.right for s in proof)
    return {r.doc_id: (r.subroot, r.root, flat(r.proof)) for r in rows}


@pytest.mark.parametrize("block_levels", [2, 10])
def test_matches_trees_built_node_by_node(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 1 << block_levels)
    sizes = {None: 3, "": 1, "Zz": 2, "de": 17, "en": 100, "é": 5, "zh": 8}
    names = [g for g, n in sizes.items() for _ in range(n)]
    rows = [((i * 37) % 1009 - 300, g, h(str(i))) for i, g in enumerate(names)]
    assert found(spark.createDataFrame(rows, "doc_id long, lang string, leaf string")) == expected(rows)


def test_one_row_and_no_row(spark):
    one = spark.createDataFrame([(4, None, h("x"))], "doc_id long, lang string, leaf string")
    assert found(one) == {4: (h("x"), h("x"), "")}
    assert merkle.add_proofs(one.limit(0), "lang", "doc_id").count() == 0


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    rows = [(None, "a", h("1")), (7, "a", h("2")), (7, "a", h("2")), (7, "a", h("3")), (None, None, h("4"))]
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string")
    table = table.withColumns({"Root": F.lit("old"), "place": F.lit(1), "group": F.lit(2)})
    out = merkle.add_proofs(table, "lang", "doc_id")
    assert out.columns == ["doc_id", "lang", "leaf", "place", "group", "subroot", "root", "proof"]
    got = out.withColumn("ok", merkle.folded(F.col("leaf"), F.col("proof")) == F.col("root")).collect()
    assert len(got) == 5 and all(r.ok for r in got)
    a = [h("1"), *sorted([h("2"), h("2"), h("3")])]
    assert {r.root for r in got} == {h(h("4") + plain_tree(a)[0])}


def test_leaf_digests(spark):
    table = spark.createDataFrame([(12, None, "é:"), (None, "", None)], "a int, b string, c string")
    got = [r[0] for r in table.select(merkle.leaf_digest("a", F.col("b"), "c")).collect()]
    assert got == [h("2:12-3:é:"), h("-0:-")]


def test_changed_leaf_leads_to_another_root(spark):
    rows = [(i, "a", h(str(i))) for i in range(9)]
    out = merkle.add_proofs(spark.createDataFrame(rows, "doc_id long, lang string, leaf string"), "lang", "doc_id")
    other = merkle.folded(F.sha2(F.lit("changed"), 256), F.col("proof"))
    assert out.where(other == F.col("root")).count() == 0

"""SimHash groups against fingerprints and links computed pair by pair."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from vendorlens.llm.components import components
from vendorlens.llm.simhash import near_duplicate_groups, near_links, one_of_each_group
from vendorlens.llm.tasks import Scratch


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """Smallest id reachable over links, by repeated merging."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_and_groups(documents):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "One"), (5, "one two three four"), (6, "Été été a b c")]
    for i in range(40):
        text = [draw.choice(words) for _ in range(draw.randint(80, 400))]
        rows.append((10 * i + 10, " ".join(text)))
        for k in range(3):
            text[draw.randrange(len(text))] = "changed"
            rows.append((10 * i + 11 + k, "  ".join(text)))
    rows.append((9000, "long text " * 30_000))
    out = near_duplicate_groups(documents(rows).withColumn("component_id", F.lit("old"))).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in out} == prints
    assert {r.doc_id: r.component_id for r in out} == plain_groups(prints, 4)


def test_all_links_are_found(spark):
    draw = random.Random(8)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        centre = draw.getrandbits(64)
        for _ in range(12):
            values.add(centre ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, 5))}))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for distance in (1, 3, 4, 6):
        got = {(r.a, r.b) for r in near_links(table, distance).collect()}
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}
        assert got == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 700)] + [(900, 900)]
    found = components(spark.createDataFrame(links, "a long, b long"), Scratch(spark)).collect()
    root = {r.node: r.root for r in found}
    assert len(root) == 301
    assert len({root[i] for i in range(101)}) == 1 and len({root[i] for i in range(500, 700)}) == 1
    assert root[0] != root[500]


def test_empty_table(documents):
    assert near_duplicate_groups(documents([])).count() == 0


def test_one_row_of_each_group_with_missing_and_repeated_ids(documents):
    a, b, c, d = ("first text of its own", "another one here", "a third text stands here", "and a fourth one")
    rows = [(5, a), (3, a), (3, a), (None, a), (None, b), (None, b), (7, c), (None, c), (None, d), (9, None), (8, "")]
    docs = documents(rows).withColumn("fingerprint", F.lit("own"))
    out = one_of_each_group(docs)
    assert out.columns == docs.columns and {r.fingerprint for r in out.collect()} == {"own"}
    assert sorted((r.text or "", r.doc_id) for r in out.collect()) == sorted([(a, 3), (b, None), (c, 7), (d, None), ("", 8)])
    assert one_of_each_group(docs.limit(0)).count() == 0

"""Lines that documents share, against a plain count over all of them."""

from collections import defaultdict

from pyspark.sql import functions as F

from vendorlens.llm.line_runs import drop_shared_lines, not_in
from vendorlens.llm.tasks import Scratch, sorted_scans

SPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def expected(rows, min_docs=3, min_chars=20):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(SPACE))].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = lower(line.strip(SPACE))
            shared = len(key) >= min_chars and len(holders[key]) >= min_docs
            if not shared or doc_id == max(holders[key]):
                kept.append(line)
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


LONG = "A line that several documents have in common"
ROWS = [
    (1, f"{LONG}\nfirst own line\n{LONG.upper()} \t"),
    (2, f"\x0b{LONG}\r\n\n"),
    (3, f"short\n{LONG}\n{LONG}"),
    (4, "short\nshort"),
    (5, None),
    (6, ""),
    (7, "É" * 19 + "\n" + "É" * 20),
    (8, "É" * 19 + "\n" + "É" * 20),
    (9, "É" * 19 + "\n" + "É" * 20),
    (10, "é" * 20 + "\nonly two hold this rather long line"),
    (11, "only two hold this rather long line"),
    (12, "x" * 200_000 + "\nshort"),
]


def test_matches_a_plain_count(documents):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_shared_lines(documents(ROWS)).collect()}
    assert got == expected(ROWS)


def test_number_of_batches_and_levels_does_not_matter(documents):
    rows = [(i, "\n".join(f"a line that is shared by some: {i % k}" for k in range(1, 12))) for i in range(60)]
    for batches, fanout in ((1, 2), (9, 2)):
        out = drop_shared_lines(documents(rows), batches=batches, fanout=fanout).collect()
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in out} == expected(rows)


def test_empty_table_clashing_columns_and_missing_ids(documents):
    assert drop_shared_lines(documents([])).count() == 0
    docs = documents([(None, LONG), (1, LONG), (2, LONG), (2, LONG)]).withColumn("n_dropped", F.lit("old"))
    out = drop_shared_lines(docs)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == [(0, ""), (1, ""), (2, LONG), (2, LONG)]


def test_runs_are_merged_as_they_lie(spark):
    """A batch meets a stored run without a shuffle or a sort of either."""
    scratch = Scratch(spark)
    numbers = lambda *span: spark.range(*span).select(F.md5(F.col("id").cast("string")).cast("binary").alias("digest"))
    batch, run = (scratch.store_sorted(numbers(*span), "digest") for span in ((0, 3000), (1000, 5000)))
    with sorted_scans(spark):
        fresh = not_in(batch, run)
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert fresh.count() == 1000
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
    tables = [batch.stored_as, run.stored_as]
    scratch.drop(batch, run)
    assert not any(spark.catalog.tableExists(t) for t in tables)

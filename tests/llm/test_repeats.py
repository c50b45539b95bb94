"""Removed passages against a plain count of every string."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vendorlens.llm.repeats import remove_repeats


def expected(texts, length):
    texts = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), kept))
    return out


@pytest.mark.parametrize("length, gram, cell", [(24, 8, 4), (400, 64, 16)])
def test_matches_a_plain_count(documents, length, gram, cell):
    draw = random.Random(length)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 8)))
    passages = [" ".join(word() for _ in range(length // draw.choice([2, 3, 4]))) for _ in range(8)]
    texts = []
    for _ in range(40):
        parts = [draw.choice(passages) if draw.random() < 0.4 else " ".join(word() for _ in range(draw.randint(1, length // 2))) for _ in range(5)]
        texts.append(" ".join(parts))
    for t in texts[:15]:  # near copies, changed in a few places
        changed = list(t)
        for _ in range(3):
            changed[draw.randrange(len(changed))] = "#"
        texts.append("".join(changed))
    texts += [None, "", "short", texts[0], "ab" * length, "x" * (length + 1), "y" * length, "z" * (length - 1)]
    docs = documents(list(enumerate(texts)) + [(0, texts[0])]).withColumn("n_spans", F.lit("old"))
    out = remove_repeats(docs, length, gram, cell).collect()
    want = expected([*texts, texts[0]], length)
    assert len(out) == len(texts) + 1
    for r in out:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_long_text_and_empty_table(documents):
    assert remove_repeats(documents([])).count() == 0
    draw = random.Random(1)
    text = "".join(draw.choices("abcdefgh ", k=1_200_000))
    out = remove_repeats(documents([(1, text), (2, text[1_048_000:1_049_000])])).orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_spans) for r in out] == [(1000, 1), (1000, 1)]

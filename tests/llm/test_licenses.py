"""License phrases and notices against a plain scan of the words."""

import re

import pytest

from vendorlens.llm.licenses import PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    "Released under the MIT License. Under the mit LICENSE, under-the/mit\nlicense",
    "the license mit under", None, "", "...", "Été under the mit licenseé CC BY-NC 4.0",
    "word " * 30_000 + "Licensed under the Apache License, Version 2.0. cc by nc",
    "x " * 45 + "Permission is hereby granted, free of charge, to any PERSON obtaining a copy of this program",
    "software of charge granted copy this permission free",
    "Permission is granted to leave a copy of this book, free of charge",
    "This work is licensed under the GNU General Public License, version 3.",
]


def test_phrases_and_notices(documents):
    out = {r.doc_id: r for r in scan_licenses(documents(list(enumerate(TEXTS)) + [(4, "...")])).collect()}
    assert len(out) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [
            (label, k) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()
        ]
        assert out[i].n_words == len(words)
        assert sorted((p.label, p.start) for p in out[i].places) == sorted(places)
        assert 0 <= out[i].score <= 1 and (out[i].score == 1 or not places)
    assert {n.label for n in out[7].notices} == {"mit"} and out[7].score == pytest.approx(15 / 16, abs=0.1)
    assert {n.label for n in out[10].notices} == {"gpl-3"}
    assert not out[8].notices and not out[9].notices


def test_join_finds_every_block(documents):
    """All filters together keep exactly the blocks with enough words."""
    import random

    draw = random.Random(2)
    template = "one two three four five six seven eight nine ten"
    rows = [(i, " ".join(draw.choices(template.split() + ["x", "y"], k=draw.randint(1, 60)))) for i in range(200)]
    out = scan_licenses(documents(rows), {"no such phrase": "none"}, {"t": template}, 0.8, 20).collect()
    texts = dict(rows)
    for r in out:
        words = texts[r.doc_id].split()
        want = {k: len(set(words[k : k + 20]) & set(template.split())) for k in range(0, len(words), 10)}
        assert {n.start: round(n.share * 10) for n in r.notices} == {k: n for k, n in want.items() if n >= 8}


def test_whole_license_texts_are_templates(documents):
    """A long template is found in longer blocks, next to a short one."""
    import random

    draw = random.Random(4)
    license_text = [f"clause{i}" for i in range(150)]  # made up for the test
    templates = {"long": " ".join(license_text), "short": "one two three four five"}
    rows = []
    for i in range(60):
        kept = [w if draw.random() < draw.choice((0.7, 0.95)) else "changed" for w in license_text]
        filler = ["filler"] * draw.randint(0, 700)
        rows.append((i, " ".join(filler + kept + ["one", "two", "three", "four"][: i % 5] + filler)))
    out = scan_licenses(documents(rows), {"no such phrase": "none"}, templates, 0.8, 64).collect()
    texts, labels = dict(rows), set()
    for r in out:
        words, want = texts[r.doc_id].split(), {}
        for label, size in (("long", 512), ("short", 64)):
            template = set(templates[label].split())
            for k in range(0, len(words), size // 2):
                share = len(set(words[k : k + size]) & template) / len(template)
                if share >= 0.8:
                    want[label, k] = share
        assert {(n.label, n.start): n.share for n in r.notices} == want
        labels |= {n.label for n in r.notices}
    assert labels == {"long", "short"}


def test_empty_table(documents):
    assert scan_licenses(documents([])).count() == 0

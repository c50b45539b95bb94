"""Benchmark questions in documents: copied, re-parameterised, and absent."""

import random
from collections import defaultdict

import numpy as np

from vendorlens.llm import templates
from vendorlens.llm.templates import FIRST_WORD, Tokens, consistent_windows, find_leaks, mark_leaks

QUESTIONS = [
    (1, "A baker sells 12 loaves to Anna for 3 dollars each. How many dollars does Anna pay the baker for all 12 loaves?"),
    (2, "Which of the following rivers flows through the largest number of countries before it reaches the sea?"),
    (3, None),
    (4, "too short"),
]


def plain_windows(readings, size=5):
    """(place, symbols) of all windows with a plain word, in every reading."""
    rows = [r.tolist() for r in readings]
    return {(i, tuple(r[i : i + size])) for r in rows for i in range(len(r) - size + 1) if max(r[i : i + size]) >= FIRST_WORD}


def plain_leaks(items, text, threshold=0.8, size=5):
    """Items in the text and the largest share, comparing all windows with all."""
    raw, readings = Tokens().read(text or "")
    theirs = defaultdict(list)
    for p, symbols in plain_windows(readings):
        theirs[symbols].append(p)
    found, most = [], 0.0
    for item_id, item in items:
        own, template = Tokens().read(item or "")
        runs, windows = defaultdict(dict), plain_windows(template)
        for q, symbols in windows:
            for p in theirs[symbols]:
                runs[p - q][q] = [(own[q + i].lower(), raw[p + i].lower()) for i in range(size) if template[-1][q + i] < FIRST_WORD]
        total = len({q for q, _ in windows})
        share = consistent_windows(runs, total, size, threshold) / total if runs else 0.0
        if runs and share >= threshold:
            found.append(item_id)
            most = max(most, share)
    return sorted(found), most


def filler(draw, n):
    return " ".join(draw.choice(["the", "river", "baker", "of", "for", "all", "zug", "mint", "pays", "sells", "how", "many"]) for _ in range(n))


def test_leaks(spark, documents):
    benchmark = spark.createDataFrame(QUESTIONS, "item_id long, text string")
    draw = random.Random(6)
    around = lambda text: f"{filler(draw, 200)} {text} {filler(draw, 200)}"
    other = QUESTIONS[0][1].replace("12", "70").replace("Anna", "Omar").replace("3 dollars", "4 euros")
    rows = [
        (1, around(QUESTIONS[0][1])),
        (2, around(other)),
        (3, around(QUESTIONS[0][1].upper() + "\n" + QUESTIONS[1][1].replace(",", ""))),
        # The values do not follow one replacement, so this is another text.
        (4, around("A baker sells 12 loaves to Omar for 9 dollars each. How many euros does Kim pay the baker for all 31 loaves?")),
        (5, around("")), (6, None), (7, ""), (8, "12 12 12 12 12 12 12"), (9, QUESTIONS[1][1]), (9, QUESTIONS[1][1]),
        (10, filler(draw, 100_000)),
    ]
    out = mark_leaks(documents(rows), benchmark).collect()
    assert sorted((r.doc_id, r.leaked_items) for r in out) == [
        (1, [1]), (2, [1]), (3, [1, 2]), (4, []), (5, []), (6, []), (7, []), (8, []), (9, [2]), (9, [2]), (10, [])]


def test_names_that_start_sentences(spark, documents):
    question = "Tom has 5 apples. Tom buys 3 more apples from a shop. How many apples does Tom have now?"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    around = lambda text: f"{filler(random.Random(2), 50)}.\n{text}\n{filler(random.Random(3), 50)}"
    rows = [
        (1, around(question.replace("Tom", "Sam"))),
        (2, around(question.replace("Tom", "Sam").replace("5", "8").replace(". ", ".\n"))),
        (3, around("Sam has 5 apples. Kim buys 3 more apples from a shop. How many apples does Lee have now?")),
    ]
    out = {r.doc_id: (r.leaked_items, r.leak_score) for r in mark_leaks(documents(rows), benchmark).collect()}
    assert out == {1: ([1], 1.0), 2: ([1], 1.0), 3: ([], 0.0)}


def test_several_variants_in_one_text(spark, documents):
    question = (
        "Yesterday Tom had 5 apples and 6 pears in a basket. On the way home Tom bought 3 more apples from a small shop, "
        "gave 6 pears to a friend and ate 2 apples. How many apples does Tom have now?"
    )
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")

    def variant(name, *numbers):
        text = question.replace("Tom", name)
        return text.translate(str.maketrans("5632", "".join(numbers)))

    first, second = variant("Sam", *"4987"), variant("Kim", *"9478")
    common = " ".join(f"Lee had {n} apples and {n} pears in a basket." for n in range(100, 160))
    cut = first.index("On the way")
    rows = [
        (1, f"{first}\n{second}"),
        (2, f"{common} {first} {common}"),
        (3, f"{second} {first[:cut]} {filler(random.Random(4), 90)} {first[cut:]}"),
        (4, f"{first[:cut]} {filler(random.Random(4), 90)} {second[cut:]}"),
        (5, "\n".join(variant(f"Kim{'abcdefghij'[i % 10] * (i // 10 + 1)}", *"9478") for i in range(300))),
    ]
    out = {r.doc_id: r.leaked_items for r in mark_leaks(documents(rows), benchmark).collect()}
    assert out == {1: [1], 2: [1], 3: [1], 4: [], 5: [1]}


def test_repeated_items_missing_ids_and_clashing_columns(spark, documents):
    text = QUESTIONS[1][1]
    benchmark = spark.createDataFrame([(7, text), (7, text), (None, text), (3, text), (4, "")], "item_id long, text string")
    docs = documents([(None, text), (1, text), (2, "another text")]).selectExpr("*", "'old' AS leaked_items", "1 AS item", "2 AS total")
    found = find_leaks(docs, benchmark)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "item", "total", "leaked_items", "leak_score"]
    assert sorted((r.doc_id or 0, r.leaked_items, r.total) for r in found.collect()) == [(0, [3, 7, 7, None], 2), (1, [3, 7, 7, None], 2)]


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert mark_leaks(documents([]), nothing).count() == 0
    assert [r.leaked_items for r in mark_leaks(documents([(1, "a text")]), nothing).collect()] == [[]]


def test_scripts_without_spaces_and_the_check_before_the_search(spark, documents):
    chinese = "小明有五个苹果,妈妈又给了他三个苹果,弟弟吃了一个苹果,请问,小明现在一共有几个苹果,他还能分给朋友几个苹果?"
    items = [(1, chinese), (2, QUESTIONS[1][1]), (3, "a+b=c,then b+d=e,so what is a/d if c/e=f and b=g?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    draw = random.Random(12)
    words = sorted({w for _, t in items for w in t.split()})
    texts = [chinese, f"今天天气很好。{chinese}我们去公园。", "今天天气很好,我们去公园,然后回家,吃饭,睡觉,看书", items[2][1].replace(" ", "\n"), items[1][1].replace(" ", "  ")]
    for _ in range(200):
        own = draw.choice(items)[1].split()
        cut = draw.randrange(len(own))
        texts.append(" ".join([*draw.choices(words, k=draw.randint(0, 30)), *own[cut // 4 :], *draw.choices(words, k=5)]))
    got = {r.doc_id: (r.leaked_items, r.leak_score) for r in mark_leaks(documents(list(enumerate(texts))), benchmark).collect()}
    assert got == {i: plain_leaks(items, t) for i, t in enumerate(texts)}
    assert [got[i][0] for i in range(5)] == [[1], [1], [], [3], [2]]


def test_words_that_no_item_has_end_a_stretch_between_names():
    item = "Yesterday the baker gave Anna seven warm loaves and asked Bob to carry them over the old bridge before noon"
    places, needed = templates.Stretches().of_item(item, 5, 0.8)
    bits = np.zeros(1 << templates.PAIR_BITS, dtype=bool)
    bits[places] = True
    known = templates.Filter(np.packbits(bits, bitorder="little").tobytes(), b"", needed, frozenset({templates.NAME}))
    stretches = templates.Stretches(known)
    assert stretches.possible("So it began. " + item.replace("Anna", "Clara").replace("Bob", "Dirk"))
    assert not stretches.possible("Anna meets Bob near Clara beside Dirk under Emil behind Fritz " * 5)

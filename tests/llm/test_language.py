"""Languages of made-up words: held-out accuracy and defined odd cases."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from vendorlens.llm.language import identify_language, train

# Invented languages: each builds its words from its own syllables.
SYLLABLES = {"aa": ["ka", "ro", "mi", "tu", "la"], "bb": ["sch", "ein", "ung", "er", "la"], "cc": ["é", "eau", "oi", "la", "tu"]}


def sentence(draw, lang, n):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(n)).capitalize() + "."


def test_unseen_documents_and_words(documents):
    draw = random.Random(1)
    rows = [(i, sentence(draw, lang, 30), lang) for i, lang in enumerate(random.Random(2).choices(list(SYLLABLES), k=300))]
    model = train(documents(rows), docs_per_language=60)
    new = [(i, sentence(draw, lang, 12), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    out = identify_language(documents(new), model).collect()
    assert sum(r.lang_pred == r.lang for r in out) >= 0.95 * len(new)
    assert all(0 < r.score <= 1 for r in out)


def test_odd_rows(documents):
    draw = random.Random(4)
    model = train(documents([(i, sentence(draw, "aa", 20), "aa") for i in range(20)] + [(90, None, "bb"), (91, "x", None)]))
    assert model.languages == ["aa"]
    docs = documents([(1, None), (2, ""), (3, "12 ² !?"), (4, "karo"), (4, "karo"), (5, "karo mitu " * 100_000), (6, "中文")])
    out = identify_language(docs.withColumn("Score", F.lit("old")), model)
    assert out.columns[-2:] == ["lang_pred", "score"] and len(out.columns) == 7
    assert [(r.doc_id, r.lang_pred) for r in out.orderBy("doc_id").collect()] == [
        (1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa"), (5, "aa"), (6, "aa")]


def test_nothing_to_learn_from(documents):
    model = train(documents([]))
    assert [r.lang_pred for r in identify_language(documents([(1, "some words")]), model).collect()] == ["und"]
    assert identify_language(documents([]), model).count() == 0


def test_documents_stay_without_languages_to_learn_from(spark, documents):
    docs = documents([(1, "a text"), (2, None), (3, "12 !"), (4, "ñ")])
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 4]

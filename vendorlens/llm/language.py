"""Language identification by word-first backoff.

A document's words are looked up in per-language word frequencies.  A word
the model has never seen is scored by its longest known character n-grams,
falling back to shorter ones.  The language with the largest summed log
frequency wins.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.tasks import add_columns

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
#: Marks an n-gram entry, and the start and end of a word inside one.
GRAM, EDGE = "\x00", " "
#: Tokens whose scores a task remembers at a time.
REMEMBERED = 300_000


def words_of(text: str) -> list[str]:
    return WORD.findall(unicodedata.normalize("NFC", text).lower())


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def grams_of(word: str, size: int) -> list[str]:
    padded = f"{EDGE}{word}{EDGE}"
    return [GRAM + padded[i : i + size] for i in range(len(padded) - size + 1)]


class LanguageModel:
    """Log frequencies per language of words and character n-grams.

    ``entries`` are words, and n-grams after ``GRAM``; ``counts`` has a row for
    each with its count in each of ``languages``.
    """

    def __init__(self, languages: list[str], entries: list[str], counts: np.ndarray, longest: int):
        self.languages, self.longest = languages, longest
        self.index = {entry: i for i, entry in enumerate(entries)}
        is_gram = np.array([e.startswith(GRAM) for e in entries], dtype=bool)
        self.logs = np.zeros_like(counts)
        for kind in (is_gram, ~is_gram):
            if kind.any():
                part = counts[kind] + 0.5
                self.logs[kind] = np.log(part / part.sum(axis=0))

    def backed_off(self, word: str) -> list[int]:
        """Rows of the word's longest n-grams that are known."""
        for size in range(self.longest, 0, -1):
            if known := [row for g in grams_of(word, size) if (row := self.index.get(g)) is not None]:
                return known
        return []

    def scores(self, tokens: list[str]) -> np.ndarray:
        """Log frequencies per language of stretches without spaces: the sum
        over their words, each known or the mean of its n-grams."""
        rows, shares, owners = [], [], []
        for i, token in enumerate(tokens):
            for word in words_of(token):
                row = self.index.get(word)
                used = self.backed_off(word) if row is None else [row]
                rows += used
                shares += [1 / len(used)] * len(used) if used else []
                owners += [i] * len(used)
        return np.stack([
            np.bincount(owners, self.logs[rows, k] * shares, len(tokens)) if rows else np.zeros(len(tokens))
            for k in range(len(self.languages))
        ], axis=1)

    def predictor(self):
        """A function from a text to (language, score); it remembers the
        scores of up to ``REMEMBERED`` tokens between calls."""
        table = np.zeros((REMEMBERED, len(self.languages)))
        seen: dict[str, int] = {}

        def predict(text: str | None) -> tuple[str, float]:
            if text is None or not self.languages or not has_letter(text):
                return UNKNOWN, 0.0
            total = np.zeros(len(self.languages))
            tokens = text.split()
            for i in range(0, len(tokens), REMEMBERED // 2):
                part = tokens[i : i + REMEMBERED // 2]
                rows = list(map(seen.get, part))
                if None in rows:
                    new = list({t for t, row in zip(part, rows) if row is None})
                    if len(seen) + len(new) > REMEMBERED:
                        seen.clear()
                        new = list(set(part))
                    table[len(seen) : len(seen) + len(new)] = self.scores(new)
                    seen.update(zip(new, range(len(seen), len(seen) + len(new))))
                    rows = list(map(seen.get, part))
                total += table[rows].sum(axis=0)
            best = int(total.argmax())
            return self.languages[best], float(1 / np.exp(total - total[best]).sum())

        return predict


def train(
    labelled: DataFrame,
    docs_per_language: int = 300,
    longest: int = 4,
    min_count: int = 2,
    max_entries: int = 300_000,
) -> LanguageModel:
    """Fit a model on (doc_id, text, lang) rows.

    About ``docs_per_language`` documents of each language are read, chosen by
    a hash of their id, so the model's size does not follow the input's.  It
    keeps the ``max_entries`` most frequent words and n-grams seen at least
    ``min_count`` times.  Rows without text or language are left out; without
    any row the model knows no language and answers ``und``.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [], np.zeros((0, 0)), longest)
    grain = 1 << 30
    share = F.create_map(
        *[F.lit(x) for k in languages for x in (k, int(min(1, docs_per_language / sizes[k]) * grain))]
    )
    drawn = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(grain)) < share[F.col("lang")]
    sample = rows.where(drawn).select("lang", "text")

    def count(batches):
        for batch in batches:
            found: dict[str, Counter] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                into = found.setdefault(lang, Counter())
                for word, n in Counter(words_of(text)).items():
                    into[word] += n
                    for size in range(1, longest + 1):
                        for gram in grams_of(word, size):
                            into[gram] += n
            flat = [(lang, entry, n) for lang, c in found.items() for entry, n in c.items()]
            columns = list(zip(*flat)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())],
                names=["lang", "entry", "n"],
            )

    per_language = [F.sum(F.when(F.col("lang") == k, F.col("n")).otherwise(0)).alias(f"n{i}") for i, k in enumerate(languages)]
    entries = (
        sample.mapInArrow(count, "lang string, entry string, n long")
        .groupBy("entry")
        .agg(F.sum("n").alias("n"), *per_language)
        .where(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "entry")
        .limit(max_entries)
        .toPandas()
    )
    return LanguageModel(languages, list(entries["entry"]), entries.iloc[:, 2:].to_numpy(np.float64), longest)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from ``text`` alone.

    A null text, or one without any letter, gets ``und`` and score 0.  A text
    of unknown letters only gets the model's first language with an even
    score.  Equal texts get equal answers; repeated rows stay.
    """

    made = []

    def compute(text: pa.Array) -> list[pa.Array]:
        if not made:  # once a task
            made.append(model.predictor())
        answers = [made[0](x) for x in text.to_pylist()]
        return [pa.array([a[0] for a in answers], pa.string()), pa.array([a[1] for a in answers], pa.float64())]

    return add_columns(docs, ["text"], {"lang_pred": "string", "score": "double"}, compute)

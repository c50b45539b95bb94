"""Secrets in texts: fixed patterns, and a linear-chain conditional random
field that tags all tokens.

Tokens are tagged as the begin of a secret, inside one, or outside.  The field
sees a token's shape, its neighbouring words and features of the whole file.
It is fitted on a bounded sample of places that the fixed patterns label, and
then finds secrets that no pattern describes, whatever their length and
characters.  A secret holds no white space.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.tasks import Scratch, add_columns

#: Fixed patterns by kind, in the order in which they are listed, with the
#: group whose length counts and its least length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KEYWORDS = ("passw", "secret", "token", "key")
FIELD = "field"

DIGIT = re.compile(r"[0-9]")
BODY = re.compile(r"[A-Za-z0-9+/_.=-]*")
BODY_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")
#: A token with the white space before it, so that the tokens of a text without
#: white space at its end add up to the text.
TOKEN = re.compile(r"\s*(?:[A-Za-z0-9]+|[^\sA-Za-z0-9])")
#: What follows such a mark may look like a secret.
MARK = re.compile(r"[:=]")
#: Least length of the strings that are looked for as examples, length from which
#: a token counts as any long one in its neighbours' features, characters of
#: context before an example, and most tokens in one.
SHORTEST, LONG, CONTEXT, CHAIN = 12, 12, 40, 40
KEPT_TOKENS = 500_000
BEGIN, INSIDE, OUTSIDE = 0, 1, 2


def _matches(text: str) -> list[tuple[int, int, int, int, str]]:
    """(start, rank, end, start of the secret itself, kind) of the fixed patterns'
    matches, leftmost and without overlap within a kind."""
    low = text.lower()
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if kind == "assign" and not any(k in low for k in KEYWORDS):
            continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), rank, m.end(), m.start(group), kind))
    return sorted(found)


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns' matches."""
    return [(start, end, kind) for start, _, end, _, kind in _matches(text)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Strings of at least ``SHORTEST`` characters that hold a digit, as examples."""
    found, upto = [], 0
    for m in DIGIT.finditer(text):
        if m.start() < upto:
            continue
        start = m.start()
        while start > upto and text[start - 1] in BODY_CHARS:
            start -= 1
        upto = BODY.match(text, m.start()).end()
        if upto - start >= SHORTEST:
            found.append((start, upto))
    return found


def _shape(token: str) -> list[str]:
    size = len(token)
    counts = Counter(token)
    entropy = -sum(n / size * math.log2(n / size) for n in counts.values())
    kinds = "".join(
        k for k, some in (
            ("d", any(c.isdigit() for c in token)), ("u", any(c.isupper() for c in token)), ("l", any(c.islower() for c in token))
        ) if some
    ) or token[:1]
    return [f"shape {kinds}", f"size {min(size, 40) // 4}", f"shape {kinds} size {min(size, 40) // 8}", f"entropy {int(2 * entropy)}"]


def _file_features(text: str) -> list[str]:
    marks = sum(text.count(c) for c in "{}=;")
    return [f"code {marks * 50 > len(text)}", f"keywords {any(k in text.lower() for k in KEYWORDS)}"]


def _own_features(token: str) -> list[str]:
    word = token.lstrip()
    spaced = len(word) < len(token)
    shape = _shape(word)
    return [*shape, f"spaced {spaced} {shape[0]}"]


def _before_features(token: str) -> list[str]:
    """What a token tells about each of the four after it."""
    word = token.lstrip().lower()
    return [f"before {word if len(word) < LONG else '#'}", f"before start {word[:4]}"]


def _next_features(token: str) -> list[str]:
    """What a token tells about the one before it."""
    word = token.lstrip().lower()
    return [f"next {' ' * token[0].isspace()}{word if len(word) < LONG else '#'}"]


def chain_features(tokens: list[str], of_file: list[str]) -> list[list[str]]:
    before = [_before_features(t) for t in tokens]
    return [
        _own_features(t) + of_file + sum(before[max(0, i - 4) : i], []) + sum(map(_next_features, tokens[i + 1 : i + 2]), [])
        for i, t in enumerate(tokens)
    ]


class Field:
    """A linear-chain conditional random field over three tags."""

    def __init__(self, index: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.index, self.weights, self.moves = index, weights, moves

    def decode(self, gains: np.ndarray) -> list[int]:
        """The best tags for tokens between two outside ones, by the Viterbi algorithm."""
        best, back = np.array([-np.inf, -np.inf, 0.0]), []
        for row in gains:
            ways = best[:, None] + self.moves
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + [*row, 0.0]
        tags = [int((best + self.moves[:, OUTSIDE]).argmax())]
        for step in reversed(back[1:]):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


class Tagger(dict):
    """Applies a field to texts; holds a number for each token met, which is its
    row in a table of what the token adds to its own tags and its neighbours'."""

    def __init__(self, field: Field):
        super().__init__()
        self.field, self.new, self.table = field, [], np.zeros((0, 6))
        worth = (field.weights[:, :OUTSIDE] - field.weights[:, OUTSIDE:]).tolist()
        self.worth = {name: worth[row] for name, row in field.index.items()}
        over = field.moves - field.moves[OUTSIDE, OUTSIDE]
        self.enter, self.leave = over[:, :OUTSIDE].max(axis=0), over[:OUTSIDE, OUTSIDE].max()

    def gain(self, names: list[str]) -> list[float]:
        """What features add to the begin and inside tags over the outside tag."""
        begin = inside = 0.0
        for name in names:
            if name in self.worth:
                more = self.worth[name]
                begin += more[0]
                inside += more[1]
        return [begin, inside]

    def __missing__(self, token: str) -> int:
        gain = self.gain
        row = gain(_own_features(token)) + gain(_before_features(token)) + gain(_next_features(token))
        if token[0].isspace():
            row[INSIDE] = -np.inf
        self.new.append(row)
        code = self[token] = len(self)
        return code

    def gains(self, tokens: list[str], of_file: list[str]) -> np.ndarray:
        if len(self) > KEPT_TOKENS:
            self.clear()
            self.table = np.zeros((0, 6))
        codes = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        if self.new:
            # Rows beyond the tokens met are room for later ones.
            if len(self) > len(self.table):
                self.table = np.concatenate([self.table, np.zeros((len(self), 6))])
            self.table[len(self) - len(self.new) : len(self)] = self.new
            self.new = []
        rows = self.table[codes]
        gains = rows[:, :2] + self.gain(of_file)
        for back in range(1, 5):
            gains[back:] += rows[:-back, 2:4]
        gains[:-1] += rows[1:, 4:]
        return gains

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Secrets under the best tags of all tokens.

        Tokens between outside ones are only tagged otherwise if that gains
        something in sum.  An upper bound of the sum, for the best stretch
        around each token, leaves few tokens to decode.
        """
        tokens = TOKEN.findall(text.rstrip())
        if not tokens or not self.field.index:
            return []
        gains = self.gains(tokens, _file_features(text))
        most = (gains + self.enter).max(axis=1)
        sums = np.concatenate([[0.0], np.cumsum(most)])
        upto = sums[1:] - np.minimum.accumulate(sums[:-1])
        onward = np.maximum.accumulate(sums[:0:-1])[::-1] - sums[:-1]
        may = np.flatnonzero(upto + onward - most + self.leave >= -1e-6)
        if not len(may):
            return []
        ends, found = list(accumulate(map(len, tokens))), []
        for part in np.split(may, np.flatnonzero(np.diff(may) > 1) + 1):
            for i, tag in zip(part.tolist(), self.field.decode(gains[part])):
                if tag == BEGIN:
                    found.append((ends[i] - len(tokens[i].lstrip()), ends[i]))
                elif tag == INSIDE:
                    found[-1] = (found[-1][0], ends[i])
        return found


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    top = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def fit(chains: list[tuple[list[list[str]], list[bool], list[int]]], rounds: int = 60, rate: float = 0.3, decay: float = 0.02) -> Field:
    """Maximise the tags' conditional likelihood by AdaGrad steps over all chains,
    each given as its tokens' features, whether white space precedes them, and tags."""
    index: dict[str, int] = {}
    for features, _, _ in chains:
        for names in features:
            for n in names:
                index.setdefault(n, len(index))
    forbidden = np.zeros((3, 3))
    forbidden[OUTSIDE, INSIDE] = -np.inf
    field = Field(index, np.zeros((len(index) + 1, 3)), forbidden.copy())
    if not chains:
        field.weights[:] = 0.0
        field.moves[:, :OUTSIDE] = -np.inf
        return field
    n, longest = len(chains), max(len(c[0]) for c in chains)
    most = max(len(names) for c in chains for names in c[0])
    rows = np.full((n, longest, most), len(index))
    shut = np.ones((n, longest, 3), dtype=bool)
    shut[:, :, OUTSIDE] = False
    tags = np.full((n, longest), OUTSIDE)
    for i, (features, spaced, gold) in enumerate(chains):
        for t, names in enumerate(features):
            rows[i, t, : len(names)] = [index[x] for x in names]
        shut[i, : len(gold), BEGIN], shut[i, : len(gold), INSIDE], tags[i, : len(gold)] = False, spaced, gold
    gold = np.eye(3)[tags]
    gold_moves = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
    sums = [np.full_like(field.weights, 1e-6), np.full((3, 3), 1e-6)]
    for _ in range(rounds):
        scores = field.weights[rows].sum(axis=2)
        scores[shut] = -np.inf
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + [0, -np.inf, 0]
        for t in range(1, longest):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + field.moves, 1) + scores[:, t]
        for t in range(longest - 2, -1, -1):
            behind[:, t] = _log_sum(field.moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        whole = _log_sum(ahead[:, -1], 1)
        share = np.exp(ahead + behind - whole[:, None, None])
        pairs = np.exp(
            ahead[:, :-1, :, None] + field.moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - whole[:, None, None, None]
        ).sum(axis=(0, 1))
        slope = np.zeros_like(field.weights)
        np.add.at(slope, rows.reshape(-1), np.repeat((gold - share).reshape(-1, 3), most, axis=0))
        slope -= decay * field.weights
        slope[-1] = 0  # padding
        for target, step, total in ((field.weights, slope, sums[0]), (field.moves, gold_moves - pairs, sums[1])):
            step = np.where(np.isfinite(step), step, 0)
            total += step**2
            target += rate * step / np.sqrt(total)
    return field


def _examples(text: str | None) -> list[dict]:
    """Pieces of a text with the tags that the fixed patterns give them: around
    their matches (kind 0), around other strings that may look like secrets
    (kind 1), and one from anywhere (kind 2)."""
    text = (text or "").rstrip()
    if not text:
        return []
    held: list[tuple[int, int]] = []
    for start, end in sorted((start, end) for _, _, end, start, _ in _matches(text)):
        if held and start < held[-1][1]:
            start, end = held[-1][0], max(end, held.pop()[1])
        held.append((start, end))

    def owner(start: int, end: int) -> tuple[int, int] | None:
        i = bisect_right(held, start, key=lambda h: h[0]) - 1
        return held[i] if i >= 0 and end <= held[i][1] else None

    draw = zlib.crc32(text[:1000].encode("utf-8", "replace"))
    marks = [m.end() for m in MARK.finditer(text)]
    likely = [a for a, _ in candidates(text)] + ([marks[draw % len(marks)]] if marks else [])
    places = [(a, 0) for a, _ in held] + [(a, 1) for a in likely if not owner(a, a + 1)] + [(draw % len(text), 2)]
    of_file, made = _file_features(text), []
    for place, kind in places:
        at = max(0, place - CONTEXT)
        tokens, tags, last = [], [], None
        for m in TOKEN.finditer(text, at):
            if len(tokens) == CHAIN:
                break
            a = m.end() - len(m.group().lstrip())
            of = owner(a, m.end())
            tokens.append(m.group())
            tags.append(OUTSIDE if of is None else INSIDE if of == last else BEGIN)
            last = of
        made.append({"kind": kind, "tokens": tokens, "tags": tags, "of_file": of_file})
    return made


def train(docs: DataFrame, max_examples: int = 2000) -> Field:
    """Fit a field on up to ``max_examples`` pieces of ``docs``, drawn by hash:
    half of them around matches of the fixed patterns, a quarter around other
    strings that may look like secrets, and a quarter from anywhere, as far as
    there are so many.  Without any match the field finds nothing."""

    def compute(text: pa.Array) -> list[pa.Array]:
        kind = pa.struct([
            ("kind", pa.int32()), ("tokens", pa.list_(pa.string())), ("tags", pa.list_(pa.int32())), ("of_file", pa.list_(pa.string()))
        ])
        return [pa.array([_examples(t) for t in text.to_pylist()], pa.list_(kind))]

    examples = {"examples": "array<struct<kind:int,tokens:array<string>,tags:array<int>,of_file:array<string>>>"}
    found = add_columns(docs.select("text"), ["text"], examples, compute)
    found = Scratch(docs.sparkSession).store(found.select(F.inline("examples")).distinct())
    order = F.xxhash64("tokens", "tags", "of_file")
    half = max_examples // 2
    rows = [
        r for kind, most in enumerate((half, half // 2, half // 2))
        for r in found.where(F.col("kind") == kind).orderBy(order).limit(most).collect()
    ]
    if not any(r["kind"] == 0 for r in rows):
        return fit([])
    return fit([(chain_features(r["tokens"], r["of_file"]), [t[0].isspace() for t in r["tokens"]], r["tags"]) for r in rows])


def scan_secrets(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with ``secrets``: (start, end, kind) of each secret, in code
    points, by start and kind.

    The fixed patterns' matches always stay; the field adds those of its spans
    (kind ``field``) that no fixed match covers.  Null and empty texts hold
    none; equal texts get equal answers.
    """
    kinds = [*PATTERNS, FIELD]

    def secrets(tagger: Tagger, text: str | None) -> list[dict]:
        fixed = fixed_spans(text or "")
        more = [
            (a, b, FIELD) for a, b in tagger.spans(text or "") if not any(s <= a and b <= e for s, e, _ in fixed)
        ]
        found = sorted(fixed + more, key=lambda x: (x[0], kinds.index(x[2])))
        return [{"start": s, "end": e, "kind": k} for s, e, k in found]

    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    made: list[Tagger] = []

    def compute(text: pa.Array) -> list[pa.Array]:
        if not made:  # once a task
            made.append(Tagger(field))
        return [pa.array([secrets(made[0], t) for t in text.to_pylist()], pa.list_(span))]

    return add_columns(docs, ["text"], {"secrets": "array<struct<start:bigint,end:bigint,kind:string>>"}, compute)

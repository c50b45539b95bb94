"""Benchmark questions inside documents, also with other numbers and names.

Texts become templates: numbers, the units after them and names turn into
typed placeholders.  A capital at the start of a sentence may belong to a name
or to any other word, so such words are read both ways.  Windows of five template
tokens are hashed, and the windows of documents joined with those of the
benchmark.  Where windows match, the values that fill the placeholders are
compared: a re-parameterised question replaces each value by one other value
throughout.

Documents first pass a filter of fixed size, two bitmaps of the benchmark's words
with their pairs and of its windows, so that only what can match is joined.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorlens.llm.tasks import Scratch, add_columns, without

TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[%$€£]|[.!?\n]")
STOPS = frozenset(".!?\n")
#: Units of measure that count as such after a number.
UNITS = frozenset(
    "% $ € £ mg g kg t lb lbs oz mm cm m km ft in mi ml cl l s sec min h hr hrs "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch inches "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres "
    "dollar dollars euro euros cent cents percent degrees".split()
)
NUMBER, UNIT, NAME, FIRST_WORD = 1, 2, 3, 4
#: Flags of a token beside its word number.
IS_STOP, IS_NUMBER, IS_UNIT, IS_CAPITAL, FLAGS = 1, 2, 4, 8, 4
KEPT_TOKENS = 500_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bits that tell a position in the bitmap of words and word pairs, and in that of windows.
PAIR_BITS, WINDOW_BITS = 24, 26
#: Values that fill the placeholders of an item's windows, by window start: (in the item, in the text).
Run = dict[int, list[tuple[str, str]]]


def word_number(low: str, bits: int) -> int:
    """A number of at most ``bits`` bits for a lower-case word."""
    return xxhash.xxh3_64_intdigest(low.encode()) & (1 << bits) - 1


class Tokens(dict):
    """Code of each raw token: the number of its word and flags."""

    def __missing__(self, token: str) -> int:
        if len(self) > KEPT_TOKENS:
            self.clear()
        low = token.lower()
        flags = (
            IS_STOP * (token in STOPS)
            | IS_NUMBER * token[0].isdigit()
            | IS_UNIT * (low in UNITS)
            | IS_CAPITAL * token[0].isupper()
        )
        code = self[token] = (word_number(low, 58) | FIRST_WORD) << FLAGS | flags
        return code

    def read(self, text: str) -> tuple[list[str], np.ndarray]:
        """Raw tokens without sentence marks, and three rows of symbols for
        them: names stay words, those inside a sentence are placeholders, and
        all capitalised words are."""
        raw = TOKEN.findall(text)
        codes = np.fromiter(map(self.__getitem__, raw), np.int64, len(raw))
        stop = codes & IS_STOP > 0
        starts = np.ones(len(raw), dtype=bool)
        starts[1:] = stop[:-1]
        number = codes & IS_NUMBER > 0
        after_number = np.zeros(len(raw), dtype=bool)
        after_number[1:] = number[:-1]
        plain = codes >> FLAGS
        plain[(codes & IS_UNIT > 0) & after_number] = UNIT
        plain[number] = NUMBER
        capital = (codes & IS_CAPITAL > 0) & (plain != UNIT)
        readings = np.stack([plain, np.where(capital & ~starts, NAME, plain), np.where(capital, NAME, plain)])
        if stop.any():
            keep = ~stop
            return [t for t, k in zip(raw, keep.tolist()) if k], readings[:, keep]
        return raw, readings


def window_hashes(readings: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows that hold a plain word, in each reading
    that differs from the one before."""
    n = readings.shape[1] - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[size:] - sums[:-size]

    starts, found = [], []
    for i, symbols in enumerate(readings):
        wanted = count(symbols >= FIRST_WORD) > 0
        if i:
            wanted &= count(symbols != readings[i - 1]) > 0
        at = np.flatnonzero(wanted)
        hashes = np.zeros(len(at), np.uint64)
        for j in range(size):
            hashes = (hashes ^ symbols[at + j].astype(np.uint64)) * FACTOR
            hashes ^= hashes >> np.uint64(29)
        starts.append(at)
        found.append(hashes)
    return np.concatenate(starts), np.concatenate(found)


def consistent_windows(runs: dict[int, Run], total: int, window: int, threshold: float) -> int:
    """Most windows of an item whose values follow one replacement for each.

    ``runs`` has the matching windows by their distance from their places in
    the item.  Each run long enough to be the longest of a leak chooses values
    of its own; the other runs may then add windows that agree with them, so
    that a question with something put in between is still whole.
    """
    places: dict[int, list[int]] = defaultdict(list)
    for d, run in runs.items():
        for q in run:
            places[q].append(d)
    breaks = int((1 - threshold) * total / max(1, window - 1))
    least = threshold * total / (breaks + 1)
    most = 0
    for i, shift in enumerate(sorted(runs, key=lambda d: (-len(runs[d]), d))):
        if most == len(places) or i and len(runs[shift]) < least:
            break
        chosen, met = _agreeing(runs[shift], {})
        rest: dict[int, Run] = defaultdict(dict)
        for q in places.keys() - met:
            for d in places[q]:
                if all(chosen.get(m, t) == t for m, t in runs[d][q]):
                    rest[d][q] = runs[d][q]
        for d in sorted(rest, key=lambda d: (-len(rest[d]), abs(d - shift), d)):
            chosen, more = _agreeing({q: values for q, values in rest[d].items() if q not in met}, chosen)
            met |= more
        most = max(most, len(met))
    return most


def _agreeing(run: Run, chosen: dict[str, str]) -> tuple[dict[str, str], set[int]]:
    """``chosen`` with the most frequent value for each further slot value of
    the run, and the windows that agree with all of them."""
    votes: dict[str, Counter] = defaultdict(Counter)
    for values in run.values():
        if all(chosen.get(m, t) == t for m, t in values):
            for mine, theirs in values:
                votes[mine][theirs] += 1
    chosen = {m: min(count, key=lambda v: (-count[v], v != m, v)) for m, count in votes.items()} | chosen
    return chosen, {q for q, values in run.items() if all(chosen.get(m) == t for m, t in values)}


@dataclass
class Filter:
    """What a text must have to hold a leak: bitmaps of the benchmark's words and
    pairs of neighbouring words and of its windows, the shortest stretch that a leak
    leaves, and the kinds of placeholders in use."""

    pairs: bytes
    windows: bytes
    needed: int
    kinds: frozenset[int]


class Stretches(dict):
    """Tells quickly whether a text can hold a leak at all.

    A leak leaves an unbroken part of its item, so the text has a stretch in
    which all neighbouring tokens are neighbours in some item too.  Tokens
    that may fill a placeholder, or hold more than one word, go with any
    neighbour that is a word of some item.  A stretch is as long as the words that it holds, so scripts
    without spaces, whose sentences are one token here, are not passed over.
    """

    #: Flags beside a word number: goes with any neighbour; does so after a number.
    ANY, MAYBE = 1, 2
    #: Places of the number of words in a token, and of the word number, beside the flags.
    LENGTH, WORD = 2, 24
    MARKS = ".,;:!?\"'()[]"

    def __init__(self, known: Filter | None = None):
        self.slots = known.kinds if known else frozenset()
        if known:
            self.needed = known.needed
            self.known = np.unpackbits(np.frombuffer(known.pairs, np.uint8), bitorder="little").view(bool)

    def _number(self, low: str) -> int:
        return word_number(low, 38) | 1

    def _code(self, token: str) -> int:
        bare = token.strip(self.MARKS)
        if not bare.isalpha():
            parts = [t for t in TOKEN.findall(token) if t not in STOPS]
            if len(parts) != 1:
                return len(parts) << self.LENGTH | self.ANY
            bare = parts[0]
            if bare[0].isdigit():
                return 1 << self.LENGTH | self.ANY * (NUMBER in self.slots)
        low = bare.lower()
        name = NAME in self.slots and bare[0].isupper()
        return self._number(low) << self.WORD | 1 << self.LENGTH | self.ANY * name | self.MAYBE * (low in UNITS)

    def __missing__(self, token: str) -> int:
        if len(self) > KEPT_TOKENS:
            self.clear()
        code = self[token] = self._code(token)
        return code

    def _read(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers, which tokens go with any neighbour, and how many words each holds."""
        codes = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        free = codes & self.ANY > 0
        free[1:] |= (codes[1:] & self.MAYBE > 0) & free[:-1]
        return codes >> self.WORD, free, (codes & (1 << self.WORD) - 1) >> self.LENGTH

    def _places(self, words: np.ndarray, following: np.ndarray | int = 0) -> np.ndarray:
        """Places in the bitmap of single words, or of words with the one that follows."""
        mixed = words * 0x9E3779B1 + following * 0x85EBCA77
        return (mixed ^ mixed >> 15) & ((1 << PAIR_BITS) - 1)

    def of_item(self, text: str, window: int, threshold: float) -> tuple[list[int], int]:
        """Places of the item's words and word pairs in the bitmap, and the words of the
        shortest stretch that a leak of it leaves."""
        codes, _, lengths = self._read(text.split())
        n = int(lengths.sum())
        breaks = int((1 - threshold) * n / max(1, window - 1))
        words = np.array([self._number(t.lower()) for t in TOKEN.findall(text)], np.int64)
        places = np.concatenate([self._places(words), self._places(codes[:-1], codes[1:])])
        return places.tolist(), int(threshold * n / (breaks + 1)) - 1

    def possible(self, text: str) -> bool:
        codes, free, lengths = self._read(text.split())
        if lengths.sum() <= self.needed:
            return False
        fits = free | self.known[self._places(codes)] & (codes > 0)
        met = self.known[self._places(codes[:-1], codes[1:])] | free[:-1] | free[1:]
        met &= fits[:-1] & fits[1:]
        starts = np.concatenate([[0], np.flatnonzero(~met) + 1])
        return int(np.add.reduceat(lengths, starts).max()) > self.needed


WINDOWS = "array<struct<hash:bigint,at:int,words:array<string>>>"


def _windows_of(raw: list[str], at: np.ndarray, hashes: np.ndarray, size: int) -> list[dict]:
    return [
        {"hash": h, "at": i, "words": [t.lower() for t in raw[i : i + size]]}
        for i, h in zip(at.tolist(), hashes.view(np.int64).tolist())
    ]


def template_items(benchmark: DataFrame, threshold: float, window: int) -> DataFrame:
    """One row for each benchmark row: its number of windows (``total``), the windows,
    which of its tokens are placeholders, and what the filter needs of it."""
    fields = {
        "total": "int", "windows": WINDOWS, "slots": "array<boolean>", "kinds": "array<int>", "pairs": "array<int>", "needed": "int",
    }
    added = T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in fields.items()))

    def compute(text: pa.Array) -> list[pa.Array]:
        tokens, stretches, rows = Tokens(), Stretches(), []
        for t in text.to_pylist():
            raw, readings = tokens.read(t or "")
            at, hashes = window_hashes(readings, window)
            template = readings[-1]
            slots = template < FIRST_WORD
            pairs, needed = stretches.of_item(t or "", window, threshold)
            rows.append((
                len(set(at.tolist())), _windows_of(raw, at, hashes, window), slots.tolist(), sorted(set(template[slots].tolist())), pairs, needed,
            ))
        return [pa.array([r[i] for r in rows], _arrow(f.dataType)) for i, f in enumerate(added)]

    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    return add_columns(items, ["text"], fields, compute).drop("text").withColumn("item", F.monotonically_increasing_id())


def _arrow(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow(f.dataType)) for f in kind])
    return {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string()}[kind.simpleString()]


def _bitmap(places: DataFrame, place: Column, bits: int) -> bytes:
    """A bitmap with the given places set: 2**bits bits, whatever the number of rows."""
    found = (
        places.select((place + 1).cast("long").alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("part"))
    )
    whole = bytearray(1 << bits - 3)
    for row in found.toLocalIterator():
        start = (row["bucket"] - 1) * len(row["part"])
        whole[start : start + len(row["part"])] = row["part"]
    return bytes(whole)


def _filter_for(items: DataFrame) -> Filter:
    able = items.where(F.col("total") > 0)
    pairs = _bitmap(able.select(F.explode("pairs").alias("pair")), F.col("pair"), PAIR_BITS)
    top = F.shiftrightunsigned("hash", 64 - WINDOW_BITS)
    windows = _bitmap(able.select(F.explode("windows.hash").alias("hash")), top, WINDOW_BITS)
    needed = able.where(F.col("needed") > 0).agg(F.min("needed")).first()[0]
    kinds = able.select(F.explode("kinds").alias("kind")).distinct().collect()  # three at most
    return Filter(pairs, windows, max(2, needed or 2), frozenset(r["kind"] for r in kinds))


def _suspects(docs: DataFrame, known: Filter, window: int) -> DataFrame:
    """The rows of ``docs`` that may hold a leak, with those of their windows
    that some item may have (``_windows``)."""
    at = docs.columns.index("text")
    schema = T.StructType([*docs.schema, *T.StructType.fromDDL(f"_windows {WINDOWS}")])

    def run(batches):
        tokens, stretches = Tokens(), Stretches(known)
        bits = np.frombuffer(known.windows, np.uint8)
        for batch in batches:
            kept, found = [], []
            for i, text in enumerate(batch.column(at).to_pylist()):
                if text and stretches.possible(text):
                    raw, readings = tokens.read(text)
                    starts, hashes = window_hashes(readings, window)
                    top = hashes >> np.uint64(64 - WINDOW_BITS)
                    met = (bits[top >> np.uint64(3)] >> (top & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    if met.any():
                        kept.append(i)
                        found.append(_windows_of(raw, starts[met], hashes[met], window))
            if kept:
                rows = batch.take(pa.array(kept))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, _arrow(schema["_windows"].dataType))], names=schema.names)

    return docs.mapInArrow(run, schema)


def _candidates(met: DataFrame, windows: DataFrame, threshold: float) -> DataFrame:
    """(_row, item) pairs that share one of the item's rarest windows.

    A leak lacks at most a part of its item's windows, so it has one of any
    few more than that part; windows that many items have need no join.
    """
    held = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    places = windows.join(held, "hash").groupBy("item", "total", "at").agg(F.max("n").alias("n"), F.collect_set("hash").alias("hashes"))
    rarest = Window.partitionBy("item").orderBy("n", "at")
    lacking = F.col("total") - F.ceil(F.col("total") * threshold)
    rare = places.withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= lacking + 1)
    keys = rare.select("item", F.explode("hashes").alias("hash")).distinct()
    return met.select("_row", "hash").distinct().join(keys, "hash").select("_row", "item").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, window: int = 5) -> DataFrame:
    """The rows of ``docs`` that hold benchmark items, with ``leaked_items`` (sorted
    ``item_id`` values) and ``leak_score`` (largest share of an item's windows found).

    An item is found where at least ``threshold`` of its windows stand in the
    text with consistent values.  Null and empty texts leak nothing.  An item
    needs ``window`` tokens, with a plain word among them, to be found.  Items
    that repeat are all named, those without an id as null.  Repeated
    documents are judged each.
    """
    scratch = Scratch(docs.sparkSession)
    items = scratch.store(template_items(benchmark, threshold, window))
    docs = without(docs, "leaked_items", "leak_score")
    suspects = scratch.store(_suspects(docs, _filter_for(items), window).withColumn("_row", F.monotonically_increasing_id()))
    windows = items.select("item", "total", F.explode("windows").alias("w")).select("item", "total", "w.hash", "w.at")
    met = suspects.select("_row", F.explode("_windows").alias("w")).select("_row", "w.hash", F.col("w.at").alias("stands"), "w.words")
    pairs = scratch.store(_candidates(met, windows, threshold))
    matches = (
        pairs.join(windows, "item")
        .join(met, ["_row", "hash"])
        .groupBy("_row", "item")
        .agg(F.collect_set(F.struct("at", "stands", "words")).alias("matches"))
        .join(items.select("item", "item_id", "total", "slots", "windows"), "item")
        .where(F.size(F.array_distinct("matches.at")) >= F.col("total") * threshold)
    )

    def compute(matches: pa.Array, total: pa.Array, slots: pa.Array, windows: pa.Array) -> list[pa.Array]:
        shares = []
        for found, n, free, own in zip(*(c.to_pylist() for c in (matches, total, slots, windows))):
            ours = {w["at"]: w["words"] for w in own}
            runs: dict[int, Run] = defaultdict(dict)
            for m in found:
                q = m["at"]
                runs[m["stands"] - q][q] = [v for v, slot in zip(zip(ours[q], m["words"]), free[q:]) if slot]
            shares.append(consistent_windows(runs, n, window, threshold) / n)
        return [pa.array(shares, pa.float64())]

    judged = add_columns(matches, ["matches", "total", "slots", "windows"], {"share": "double"}, compute)
    leaks = (
        judged.where(F.col("share") >= threshold)
        .groupBy("_row")
        .agg(F.collect_list(F.struct("item_id")).alias("found"), F.max("share").alias("leak_score"))
        .select("_row", F.array_sort("found.item_id").alias("leaked_items"), "leak_score")
    )
    return suspects.drop("_windows").join(leaks, "_row").drop("_row")


def mark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, window: int = 5) -> DataFrame:
    """All rows of ``docs`` with the columns of ``find_leaks``; those that hold no
    item have an empty list and 0.

    Leaks are joined by the digest of the text.  Spark broadcasts them while
    they are few, and else shuffles the documents once.
    """
    texts = Scratch(docs.sparkSession).store(
        find_leaks(docs.select("text"), benchmark, threshold, window)
        .select(F.sha2("text", 256).alias("_digest"), "leaked_items", "leak_score")
        .dropDuplicates(["_digest"])
    )
    marked = without(docs, "leaked_items", "leak_score").withColumn("_digest", F.sha2("text", 256)).join(texts, "_digest", "left")
    nothing = F.array().cast("array<bigint>")
    return marked.drop("_digest").withColumns({
        "leaked_items": F.coalesce("leaked_items", nothing), "leak_score": F.coalesce("leak_score", F.lit(0.0)),
    })

"""Passages that stand in more than one place, removed byte by byte.

A byte goes if it lies in a string of ``length`` bytes that also starts
elsewhere.  Comparing the strings at all positions would shuffle many times
the corpus, so each string is found by its anchor: the short gram inside it
with the smallest hash.  Equal strings have equal anchors at equal offsets.

1. Strings with one anchor start side by side; the segment they cover is
   compared whole, which settles copied text.
2. Where an anchor stands in different segments, its strings are compared in
   cells of neighbouring starts.  If all bytes of a cell are found again, so
   are all its strings; if the bytes they share are not, none is.
3. The few cells between these cases are compared string by string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.tasks import Scratch, add_columns, texts_as_bytes, without

#: Positions handled at a time; their numbers fill the low bits of a hash.
POSITION_BITS = 20
#: Values for the rolling hash of grams: one for each byte, and the base.
BYTE_VALUES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by doubling."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(text: bytes, length: int, gram: int) -> list[tuple[int, int, int, int]]:
    """(anchor hash, anchor position, nearest and farthest start before it) of
    the strings of ``length`` bytes, grouped by anchor."""
    found = []
    step = (1 << POSITION_BITS) - length
    for offset in range(0, max(0, len(text) - length + 1), step):
        part = np.frombuffer(text[offset : offset + step + length - 1], dtype=np.uint8)
        hashes = BYTE_VALUES[part]
        size = 1
        while size < gram:
            hashes = hashes[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + hashes[size:]
            size *= 2
        hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(BASE)
        low = np.uint64((1 << POSITION_BITS) - 1)
        keyed = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
        at = (_least(keyed, length - gram + 1) & low).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
        last = np.concatenate([first[1:], [len(at)]]) - 1
        p = at[first]
        anchors = hashes[p].view(np.int64)
        found += zip(anchors.tolist(), (p + offset).tolist(), (p - last).tolist(), (p - first).tolist())
    return found


def _digest(*parts: bytes | int) -> int:
    data = b"".join(p if isinstance(p, bytes) else p.to_bytes(8, "little") for p in parts)
    value = xxhash.xxh3_64_intdigest(data)
    return value - (1 << 64) if value >> 63 else value


def _cells(piece: bytes, near: int, far: int, length: int, size: int) -> list[dict]:
    """Hashes of each cell of starts in a piece that begins ``far`` before its
    anchor: of all bytes of its strings, and of those that all of them share."""
    made = []
    for cell in range(near // size, far // size + 1):
        a, b = max(near, cell * size), min(far, cell * size + size - 1)
        whole = piece[far - b : far - a + length]
        shared = piece[max(0, far - cell * size) : far - (cell * size + size - 1) + length]
        made.append({"cell": cell, "whole": _digest(a, b, whole), "shared": _digest(cell, shared)})
    return made


def remove_repeats(docs: DataFrame, length: int = 400, gram: int = 64, cell: int = 16) -> DataFrame:
    """``docs`` with ``kept`` (the remaining UTF-8 bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs).

    Strings are judged on the input and never cross documents; repeats inside
    one document count.  A null text has no bytes; texts shorter than
    ``length`` stay whole; repeated rows are copies of each other.  ``gram``
    is a power of two below ``length``.  An empty table gives an empty table.
    """
    if gram & (gram - 1) or not cell <= gram < length:
        raise ValueError("gram must be a power of two from cell to below length")
    new = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    scratch = Scratch(docs.sparkSession)
    own = F.xxhash64("doc_id", "text")
    texts = docs.select(own.alias("own"), "text").where(F.octet_length("text") >= length)

    segment = "array<struct<anchor:bigint,at:bigint,near:bigint,far:bigint,content:bigint>>"
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("anchor", "at", "near", "far", "content")]))

    def find(text: pa.Array) -> list[pa.Array]:
        rows = [
            [
                {"anchor": h, "at": p, "near": near, "far": far, "content": _digest(near, far, t[p - far : p - near + length])}
                for h, p, near, far in segments(t, length, gram)
            ]
            for t in texts_as_bytes(text)
        ]
        return [pa.array(rows, kind)]

    found = add_columns(texts, ["text"], {"segments": segment}, find)
    places = scratch.store(found.select("own", F.inline("segments")))
    contents = scratch.store(
        places.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("own", "at", "near", "far")).alias("one"))
    )
    open_anchors = (
        contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
        .where((F.col("kinds") > 1) & (F.col("least") == 1)).select("anchor")
    )
    # One place of each differing content, with its bytes.
    wanted = (
        contents.join(open_anchors, "anchor", "left_semi")
        .groupBy(F.col("one.own").alias("own"))
        .agg(F.collect_list(F.struct("anchor", "content", "n", "one.at", "one.near", "one.far")).alias("wanted"))
    )
    piece = F.substring(F.col("bytes"), (F.col("at") - F.col("far") + 1).cast("int"), (F.col("far") - F.col("near") + length).cast("int"))
    pieces = scratch.store(
        texts.dropDuplicates(["own"]).join(wanted, "own")
        .select("own", F.col("text").cast("binary").alias("bytes"), F.inline("wanted"))
        .select("own", "anchor", "content", "n", "at", "near", "far", piece.alias("piece"))
    )

    cells_kind = pa.list_(pa.struct([("cell", pa.int64()), ("whole", pa.int64()), ("shared", pa.int64())]))

    def compare(pieces_: pa.Array, near: pa.Array, far: pa.Array) -> list[pa.Array]:
        rows = zip(pieces_.to_pylist(), near.to_pylist(), far.to_pylist())
        return [pa.array([_cells(t, a, b, length, cell) for t, a, b in rows], cells_kind)]

    keys = ["anchor", "content"]
    cells = scratch.store(
        add_columns(pieces, ["piece", "near", "far"], {"cells": "array<struct<cell:bigint,whole:bigint,shared:bigint>>"}, compare)
        .select(*keys, "own", "n", "at", "near", "far", F.inline("cells"))
    )
    again = lambda c: cells.groupBy("anchor", c).count().where(F.col("count") > 1).select("anchor", c)
    whole = scratch.store(cells.where(F.col("n") == 1).join(again("whole"), ["anchor", "whole"], "left_semi"))
    unsure = cells.join(again("shared"), ["anchor", "shared"], "left_semi").join(
        whole.select(*keys, "cell"), [*keys, "cell"], "left_anti"
    )

    # String by string: each start of an unsure cell, and the same starts of
    # every content that shares the cell's common bytes.
    some = unsure.where(F.col("n") == 1).select("anchor", "shared").distinct()
    few = (
        cells.join(some, ["anchor", "shared"], "left_semi").groupBy(*keys).agg(F.collect_list("cell").alias("cells"))
    )
    starts_kind = pa.list_(pa.struct([("start", pa.int64()), ("string", pa.int64())]))

    def strings(pieces_: pa.Array, near: pa.Array, far: pa.Array, chosen: pa.Array) -> list[pa.Array]:
        rows = []
        for t, a, b, picked in zip(*(x.to_pylist() for x in (pieces_, near, far, chosen))):
            starts = [s for c in picked for s in range(max(a, c * cell), min(b, c * cell + cell - 1) + 1)]
            rows.append([{"start": s, "string": _digest(s, t[b - s : b - s + length])} for s in starts])
        return [pa.array(rows, starts_kind)]

    each = scratch.store(
        add_columns(
            pieces.join(few, keys), ["piece", "near", "far", "cells"],
            {"strings": "array<struct<start:bigint,string:bigint>>"}, strings,
        ).select(*keys, "own", "n", "at", F.inline("strings"))
    )
    twice = each.groupBy("anchor", "string").count().where(F.col("count") > 1).select("anchor", "string")
    exact = each.where(F.col("n") == 1).join(twice, ["anchor", "string"], "left_semi")

    copied = contents.where(F.col("n") > 1).select(*keys)
    begin, end = F.col("at") - F.col("far"), F.col("at") - F.col("near") + length
    in_cell_far = F.least("far", F.col("cell") * cell + cell - 1)
    in_cell_near = F.greatest("near", F.col("cell") * cell)
    runs = (
        places.join(copied, keys, "left_semi").select("own", begin.alias("begin"), end.alias("end"))
        .union(whole.select("own", F.col("at") - in_cell_far, F.col("at") - in_cell_near + length))
        .union(exact.select("own", F.col("at") - F.col("start"), F.col("at") - F.col("start") + length))
    )
    gone = runs.groupBy(F.col("own").alias("_own")).agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("_runs"))

    def cut(text: pa.Array, runs_: pa.Array) -> list[pa.Array]:
        kept, sizes, removed, spans = [], [], [], []
        for t, cuts in zip(texts_as_bytes(text), runs_.to_pylist()):
            t, left, upto, n = t or b"", [], 0, 0
            for c in cuts or []:
                if c["begin"] > upto or not n:
                    left.append(t[upto : c["begin"]])
                    n += 1
                upto = max(upto, c["end"])
            left.append(t[upto:])
            kept.append(b"".join(left))
            sizes.append(len(t))
            removed.append(len(t) - len(kept[-1]))
            spans.append(n)
        return [pa.array(kept, pa.binary())] + [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]

    marked = without(docs, *new).withColumn("_key", own).join(gone, F.col("_key") == F.col("_own"), "left")
    return add_columns(marked, ["text", "_runs"], new, cut).drop("_key", "_own", "_runs")

"""Near-duplicate documents by SimHash fingerprints.

Fingerprints link when few bits differ.  Pairs are found by pigeonring
filtering: the 64 bits lie on a ring of segments, one more than the bits that
may differ.  If a pair differs in at most ``distance`` bits, then from some
segment on, every chain of ``l`` consecutive segments differs in at most
``l * distance / segments`` bits.  So the first segment is equal and the first
two differ in one bit at most, which an equality join can look up; the longer
chains are checked before the whole fingerprint.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.components import components
from vendorlens.llm.tasks import Scratch, add_columns, texts_as_bytes, without

BITS = 64
SEED = 42
#: The bits of each byte value, highest first, as eight counters of a byte
#: each; up to 255 of them can be added before a counter overflows.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def fingerprint(text: bytes, shingle: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_digest
    if len(words) <= shingle:
        hashes = [digest(joined, SEED)]
    else:
        ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
        starts = [0] + [e + 1 for e in ends]
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :])]
    parts = np.frombuffer(b"".join(hashes), dtype=np.uint8).reshape(-1, 8)
    sums = np.add.reduceat(SPREAD[parts], np.arange(0, len(parts), 255), axis=0)
    ones = sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint``; a null or blank text has fingerprint 0."""

    def compute(text: pa.Array) -> list[pa.Array]:
        return [pa.array([fingerprint(t or b"", shingle) for t in texts_as_bytes(text)], pa.int64())]

    return add_columns(docs, ["text"], {"fingerprint": "long"}, compute)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _segments(distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment of the ring."""
    n = distance + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """(a, b), a < b, for all pairs of different ``fingerprint`` values that
    differ in at most ``distance`` bits.  Each value must come once."""
    if not 1 <= distance < BITS // 2:
        raise ValueError("distance must be from 1 to 31")
    ring = _segments(distance)
    n = len(ring)
    value = F.col("fingerprint")

    def part(i: int) -> Column:
        low, width = ring[i % n]
        return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1))

    def looked_for(i: int) -> Column:
        """Keys under which a value finds those that share a chain from segment
        ``i``.  Second segments that differ in one bit meet once: the side that
        lacks the bit looks for the side that has it."""
        second = part(i + 1)
        bits = F.array(*[F.lit(1 << k) for k in range(ring[(i + 1) % n][1])])
        raised = F.transform(
            F.filter(bits, lambda b: second.bitwiseAND(b) == 0), lambda b: second.bitwiseOR(b)
        )
        return F.transform(F.concat(F.array(second), raised), lambda s: key(i, s))

    def key(i: int, second: Column) -> Column:
        return F.struct(F.lit(i).alias("start"), part(i).alias("first"), second.alias("second"))

    sought = [looked_for(i) for i in range(n)]
    held = [key(i, part(i + 1)) for i in range(n)]
    left = prints.select(value.alias("x"), F.explode(F.flatten(F.array(*sought))).alias("k")).select("x", "k.*")
    right = prints.select(value.alias("y"), F.explode(F.array(*held)).alias("k")).select("y", "k.*")
    differ = F.col("x").bitwiseXOR(F.col("y"))
    chains = F.lit(True)
    for length in range(3, n):
        masks = [
            _signed(sum(((1 << w) - 1) << low for low, w in (ring[(i + k) % n] for k in range(length))))
            for i in range(n)
        ]
        mask = F.element_at(F.array(*[F.lit(m).cast("long") for m in masks]), F.col("start") + 1)
        chains = chains & (F.bit_count(differ.bitwiseAND(mask)) <= length * distance // n)
    return (
        left.join(right, ["start", "first", "second"])
        .where((F.col("x") != F.col("y")) & chains & (F.bit_count(differ) <= distance))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` that links of at most ``distance`` bits lead to.

    Blank and null texts have fingerprint 0 and link like any other.  Equal
    fingerprints count as one until the end, so groups of copies cost no more
    than one document.  Rows without ``doc_id`` get the group's id too, or null
    if no member has one.  An empty table gives an empty table.
    """
    scratch = Scratch(docs.sparkSession)
    marked = scratch.store(add_fingerprints(without(docs, "component_id"), shingle))
    rooted = _rooted(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), distance, scratch)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = scratch.store(rooted.join(smallest, "root").select("fingerprint", "component_id"))
    return marked.join(groups, "fingerprint").select(*[F.col(f"`{c}`") for c in marked.columns], "component_id")


def _rooted(prints: DataFrame, distance: int, scratch: Scratch) -> DataFrame:
    """(fingerprint, first, root): linked fingerprints share a ``root``."""
    prints = scratch.store(prints)
    joined = components(near_links(prints, distance), scratch)
    return scratch.store(
        prints.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
    )


def one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of ``near_duplicate_groups``: that with
    the smallest ``doc_id``.  One row stays too where several have that id or none
    has one."""
    scratch = Scratch(docs.sparkSession)
    # Columns that bear the names made here step aside meanwhile.
    names = [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)]
    marked = add_fingerprints(docs.toDF(*names), shingle).withColumn("number", F.monotonically_increasing_id())
    marked = scratch.store(marked)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))
    rooted = _rooted(marked.groupBy("fingerprint").agg(first.alias("first")), distance, scratch)
    kept = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.number")
    return marked.join(kept, "number", "left_semi").select(*names).toDF(*docs.columns)

"""Removal of lines that many documents share.

Lines are known by the digest of their key (stripped, A-Z lower-cased).  The
digests seen so far are kept as sorted runs in levels, as a log-structured
store keeps its keys: a new batch is merged against all runs, the digests that
none of them holds become a new run, and a level that is full is compacted
into one run of the next level.  No digest is therefore in two runs.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.llm.tasks import Scratch, add_columns, sorted_scans, texts_as_bytes, without

SPACE = b" \t\n\x0b\x0c\r"


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """Digest of the line's key, or None for a key under ``min_chars`` code
    points."""
    key = line.strip(SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


class LineRuns:
    """How many documents hold each line, and the last of them.

    ``add`` takes batches of (digest, doc_id) rows in any order.  A digest's
    first batch puts it in a run; what later batches add to it goes to the
    ``repeats``, which stay small when most lines are new.
    """

    def __init__(self, spark: SparkSession, scratch: Scratch, fanout: int = 3):
        self.spark, self.scratch, self.fanout = spark, scratch, fanout
        self.levels: list[list[DataFrame]] = []
        self.repeats: list[DataFrame] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        batch = lines.groupBy("digest").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        batch = fresh = self.scratch.store_sorted(batch, "digest")
        if runs := self.runs():
            with sorted_scans(self.spark):
                for run in runs:
                    fresh = not_in(fresh, run)
                fresh = self.scratch.store_sorted(fresh, "digest")
                self.repeats.append(self.scratch.store_sorted(not_in(batch, fresh), "digest"))
            self.scratch.drop(batch)
        self._put(0, fresh)

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, self.scratch.store_sorted(self.scratch.together(*full), "digest"))
            self.scratch.drop(*full)

    def frequent(self, min_docs: int) -> DataFrame:
        """(digest, last_doc) of the lines that at least ``min_docs`` documents hold."""
        return (
            self.scratch.together(*self.runs(), *self.repeats)
            .groupBy("digest")
            .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
            .where(F.col("n_docs") >= min_docs)
            .select("digest", "last_doc")
        )


    def drop(self) -> None:
        self.scratch.drop(*self.runs(), *self.repeats)


def not_in(batch: DataFrame, run: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose digest ``run`` lacks, by merging the two in their order."""
    return batch.join(run.select("digest").hint("merge"), "digest", "left_anti")


def digests_of(docs: DataFrame, min_chars: int) -> DataFrame:
    """One (doc_id, digest) row for each different line key of a document."""

    def compute(text: pa.Array) -> list[pa.Array]:
        found = [
            list({d for line in (t or b"").split(b"\n") if (d := line_digest(line, min_chars)) is not None})
            for t in texts_as_bytes(text)
        ]
        return [pa.array(found, pa.list_(pa.binary()))]

    rows = add_columns(docs.select("doc_id", "text"), ["text"], {"digests": "array<binary>"}, compute)
    return rows.select("doc_id", F.explode("digests").alias("digest"))


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` or more documents share.

    A shared line stays in the largest ``doc_id`` that holds it.  Lines whose
    key is shorter than ``min_chars`` code points always stay.  ``n_lines`` and
    ``n_dropped`` are added (replacing columns of those names).

    A null or empty text is one empty line; null becomes empty.  Rows that
    repeat a ``doc_id`` count as documents of their own but share the verdict.
    A row without ``doc_id`` loses every shared line unless all holders lack
    an id.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    lines = scratch.store(digests_of(docs, min_chars).withColumn("part", part))
    runs = LineRuns(spark, scratch, fanout)
    for i in range(batches):
        runs.add(lines.where(F.col("part") == i).drop("part"))
    frequent = scratch.store(runs.frequent(min_docs))
    runs.drop()
    doomed = (
        lines.join(frequent, "digest")
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy(F.col("doc_id").alias("_of_doc"))
        .agg(F.collect_set("digest").alias("_doomed"))
    )
    marked = without(docs, "n_lines", "n_dropped").join(
        doomed, F.col("doc_id").eqNullSafe(F.col("_of_doc")), "left"
    )

    def compute(text: pa.Array, doomed: pa.Array) -> list[pa.Array]:
        kept, n_lines, n_dropped = [], [], []
        for t, gone in zip(texts_as_bytes(text), doomed.to_pylist()):
            all_lines = (t or b"").split(b"\n")
            rest = all_lines
            if gone:
                gone = set(gone)
                rest = [x for x in all_lines if line_digest(x, min_chars) not in gone]
            kept.append(b"\n".join(rest))
            n_lines.append(len(all_lines))
            n_dropped.append(len(all_lines) - len(rest))
        return [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]

    out = add_columns(
        marked, ["text", "_doomed"], {"_kept": "string", "n_lines": "long", "n_dropped": "long"}, compute
    )
    columns = [F.col("_kept").alias("text") if c == "text" else F.col(f"`{c}`") for c in without(docs, "n_lines", "n_dropped").columns]
    return out.select(*columns, "n_lines", "n_dropped")

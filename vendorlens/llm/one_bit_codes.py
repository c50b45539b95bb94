"""Hard negatives: vectors of another label that score close below a positive.

Every vector gets a one-bit code: the signs of its coordinates after a fixed
random rotation into ``bits`` dimensions.  The code stands for a direction, and
the stored alignment is the cosine between that direction and the vector.  So a
vector is known up to a rest that stands at right angles to its code's
direction and whose length is known.  For a query, counting bits gives the score
of the part along the code; Cauchy-Schwarz bounds that of the rest.  Only
vectors whose interval can still matter are scored in full, in whole numbers, so
the result is exact.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.llm.tasks import Scratch, add_columns
from vendorlens.llm.vectors import is_finite, matrix

#: Rows and anchors that one task compares with each other, on average.
ROWS = 8192
ANCHORS = 2048
#: Bits that a query's rotated coordinates are rounded to.
PLANES = 6


@lru_cache(maxsize=2)
def _rotation(width: int, bits: int) -> np.ndarray:
    """``bits`` by ``width``, with orthonormal columns; the same in every task."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(bits, width)))[0]


def encode(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code, alignment, reach) of each row; ``reach`` is the length of the
    code's signs turned back into the vectors' space."""
    turn = _rotation(vectors.shape[1], bits)
    positive = vectors @ turn.T >= 0
    back = np.where(positive, 1.0, -1.0) @ turn
    reach = np.linalg.norm(back, axis=1)
    along = (back * vectors).sum(axis=1)
    size = np.linalg.norm(vectors, axis=1) * reach
    alignment = np.divide(along, size, out=np.zeros(len(along)), where=size > 0)
    return np.packbits(positive, axis=1).view(np.uint64), alignment, reach


class Intervals:
    """Bounds on the scores of encoded vectors with any query."""

    def __init__(self, vectors: np.ndarray, code: np.ndarray, alignment: np.ndarray, reach: np.ndarray):
        self.turn = _rotation(vectors.shape[1], code.shape[1] * 64)
        self.code, self.reach = np.ascontiguousarray(code.T), np.maximum(reach, 1e-300)
        self.size = np.linalg.norm(vectors, axis=1)
        self.along = self.size * alignment
        self.rest = self.size * np.sqrt(np.maximum(0, 1 - alignment**2))
        self.ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)

    def of(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(lowest, highest) possible score of each vector."""
        turned = self.turn @ query
        low, high = turned.min(), turned.max()
        step = (high - low) / ((1 << PLANES) - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(np.uint8)
        counted = np.zeros(len(self.size), np.int64)
        for plane in range(PLANES):
            words = np.packbits(levels >> plane & 1).view(np.uint64)
            for own, word in zip(self.code, words):
                counted += np.bitwise_count(own & word).astype(np.int64) << plane
        signs = low * (2 * self.ones - len(turned)) + step * (2 * counted - levels.sum(dtype=np.int64))
        length = np.linalg.norm(query)
        code_score = signs / self.reach
        off = np.abs(turned - low - step * levels).sum() / self.reach
        across = np.sqrt(np.maximum(0, length**2 - np.maximum(0, np.abs(code_score) - off) ** 2))
        middle = self.along * code_score
        width = np.abs(self.along) * off + self.rest * across + 1e-9 * self.size * length + 1e-6
        return middle - width, middle + width


def _score(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Whole-number inner products: in doubles while they hold every such
    number, else in 64-bit integers."""
    if np.abs(rows).max(initial=0) * np.abs(query).max(initial=0) * len(query) < 2**53:
        return (rows @ query).astype(np.int64)
    return rows.astype(np.int64) @ query.astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.lexsort((ids, -scores))


def _search(
    rows: np.ndarray, ids: np.ndarray, bounds: Intervals, allowed: np.ndarray, query: np.ndarray, keep: int, ranges: list[tuple[int, int]]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each range of scores (lowest, highest), the ``keep`` best allowed rows
    in it: (indices, scores)."""
    low, high = bounds.of(query)
    least, most = min(r[0] for r in ranges), max(r[1] for r in ranges)
    open_ = np.nonzero(allowed & (high >= least) & (low <= most))[0]
    # The likeliest rows first: their scores show which intervals no longer matter.
    first = open_
    if len(open_) > 16 * keep:
        middle = low[open_] + high[open_]
        middle = np.where(middle > 2 * float(most), -np.inf, middle)
        first = open_[np.argpartition(-middle, 16 * keep)[: 16 * keep]]
    scores = _score(rows[first], query)
    if len(first) < len(open_):
        needed = []
        for a, b in ranges:
            inside = np.sort(scores[(scores >= a) & (scores <= b)])
            needed.append(inside[-keep] if len(inside) >= keep else a)
        left = open_[high[open_] >= min(needed)]
        first = np.union1d(first, left)
        scores = _score(rows[first], query)
    order = _best(ids[first], scores)
    first, scores = first[order], scores[order]
    out = []
    for a, b in ranges:
        inside = np.nonzero((scores >= a) & (scores <= b))[0][:keep]
        out.append((first[inside], scores[inside]))
    return out


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    scale: int = 256,
    bits: int = 512,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)
    for ``vectors`` (vec_id, embedding, label).

    Components are multiplied by ``scale`` and rounded down.  The score of two
    vectors is then their inner product; higher ones come first, and of equal
    ones the smaller ``vec_id``.  An anchor's positives are its best ``positives``
    other rows of the same label.  The negatives of a positive are the best
    ``negatives`` rows of other labels whose score is from ``lowest`` to
    ``highest`` per cent of the positive's, so a negative positive score has none.

    Rows without id or label and vectors that are null or have null or infinite
    components take no part.  Shorter vectors are filled up with zeros.  Of rows
    with one ``vec_id``, that with the smallest label (then vector) counts.
    Scores must fit in 64 bits.  An empty table gives an empty table.
    """
    scratch = Scratch(vectors.sparkSession)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    one = F.min(F.struct("label", whole.alias("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    chosen = scratch.store(vectors.where(usable).groupBy("vec_id").agg(one.alias("one")).select("vec_id", "one.*"))
    width = max(1, chosen.agg(F.max(F.size("embedding"))).first()[0] or 1)
    bits = -(-max(bits, width) // 64) * 64

    def coded(embedding: pa.Array) -> list[pa.Array]:
        code, alignment, reach = encode(matrix(embedding, width), bits)
        return [pa.array([c.tobytes() for c in code], pa.binary()), pa.array(alignment), pa.array(reach)]

    fields = {"code": "binary", "alignment": "double", "reach": "double"}
    rows = scratch.store(add_columns(chosen, ["embedding"], fields, coded))
    anchors = scratch.store(rows.where("anchor").select("vec_id", "label", "embedding"))

    def best(own: DataFrame, names: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(*names).orderBy(F.desc("score"), "found_id")
        return own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    own_label = anchors.withColumn("wanted", F.array(F.struct(F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("score"))))
    near = _found(own_label, rows, F.col("label"), width, positives, None)
    near = best(near, ["anchor_id"], positives).groupBy("anchor_id")
    near = scratch.store(near.agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("wanted")))
    with_positives = anchors.join(near, anchors["vec_id"] == near["anchor_id"]).drop("anchor_id")
    far = _found(with_positives, rows, F.lit(0), width, negatives, (lowest, highest))
    return best(far, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _found(anchors: DataFrame, rows: DataFrame, group: Column, width: int, keep: int, shares: tuple[int, int] | None) -> DataFrame:
    """The best rows for each anchor and positive in each block of rows.

    Anchors meet the rows of their ``group``, block by block: with ``shares``
    those of other labels, within that range of the positive's score, else
    those of their own label.
    """
    anchors, rows = anchors.withColumn("group", group), rows.withColumn("group", group)

    def blocks(table: DataFrame, name: str, size: int) -> DataFrame:
        return table.groupBy("group").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    counts = blocks(anchors, "anchor_blocks", ANCHORS).join(blocks(rows, "row_blocks", ROWS), "group")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return table.join(counts, "group").select(*table.columns, F.pmod(F.xxhash64("vec_id"), own).cast("int").alias(own), every)

    def compare(anchor: pa.Table, row: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(anchor) and len(row):
            own, label, ids = matrix(row["embedding"], width), row["label"].to_numpy(), row["vec_id"].to_numpy()
            code = np.frombuffer(b"".join(row["code"].to_pylist()), np.uint64).reshape(len(row), -1)
            bounds = Intervals(own, code, row["alignment"].to_numpy(), row["reach"].to_numpy())
            queries = matrix(anchor["embedding"], width)
            for query, a, its_label, wanted in zip(queries, *(anchor[c].to_pylist() for c in ("vec_id", "label", "wanted"))):
                if shares is None:
                    ranges, allowed = [(-(1 << 63), (1 << 63) - 1)], (label == its_label) & (ids != a)
                else:
                    # 100 * score lies between the shares of the positive's score.
                    ranges = [(-(-shares[0] * w["score"] // 100), shares[1] * w["score"] // 100) for w in wanted]
                    allowed = label != its_label
                for w, (at, scores) in zip(wanted, _search(own, ids, bounds, allowed, query, keep, ranges)):
                    found += [(a, w["id"], w["score"], int(i), int(s)) for i, s in zip(ids[at], scores)]
        columns = list(zip(*found)) or [[]] * 5
        names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    keys = ["group", "anchor_blocks", "row_blocks"]
    left = dealt(anchors, "anchor_blocks", "row_blocks").groupBy(*keys)
    right = dealt(rows, "row_blocks", "anchor_blocks").groupBy(*keys)
    return left.cogroup(right).applyInArrow(compare, "anchor_id long, positive_id long, positive_score long, found_id long, score long")

"""Near-duplicate vectors through a pivot permutation index.

A vector is described by its nearest reference points (pivots) in order.  An
inverted list for each pivot holds the vectors that have it among their
nearest.  Two vectors of one list are compared if they share enough pivots,
and linked if their cosine reaches the threshold.  Each pair is looked at only
in the list of the lowest-numbered pivot that both have.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.components import components
from vendorlens.llm.tasks import Scratch, add_columns, without
from vendorlens.llm.vectors import is_finite, matrix

#: Most vectors of a list that one task compares with as many others.
PART = 1024
#: Most pivots; they are drawn from twice as many vectors.
MOST_PIVOTS = 4096


def choose_pivots(sample: np.ndarray, count: int, too_near: float = 0.8) -> np.ndarray:
    """Up to ``count`` unit vectors of the sample, none near another, so that a
    large group of near copies has one pivot and not many."""
    sample = _units(sample)
    chosen = np.empty((0, sample.shape[1]))
    for block in np.array_split(sample, max(1, len(sample) // 256)):
        block = block[(block @ chosen.T < too_near).all(axis=1)]
        near = np.tril(block @ block.T >= too_near, -1)
        kept = np.zeros(len(block), bool)
        for i in range(len(block)):
            kept[i] = not (near[i] & kept).any()
        chosen = np.concatenate([chosen, block[kept]])[:count]
    return chosen


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected to."""
    root = np.arange(len(linked))
    open_ = linked.any(axis=1)
    for i in range(len(linked)):
        if not open_[i]:
            continue
        reached = np.array([i])
        while len(reached):
            open_[reached] = False
            root[reached] = i
            reached = np.nonzero(linked[reached].any(axis=0) & open_)[0]
    return root


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, nearest: int = 8, shared: int = 2
) -> DataFrame:
    """``vectors`` (vec_id, embedding, label) with ``n_links``, ``component_id``
    and ``kept``, replacing columns of these names.

    Vectors of one label link if their cosine is at least ``threshold``;
    ``n_links`` counts the others that a vector links to and ``component_id`` is
    the smallest ``vec_id`` that links lead to.  ``kept`` marks the row with that
    id.  Links are never wrong.  A few can be missed: those between vectors that
    have fewer than ``shared`` of their ``nearest`` pivots in common.

    Vectors that are null, empty, all zero or have null or infinite components,
    and those without label, link with nothing.  A shorter vector counts as
    filled up with zeros.  Repeated rows and equal vectors link like others.  Rows
    without ``vec_id`` link too; their component is null if no member has an id.
    """
    vectors = without(vectors, "n_links", "component_id", "kept")
    spark = vectors.sparkSession
    scratch = Scratch(spark)
    usable = F.col("label").isNotNull() & is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    different = vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    points = scratch.store(different.withColumn("point", F.monotonically_increasing_id()))
    count, width = points.agg(F.count("*"), F.max(F.size("embedding"))).first()
    links = _links(points, count, width or 1, threshold, nearest, shared, scratch)
    total = links.groupBy("point").agg(F.sum("links").alias("links"))
    joined = components(links.select(F.col("point").alias("a"), F.col("root").alias("b")), scratch)
    rooted = scratch.store(
        points.join(total, "point", "left")
        .join(joined.withColumnRenamed("node", "point"), "point", "left")
        .select("label", "embedding", "first_id", F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.coalesce("root", "point"))
        .toDF("label", "embedding", "first_id", "links", "root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("smallest"))
    found = rooted.join(smallest, "root").select("label", "embedding", "links", "smallest")
    same = (vectors["label"] == found["label"]) & (vectors["embedding"] == found["embedding"])
    component = F.coalesce(found["smallest"], vectors["vec_id"])
    return vectors.join(found, same, "left").select(
        *[vectors[f"`{c}`"] for c in vectors.columns],
        F.coalesce(found["links"], F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(vectors["vec_id"]).alias("kept"),
    )


def _links(points: DataFrame, count: int, width: int, threshold: float, nearest: int, shared: int, scratch: Scratch) -> DataFrame:
    """(point, root, links): for each inverted list, how many vectors a point
    links to there, and a point that it is connected to."""
    wanted = min(MOST_PIVOTS, max(nearest, math.isqrt(count)))
    drawn = points.orderBy(F.xxhash64("embedding", "label")).limit(2 * wanted).select("embedding").toArrow()
    pivots = choose_pivots(matrix(drawn.column(0), width), wanted) if count else np.zeros((0, width))
    # Where there are fewer pivots than asked for, all vectors share them all.
    shared = min(shared, len(pivots))

    def describe(embedding: pa.Array) -> list[pa.Array]:
        likeness = _units(matrix(embedding, width)) @ pivots.T
        order = np.argsort(-likeness, axis=1, kind="stable")[:, :nearest].astype(np.int32)
        return [pa.array(list(order), pa.list_(pa.int32()))]

    described = scratch.store(add_columns(points.drop("first_id"), ["embedding"], {"pivots": "array<int>"}, describe))
    listed = described.withColumn("pivot", F.explode("pivots"))
    # Long lists are split, and each two parts of one are compared in a task of their own.
    sizes = listed.groupBy("label", "pivot").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("point"), F.coalesce("parts", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    dealt = (
        listed.join(sizes, ["label", "pivot"], "left")
        .select("label", "pivot", "point", "copies", "embedding", "pivots", part.alias("part"), other.alias("other"))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("other")
    )

    def compare(table: pa.Table) -> pa.Table:
        pivot, low, high = (table.column(c)[0].as_py() for c in ("pivot", "low", "high"))
        units = _units(matrix(table.column("embedding"), width))
        own = np.array(table.column("pivots").to_pylist())
        names, places = np.unique(own, return_inverse=True)
        has = np.zeros((len(own), len(names)), np.float32)
        np.put_along_axis(has, places.reshape(own.shape), 1, axis=1)
        before = has[:, names < pivot]
        linked = (has @ has.T >= shared) & (before @ before.T == 0) & (units @ units.T >= threshold)
        np.fill_diagonal(linked, False)
        if low != high:
            side = table.column("part").to_numpy()
            linked &= side[:, None] != side
        some = linked.any(axis=1)
        point = table.column("point").to_numpy()
        links = linked @ table.column("copies").to_numpy().astype(np.float64)
        found = [point[some], point[_groups(linked)[some]], links[some].astype(np.int64)]
        return pa.table([pa.array(x, pa.int64()) for x in found], names=["point", "root", "links"])

    groups = dealt.groupBy("label", "pivot", "low", "high")
    return scratch.store(groups.applyInArrow(compare, "point long, root long, links long"))

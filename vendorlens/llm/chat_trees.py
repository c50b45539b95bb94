"""Reply trees turned into training conversations.

Each message names the one it replies to.  Self-joins that double their reach
every time give each message its distance from the root and the summed score
of the path there.  The best-scored leaves are chosen, their paths gathered
with the same joins, and each path is written as one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.llm.tasks import Scratch

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` without any control string: ``<|`` gets a backslash inside."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def in_turn(rows: DataFrame) -> DataFrame:
    """Messages of plain conversations as trees of one branch: each row, by
    ``turn`` and then by role and text (nulls last), replies to the one before it."""
    by_turn = Window.partitionBy("conv_id").orderBy(*[F.col(c).asc_nulls_last() for c in ("turn", "role", "text")])
    number = F.row_number().over(by_turn).cast("long")
    return rows.select("conv_id", "role", "text", number.alias("message_id")).withColumn(
        "reply_to", F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    )


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(conv_id, leaf, message_id, depth) of the ``branches`` best root-to-leaf
    paths of each tree, ranked by summed ``score`` (0 where missing), then by
    length and leaf.

    Messages need (conv_id, message_id, reply_to); a reply to a message that
    is not there starts a tree of its own.  Messages that reply to each other
    in a ring have no root and are in no path, nor are those without a
    ``message_id``.  Messages without a ``conv_id`` make up one conversation.
    """
    return _best_paths(_keyed(messages), branches).withColumn("conv_id", F.col("conv_id.conv_id"))


def _keyed(messages: DataFrame) -> DataFrame:
    """``messages`` with ``conv_id`` inside a struct, which joins also match if the id is null."""
    return messages.withColumn("conv_id", F.struct("conv_id"))


def _best_paths(messages: DataFrame, branches: int) -> DataFrame:
    scratch = Scratch(messages.sparkSession)
    score = F.coalesce(F.col("score"), F.lit(0.0)) if "score" in messages.columns else F.lit(0.0)
    nodes = scratch.store(messages.select("conv_id", "message_id", "reply_to", score.cast("double").alias("score")))
    there = nodes.select(F.col("conv_id").alias("c"), F.col("message_id").alias("above"))
    up = (F.col("conv_id") == F.col("c")) & (F.col("reply_to") == F.col("above"))
    # ``above`` is the message 2**k replies up, ``score`` the sum below it.
    # Messages that have reached their root are settled and move no further.
    moved = scratch.store(
        nodes.join(there, up, "left").select("conv_id", "message_id", "above", F.lit(1).alias("depth"), "score")
    )
    steps, settled = [moved], moved.where(F.col("above").isNull())
    longest = nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    while 1 << (len(steps) - 1) < longest:
        moving = moved.where(F.col("above").isNotNull())
        further = settled.unionByName(moving).select(
            F.col("conv_id").alias("c"), F.col("message_id").alias("m"), F.col("above").alias("next"),
            F.col("depth").alias("more_depth"), F.col("score").alias("more_score"),
        )
        moved = scratch.store(
            moving.join(further, (F.col("conv_id") == F.col("c")) & (F.col("above") == F.col("m"))).select(
                "conv_id", "message_id", F.col("next").alias("above"),
                (F.col("depth") + F.col("more_depth")).alias("depth"),
                (F.col("score") + F.col("more_score")).alias("score"),
            )
        )
        steps.append(moved)
        settled = settled.unionByName(moved.where(F.col("above").isNull()))
    replied = nodes.select("conv_id", F.col("reply_to").alias("message_id"))
    leaves = settled.join(replied, ["conv_id", "message_id"], "left_anti")
    ranked = Window.partitionBy("conv_id").orderBy(F.desc("score"), F.desc("depth"), "message_id")
    chosen = leaves.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= branches)
    paths = chosen.select("conv_id", F.col("message_id").alias("leaf"), "message_id")
    # Every distance is one sum of different powers of two, so each message
    # above the leaf is met once.
    for step in reversed(steps):
        paths = scratch.store(paths)
        above = step.where(F.col("above").isNotNull()).select("conv_id", "message_id", "above")
        paths = paths.union(paths.join(above, ["conv_id", "message_id"]).select("conv_id", "leaf", F.col("above")))
    return paths.join(settled.select("conv_id", "message_id", "depth"), ["conv_id", "message_id"])


def format_conversations(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One row for each chosen path: ``conv_id``, ``leaf``, ``formatted`` and
    ``loss_spans`` (start and length in code points of the text to learn from).

    Control strings inside roles and texts are escaped, so ``read_back``
    returns exactly what went in; null roles and texts count as empty.  A path
    is one record, whatever its length.  Repeated messages need ids of their
    own (``in_turn`` gives them).  Messages without a ``conv_id`` make up one
    conversation, whose id is null.  An empty table gives an empty table.
    """
    messages = _keyed(messages)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(START), escaped(role), F.lit(MIDDLE))
    turns = (
        _best_paths(messages, branches)
        .join(messages.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
        .select(
            "conv_id", "leaf", "depth", (role == learn_from).alias("learn"), F.length(head).alias("head"),
            F.length(escaped(text)).alias("body"), F.concat(head, escaped(text), F.lit(END)).alias("piece"),
        )
    )
    earlier = Window.partitionBy("conv_id", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)) + F.col("head"))
    span = F.when(F.col("learn"), F.struct("start", F.col("body").alias("length")))
    return (
        placed.groupBy("conv_id", "leaf")
        .agg(
            F.array_sort(F.collect_list(F.struct("depth", "piece"))).alias("pieces"),
            F.array_sort(F.collect_list(span)).alias("loss_spans"),
        )
        .select("conv_id.conv_id", "leaf", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans")
    )


def read_back(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            unescaped(F.substring_index(F.substr(t, F.lit(len(START) + 1)), MIDDLE, 1)).alias("role"),
            unescaped(F.substring_index(t, MIDDLE, -1)).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"]))), ""
    )

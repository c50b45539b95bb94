"""Text jobs over a folder of Parquet tables: each takes a session and the
folder, and returns a DataFrame over all rows of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.llm import (
    chat_trees,
    language,
    licenses,
    line_runs,
    merkle,
    mixing,
    pivot_lists,
    repeats,
    secret_tags,
    simhash,
    templates,
)
from vendorlens.sources.tables import read_table


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that documents share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = line_runs.drop_shared_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that also stand elsewhere."""
    left = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with the items' ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = templates.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "leaked_items", "leak_score")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group it belongs to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    groups = simhash.near_duplicate_groups(docs.select("doc_id", "text"))
    printed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", printed.alias("fingerprint"), "component_id")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of each document."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a fifth of them is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = language.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    marked = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_language(marked, model).drop("text")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    starts = F.col("places.start")
    base = F.array_sort(F.array_distinct("places.label"))
    labels = F.array_sort(F.array_union("places.label", "notices.label"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        "score",
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts and a digest of the fixed patterns'
    matches, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_tags.scan_secrets(docs, secret_tags.train(docs))

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def of_kind(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != secret_tags.FIELD)
    return found.select(
        "doc_id",
        *[of_kind(k) for k in secret_tags.PATTERNS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def format_chats(conversations: DataFrame) -> DataFrame:
    """Conversations written in the chat template and read back from it: turns,
    the text under the loss mask, and the formatted length."""
    made = chat_trees.format_conversations(chat_trees.in_turn(conversations))
    turns = chat_trees.read_back(F.col("formatted"))
    learned = chat_trees.learned_text(F.col("formatted"), F.col("loss_spans"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select("conv_id", turns.alias("turns"), learned.alias("learned"), F.length("formatted").alias("chars")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(text, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )


def verify_manifest(leaves: DataFrame) -> DataFrame:
    """Each row's proof in the manifest, by language, and whether the leaf seen
    now (``seen_leaf``, null if it is the same) still leads to the root."""
    proven = merkle.add_proofs(leaves, "lang", "doc_id")
    to_root = merkle.folded(F.coalesce("seen_leaf", "leaf"), F.col("proof"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"), to_root.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def group_near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of links to near duplicates of its label, and its group."""
    found = pivot_lists.near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", "kept")

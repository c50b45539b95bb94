"""A document corpus made ready for training, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps;
``run`` writes every stage's result and gives it to the next one.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.llm import language, line_runs, mixing, simhash, templates
from vendorlens.llm.tasks import Scratch
from vendorlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; only those without any letter go,
    also if no document has a language to learn from."""
    model = language.train(docs.select("doc_id", "text", "lang"))
    told = (F.col("lang_pred") != language.UNKNOWN) | F.col("text").rlike(r"\p{L}")
    known = language.identify_language(docs, model).where(told)
    return known.select(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that several of them share."""
    kept = line_runs.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    marked = templates.mark_leaks(docs, read_table(spark, folder, "benchmark"))
    return marked.where(F.size("leaked_items") == 0).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The weighted mix: a row, numbered by ``copy``, each time a document is taken."""
    mixed = mixing.mix_sources(docs).where(F.col("copies") > 0)
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", remove_shared_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    scratch = Scratch(spark)
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, folder))
    return docs

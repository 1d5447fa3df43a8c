"""Prepare a document table for training: screen, de-duplicate, decontaminate and mix.

``run`` applies STAGES in order. Each stage takes (spark, docs, sf_dir), is written as
Parquet to the session's shared work folder, and what was written is the next stage's
input, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyframe.llm import decontamination, line_dedup, queries, simhash_tiles, source_mix, toxicity
from tallyframe.session import work_dir
from tallyframe.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scores = toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels"), ~queries.held_out())
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_anti")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the lines of passages that an earlier one has. A document of
    nothing else goes; one that had no text before stays."""
    kept = line_dedup.drop_repeated_lines(docs).where("doc_id is not null").select("doc_id", "text", "n_lines", "n_removed")
    # Qualified names, as documents may have further columns of any name.
    joined = (docs.alias("own").join(kept.alias("kept"), F.col("own.doc_id") == F.col("kept.doc_id"), "left")
              .where("kept.n_removed is null or kept.n_removed < kept.n_lines or kept.n_lines = 0"))
    new = {"text": F.col("kept.text"), "n_chars": F.length("kept.text").cast("bigint")}
    return joined.select(*[F.when(F.col("kept.n_removed") > 0, new[c]).otherwise(F.col(f"own.{c}")).alias(c) if c in new
                           else F.col(f"own.`{c}`") for c in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies."""
    groups = simhash_tiles.near_duplicate_groups(docs, shingle_words=3, radius=3)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no benchmark item contaminates."""
    found = decontamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: blocks of words in output order, with the documents each came from."""
    return source_mix.packed_blocks(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the table ``documents`` in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

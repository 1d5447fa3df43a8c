"""The corpus jobs over a folder of tables: documents, benchmark, labels, embeddings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyframe.llm import decontamination, exact_neighbours, line_dedup, permutation_index, pii_field, secret_scan
from tallyframe.llm import simhash_tiles, source_divergence, source_mix, suffix_dedup, text_spans, toxicity
from tallyframe.sources.tables import read_table


def held_out() -> Column:
    """A fixed third of all documents whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with the model fitted on the labels not held out."""
    scores = toxicity.score_toxicity(read_table(spark, sf_dir, "documents"),
                                     read_table(spark, sf_dir, "labels"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents contain benchmark passages, and how much of each."""
    found = decontamination.find_contamination(read_table(spark, sf_dir, "documents"),
                                               read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near copies it belongs to."""
    groups = simhash_tiles.near_duplicate_groups(read_table(spark, sf_dir, "documents"), shingle_words=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix to the sources' target weights takes."""
    return source_mix.taken_words(read_table(spark, sf_dir, "documents"))


def line_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the three-line passages that occurred before it."""
    return line_dedup.drop_repeated_lines(read_table(spark, sf_dir, "documents"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document keeps once the byte passages of earlier documents are gone."""
    docs = read_table(spark, sf_dir, "documents")
    found = suffix_dedup.remove_repeated_bytes(docs, digest=True)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["to"] - s["from"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                        F.lower(F.hex("kept")).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    return permutation_index.nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def highest_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 embeddings with the largest inner product, exactly, for every hundredth one."""
    return exact_neighbours.exact_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the vocabulary of every source differs from the others of its language."""
    return source_divergence.audit_sources(read_table(spark, sf_dir, "documents"))


def _span_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    base = F.sha2(text_spans.listed(F.filter("spans", lambda s: s["base"])), 256)
    return found.select("doc_id", *(text_spans.count_kind(k).alias(f"n_{k}") for k in kinds),
                        base.alias("base_sha256"), text_spans.listed(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places."""
    return _span_report(pii_field.find_personal_data(read_table(spark, sf_dir, "documents")), ["email", "ip", "card", "phone"])


def leaked_secrets(spark: SparkSession, sf_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Secrets in every document: counts by kind and the places. The tokenizer's vocabulary
    is byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names, unless given."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return _span_report(secret_scan.find_secrets(read_table(spark, sf_dir, "documents"), path), ["assign", "access", "hex"])

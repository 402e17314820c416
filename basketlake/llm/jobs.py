"""The corpus operators with production settings over a data folder.

Every job takes ``(spark, data_dir)`` and reads the whole table that it works on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm import (
    conversation_trie,
    decontamination,
    fill_in_middle,
    language_model,
    lines,
    mixing,
    near_vectors,
    page_text,
    quality,
    repeats,
    similarity,
    token_counts,
    token_files,
)
from basketlake.llm.storage import shared_folder

#: Each other language, and texts without one, get the weight of ``mixing.OTHERS``.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, mixing.OTHERS: 0.05}
DOMAIN_WEIGHTS = {"long_form": 0.4, "short_form": 0.6}
LONG_FORM_BYTES = 8_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_tree() -> dict[str, Column]:
    """Levels of the mixture: domain (by length of the text), language and source."""
    size = F.octet_length(F.coalesce(F.col("text"), F.lit("")))
    domain = F.when(size >= LONG_FORM_BYTES, "long_form").otherwise("short_form")
    return {"domain": domain, "language": F.col("lang"), "origin": F.col("source")}


def source_weights() -> dict[str, dict[str, float]]:
    return {"domain": DOMAIN_WEIGHTS, "language": LANGUAGE_WEIGHTS}


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by at least 90 % overlap of their 3-word shingles."""
    return similarity.similar_documents(_table(spark, data_dir, "documents"), words=3, percent=90)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the adaptive quality rules."""
    return quality.quality_report(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used in a mixture of as many tokens as there are."""
    mixed = mixing.mixed_documents(
        _table(spark, data_dir, "documents"), source_tree(), weights=source_weights()
    )
    return mixed.select("document.doc_id", "domain", "language", "origin", "n_tokens", "uses")


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as binary shards and report what they hold."""
    folder = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex[:12]}"
    token_files.write_tokens(_table(spark, data_dir, "documents"), folder)
    return token_files.token_report(spark, folder)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with benchmark items."""
    return decontamination.benchmark_overlaps(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without 50-byte strings of earlier documents."""
    found = repeats.without_repeats(_table(spark, data_dir, "documents"), texts=False)
    return found.drop("kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a model trained on all of them."""
    return language_model.likelihoods(_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.page_texts(_table(spark, data_dir, "pages"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line with at most one word changed."""
    return lines.repeated_lines(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label that point almost the same way, as groups with one kept member."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents rearranged for filling in the middle, with digests of the new and restored texts."""
    return fill_in_middle.text_digests(
        fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared beginnings of all branched conversations, and what reading them once saves."""
    return conversation_trie.conversation_trie(_table(spark, data_dir, "conversations"))

"""From raw documents to binary token files, in five stages.

Each stage takes ``(spark, docs, data_dir)``; its result is written as Parquet and read
again as the next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm import decontamination, jobs, mixing, quality, similarity, token_files
from basketlake.llm.storage import shared_folder

MIXED_SHARE = 0.8


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not in ``ids``; rows without a doc_id stay."""
    dropped = ids.select(F.col("doc_id").alias("_dropped")).distinct().hint("shuffle_hash")
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, quality.quality_report(docs).where("not kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    groups = similarity.similar_documents(docs, words=5, percent=80)
    return _without(docs, groups.where("component_id <> doc_id"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, decontamination.benchmark_overlaps(docs, benchmark))


def source_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring sources to their target weights; each document is used once at most."""
    mixed = mixing.mixed_documents(
        docs,
        jobs.source_tree(),
        weights=jobs.source_weights(),
        budget_share=MIXED_SHARE,
        max_epochs=1,
    )
    return mixed.where("uses > 0").select("document.*")


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token ids as binary shards and report what they hold."""
    folder = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex[:12]}"
    token_files.write_tokens(docs, folder)
    return token_files.token_report(spark, folder)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixture", source_mixture),
    ("token output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES, 1):
        target = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs

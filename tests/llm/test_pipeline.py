"""The corpus pipeline on small made-up documents: who survives each stage, and the whole run."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts and the doc_ids that each of the first three stages must drop."""
    rng = random.Random(31)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(3_000)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    texts = {i: prose(rng.randrange(150, 250)) for i in range(120)}
    item = prose(30)
    rejected = {200: "too short", 201: "same words again " * 100, 202: None, 203: ""}
    copies = {300: texts[5], 301: texts[5] + " end", 302: texts[7].replace(" ", "  ")}
    leaked = {400: prose(100) + " " + item + " " + prose(100), 401: item + " " + prose(120)}
    return texts | rejected | copies | leaked, item, set(rejected), set(copies), set(leaked)


@pytest.fixture(scope="module")
def data_dir(spark, corpus, tmp_path_factory):
    texts, item, *_ = corpus
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 4 else None, f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_stages_drop_exactly_what_they_should(spark, corpus, data_dir):
    texts, _, rejected, copies, leaked = corpus
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = pipeline.quality_rules(spark, docs, data_dir)
    assert kept.columns == docs.columns and not _ids(kept) & rejected
    assert len(_ids(kept)) >= 0.9 * (len(texts) - len(rejected))
    assert _ids(docs) - _ids(pipeline.near_duplicates(spark, docs, data_dir)) == copies
    assert _ids(docs) - _ids(pipeline.benchmark_decontamination(spark, docs, data_dir)) == leaked


def test_whole_run(spark, corpus, data_dir):
    texts, _, rejected, copies, leaked = corpus
    found = pipeline.run(spark, data_dir).collect()
    ids = [r.doc_id for r in found]
    assert len(ids) == len(set(ids)) and not set(ids) & (rejected | copies | leaked)
    assert len(ids) >= 0.5 * len(texts)
    assert sum(r.n_tokens for r in found) > len(ids) and min(r.start for r in found) == 0


def test_stages_take_empty_tables(spark, data_dir):
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, data_dir).collect() == []

"""Tests for the corpus pipeline. The corpus, including its duplicates and benchmark contamination, is synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.samples import table, text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = text(1000, 30)


def corpus(spark, folder, rows):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, content, lang, None, None) for doc_id, content, lang in rows],
    )
    with_conflicting_columns(docs, "score", "length", "fingerprint").write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = [
        *((n, text(n, 300), "en") for n in range(30)),
        (30, text(30, 60_000), None),
        (None, text(31, 50), "en"),
    ]
    low_quality = [
        (40, None, "en"),
        (41, "", "en"),
        (42, "12 34", "en"),
        (43, "漢字 漢字", None),
    ]
    duplicates = [
        (50, text(1, 300), "en"),
        (51, text(2, 300) + " more", "en"),
        clean[3],
    ]
    contaminated = [(60, f"{text(60, 200)} {BENCHMARK_ITEM}", "en")]
    docs = corpus(spark, tmp_path, clean + low_quality + duplicates + contaminated)
    expected_by_stage = [clean + duplicates + contaminated, clean + contaminated, clean]
    for (name, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == input_docs.dtypes
        assert Counter(row[:3] for row in docs.collect()) == Counter(expected_rows)
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == Counter(
        doc_id for doc_id, *_ in clean
    )
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (1024 - row.offset) for row in chunks
    )


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_retains_most_sample_documents(spark, data_dir):
    chunks = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    total_docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
    assert 0.8 * total_docs < chunks.select("doc_id").distinct().count() < total_docs

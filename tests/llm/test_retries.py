"""Test that results are complete and free of duplicates when every task that reads the input fails once and is retried."""

import pytest
from pyspark import TaskContext

from stockwright.llm.lm_scoring import score_texts, train_ngram_model
from stockwright.llm.packing import pack_pieces
from stockwright.llm.warc import read_archive_files, convert_arc, read_warc
from tests.llm.samples import documents, table, text
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_warc import ARCHIVE_SCHEMA, HTTP_HEADERS, build_arc_file


@pytest.fixture
def dying_once(tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    failure_marker = tmp_path / "died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise InterruptedError("stopped by the test")

    yield lambda df: df.coalesce(2).mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


def test_packing_tolerates_task_retries(spark, dying_once):
    rows = [(doc_id, 1 + doc_id % 16) for doc_id in range(100)]
    packed = pack_pieces(
        dying_once(table(spark, "doc_id long, length long", rows)), 16
    ).collect()
    assert sorted(row[:2] for row in packed) == rows
    assert validate_and_count_sequences(packed, 16) < 55


def test_scoring_tolerates_task_retries(spark, dying_once):
    docs = documents(spark, [(doc_id, text(doc_id, 20)) for doc_id in range(20)])
    expected, retried = (
        score_texts(df, train_ngram_model(df)).collect()
        for df in (docs, dying_once(docs))
    )
    assert sorted(retried) == sorted(expected)


def test_arc_conversion_tolerates_task_retries(spark, tmp_path, dying_once):
    files = [
        (f"file{i}", build_arc_file(1, (f"http://{i}.test/", HTTP_HEADERS + b"same")))
        for i in range(12)
    ]
    convert_arc(dying_once(table(spark, ARCHIVE_SCHEMA, files)), tmp_path / "warc")
    counts = (
        read_warc(read_archive_files(spark, tmp_path / "warc"))
        .groupBy("record_type")
        .count()
        .collect()
    )
    assert dict(counts) == {"warcinfo": 12, "response": 1, "revisit": 11}

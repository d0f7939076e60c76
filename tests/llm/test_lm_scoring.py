import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockwright.llm.count_filter import (
    CountFilter,
    dequantize_levels,
    build_filter_cells,
    quantize_counts,
)
from stockwright.llm.jobs import document_likelihoods
from stockwright.llm.lm_scoring import score_texts, train_ngram_model
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    random_words,
    text,
    with_conflicting_columns,
)

END = None


def tokens(content):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), content or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


def reference_baseline_scores(train_texts, rows):
    counts = Counter(token for content in train_texts for token in tokens(content))
    total = counts.total() + len(counts) + 1
    for doc_id, content in rows:
        token_counts = [counts[token] for token in tokens(content)]
        yield doc_id, len(token_counts), sum(count > 0 for count in token_counts), sum(
            math.log10((c + 1) / total) for c in token_counts
        )


def reference_ngram_scores(train_texts, texts, order):
    """Yield each text's log10 probability under the n-gram model, using a dictionary instead of the count filter."""

    def get_ngrams_by_position(content):
        padded = [END, *tokens(content)]
        return [
            [tuple(padded[end - n : end]) for n in range(1, min(order, end) + 1)]
            for end in range(2, len(padded) + 1)
        ]

    counts = Counter(
        ngram
        for content in train_texts
        for ngrams in get_ngrams_by_position(content)
        for ngram in ngrams
    )
    quantized = Counter(
        {ngram: 0.75 * 2 ** count.bit_length() - 0.5 for ngram, count in counts.items()}
    )
    total = sum(count + 1 for ngram, count in quantized.items() if len(ngram) == 1) + 1
    for content in texts:
        score = 0.0
        for unigram, *higher_order_ngrams in get_ngrams_by_position(content):
            probability = (quantized[unigram] + 1) / total
            for ngram in higher_order_ngrams:
                if context_count := quantized[ngram[:-1]]:
                    weight = 0.3 * context_count / (context_count + 4)
                    probability = (
                        weight * quantized[ngram] / context_count
                        + (1 - weight) * probability
                    )
            score += math.log10(probability)
        yield score


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(2.0, len(keys))
    cells = build_filter_cells(keys, counts)
    count_filter = CountFilter(1, 0, np.array([0, len(cells)]), cells)
    assert (count_filter.levels(keys) >= quantize_counts(counts)).all()
    assert (count_filter.levels(keys) > quantize_counts(counts)).mean() < 0.02
    assert (count_filter.levels(absent_keys) > 0).mean() < 0.02
    assert dequantize_levels(
        quantize_counts(np.array([0, 1, 2, 3, 4, 7, 8]))
    ).tolist() == [0, 1, 2.5, 2.5, 5.5, 5.5, 11.5]


def test_baseline_is_exact_and_sharded_scoring_matches_broadcast_on_edge_cases(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(text(seed, 60) for seed in range(40)),
        text(0, 60),
    ]
    rows = [
        *enumerate(train_texts),
        (None, "unseen words"),
        (3, "one"),
        (99, text(99, 450_000)),
    ]
    model = train_ngram_model(
        with_conflicting_columns(
            documents(spark, list(enumerate(train_texts))), "shard"
        ),
        order=3,
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "group", "n_tokens"
    )
    broadcast_scores = score_texts(docs, model).collect()
    assert_same_rows(
        [row[:4] for row in broadcast_scores],
        list(reference_baseline_scores(train_texts, rows)),
    )
    assert Counter(score_texts(docs, model, broadcast_limit=0).collect()) == Counter(
        broadcast_scores
    )


def test_sharded_scoring_spreads_duplicate_rows_across_groups(spark):
    duplicate_text = "long" * 12_000 + text(0, 20)
    docs = documents(
        spark,
        [(None, duplicate_text)] * 600
        + [(seed, text(seed, 20) + duplicate_text) for seed in range(200)],
    )
    model = train_ngram_model(docs)
    scored = score_texts(docs, model, broadcast_limit=0)
    grouped = spark.read.parquet(
        *(file for file in scored.inputFiles() if "grouped-texts" in file)
    )
    group_sizes = [
        len(pa.ipc.open_stream(group.bundle).read_all()) for group in grouped.collect()
    ]
    assert sum(group_sizes) == 800 and max(group_sizes) < 150
    assert Counter(scored.collect()) == Counter(score_texts(docs, model).collect())


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_up_to_false_positives(spark, order):
    train_texts = [text(seed % 50, 8) for seed in range(120)]
    texts = [*train_texts[:50], *(text(seed, 8) for seed in range(200, 250))]
    model = train_ngram_model(documents(spark, list(enumerate(train_texts))), order)
    scores = [
        row.score
        for row in sorted(
            score_texts(documents(spark, list(enumerate(texts))), model).collect()
        )
    ]
    errors = np.abs(
        np.array(scores) - list(reference_ngram_scores(train_texts, texts, order))
    )
    assert (errors < 1e-9).mean() > 0.7
    assert errors.mean() < 0.15


def test_scoring_is_sensitive_to_word_order_and_avoids_shuffle(spark, capsys):
    model = train_ngram_model(
        documents(spark, [(seed, text(seed % 5, 200)) for seed in range(30)])
    )
    scored = score_texts(
        documents(
            spark, [(0, text(0, 200)), (1, " ".join(random_words(0, 200)[::-1]))]
        ),
        model,
    )
    original_row, reversed_row = sorted(scored.collect())
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert 5 * original_row.perplexity < reversed_row.perplexity
    assert "Exchange" not in get_query_plan(scored, capsys)


def test_handles_empty_input(spark):
    model = train_ngram_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    assert score_texts(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert score_texts(documents(spark, []), model, broadcast_limit=-1).collect() == []


def test_sample_data_baseline_is_exact_and_held_out_score_beats_it(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist()
    ]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [content for doc_id, content in rows if doc_id not in held_out_ids]
    scored = document_likelihoods(spark, data_dir / "sf0.01").collect()
    baseline = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored
    ]
    assert_same_rows(baseline, list(reference_baseline_scores(train_texts, rows)))
    assert {row.train_tokens for row in scored} == {
        sum(len(tokens(content)) for content in train_texts)
    }
    assert {row.doc_id for row in scored if row.held_out} == held_out_ids
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0

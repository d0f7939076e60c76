"""Tests for language identification. The small test tables use synthetic languages."""

import random
import zlib
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from stockwright.llm.jobs import document_languages
from stockwright.llm.language_id import (
    MAX_LANGUAGES,
    LanguageFilters,
    identify_language,
    filter_identified_docs,
    train_language_filters,
)
from tests.llm.samples import documents, table, with_conflicting_columns

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Use more than eight languages so that the bitmask spans multiple bytes.
LANGUAGES = [f"l{i}" for i in range(11)]


def generate_text(language, seed, num_words=60):
    language_rng = random.Random(language)
    syllables = [
        "".join(language_rng.choices("abcdeéfghiklmnoöprstuя", k=3)) for _ in range(12)
    ]
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(num_words))


def extract_ngrams(content):
    words = "".join(char if char.isalpha() else " " for char in content.lower()).split()
    return [
        f" {word} "[start : start + n]
        for word in words
        for n in (2, 3, 4)
        for start in range(len(word) + 3 - n)
    ]


@pytest.fixture(scope="module")
def training():
    rows = [
        (seed, generate_text(language, seed), language)
        for language in LANGUAGES
        for seed in range(12)
    ]
    return [
        *rows,
        rows[0],
        (None, generate_text("l0", 99), None),
        (1, None, "l1"),
        (2, "123", "digits"),
    ]


@pytest.fixture(scope="module")
def filters(spark, training):
    return train_language_filters(
        with_conflicting_columns(
            table(spark, LABELLED_SCHEMA, training), "ngram", "seen"
        )
    )


def test_scores_match_exact_set_membership(spark, training, filters):
    counts = {
        lang: Counter(
            g
            for _, content, label in training
            if label == lang
            for g in extract_ngrams(content or "")
        )
        for lang in LANGUAGES
    }
    frequencies = {
        lang: Counter({g: n / ngram_counts.total() for g, n in ngram_counts.items()})
        for lang, ngram_counts in counts.items()
    }
    profiles = {
        lang: {
            ngram
            for ngram, freq in lang_freqs.items()
            if freq
            >= 0.1 * max(other_freqs[ngram] for other_freqs in frequencies.values())
        }
        for lang, lang_freqs in frequencies.items()
    }
    rows = [
        (
            0,
            f"{generate_text(lang, 50, 9).upper()}, 42 {generate_text('l3', 51, 3)}-x",
            lang,
        )
        for lang in LANGUAGES
    ]
    assert sorted(filters.languages) == sorted(LANGUAGES)
    for row in identify_language(
        table(spark, LABELLED_SCHEMA, rows), filters
    ).collect():
        assert row.lang_pred == row.lang
        assert row.score == pytest.approx(
            fmean(ngram in profiles[row.lang] for ngram in extract_ngrams(row.text)),
            abs=1e-6,
        )


def test_saturated_filter_false_positives_do_not_change_prediction(spark, filters):
    noise = (np.random.default_rng(0).random(filters.masks.shape[1]) < 0.9).astype(
        np.uint8
    )
    saturated_filters = LanguageFilters(
        (filters.languages[0], "noise"),
        (filters.masks[:1] & 1) | noise << 1,
        np.array([0, 0.9**3]),
        np.ones(2),
    )
    mixed_text = " ".join(
        [
            generate_text(filters.languages[0], 0, 500),
            *(generate_text(f"unknown{n}", 0, 20) for n in range(50)),
        ]
    )
    row = identify_language(
        documents(spark, [(1, mixed_text)]), saturated_filters
    ).first()
    assert row.lang_pred == filters.languages[0]
    assert row.score < 0.9**3


def test_handles_edge_case_rows(spark, filters):
    non_alpha_rows = [(1, None), (2, ""), (3, " \n"), (4, "12 ² ?! 😀")]
    known_lang_rows = [
        (None, generate_text("l4", 0)),
        (5, generate_text("l9", 1, 400_000)),
        (6, generate_text("l4", 2)),
        (6, generate_text("l4", 2)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*non_alpha_rows, *known_lang_rows, (7, "漢")]),
        "score",
        "lang_pred",
    )
    predictions = {
        row.doc_id: (row.lang_pred, row.score)
        for row in identify_language(docs, filters).collect()
    }
    assert [predictions[doc_id] for doc_id, _ in non_alpha_rows] == [("und", 0)] * 4
    assert [predictions[doc_id][0] for doc_id, _ in known_lang_rows] == [
        "l4",
        "l9",
        "l4",
        "l4",
    ]
    # No n-gram matches any language, so the tie goes to the language with the most training text.
    assert predictions[7] == ("l0", 0)
    identified_docs = filter_identified_docs(docs, filters)
    assert identified_docs.dtypes == docs.dtypes
    assert Counter(row[:2] for row in identified_docs.collect()) == Counter(
        known_lang_rows
    )


def test_keeps_mixed_language_text_and_drops_gibberish(spark, filters):
    docs = documents(
        spark,
        [
            (1, f"{generate_text('l2', 7, 55)} {generate_text('l5', 7, 45)}"),
            (2, generate_text("unknown", 7)),
        ],
    )
    assert [row.doc_id for row in filter_identified_docs(docs, filters).collect()] == [
        1
    ]


def test_handles_empty_input(spark, filters):
    assert identify_language(documents(spark, []), filters).collect() == []
    empty_filters = train_language_filters(table(spark, LABELLED_SCHEMA, []))
    docs = documents(spark, [(1, "text"), (2, "1")])
    assert {
        row.lang_pred for row in identify_language(docs, empty_filters).collect()
    } == {"und"}
    assert filter_identified_docs(docs, empty_filters).collect() == [(1, "text")]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        train_language_filters(
            spark.range(MAX_LANGUAGES + 1).selectExpr("'x' AS text", "id AS lang")
        )


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist()
    }
    rows = document_languages(spark, data_dir / "sf0.01").collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id in sorted(true_labels)
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        fmean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        >= 0.99
    )

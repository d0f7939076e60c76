"""Tests for benchmark decontamination, using synthetic benchmark items and edited copies of them."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from stockwright.llm.decontamination import (
    MatchSettings,
    align,
    find_contamination,
    remove_contaminated,
)
from stockwright.llm.jobs import benchmark_leaks
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    random_words,
    table,
    text,
    with_conflicting_columns,
)

WORD_LISTS = st.lists(st.integers(1, 4), min_size=1, max_size=14)


def reference_score(item, passage):
    prev_row, best = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for column, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[column] + (2 if item_word == passage_word else -1),
                    prev_row[column + 1] - 1,
                    row[-1] - 1,
                )
            )
        prev_row, best = row, max(best, *row)
    return best


def benchmark(spark, rows):
    return table(spark, "item_id long, text string", rows)


def apply_random_edits(words, edit_rate, rng):
    """Return `words` with a random deletion, substitution or insertion applied to about `edit_rate` of them."""
    edits = (lambda word: [], lambda word: ["other"], lambda word: [word, "more"])
    return [
        new_word
        for word in words
        for new_word in (
            rng.choice(edits)(word) if rng.random() < edit_rate else [word]
        )
    ]


@given(WORD_LISTS, WORD_LISTS)
def test_alignment_matches_reference_smith_waterman(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert (alignment.score if alignment else 0) == reference_score(item, passage)
    assert (
        not alignment
        or reference_score(item, passage[alignment.start : alignment.end])
        == alignment.score
    )


def test_seeded_search_matches_brute_force_alignment(spark):
    rng = random.Random(0)
    items = [
        random_words(1000 + i, length)
        for i, length in enumerate([9, 14, 20, 30, 45, 60])
    ]
    docs = [
        random_words(seed, 40)
        + apply_random_edits(items[seed % 6], seed % 7 / 12, rng)
        + random_words(seed + 500, 30)
        for seed in range(126)
    ]
    scores = {
        (d, i): reference_score(item, doc)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    }
    expected = {
        (d, i): score
        for (d, i), score in scores.items()
        if score >= max(16, min(len(items[i]), 26))
    }
    table_rows = (
        [*enumerate(map(" ".join, word_lists))] for word_lists in (docs, items)
    )
    docs, items = documents(spark, next(table_rows)), benchmark(spark, next(table_rows))
    assert 80 < len(expected) < 126
    for settings in (MatchSettings(), MatchSettings(block_bytes=600)):
        assert {
            row[:2]: row.score
            for row in find_contamination(docs, items, settings).collect()
        } == expected


def test_unrelated_items_do_not_affect_matches(spark):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(600)]
    items = [rng.sample(vocabulary, length) for length in (30, 30, 30, 3)]
    copies = [
        ["other" if position % 3 == 2 else word for position, word in enumerate(item)]
        for item in items[:3]
    ]
    texts = [*copies, items[3], *(rng.choices(vocabulary, k=300) for _ in range(200))]
    docs = documents(spark, [*enumerate(map(" ".join, texts))])
    item_rows = [*enumerate(map(" ".join, items))]
    unrelated_rows = [
        (item_id, " ".join(f"x{rng.randrange(600)}" for _ in range(40)))
        for item_id in range(10, 3000)
    ]
    baseline = sorted(find_contamination(docs, benchmark(spark, item_rows)).collect())
    padded_items = benchmark(spark, item_rows + unrelated_rows)
    assert [row[:2] for row in baseline] == [(i, i) for i in range(4)]
    assert sorted(find_contamination(docs, padded_items).collect()) == baseline
    assert sorted(
        row.doc_id for row in remove_contaminated(docs, padded_items).collect()
    ) == list(range(4, len(texts)))


def test_detects_copies_without_rare_ngrams(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(12)]
    items = [
        rng.choices(vocabulary, k=length) for length in (6, 8, 9, 15, 17, 26, 40, 60)
    ]
    texts = [
        [new_word for word in item for new_word in (word, "more")] for item in items
    ]
    texts += [
        ["other" if position % 2 else word for position, word in enumerate(item)]
        for item in items
    ]
    texts += [
        rng.choices(vocabulary, k=40) + apply_random_edits(item, n / 20, rng)
        for item in items
        for n in range(16)
    ]
    scores = {
        (d, i): reference_score(item, doc)
        for d, doc in enumerate(texts)
        for i, item in enumerate(items)
    }
    min_scores = [12, 16, 16, 16, 17, 26, 26, 26]
    expected = {
        (d, i): score for (d, i), score in scores.items() if score >= min_scores[i]
    }
    docs, items = (
        [*enumerate(map(" ".join, word_lists))] for word_lists in (texts, items)
    )
    matches = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert {row[:2]: row.score for row in matches.collect()} == expected


def test_detects_reformatted_and_partial_copies_but_ignores_short_overlaps(spark):
    item = random_words(1, 80)
    texts = [
        f"{text(2, 10)} «{'—'.join(item).upper()}»",
        " ".join([*random_words(3, 20), *item[30:45], "unrelated"]),
        " ".join(item[30:37]),
        " ".join(sorted(item)),
        "前文。这是一个用来测试的很长的中文句子。后文",
    ]
    items = benchmark(
        spark, [(7, ", ".join(item)), (8, "这是一个用来测试的很长的中文句子")]
    )
    matches = sorted(
        find_contamination(documents(spark, list(enumerate(texts))), items).collect()
    )
    assert matches == [
        (0, 7, 160, 1.0, 10, 90),
        (1, 7, 30, 30 / 160, 20, 35),
        (4, 8, 32, 1.0, 2, 18),
    ]


def test_detects_item_that_dominates_corpus(spark):
    item = text(1, 12)
    docs = documents(
        spark,
        [
            (doc_id, item if doc_id % 3 else text(doc_id, 12))
            for doc_id in range(3, 600)
        ],
    )
    matches = find_contamination(docs, benchmark(spark, [(1, item)]))
    assert sorted(row.doc_id for row in matches.collect()) == [
        doc_id for doc_id in range(3, 600) if doc_id % 3
    ]


def test_handles_edge_case_rows(spark, capsys):
    item = text(1, 20)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (20, "the same id as a copy")]
    rows = [
        *clean_rows,
        (None, item),
        (20, f"{item} {item}"),
        (20, f"{item} {item}"),
        (21, f"{text(2, 450_000)} {item}"),
    ]
    items = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, item),
            (2, None),
            (3, ""),
            (4, "one"),
            (5, "of the"),
        ],
    )
    docs = with_conflicting_columns(documents(spark, rows), "item_id", "score")
    matches = Counter(
        (row.doc_id, row.item_id, row.start_word)
        for row in find_contamination(docs, items).collect()
    )
    expected_starts = [(None, 0), (20, 0), (20, 0), (21, 450_000)]
    assert matches == Counter(
        (doc_id, item_id, start)
        for doc_id, start in expected_starts
        for item_id in (1, None)
    )
    clean_docs = remove_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert Counter(row[:2] for row in clean_docs.collect()) == Counter(clean_rows)
    assert "Exchange" not in get_query_plan(clean_docs, capsys)


def test_handles_empty_input(spark):
    docs = documents(spark, [(1, text(1, 20)), (2, None)])
    items = benchmark(spark, [(1, text(1, 20))])
    assert find_contamination(docs.limit(0), items).collect() == []
    for empty_items in (items.limit(0), benchmark(spark, [(1, None)])):
        assert find_contamination(docs, empty_items).collect() == []
        assert remove_contaminated(docs, empty_items).count() == 2


def test_sample_data_leaks_match_substring_search(spark, data_dir):
    docs, items = (
        {
            row[id_column]: f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "
            for row in arrow_table.to_pylist()
        }
        for id_column, table_name in (("doc_id", "documents"), ("item_id", "benchmark"))
        for arrow_table in [pq.read_table(data_dir / f"sf0.01/{table_name}.parquet")]
    )
    expected = {
        (doc_id, item_id)
        for doc_id, doc in docs.items()
        for item_id, item in items.items()
        if item in doc
    }
    assert expected
    assert {
        row[:2] for row in benchmark_leaks(spark, data_dir / "sf0.01").collect()
    } == expected

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockwright.llm.jobs import TOKENIZER_NAME, packing_manifest
from stockwright.llm.packing import assemble_sequences, pack_pieces
from stockwright.llm.packing_plan import (
    solve_configuration_lp,
    best_fit_decreasing,
    plan_batches,
    group_by_rounded_length,
)
from stockwright.llm.tokenizing import tokenize_into_pieces
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    text,
    with_conflicting_columns,
)


def get_tokenizer_path(name: str = TOKENIZER_NAME) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, capacity, tokenizer_name=TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    for doc_id, content in rows:
        token_ids = [*tokenizer.encode(content or "", add_special_tokens=False).ids, 2]
        end_offsets = list(range(len(token_ids), 0, -capacity))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def validate_and_count_sequences(rows, capacity) -> int:
    """Assert that each sequence's pieces are contiguous and fit within `capacity`, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_piece_token_ids_match_whole_text_tokenization(spark, name):
    rng = random.Random(0)
    fragments = [*"  \n\t\xa0\u2003a'é!漢", "  ", "\n\n", "'s", "12", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(400)),
        text(1, 40_000),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, "one"),
        (900, " a" * 15),
        (901, " a" * 16),
        (902, " a" * 31),
    ]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows), "piece", "length"),
        get_tokenizer_path(name),
        16,
        2,
    )
    assert Counter(map(tuple, pieces.collect())) == Counter(
        reference_chunks(rows, 16, name)
    )


def test_null_and_empty_texts_yield_only_eos_token(spark):
    pieces = tokenize_into_pieces(
        documents(spark, [(1, None), (2, "")]), get_tokenizer_path(), 16, 2
    )
    assert sorted(pieces.select("doc_id", "ids").collect()) == [
        (1, b"\2\0\0\0"),
        (2, b"\2\0\0\0"),
    ]


def test_groups_have_equal_cardinality_and_round_up():
    assert group_by_rounded_length({9: 1, 8: 3, 7: 1, 5: 4}, 3) == {
        9: {9: 1, 8: 2},
        8: {8: 1, 7: 1, 5: 1},
        5: {5: 3},
    }


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 63), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 40),
)
def test_plan_covers_length_histogram_exactly(histogram, num_groups):
    planned_counts = Counter()
    for batch in plan_batches(histogram, 64, num_groups, 0.125):
        assert (
            0
            <= batch.room
            == 64 - sum(length * count for length, count in batch.contents)
            < 64
        )
        for length, count in batch.contents:
            planned_counts[length] += count * batch.sequences
    assert planned_counts == histogram


def test_configuration_lp_beats_best_fit_decreasing_on_classic_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert (
        sum(batch.sequences for batch in best_fit_decreasing([], histogram, 100))
        == 11_000
    )
    assert (
        sum(batch.sequences for batch in plan_batches(histogram, 100, 5, 0.125)) == 9000
    )


def test_rounding_slack_is_used_by_longer_pieces():
    histogram = {length: 300 - length for length in range(1, 256)}
    lower_bound = sum(length * count for length, count in histogram.items()) / 256
    assert (
        sum(batch.sequences for batch in plan_batches(histogram, 256, 100, 0.125))
        <= 1.002 * lower_bound
    )


def test_handles_skewed_lengths_duplicate_rows_and_invalid_lengths(spark):
    rows = (
        [(doc_id, 30 if doc_id % 2 else 1 + doc_id % 100) for doc_id in range(3000)]
        + [(5, 30)] * 3
        + [(None, 100)]
    )
    invalid_rows = [(1, None), (2, 0), (3, 101)]
    pieces = table(spark, "doc_id long, length long", rows + invalid_rows)
    packed = pack_pieces(
        with_conflicting_columns(
            pieces, "sequence_id", "offset", "rank", "slice", "place"
        ),
        100,
    ).collect()
    assert Counter((row.doc_id, row.length) for row in packed) == Counter(
        rows + invalid_rows
    )
    assert {row["a.b"] for row in packed} == {row.rank for row in packed} == {"clash"}
    assert {
        (row.doc_id, row.length) for row in packed if row.sequence_id is None
    } == set(invalid_rows)
    assigned_rows = [row for row in packed if row.sequence_id is not None]
    # The LP solution for the unrounded lengths, rounded down, is a lower bound on the sequence count.
    lower_bound = sum(
        count
        for _, count in solve_configuration_lp(
            Counter(length for _, length in rows), 100
        )
    )
    assert (
        lower_bound
        <= validate_and_count_sequences(assigned_rows, 100)
        <= 1.01 * lower_bound
    )


def test_documents_round_trip_through_assembled_sequences(spark):
    rows = [(doc_id, text(doc_id, 1 + doc_id % 9)) for doc_id in range(80)]
    packed = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), get_tokenizer_path(), 64, 2), 64
    )
    unpacked = [
        (span.document, sequence.ids[4 * span.offset : 4 * (span.offset + span.length)])
        for sequence in assemble_sequences(packed).collect()
        for span in sequence.spans
    ]
    assert sorted(unpacked) == [
        (doc_id, token_ids) for doc_id, *_, token_ids in reference_chunks(rows, 64)
    ]


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), get_tokenizer_path(), 16, 2), 16
        ).collect()
        == []
    )


def test_packs_sample_data_close_to_lower_bound(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist()
    ]
    expected = [
        (*metadata, zlib.crc32(token_ids))
        for *metadata, token_ids in reference_chunks(rows, 1024)
    ]
    packed = packing_manifest(spark, data_dir / "sf0.01").collect()
    assert sorted(row[:5] for row in packed) == sorted(expected)
    assert (
        validate_and_count_sequences(packed, 1024)
        <= 1.005 * sum(row.length for row in packed) / 1024
    )

import math
import random
from collections import Counter

import duckdb
import pytest

from stockwright.llm.jobs import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from stockwright.llm.top_k import SCORE_LIMIT, top_k_by_inner_product
from tests.llm.samples import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(candidates, queries, k):
    def quantize_valid_rows(rows):
        finite = [
            (n, v)
            for n, v in rows
            if None not in (n, v) and all(x is not None and math.isfinite(x) for x in v)
        ]
        return [
            (vec_id, tuple(math.floor(1024 * x) for x in vector))
            for vec_id, vector in finite
        ]

    for query_id, query in set(quantize_valid_rows(queries)):
        scores = [
            (sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in quantize_valid_rows(candidates)
            if n != query_id
        ]
        top_k = sorted(
            (-max(-SCORE_LIMIT, min(score, SCORE_LIMIT)), vec_id)
            for score, vec_id in scores
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def assert_matches_brute_force(spark, candidates, queries, k, **options):
    dfs = (
        with_conflicting_columns(
            table(spark, VECTOR_SCHEMA, rows), "vector", "score", "rank"
        )
        for rows in (candidates, queries)
    )
    actual = top_k_by_inner_product(*dfs, k, **options).collect()
    assert Counter(actual) == Counter(brute_force_top_k(candidates, queries, k))


@pytest.mark.parametrize("options", [{}, {"bins": 16, "block_bytes": 2000}])
def test_search_is_exact_when_a_third_of_the_vectors_tie(spark, options):
    rng = random.Random(0)
    rows = [
        (n, [rng.gauss(0, 0.3) for _ in range(6)] if n % 3 else [0.4] * 6)
        for n in range(-200, 400)
    ]
    rng.shuffle(rows)
    assert_matches_brute_force(spark, rows, rows[:20], 10, **options)


@pytest.mark.parametrize("k", [1, 4, 50])
def test_edge_case_vectors(spark, k):
    vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [0.0, 0.0],
        [-0.0001, 0.0009],
        [0.5],
        [0.5],
    ]
    rows = [
        *enumerate(vectors),
        (None, [9.0]),
        (20, [0.25] * 5000),
        (21, [1.0, 2.0]),
        (21, [1.0, 2.0]),
    ]
    assert_matches_brute_force(spark, rows, rows, k)


def test_scores_beyond_double_precision_stay_exact_and_saturate(spark):
    rows = [
        (1, [1e6 + 0.001, 1.0]),
        (2, [1e6 + 0.001, 0.001]),
        (3, [1e6 + 0.001, 0.002]),
        (4, [1e30]),
        (5, [-1e30]),
    ]
    assert_matches_brute_force(spark, rows, rows, 3)


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, [1.0])], 3)
    assert_matches_brute_force(spark, [(1, [1.0])], [], 3)


def test_matches_reference_sql_on_sample_data(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/sf0.1/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    actual_df = nearest_embeddings(spark, data_dir / "sf0.1")
    assert actual_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(actual_df.collect()) == sorted(expected)

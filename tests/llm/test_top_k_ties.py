"""Check that a task does not emit every tied pair when a third of the rows share the same vector."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from stockwright.llm.top_k import _QueryBlock, _select_partition_top_k


def test_partition_top_k_prunes_excess_ties():
    k = 3
    query_ids = np.arange(0, 6_000, 3)
    ids = np.random.default_rng(0).permutation(30_000)
    vectors = [
        [2.0] if vec_id == 29_999 else [float(vec_id % 3 == 0)] for vec_id in ids
    ]
    batches = pa.table({"id": ids, "vector": vectors}).to_batches(4_000)
    kth_scores = np.ones(len(query_ids), np.int64)
    block = _QueryBlock(
        query_ids, np.ones((len(query_ids), 1)), kth_scores, kth_scores, kth_scores + 1
    )
    result = pa.Table.from_batches(
        list(
            _select_partition_top_k(
                iter(batches), SimpleNamespace(value=block), scale=1, k=k
            )
        )
    )
    assert len(result) == k * len(query_ids)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in [29_999, *sorted({0, 3, 6} - {query_id})[:2]]
    }
    assert (
        set(zip(result["query_id"].to_pylist(), result["vec_id"].to_pylist()))
        == expected
    )

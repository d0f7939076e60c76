"""Unit tests for operators, using small in-memory DataFrames."""

import random
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockwright import Tier
from stockwright.operators import copies, joins, launches, masters, targets, tiers
from tests.comparison import assert_same_rows, create_df, collect_rows

LEFT_ROWS = [("a", n) for n in range(30)] + [("b", 1), ("b", 1), ("c", 2), (None, 3)]
RIGHT_ROWS = [("a", 10), ("b", 20), ("b", 21), ("d", 40), (None, 50)]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how, null_safe):
    expected = []
    for key, n in LEFT_ROWS:
        matches = [
            (key, n, value)
            for right_key, value in RIGHT_ROWS
            if right_key == key and (null_safe or key is not None)
        ]
        rows_by_join_type = {
            "inner": matches,
            "left": matches or [(key, n, None)],
            "semi" if matches else "anti": [(key, n)],
        }
        expected += rows_by_join_type.get(how, [])
    left_df = create_df(spark, "key string, n int", LEFT_ROWS)
    right_df = create_df(spark, "key string, value int", RIGHT_ROWS)
    joined_df = joins.salted_join(
        left_df, right_df, ["key"], how, spread_by=["n"], null_safe=null_safe
    )
    assert_same_rows(collect_rows(joined_df), expected)


def test_copartitioned_join_matches_left_join_on_all_keys(spark):
    left_df = create_df(spark, "key string, n int", [*LEFT_ROWS, ("b", None)])
    right_df = create_df(
        spark,
        "key string, n int, value int",
        [("a", 1, 10), ("a", 1, 11), ("b", 2, 20), ("b", None, 30)],
    )
    joined_df = joins.left_join_copartitioned(left_df, right_df, ["key"], ["n"])
    assert_same_rows(
        collect_rows(joined_df),
        collect_rows(left_df.join(right_df, ["key", "n"], "left")),
    )


def test_brand_with_two_codes_does_not_duplicate_products(spark):
    brand_lists = [("D1", "aa/ab"), ("D2", "AB"), ("D3", None)]
    distributors_df = create_df(
        spark, "distributor_code string, distributor_brand string", brand_lists
    )
    products_df = create_df(
        spark,
        "sku string, brand_key string",
        [("1", "ALPHA"), ("2", "BETA"), ("3", None)],
    )
    pairs_df = masters.join_carried_products(
        distributors_df, products_df, {"AA": "ALPHA", "AB": "ALPHA", "B.": "BETA"}
    )
    assert sorted(pairs_df.select("distributor_code", "sku").collect()) == [
        ("D1", "1"),
        ("D2", "1"),
    ]


def test_sales_rank_handles_names_shared_by_multiple_codes(spark):
    rng = random.Random(0)
    names = ["Alder", "ALDER", "ALDER ", None, None, None, "Birch"]
    rows = [
        (name, f"D{code}", f"S{sku}", rng.choice([0.0, 0.0, 1.5, 9.0]))
        for code, name in enumerate(names)
        for sku in range(8)
    ]
    expected = []
    for group_key in {name and name.upper() for name in names}:
        group_rows = sorted(
            (row for row in rows if (row[0] and row[0].upper()) == group_key),
            key=lambda r: (-r[3], r[2], r[1]),
        )
        expected += [(*row, rank) for rank, row in enumerate(group_rows, start=1)]
    pairs_df = create_df(
        spark,
        "distributor string, distributor_code string, sku string, monthly_am_qty double",
        rows,
    )
    assert_same_rows(collect_rows(tiers.with_sales_rank(pairs_df)), expected)


def test_tier_upper_bound_is_inclusive(spark):
    ranks_df = create_df(
        spark,
        "sales_rank int, lead_time_week double",
        [(rank, 0.5) for rank in (2, 3, 5, 6)],
    )
    tiered_df = tiers.with_tier(
        ranks_df, [Tier("A", 8, 2), Tier("B", 6, 5), Tier("C", 4)]
    )
    assert tiered_df.select("tier", "standard_weeks").collect() == [
        ("A", 8.5),
        ("B", 6.5),
        ("B", 6.5),
        ("C", 4.5),
    ]


def reference_capped_allocation(budget, recipients):
    """Iteratively allocate `budget` by weight until it is exhausted or every (cap, weight) recipient is at its cap."""
    allocations = [0.0] * len(recipients)
    while budget > 1e-9 and (
        below_cap := [
            i for i, (cap, _) in enumerate(recipients) if allocations[i] < cap
        ]
    ):
        budget_per_weight = budget / sum(recipients[i][1] for i in below_cap)
        for i in below_cap:
            new_allocation = min(
                recipients[i][0], allocations[i] + budget_per_weight * recipients[i][1]
            )
            budget, allocations[i] = (
                budget - (new_allocation - allocations[i]),
                new_allocation,
            )
    return allocations


def test_water_filling_matches_iterative_allocation(spark):
    rng = random.Random(0)
    expected = []
    for group in range(200):
        budget = rng.choice([0.0, 10.0, 100.0, 1000.0])
        recipients = rng.choices(
            list(product([0.0, 5.0, 20.0, 90.0], [0.5, 2.0, 7.0])), k=rng.randint(1, 8)
        )
        expected += [
            (group, budget, *recipient, amount)
            for recipient, amount in zip(
                recipients, reference_capped_allocation(budget, recipients)
            )
        ]
    input_df = create_df(
        spark,
        "brand int, budget double, cap double, weight double",
        [row[:-1] for row in expected],
    )
    allocated_df = targets.allocate_by_water_filling(
        input_df,
        Window.partitionBy("brand"),
        F.col("budget"),
        F.col("cap"),
        F.col("weight"),
    )
    assert_same_rows(collect_rows(allocated_df), expected)


def test_over_ordering_reduces_other_distributors_quotas(spark):
    expected = [
        ("North", "S", "A", 100, 40, 45.0, 60),
        ("North", "S", "B", 50, 30, 15.0, 60),
        ("North", "S", "C", 10, 30, 0.0, 60),
        ("North", "S", "D", None, 99, 0.0, 60),
        ("South", "S", "E", 10, 0, 0.0, 0),
        ("South", "S", "F", 10, 50, 0.0, 0),
        ("East", "S", "G", None, 5, 0.0, None),
    ]
    schema = "region string, sku string, distributor string, base_qty bigint, ordered_qty bigint"
    quotas_df = create_df(spark, schema, [row[:5] for row in expected])
    netted_df = launches.with_netted_remaining_qty(
        quotas_df.withColumn("entries", F.lit(1))
    )
    assert_same_rows(
        collect_rows(
            netted_df.select(
                *quotas_df.columns, "remaining_qty", "region_remaining_qty"
            )
        ),
        expected,
    )


def test_integer_quotas_sum_to_allocation_with_rounding_error_below_one(spark):
    rng = random.Random(0)
    weights = [
        (f"R{code % 2}", f"D{code}", rng.choice([0, 1, 1, 7, 300]))
        for code in range(1500)
    ]
    allocations = {
        (f"R{region}", f"S{qty}"): qty
        for region in range(2)
        for qty in (0, 1, 100, 99_999)
    }
    weights_df = create_df(
        spark, "region string, distributor_code string, weight bigint", weights
    )
    allocations_df = create_df(
        spark,
        "region string, sku string, allocation bigint",
        [(*k, n) for k, n in allocations.items()],
    )
    quotas = launches.compute_integer_quotas(weights_df, allocations_df).collect()
    assert all(abs(quota.quota_qty - quota.exact_qty) < 1 for quota in quotas)
    assert {
        key: sum(q.quota_qty for q in quotas if (q.region, q.sku) == key)
        for key in allocations
    } == allocations


@pytest.mark.parametrize("order", [[], ["key"]])
def test_replicate_rows_emits_every_copy(spark, order):
    counts = [
        1,
        2,
        copies.COPIES_PER_CHUNK,
        copies.COPIES_PER_CHUNK + 1,
        3 * copies.COPIES_PER_CHUNK,
        20_001,
    ]
    input_df = create_df(
        spark, "key bigint, copies bigint", [(count, count) for count in counts]
    )
    expected = [
        (count, copy_number) for count in counts for copy_number in range(1, count + 1)
    ]
    actual = collect_rows(copies.replicate_rows(input_df, "copies", order))
    assert (actual if order else sorted(actual)) == expected

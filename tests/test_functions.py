"""Tests for column expressions on hand-picked values. The malformed strings are synthetic."""

import math
import random
import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from stockwright.functions import dates, numbers, reorder, text
from stockwright.operators import demand, launches, orders
from stockwright.settings import DEFAULTS
from tests.comparison import create_df


def assert_expression_results(spark, schema, expression, cases):
    """Check `expression` against each case, given as a row's input values followed by the expected result."""
    df = create_df(spark, schema, [case[:-1] for case in cases])
    assert [value for (value,) in df.select(expression).collect()] == [
        case[-1] for case in cases
    ]


def test_key_normalization_trims_all_unicode_whitespace_and_nothing_else(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if c.isspace() and c not in separators
    ]
    padded = [(f"{space}dépôt a{space}", "DÉPÔT A") for space in spaces] + [
        (f"a{space}", "A") for space in spaces
    ]
    unchanged = [
        (value, value)
        for value in (None, "", "A  B", "\N{ZERO WIDTH SPACE}A", "~", "请", "\x1fA")
    ]
    # In UTF-8, the first input ends with the same byte as a no-break space.
    edge_cases = [("voilà", "VOILÀ"), ("straße", "STRASSE"), (" \t", "")]
    assert_expression_results(
        spark, "name string", text.folded("name"), padded + unchanged + edge_cases
    )


def test_parse_date_accepts_only_valid_year_month_day_strings(spark):
    valid = [
        ("2025-11-03", date(2025, 11, 3)),
        ("2025-1-3", date(2025, 1, 3)),
        ("2024-02-29", date(2024, 2, 29)),
    ]
    invalid = [
        None,
        "",
        "TBA",
        "2025-11-31",
        "2025-11",
        " 2025-11-03",
        "2025-11-03\n",
        "2025-11-03T10",
        "0000-01-01",
    ]
    assert_expression_results(
        spark,
        "day string",
        text.parse_date("day"),
        valid + [(value, None) for value in invalid],
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = [("2", 2.0), (" 1.5 ", 1.5), ("-.5", -0.5), ("+3.", 3.0), ("1E2", 100.0)]
    invalid = [
        None,
        "",
        "-",
        ".",
        "1,5",
        "2 weeks",
        "NaN",
        "inf",
        "1e999",
        "2d",
        "0x10",
    ]
    assert_expression_results(
        spark,
        "weeks string",
        text.parse_number("weeks"),
        valid + [(value, None) for value in invalid],
    )


def test_po_root_strips_one_reentry_suffix(spark):
    stripped = [("P_RES", "P"), ("P_RES1", "P"), ("P_RES_RES", "P_RES"), ("_RES", "")]
    unchanged = [
        (value, value)
        for value in (
            None,
            "P",
            "P_RES12",
            "P_res",
            "P_RES\n",
            "P_RES\N{ARABIC-INDIC DIGIT ONE}",
        )
    ]
    assert_expression_results(
        spark, "customer_order_no string", orders.po_root(), stripped + unchanged
    )


def test_effective_qty_uses_latest_fulfillment_stage(spark):
    schema = "outbound_qty bigint, prepare_qty bigint, delivery_notice_qty bigint, order_qty bigint"
    cases = [
        (1, 2, 3, 4, 1),
        (0, -2, 3, 4, -2),
        (None, 0, 3, 4, 3),
        (0, None, 0, 0, 0),
        (0, 0, 0, None, None),
    ]
    assert_expression_results(spark, schema, orders.effective_qty(), cases)


def test_launch_orders_count_against_quota_only_from_launch_date(spark):
    day_before = date(2025, 11, 19)
    launch_date = date(2025, 11, 20)
    included = [
        ("QRL-117", launch_date),
        ("QRL-116", day_before),
        ("QRL-116", None),
        ("qrl-117", day_before),
        (None, launch_date),
    ]
    excluded = [
        ("QRL-117", day_before),
        ("QRL-117", None),
        (None, day_before),
        (None, None),
    ]
    lines_df = create_df(spark, "sku string, order_date date", included + excluded)
    assert (
        lines_df.filter(launches.counts_against_quota(DEFAULTS)).collect() == included
    )


@pytest.mark.parametrize("zone", ["Pacific/Auckland", "America/Los_Angeles"])
def test_to_utc_date_ignores_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    cases = [
        (-1, date(1969, 12, 31)),
        (0, date(1970, 1, 1)),
        (86_399_999_999, date(1970, 1, 1)),
        (None, None),
    ]
    assert_expression_results(
        spark, "micros bigint", dates.to_utc_date(F.timestamp_micros("micros")), cases
    )


def test_numeric_helpers_propagate_nulls(spark):
    assert_expression_results(
        spark,
        "a double",
        numbers.clip_at_zero(F.col("a")),
        [(None, None), (-1.0, 0.0), (2.5, 2.5)],
    )
    assert_expression_results(
        spark,
        "a double, b double",
        numbers.least_or_null(F.col("a"), F.col("b")),
        [(None, 1.0, None), (2.0, 1.0, 1.0)],
    )


def test_round_to_integer_rounds_half_away_from_zero(spark):
    assert_expression_results(
        spark,
        "a double",
        numbers.round_to_integer(F.col("a")),
        [(2.5, 3), (-2.5, -3), (0.49999999999999994, 0)],
    )


def test_deterministic_sum_is_order_independent(spark):
    rng = random.Random(0)
    values = [rng.uniform(0, 10.0 ** rng.randint(0, 9)) for _ in range(300)]
    permutations_df = create_df(
        spark,
        "trial int, value double",
        [(t, v) for t in range(20) for v in rng.sample(values, 300)],
    )
    sums_df = permutations_df.groupBy("trial").agg(
        F.sum("value"), numbers.deterministic_sum(F.col("value"))
    )
    _, builtin_sums, deterministic_sums = zip(*sums_df.collect())
    assert len(set(builtin_sums)) > 1
    assert len(set(deterministic_sums)) == 1
    assert deterministic_sums[0] == pytest.approx(math.fsum(values), rel=1e-15)


def test_total_weekly_rate_is_zero_when_returns_offset_sales(spark):
    df = create_df(spark, "monthly double", [(qty / 3,) for qty in (1, 7, 2, -10)])
    assert df.agg(demand.total_weekly_rate(F.col("monthly"), DEFAULTS)).first()[0] == 0


def test_top_up_and_shortfall_differ_on_negative_stock_and_rounding(spark):
    schema = "stock bigint, rate double, standard_weeks double, blocked boolean"
    quantities = F.struct(
        *(
            rule(F.col("stock"), F.col("rate"))
            for rule in (reorder.top_up_qty, reorder.shortfall_qty)
        )
    )
    cases = [
        (10, 7.5, 4.5, False, (24, 23.75)),
        (-10, 7.0, 4.0, False, (28, 38.0)),
        (28, 7.0, 4.0, False, (0, 0.0)),
        (-40, -7.0, 4.0, False, (0, 12.0)),
        (0, 7.0, 4.0, True, (0, 0.0)),
        (-10, 7.0, None, False, (0, 0.0)),
        (-10, 7.0, 0.0, False, (0, 0.0)),
        (-10, 0.0, 4.0, False, (0, 0.0)),
    ]
    assert_expression_results(spark, schema, quantities, cases)


def test_value_to_pack_qty_rounds_up_to_whole_packs(spark):
    packs = [(250.0, 10.0, 12, 36), (240.0, 10.0, 12, 24), (250.0, 10.0, 50, 50)]
    single_units = [(245.0, 10.0, size, 25) for size in (None, 0, 51)]
    unpriced = [(250.0, 0.0, 12, 0), (250.0, None, 12, 0), (None, 10.0, 12, 0)]
    schema = "value double, price_for_distri double, inner_pcs int"
    assert_expression_results(
        spark,
        schema,
        reorder.value_to_pack_qty(F.col("value"), DEFAULTS),
        packs + single_units + unpriced,
    )

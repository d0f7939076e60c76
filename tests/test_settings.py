from dataclasses import replace
from datetime import date

import pytest

from stockwright import Period, Settings, Tier


def test_periods_derive_from_run_date_across_year_boundary():
    settings = Settings(run_date=date(2024, 3, 31))
    assert settings.demand_period == Period(date(2023, 12, 1), date(2024, 2, 29))
    assert settings.demand_period.prior == Period(date(2023, 9, 1), date(2023, 11, 30))
    assert settings.target_month == Period(date(2024, 2, 1), date(2024, 2, 29))
    assert settings.suggestion_demand_period == Period(
        date(2023, 10, 1), date(2023, 12, 31)
    )


def test_period_months_includes_partial_months():
    months = Period(date(2025, 12, 20), date(2026, 1, 5)).months
    assert [month.first for month in months] == [date(2025, 12, 1), date(2026, 1, 1)]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2025, 2, 1), date(2025, 1, 31))


def test_from_dict_parses_values_into_typed_settings():
    tiers = [{"name": "Core", "weeks": 5, "last_rank": 3}, {"name": "Rest", "weeks": 2}]
    parsed = Settings.from_dict(
        {"run_date": "2026-02-03", "launch_skus": ["A"], "tiers": tiers}
    )
    typed_tiers = (Tier("Core", 5, 3), Tier("Rest", 2))
    assert parsed == Settings(
        run_date=date(2026, 2, 3), launch_skus=("A",), tiers=typed_tiers
    )


@pytest.mark.parametrize(
    ("values", "message"),
    [
        ({"lead_brnad": "X"}, "unknown settings: lead_brnad"),
        ({"demand_months": 0}, "at least 1"),
        ({"order_type": "Sample"}, "order_type .* must be in upper case"),
        ({"suggestion_regions": "METRO"}, "suggestion_regions must be a list"),
        ({"tiers": [{"name": "All", "weeks": 4, "last_rank": 9}]}, "final tier"),
    ],
)
def test_from_dict_rejects_invalid_settings(values, message):
    with pytest.raises(ValueError, match=message):
        Settings.from_dict(values)


def test_fingerprint_is_deterministic_and_changes_with_settings():
    assert Settings().fingerprint == Settings().fingerprint
    assert replace(Settings(), successors={}).fingerprint != Settings().fingerprint

"""Business parameters for all jobs. The run date is explicit so that runs are reproducible."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields
from datetime import date
from typing import Any

from stockwright.periods import Period

# Maps the brand codes used in distributor contracts to brand names.
BRAND_CODES = {
    "QRL": "QUORELLE",
    "MVT": "MIVANTO",
    "TZL": "TUZELIA",
    "DV": "DREVOSSA",
    "HX": "HOXMIRA",
}
# Maps each retired distributor to the successor that took over its business.
DISTRIBUTOR_SUCCESSORS = {
    "BRAMVIK DEPOT": "KELDORVA DEPOT",
    "SOLTHREN DEPOT": "NUVRESK DEPOT",
}
# Maps each brand to its column in the targets table.
TARGET_COLUMNS = {
    "QUORELLE": "quorelle_target",
    "MIVANTO": "mivanto_target",
    "TUZELIA": "tuzelia_target",
}
# These settings are compared with upper-cased text, so a lower-case value would silently match nothing.
UPPER_CASE_SETTINGS = (
    "successors",
    "brand_codes",
    "blocked_statuses",
    "on_hand_tag",
    "order_type",
    "target_type",
    "lead_brand",
    "tiered_brands",
    "suggestion_regions",
    "suggestion_brand",
)


@dataclass(frozen=True)
class Tier:
    """A tier of SKUs ranked up to `last_rank`, with `weeks` of stock cover. The final tier has no `last_rank`."""

    name: str
    weeks: float
    last_rank: int | None = None


@dataclass(frozen=True)
class Settings:
    """Planning parameters that can be configured per run. Month offsets are relative to the month of `run_date`."""

    run_date: date = date(2025, 11, 25)

    # Demand is averaged over the full months before the planned month, or through the month of `last_demand_month`.
    demand_months: int = 3
    last_demand_month: date | None = None
    days_per_month: int = 30
    successors: Mapping[str, str] = field(default_factory=DISTRIBUTOR_SUCCESSORS.copy)

    # Order eligibility of distributors and SKUs.
    active_status: str = "Active"
    brand_codes: Mapping[str, str] = field(default_factory=BRAND_CODES.copy)
    blocked_statuses: tuple[str, ...] = ("DISCONTINUED", "STOP PO", "OOS")
    unknown_status: str = "UNAVAILABLE"
    max_pack_size: int = 50

    # Stock counts and purchase orders.
    on_hand_tag: str = "CURRENT STOCK"
    in_transit_tag: str = "IN TRANSIT"
    order_type: str = "GT DIRECT PURCHASE"
    # The delivery model treats longer lead times in the master data as typos, and therefore as unknown.
    max_lead_weeks: float = 52.0

    # Order top-up towards the sell-in target. If `headroom_assortments` is None, every SKU gets headroom.
    target_type: str = "SELL IN"
    target_month_offset: int = -1
    target_columns: Mapping[str, str] = field(default_factory=TARGET_COLUMNS.copy)
    headroom_assortments: tuple[str, ...] | None = ("Must Have SKU", "Best Selling SKU")
    headroom_weeks: float = 2.0
    max_cover_weeks: float = 24.0

    # Lead-brand sales roll stock counts forward and determine each distributor's share of new product allocations.
    lead_brand: str = "QUORELLE"
    allocation_month_offset: int = 0
    launch_skus: tuple[str, ...] = ("QRL-117", "QRL-118", "QRL-119", "QRL-120")
    launch_date: date = date(2025, 11, 20)

    # Regional order suggestion: planning month, brand ranking and output filters.
    suggestion_month_offset: int = -2
    tiered_brands: tuple[str, ...] = ("QUORELLE", "MIVANTO", "TUZELIA")
    tiers: tuple[Tier, ...] = (
        Tier("Must Have SKU", 8.0, 16),
        Tier("Best Selling SKU", 6.0, 46),
        Tier("Popular SKU", 4.0, 112),
        Tier("Others SKU", 4.0),
    )
    suggestion_regions: tuple[str, ...] = ("WEST COAST", "METRO")
    suggestion_brand: str = "QUORELLE"

    def __post_init__(self) -> None:
        if self.demand_months < 1 or self.days_per_month < 1:
            raise ValueError("demand_months and days_per_month must be at least 1")
        for setting in fields(self):
            if isinstance(setting.default, tuple) and isinstance(
                getattr(self, setting.name), str
            ):
                raise ValueError(
                    f"{setting.name} must be a list of values, not one text"
                )
        for name in UPPER_CASE_SETTINGS:
            serialized = json.dumps(getattr(self, name), ensure_ascii=False)
            if serialized != serialized.upper():
                raise ValueError(
                    f"{name} is compared with upper-cased text, so it must be in upper case"
                )
        ranks = [tier.last_rank for tier in self.tiers]
        if (
            not ranks
            or ranks[-1] is not None
            or None in ranks[:-1]
            or ranks[:-1] != sorted(ranks[:-1])
        ):
            raise ValueError(
                "tiers must have rising last ranks, and the final tier none"
            )

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON or TOML, using defaults for omitted keys."""
        unknown_keys = sorted(set(values) - {setting.name for setting in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        parsed = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
        for name in parsed.keys() & {"run_date", "launch_date", "last_demand_month"}:
            parsed[name] = date.fromisoformat(str(parsed[name]))
        if "tiers" in parsed:
            parsed["tiers"] = tuple(Tier(**tier) for tier in parsed["tiers"])
        return cls(**parsed)

    @property
    def fingerprint(self) -> str:
        """A hash that jobs use to check whether stored results were produced with these settings."""
        return hashlib.sha256(
            json.dumps(asdict(self), sort_keys=True, default=str).encode()
        ).hexdigest()[:16]

    @property
    def run_month(self) -> Period:
        return Period.month_of(self.run_date)

    @property
    def demand_period(self) -> Period:
        following_month = (
            Period.month_of(self.last_demand_month, 1)
            if self.last_demand_month
            else self.run_month
        )
        return following_month.months_before(self.demand_months)

    @property
    def target_month(self) -> Period:
        return Period.month_of(self.run_date, self.target_month_offset)

    @property
    def allocation_month(self) -> Period:
        return Period.month_of(self.run_date, self.allocation_month_offset)

    @property
    def suggestion_month(self) -> Period:
        return Period.month_of(self.run_date, self.suggestion_month_offset)

    @property
    def suggestion_demand_period(self) -> Period:
        return self.suggestion_month.months_before(self.demand_months)

    @property
    def tiered_brand_codes(self) -> dict[str, str]:
        return {
            code: brand
            for code, brand in self.brand_codes.items()
            if brand in self.tiered_brands
        }


DEFAULTS = Settings()

"""Replenishment planning for a distributor network, on Spark."""

from stockwright.periods import Period
from stockwright.session import build_session
from stockwright.settings import Settings, Tier
from stockwright.sources.stored import StoredTable
from stockwright.sources.warehouse import Catalog

__all__ = ["Catalog", "Period", "Settings", "StoredTable", "Tier", "build_session"]

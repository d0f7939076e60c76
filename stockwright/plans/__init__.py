"""End-to-end jobs: open order lines, the replenishment plan, the order suggestion, and their daily runs."""

"""Models trained on historical data and evaluated on a holdout month."""

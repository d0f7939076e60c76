"""Read source tables and persist intermediate and final results to shared storage."""

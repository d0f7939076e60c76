"""Reusable DataFrame transformations shared by the reports, plans and streaming jobs."""

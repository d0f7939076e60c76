"""Idempotent load jobs that keep a stored table in sync with its source and can be restarted at any point.

Each job takes an `output` folder and returns the stored data. If no folder is given, it writes to the
session's scratch space.
"""

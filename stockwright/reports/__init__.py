"""Planning reports computed from the source tables.

Each report takes a SparkSession, a location and optional settings, and returns a DataFrame.
Unless documented otherwise, names and SKUs are joined on normalized keys and each lookup returns one
value, so there is exactly one row per distributor code and SKU. The `*_sql` modules compute the same
results in DuckDB SQL, as an independent check.
"""

"""Inputs: the Parquet tables, uploaded CSV rosters, blank templates and the built-in forms."""

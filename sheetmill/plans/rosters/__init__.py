"""Roster jobs: candidate cleaning, data quality checks and person-level analysis."""

"""Tests for the corpus operators. All documents, insults and corrupt files are synthetic."""

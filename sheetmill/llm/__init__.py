"""Prepare text corpora for language model training: filtering, deduplication and mixing.

The operators take and return DataFrames. ``jobs`` applies each of them to a data directory.
"""

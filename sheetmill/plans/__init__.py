"""The batch jobs. Each takes a session and a data folder, and returns its result.

Those that also take an ``output_dir`` store tables and documents there before they return.
"""

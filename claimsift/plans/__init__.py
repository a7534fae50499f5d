"""Batch jobs and reports, written against DataFrames and table objects."""

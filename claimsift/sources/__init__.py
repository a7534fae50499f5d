"""Readers and writers for the tables, files and feeds used by the jobs."""

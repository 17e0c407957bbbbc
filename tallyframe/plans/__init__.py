"""Queries over a folder of input tables, and file-to-file jobs."""

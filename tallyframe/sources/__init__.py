"""Readers for the raw inputs: visitor CSV, titles and adjacency text, event lines."""

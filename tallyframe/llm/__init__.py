"""Operators that prepare text corpora for training language models.

Nothing outside this package imports it, so a deployment that only needs the
log and link-graph jobs can leave the folder out.
"""

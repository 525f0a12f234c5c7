"""Preparation of text corpora for model training: filtering, deduplication, mixing, packing and search.

Every operator takes DataFrames and returns DataFrames. Extra input columns
are ignored, so their names may be anything; columns an operator reads are
named by arguments.
"""

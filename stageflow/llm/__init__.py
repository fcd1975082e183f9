"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, packing, formatting.

Every operator takes and returns DataFrames. `queries` holds the jobs that
apply them to a folder of Parquet tables. Nothing else in the library imports
this package.
"""

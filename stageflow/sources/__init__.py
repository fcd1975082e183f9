"""Readers and stores: Parquet tables, CSV exports on storage or held as text, saved models."""

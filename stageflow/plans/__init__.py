"""The jobs: one function of (spark, data_dir, ...) per query, with SQL statements of expected
results beside them."""

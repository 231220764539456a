"""Entry points for reports and jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of input tables, each named ``<table>.parquet``. Queries compute their results
directly from these tables. Jobs write their output to a scratch directory, then read it back and return it.
"""

"""Runnable jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the stored tables (``trade_log.parquet``,
``feed_frames.parquet``, ``raw_records.parquet``, ``bar_records.parquet``,
``partial_bars.parquet``).  Modules that carry a ``*_SQL`` constant state the
same result as DuckDB SQL over those tables, registered as views under their
table names; the tests compare the job with it.
"""

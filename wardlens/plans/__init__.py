"""Batch reports and jobs.

Functions taking ``(spark, sf_dir)`` read the source tables in ``sf_dir``. The ``run_*`` functions
are jobs: they take input and output paths and publish their tables atomically. Each module's
``*_sql`` counterpart defines the equivalent DuckDB queries, for cross-checking.
"""

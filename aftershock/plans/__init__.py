"""End-to-end reports and studies over the raw extracts.

Each report is a function of DataFrames, so it can run on any source, and
has a ``run_*`` companion taking ``(spark, source_dir)`` that loads the
Parquet extracts from ``source_dir`` and builds the report.
"""

"""The analyses.

Each module holds functions of DataFrames (the analysis itself) and, next to each, a
job of ``(spark, base_dir)`` that reads the raw tables under ``base_dir`` and runs it.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame, with a
``*_job(spark, base_dir)`` that applies it to a whole table of the input folder.
"""

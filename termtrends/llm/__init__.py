"""Operators that turn a crawled text corpus into training data.

Each module holds one operator as functions from DataFrames to DataFrames and
a ``*_job(spark, tables_dir)`` function that applies it to its whole table.
"""

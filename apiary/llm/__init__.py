"""Preparing text corpora for training language models.

Each module holds one operator: a function over DataFrames with its own parameters, and
a job ``(spark, tables_dir)`` that applies it to a whole table.  ``storage`` and ``text``
hold what several of them share.  Nothing outside this package imports it.
"""

"""Preparation of large text collections for language-model training.

Each module holds one operator over a table of texts. Operators take DataFrames or columns and return whole
results; the ``*_query(spark, root)`` function at the end of a module runs it over the landed tables.
"""

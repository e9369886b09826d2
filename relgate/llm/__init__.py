"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface, and a small job function
``(spark, data_dir) -> DataFrame`` that applies it to whole tables. Nothing else in the
library imports this package.
"""

"""Operators that prepare large text corpora for training language models.

Each module holds one operator with a general interface, and a function of
(spark, tables_dir) that applies it to the whole ``documents`` or ``pages``
table of a folder with production parameters.
"""

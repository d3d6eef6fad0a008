"""Operators that prepare a document corpus for language-model training.

Each module holds one operator with its own DataFrame interface, and a thin
query ``(spark, data_dir)`` that applies it to the whole ``documents`` table.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface, and one function
``(spark, data_dir) -> DataFrame`` that applies it to a whole stored table.
Nothing else in the library imports this subpackage.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator on ordinary DataFrames and, at its end, the job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.  Modules
whose tasks run Python need this package on the executors: install it there or
pass it with ``--py-files``.
"""

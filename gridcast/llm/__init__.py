"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own general interface and a job
``job(spark, base_dir) -> DataFrame`` that applies it to a stored table.
"""

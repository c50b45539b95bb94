"""Operators that prepare text collections for training language models.

Every operator takes and returns DataFrames.  Work that Spark's functions
express runs as DataFrame operations; byte- and word-level work runs in
Arrow batches inside Spark tasks.  Nothing else in the library imports this
subpackage.
"""

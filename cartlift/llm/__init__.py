"""Operators that turn a text corpus into training data for language models.

Each operator is a module of DataFrame functions, and ``jobs`` applies them to the tables in a
directory. All operators follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Operators that add columns overwrite existing columns of the same name and preserve the rest.
* Intermediate results are written as Parquet under ``spark.checkpoint.dir``, and randomness comes
  from hashing a seed with the data, so a task retried after executor loss produces the same rows.
"""

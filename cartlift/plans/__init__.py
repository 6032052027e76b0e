"""End-to-end batch jobs that read the shop's tables, apply operators and write the outputs.

Each job takes a Spark session and the input directory, and returns its result. Jobs that write
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
``sql/`` contains the reference SQL implementations used by the tests.
"""

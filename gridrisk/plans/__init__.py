"""Batch jobs. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Jobs that write output take ``out_dir``, defaulting to a new directory in ``spark.checkpoint.dir``.
"""

"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its result. Jobs that write
files also accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

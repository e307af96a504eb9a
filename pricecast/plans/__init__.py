"""Batch jobs.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that
persist tables also take ``out_dir``, which defaults to a new directory on shared storage.
"""

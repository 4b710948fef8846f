"""Batch jobs and reports.

Each report takes a SparkSession and `data_dir`, the directory of input tables, and returns a
DataFrame. Reports that also write a table take `output`, the target warehouse directory, which
defaults to a new directory under `spark.checkpoint.dir`.
"""

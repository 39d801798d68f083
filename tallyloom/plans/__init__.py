"""Reports and jobs, with one package per business domain.

Each takes a SparkSession and the source tables (a directory or DataFrames keyed by name) and returns a DataFrame.
Business parameters such as cutoff dates are keyword arguments. Jobs that write tables accept an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

"""End-to-end jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables (one
``<name>.parquet`` per table) and returns a DataFrame; jobs with outputs to
keep also write them, below the session's shared ``spark.checkpoint.dir``
unless given a path.  Parameters default to the daily job's settings.
"""

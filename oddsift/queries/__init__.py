"""Built-in queries. Each takes a Spark session and a directory of source tables, and returns a DataFrame.

A query that wraps a full job writes to a new directory under ``spark.checkpoint.dir`` and reads the result back.
To keep a job's tables, run it from ``oddsift.jobs`` or the command line with your own output directory.
"""

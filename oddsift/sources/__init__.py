"""Read source tables and write results on any file system supported by Spark."""

"""Batch jobs that read stored tables, run plans and publish the results to an output directory."""

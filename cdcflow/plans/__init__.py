"""Batch jobs. Each takes DataFrames or tables and returns or stores its result."""

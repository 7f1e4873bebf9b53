"""Batch jobs and reports: each reads a directory of input tables and returns a DataFrame."""

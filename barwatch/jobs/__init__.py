"""Batch jobs that compose operators and write the results to files and tables."""

"""Batch jobs that connect operators to their output tables, topics and folders."""

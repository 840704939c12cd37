"""Batch jobs that take DataFrames, publish tables to a directory, and return the main table.

Inputs are never modified. Invalid input is quarantined in a separate table with the rejection
reason, and an interrupted job can safely be rerun.
"""

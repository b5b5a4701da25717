"""Batch ETL jobs, run by a scheduler or from the command line."""

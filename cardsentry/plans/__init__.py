"""Batch jobs that modify the warehouse."""

"""Batch jobs that move transactions from landing files to the serving tables."""

"""Reproducible synthetic transactions with injected defects, for testing downstream jobs."""

"""Exact reports on customers, merchants and suspicious purchases."""

"""Tillroll: load, clean, aggregate, serve and analyse purchase transactions on Spark."""

__version__ = "0.1.0"

"""Approximate queries backed by compact, mergeable sketches."""

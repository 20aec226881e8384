"""I/O for landing files, tables and scratch space."""

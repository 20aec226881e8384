"""Data quality checks that locate and quantify issues in landing, bronze and serving data."""

"""Customer and purchase models, trained and applied on Spark."""

"""Corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    # Binary labels (1 or 0) for a subset of the documents.
    "labels": ("doc_id", "quality", "toxic"),
    "conversations": ("conv_id", "turn", "role", "text"),
    # Vectors are arrays of floats or doubles.
    "embeddings": ("vec_id", "embedding", "label"),
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*COLUMNS[name])

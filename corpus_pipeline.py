"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output. All but the last preserve the documents schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tillroll.llm.bpe import encode_texts, load_vocabulary
from tillroll.llm.minhash import drop_near_duplicates
from tillroll.llm.mixing import cycled_weights, mix_sources, repeat_copies
from tillroll.llm.pii import redact_pii
from tillroll.llm.quality import (
    filter_by_quality,
    fit_quality_model,
    add_quality_statistics,
)
from tillroll.llm.queries import MAX_EPOCHS, MIX_BUDGET, SOURCE_WEIGHTS
from tillroll.llm.tables import COLUMNS, load
from tillroll.sources.scratch import materialize, release

DOCUMENT_COLUMNS = COLUMNS["documents"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using quality rules calibrated on the labels table in ``sf_dir``."""
    model = fit_quality_model(
        add_quality_statistics(docs), load(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs.select(*DOCUMENT_COLUMNS), model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    redacted = redact_pii(docs.select(*DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero, one or two times."""
    mixed = mix_sources(
        docs, cycled_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )
    return repeat_copies(mixed).select(*DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token IDs decode to the original text."""
    return encode_texts(docs, load_vocabulary(), round_trip=True).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("pii", redact_documents),
    ("source_mixing", mix_documents),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each as Parquet on shared storage."""
    docs = load(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    return docs

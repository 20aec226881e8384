"""Queries that apply the corpus operators to full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from tillroll.llm.bpe import encode_texts, load_vocabulary
from tillroll.llm.chat import rotate_perspectives
from tillroll.llm.embeddings import near_duplicate_vectors
from tillroll.llm.language import fit_language_model, identify_language
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.minhash import near_duplicate_groups
from tillroll.llm.mixing import cycled_weights, mix_sources, prose_ratio
from tillroll.llm.pii import detect_pii
from tillroll.llm.pii_patterns import BASE_KINDS
from tillroll.llm.quality import (
    fit_quality_model,
    score_quality,
    add_quality_statistics,
)
from tillroll.llm.sharding import assign_shards, text_size
from tillroll.llm.shingles import SimilarityConfig
from tillroll.llm.tables import load
from tillroll.llm.words import word_count
from tillroll.sources.scratch import materialize

SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def _format_labels(spans: Column) -> Column:
    return array_join(array_sort(array_distinct(spans["label"])), ",")


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    return array_join(transform(spans, format_span), ",")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, with a text checksum."""
    stats_df = load(spark, data_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    return assign_shards(stats_df, SHARDS, key="text_hash", size="size").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = load(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    predictions_df = identify_language(docs, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the regex-matched spans."""
    pii_df = detect_pii(load(spark, data_dir, "documents"))
    base_spans = F.filter("personal_data", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii_df.select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("personal_data")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for source weights 3, 1, 2 and a 150% corpus budget."""
    stats_df = materialize(
        load(spark, data_dir, "documents").select(
            "doc_id",
            "source",
            xxhash64("text").alias("text_hash"),
            word_count("text").alias("size"),
            prose_ratio().alias("quality"),
        )
    )
    mixed_df = mix_sources(
        stats_df,
        cycled_weights(stats_df, SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_EPOCHS,
        size="size",
        quality="quality",
        identity=("doc_id", "text_hash"),
    )
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the rules and the forest."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    stats_df = materialize(add_quality_statistics(docs).drop("text"))
    model = fit_quality_model(stats_df, load(spark, data_dir, "labels"))
    return score_quality(stats_df, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training from each participant's perspective."""
    return rotate_perspectives(load(spark, data_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents that share at least 80% of four-word shingles."""
    return near_duplicate_groups(
        load(spark, data_dir, "documents"), SimilarityConfig(words=4)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact license matches and the labels of all detected licenses."""
    spans = col("licenses")
    exact_spans = F.filter(spans, lambda span: span["exact"])
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(exact_spans).cast("long").alias("n_base"),
        array_min(exact_spans["start"]).alias("first_word"),
        array_max(exact_spans["start"]).alias("last_word"),
        _format_labels(exact_spans).alias("base_labels"),
        _format_labels(spans).alias("labels"),
        coalesce(array_max(spans["score"]), lit(0.0)).alias("score"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded_df = encode_texts(
        load(spark, data_dir, "documents"), load_vocabulary(), round_trip=True
    )
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and group, linking pairs with cosine similarity >= 0.9."""
    return near_duplicate_vectors(load(spark, data_dir, "embeddings"))

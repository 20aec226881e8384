"""Quality filtering: heuristic rules, then an isolation forest over the text statistics.

The rules reject documents that are too short or too repetitive. The forest detects statistical
outliers, using an anomaly threshold calibrated on labelled documents.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, floor, struct

from tillroll.functions.draws import random_bits
from tillroll.llm.forest import IsolationForest, grow_forest
from tillroll.llm.words import WordBatch, map_texts, mix64, split_words, struct_array
from tillroll.operators.joins import join_lookup
from tillroll.sources.scratch import staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

# Without both good and bad labels, reject only documents with at most half the average path length.
UNCALIBRATED_THRESHOLD = 2**-0.5

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_letterless_words",
    "n_top_word",
)

_REPEAT_NGRAM_SIZE = 3
_LONG_WORD_LENGTH = 20
_SCORE_BINS = 1000

# Pseudocounts that smooth the repetition ratios, so a single repeat does not look anomalous.
_PRIOR_WORDS, _PRIOR_LINES = 100, 20


def _flag_repeated_words(words: WordBatch) -> np.ndarray:
    """Flag each word that is part of an n-gram occurring more than once in its text."""
    starts = np.flatnonzero(words.remaining() >= _REPEAT_NGRAM_SIZE)
    salts = mix64(np.arange(len(words.counts), dtype=np.uint64))
    ngram_hashes = (words.window_hashes(_REPEAT_NGRAM_SIZE) + salts[words.text])[starts]
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[order[np.append(duplicates, duplicates + 1)]]
    is_repeated = np.zeros(len(words.text), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        is_repeated[repeated_starts + offset] = True
    return is_repeated


def _count_characters(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Compute character-level statistics for each word in the vocabulary."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    joined = "".join(vocabulary.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)

    def count_per_word(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, np.cumsum(lengths) - lengths, dtype=np.int64)

    n_letters = count_per_word(np.char.isalpha(code_points.view("U1")))
    return {
        "word_chars": lengths,
        "n_symbols": count_per_word(
            np.isin(code_points, [ord(symbol) for symbol in SYMBOLS])
        ),
        "n_letters": n_letters,
        "n_capitals": count_per_word(np.char.isupper(code_points.view("U1"))),
        "n_letterless_words": n_letters == 0,
    }


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    stats = {name: np.zeros(len(texts), np.int64) for name in STATISTICS}
    stats["n_words"] = words.counts
    starts = np.cumsum(words.counts) - words.counts
    has_words = words.counts > 0
    word_stats = {
        name: values[words.code]
        for name, values in _count_characters(words.vocabulary).items()
    }
    for name, values in {
        **word_stats,
        "n_repeat_words": _flag_repeated_words(words),
    }.items():
        stats[name][has_words] = np.add.reduceat(
            values, starts[has_words], dtype=np.int64
        )

    text_word_keys, counts = np.unique(
        words.text << 32 | words.code, return_counts=True
    )
    np.maximum.at(stats["n_top_word"], text_word_keys >> 32, counts)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        stats["n_lines"][row], stats["n_dup_lines"][row] = len(lines), len(lines) - len(
            set(lines)
        )
    return struct_array(**stats)


def add_quality_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the :data:`STATISTICS` columns for each full text. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words and ``n_symbols`` those in :data:`SYMBOLS`.
    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words in any trigram that occurs more than once in the text, and
    ``n_top_word`` is the count of its most frequent word. All are 0 for a null or empty text.
    """
    stats = map_texts(
        text_col,
        _compute_text_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )
    return docs.withColumns({name: stats[name] for name in STATISTICS})


def _fails_rules(get_stat: Callable) -> Column | np.ndarray:
    """Flag rows that fail the base rules. ``get_stat`` looks up a column or array by name."""
    n_words = get_stat("n_words")
    n_repeated = get_stat("n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def _unpack_statistics(stats: pa.StructArray) -> dict[str, np.ndarray]:
    return {name: stats.field(name).to_numpy() for name in STATISTICS}


def _features(stats: pa.StructArray) -> np.ndarray:
    """Convert the statistics to ratios in [0, 1], so that text length alone is not an anomaly."""
    counts = _unpack_statistics(stats)
    n_words = counts["n_words"]
    n_chars = counts["word_chars"]
    ratios = [
        ("word_chars", n_words * _LONG_WORD_LENGTH),
        ("n_symbols", n_words),
        ("n_symbols", n_chars),
        ("n_letters", n_chars),
        ("n_capitals", counts["n_letters"]),
        ("n_letterless_words", n_words),
        ("n_top_word", n_words + _PRIOR_WORDS),
        ("n_repeat_words", n_words + _PRIOR_WORDS),
        ("n_dup_lines", counts["n_lines"] + _PRIOR_LINES),
    ]
    return np.stack(
        [counts[name] / np.maximum(total, 1) for name, total in ratios], 1
    ).clip(max=1)


def _anomaly_score(forest: IsolationForest) -> Column:
    def score(stats: pa.Array) -> pa.Array:
        return pa.array(forest.score(_features(stats)))

    return arrow_udf(score, "double")(struct(*STATISTICS))


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float


def _calibrate_threshold(
    stats_df: DataFrame, labels: DataFrame, forest: IsolationForest
) -> float:
    """Return the median of the thresholds that misclassify the fewest labelled documents."""
    valid_labels = labels.select("doc_id", col("quality").cast("int")).dropna()
    majority_labels = valid_labels.groupBy("doc_id").agg(
        (avg("quality") >= 0.5).alias("good")
    )
    score_bin = floor(_anomaly_score(forest) * _SCORE_BINS).alias("step")
    scored_df = join_lookup(stats_df, majority_labels, ["doc_id"]).select(
        "good", score_bin
    )
    bad_counts, good_counts = histogram = np.zeros((2, _SCORE_BINS + 1), np.int64)
    for is_good, bin_index, count in (
        scored_df.groupBy("good", "step").count().collect()
    ):
        histogram[int(is_good), bin_index] = count
    if not (good_counts.any() and bad_counts.any()):
        return UNCALIBRATED_THRESHOLD
    errors_by_cutoff = (
        np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    )
    best_cutoffs = np.flatnonzero(errors_by_cutoff == errors_by_cutoff.min())
    return float(best_cutoffs[len(best_cutoffs) // 2] + 1) / _SCORE_BINS


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    n_trees: int = 200,
    rows_per_tree: int = 64,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to rows with a ``doc_id`` and the columns from :func:`add_quality_statistics`.

    The forest is trained on a sample of at most ``n_trees * rows_per_tree`` documents that pass the
    rules. Small trees stop clusters of similar low-quality documents from masking each other, and
    the statistics are deduplicated so that heavily copied documents do not look normal. The
    threshold is calibrated on every passing document with a ``quality`` of 1 or 0 in ``labels``.

    Labels with a null id or quality are ignored. Duplicates are resolved by majority vote, with
    ties counted as good. Unless both classes remain, :data:`UNCALIBRATED_THRESHOLD` is used.
    """
    with staged(
        stats_df.sparkSession, stats_df.select("doc_id", *STATISTICS)
    ) as staged_df:
        passing_df = staged_df.filter(~_fails_rules(col))
        distinct_df = passing_df.select(*STATISTICS).distinct()
        sample_df = distinct_df.orderBy(random_bits(seed, "forest", *STATISTICS)).limit(
            n_trees * rows_per_tree
        )
        sample = (
            sample_df.select(struct(*STATISTICS)).toArrow().column(0).combine_chunks()
        )
        forest = grow_forest(_features(sample), n_trees, rows_per_tree, seed)
        return QualityModel(forest, _calibrate_threshold(passing_df, labels, forest))


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``base_failed``, ``anomaly_score`` and ``kept`` to :func:`add_quality_statistics` output.

    A text fails the base rules if it has fewer than :data:`MIN_WORDS` words (including null and
    empty texts) or more than :data:`MAX_REPEATED_PERCENT` percent of its words in repeated n-grams.
    Any other text is kept if it scores below the threshold. Rows are scored independently, so
    duplicates get the same result and empty input produces empty output.
    """
    scored_df = stats_df.withColumns(
        {
            "base_failed": _fails_rules(col),
            "anomaly_score": _anomaly_score(model.forest),
        }
    )
    is_inlier = col("anomaly_score") < model.threshold
    return scored_df.withColumn("kept", ~col("base_failed") & is_inlier)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Filter raw documents to those :func:`score_quality` would keep, preserving all columns.

    Computing statistics and scores in one UDF uses one Python process per task instead of several.
    """

    def is_kept(texts: pa.Array) -> pa.Array:
        stats = _compute_text_statistics(texts)
        is_inlier = model.forest.score(_features(stats)) < model.threshold
        return pa.array(is_inlier & ~_fails_rules(_unpack_statistics(stats).get))

    return docs.filter(map_texts(text_col, is_kept, "boolean"))

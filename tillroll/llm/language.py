"""Language identification with averaged subword embeddings (Joulin et al., 2017).

Character n-grams of length 1 to 4, including word boundaries, are hashed to embeddings. A linear
softmax classifier takes the mean embedding of the text. Both are trained with stochastic gradient
descent on a bounded sample, part of which is held out to calibrate the scores. The rejection
threshold is then selected on all labelled texts that were not used for training.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, floor

from tillroll.llm.frames import sample_distinct, with_sample_keys
from tillroll.llm.words import list_array, map_texts, struct_array

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 17
_DIMENSIONS = 16
_BATCH_SIZE = 64
_LEARNING_RATE = 1.0
_CALIBRATION_SHARE = 5
_SCORE_STEPS = 1000
_PLACES_AT_ONCE = 2**16

# Sample fixed-size character runs from across each training text, so its length does not matter.
_RUNS, _RUN_LENGTH = 8, 32
_EXCERPT_LENGTHS = (4, 8, 16, 32, 64)


def _extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return code points (0 for non-letters), subword start positions and their count per text."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    joined = "".join([*padded, " " * _MAX_SUBWORD_LENGTH])
    codes = np.frombuffer(bytearray(joined, "utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(codes.view("U1"))
    codes *= is_letter
    positions = np.flatnonzero(is_letter[:-1] | is_letter[1:])
    ends = np.searchsorted(positions, np.cumsum([len(text) for text in padded]))
    return codes, positions, np.diff(ends, prepend=0)


def _buckets(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the hash bucket of each subword, indexed by subword length and start position."""
    buckets = np.empty((_MAX_SUBWORD_LENGTH, len(positions)), np.intp)
    hashes = np.ones(len(positions), np.uint32)
    in_word = np.ones(len(positions), bool)
    for offset in range(_MAX_SUBWORD_LENGTH):
        next_codes = codes[offset:].take(positions)
        hashes = (hashes ^ next_codes * in_word) * np.uint32(0x9E3779B1)
        buckets[offset] = hashes >> np.uint32(32 - _BUCKET_BITS)
        if offset:
            in_word &= next_codes > 0
    return buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size is fixed, apart from one column per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    # Text length at which the temperature doubles, so shorter texts get lower confidence.
    short_length: float = 0.0
    threshold: float = 0.0

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(
            logits / (self.temperature * (1 + self.short_length / lengths))[:, None]
        )


class _Predictor:
    def __init__(self, model: LanguageModel):
        # The model is linear, so with few languages it is cheaper to average precomputed logits.
        self._table = model.embeddings
        self._weights = model.weights
        if len(model.languages) < _DIMENSIONS:
            self._table = self._table @ self._weights
            self._weights = np.eye(len(model.languages))
        self._table = np.ascontiguousarray(self._table.T)
        self._model = replace(model, embeddings=np.empty(0))

    def _sums(
        self, codes: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Sum the vectors at all positions of each text, chunking lookups to bound memory use."""
        sums = np.zeros((len(self._table), len(lengths)))
        starts = np.cumsum(lengths) - lengths
        for chunk_start in range(0, len(positions), _PLACES_AT_ONCE):
            buckets = _buckets(
                codes, positions[chunk_start : chunk_start + _PLACES_AT_ONCE]
            )
            in_chunk = (starts < chunk_start + _PLACES_AT_ONCE) & (
                starts + lengths > chunk_start
            )
            offsets = np.maximum(starts[in_chunk] - chunk_start, 0)
            for total, column in zip(sums, self._table):
                position_means = column.take(buckets).mean(axis=0)
                total[in_chunk] += np.add.reduceat(
                    position_means, offsets, dtype=np.float64
                )
        return sums.T

    def __call__(self, texts: pa.Array) -> pa.Array:
        codes, positions, lengths = _extract_code_points(texts)
        languages = np.array([*self._model.languages, UNDETERMINED], object)
        best_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        scorable = (lengths > 0) & bool(self._model.languages)
        if scorable.any():
            lengths = lengths[scorable]
            logits = (
                self._sums(codes, positions, lengths) / lengths[:, None]
            ) @ self._weights
            probs = self._model.probabilities(logits, lengths)
            best_idx[scorable], score[scorable] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        return struct_array(
            lang_pred=pa.array(languages[best_idx], pa.string()),
            score=score,
            rejected=~scorable | (score < self._model.threshold),
        )


def _extract_training_excerpts(texts: pa.Array) -> pa.Array:
    """Return subword buckets for evenly spaced runs of each text (empty if it has no letters)."""
    codes, positions, lengths = _extract_code_points(texts)
    starts = (np.cumsum(lengths) - lengths)[lengths > 0, None]
    counts = lengths[lengths > 0, None]
    run, offset = np.divmod(np.arange(_RUNS * _RUN_LENGTH), _RUN_LENGTH)
    sampled_positions = positions[
        starts + (run * counts // _RUNS + offset) % counts
    ].ravel()
    sizes = (lengths > 0) * _RUNS * _RUN_LENGTH * _MAX_SUBWORD_LENGTH
    return list_array(
        _buckets(codes, sampled_positions).T.astype(np.int32).ravel(), sizes
    )


def _train_sgd(
    features: np.ndarray, labels: np.ndarray, n_classes: int, steps: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and softmax weights on random excerpts with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    # Initialize embeddings to zero so that unseen subwords contribute nothing.
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, 0.5, (_DIMENSIONS, n_classes)).astype(np.float32)
    row_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (steps, _BATCH_SIZE), p=row_weights / row_weights.sum()
    )
    for step, rows in enumerate(batches):
        length = _EXCERPT_LENGTHS[step % len(_EXCERPT_LENGTHS)]
        start = rng.integers(features.shape[1] - length + 1)
        buckets = features[rows, start : start + length].reshape(_BATCH_SIZE, -1)
        hidden = embeddings[buckets].mean(axis=1)
        error = _softmax(hidden @ weights)
        error[np.arange(_BATCH_SIZE), labels[rows]] -= 1
        error *= _LEARNING_RATE * (1 - step / steps)
        updates = np.repeat(
            error @ weights.T / buckets.shape[1], buckets.shape[1], axis=0
        )
        flat_indices = buckets.reshape(-1, 1) * _DIMENSIONS + np.arange(_DIMENSIONS)
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        weights -= hidden.T @ error / _BATCH_SIZE
    return embeddings, weights


def _calibrate_temperatures(
    model: LanguageModel, features: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Grid-search the temperature parameters to minimize log loss across excerpt lengths."""
    sizes = (*_EXCERPT_LENGTHS, features.shape[1])
    hidden = [
        model.embeddings[row[:size]].mean(axis=(0, 1))
        for size in sizes
        for row in features
    ]
    logits = (np.array(hidden) @ model.weights).astype(np.float64)
    lengths, labels = np.repeat(sizes, len(features)), np.tile(labels, len(sizes))

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logits, lengths)[np.arange(len(labels)), labels]
        return -np.log(probs + 1e-9).mean()

    grid = product(np.geomspace(0.1, 10, 21), (0, 2, 4, 8, 16, 32, 64))
    return min(
        (replace(model, temperature=t, short_length=n) for t, n in grid), key=log_loss
    )


def _select_threshold(
    model: LanguageModel, validation_df: DataFrame, precision: float
) -> float:
    """Return the lowest score threshold that achieves ``precision`` on the validation set.

    Scores are calibrated, so a score of at least ``precision`` is always accepted.
    """
    score_bin = floor(col("score") * _SCORE_STEPS)
    binned = identify_language(validation_df, model, "value").groupBy(score_bin)
    counts = binned.agg(
        count_if(col("lang_pred") == col("label")), count("*")
    ).collect()
    threshold, surplus = precision, 0.0
    for bin_idx, n_correct, n_total in sorted(counts, reverse=True):
        surplus += n_correct - precision * n_total
        if bin_idx and surplus >= 0:
            threshold = min(threshold, bin_idx / _SCORE_STEPS)
    return threshold


def fit_language_model(
    labelled: DataFrame,
    rows_per_language: int = 1000,
    max_rows: int = 20_000,
    precision: float = 0.99,
    steps: int = 1000,
    seed: int = 0,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model on distinct texts, capped at ``rows_per_language`` and ``max_rows`` in total.

    Each sampled text takes 4 KB during fitting, and a fifth of the sample is held out for
    calibration. The threshold is set so that accepted predictions on labelled texts achieve
    ``precision``. Only ``text`` and ``lang`` are read. Training skips rows with no label or no
    letters and deduplicates the rest; if no rows remain, the model has no languages.
    """
    pairs = (
        labelled.select(col(lang).cast("string"), text).toDF("label", "value").dropna()
    )
    sampled_df = sample_distinct(pairs, rows_per_language, max_rows)
    excerpts = map_texts("value", _extract_training_excerpts, "array<int>").alias(
        "runs"
    )
    sample = sampled_df.select("label", "lot", excerpts).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("lot", "ascending")])
    buckets = sample["runs"].combine_chunks()
    features = (
        buckets.flatten()
        .to_numpy()
        .reshape(-1, _RUNS * _RUN_LENGTH, _MAX_SUBWORD_LENGTH)
    )
    if not len(features):
        return LanguageModel((), np.zeros((0, _DIMENSIONS)), np.zeros((_DIMENSIONS, 0)))

    sample = sample.filter(buckets.value_lengths().to_numpy() > 0)
    label_names = sample["label"].to_numpy()
    languages, first_idx, labels = np.unique(
        label_names, return_index=True, return_inverse=True
    )
    is_holdout = (
        np.arange(len(labels)) - first_idx[labels] + 1
    ) % _CALIBRATION_SHARE == 0
    params = _train_sgd(
        features[~is_holdout], labels[~is_holdout], len(languages), steps, seed
    )
    model = LanguageModel(tuple(languages), *params)
    if is_holdout.any():
        model = _calibrate_temperatures(model, features[is_holdout], labels[is_holdout])
    train_keys = labelled.sparkSession.createDataFrame(
        sample.select(["lot"]).filter(~is_holdout)
    )
    validation_df = with_sample_keys(pairs).join(
        broadcast(train_keys), "lot", "left_anti"
    )
    return replace(model, threshold=_select_threshold(model, validation_df, precision))


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Predict the language of each full text, adding ``lang_pred``, ``score`` and ``rejected``.

    The score is a calibrated probability, and predictions below the model's threshold are marked
    as rejected. Null texts, texts without letters, and all texts if the model has no languages,
    are rejected as :data:`UNDETERMINED` with score 0. Ties go to the language that sorts first.
    Each row is scored on its text alone, without a shuffle. Empty input produces empty output.
    """
    schema = "lang_pred string, score double, rejected boolean"
    result = map_texts(text, _Predictor(model), schema, size=2**17)
    return docs.withColumns(
        {name: result[name] for name in ("lang_pred", "score", "rejected")}
    )

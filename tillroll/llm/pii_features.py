"""Tokenization, candidate segment generation and span-level features for PII detection.

Candidate segments can occur anywhere in a text. Plain prose is still cheap to process: the model
weights give an upper bound on each segment's score, so most can be pruned before decoding.
"""

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.pii_patterns import is_card_number, is_octet
from tillroll.llm.semi_markov import (
    FEATURE_BITS,
    MAX_SEGMENT_TOKENS,
    CandidateSegments,
    SegmentModel,
)
from tillroll.llm.words import mix64

_TOKEN = re.compile(r"(\[at\]|\(at\)|[^\W_]+|\S)")
_TOKEN_BOUNDARY = re.compile(r"[\W_](?<!\[at\])(?<!\(at\))|\Z")
_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_SEPARATORS = ".-:@/,()+"
_CONTEXT_TOKENS = 3
_STRETCH = 1024
_CHARACTERS_AT_ONCE = 2**16
_SCREENED_AT_ONCE = 2**16

# Pads both ends of a text and is never part of a segment. Valid text has no lone surrogates.
_PAD_TOKEN = "\ud800"
_OVERLAP_TOKENS = MAX_SEGMENT_TOKENS + _CONTEXT_TOKENS
# Concatenating texts with this separator leaves their candidates and features unchanged.
TEXT_SEPARATOR = f" {_PAD_TOKEN}" * _CONTEXT_TOKENS + " "


def _shape(token: str) -> str:
    if token.isalpha():
        case = "A" if token.isupper() else "Aa" if token.istitle() else "a"
        return case + "+" if len(token) >= 16 else case
    if token.isdigit():
        return "9" * min(len(token), 20)
    if not token.isalnum():
        return token
    length_suffix = "+" * ((len(token) >= 16) + (len(token) > 4))
    return (
        "hex" if _HEX.fullmatch(token) else "A9" if token.isupper() else "a9"
    ) + length_suffix


def _encode_token_features(token: str) -> bytes:
    """Pack a token's word, prefix and shape hashes, boundary flags and span count increments."""
    is_padding = token == _PAD_TOKEN
    token = "\n" if is_padding else token
    shape = _shape(token)
    word = token.lower() if token.isalpha() else shape
    return struct.pack(
        "10Q",
        zlib.crc32(word.encode()),
        zlib.crc32(token[:4].rstrip("0123456789").encode()),
        zlib.crc32(shape.encode()),
        token.isalnum(),
        token.isalnum() or token in "+(",
        is_padding,
        0 if token.isalpha() else sum(map(str.isdigit, token)),
        token.isalnum() and not token.isdigit(),
        token.isdigit() and not is_octet(token),
        1 << 4 * _SEPARATORS.find(token) if token in _SEPARATORS else 0,
    )


def _hash_features(pairs: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Hash pairs of values to feature indices, salting each pair with its feature template id."""
    hashes = (
        mix64(
            mix64(left + np.uint64(template_id << 56))
            + right.astype(np.uint64, copy=False)
        )
        for template_id, (left, right) in pairs.items()
    )
    return [
        (hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for hashed in hashes
    ]


def _factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _build_vocabulary(text: str, bounds: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Return the distinct tokens within ``bounds`` and each token's vocabulary index."""
    utf32_bytes = text[bounds[0, 0] : bounds[-1, 1]].encode(
        "utf-32-le", "surrogatepass"
    )
    offsets = 4 * (bounds.ravel() - bounds[0, 0]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(utf32_bytes)]
    tokens_and_gaps = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    )
    encoded = tokens_and_gaps.take(
        np.arange(0, len(tokens_and_gaps), 2)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    representatives = np.empty(len(encoded.dictionary), np.intp)
    representatives[codes] = np.arange(len(codes))
    return [
        text[start:end] for start, end in zip(*bounds[representatives].T.tolist())
    ], codes


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(values, range(size, len(values), size))


class _TokenWindow:
    """A bounded window of tokens with precomputed attributes for feature extraction."""

    def __init__(self, text: str, bounds: np.ndarray):
        self._text, self._bounds = text, bounds
        unique_tokens, codes = _build_vocabulary(text, bounds)
        self._code = np.pad(codes, _OVERLAP_TOKENS, constant_values=len(unique_tokens))
        packed_features = list(
            map(_encode_token_features, [*unique_tokens, _PAD_TOKEN])
        )
        flat_features = np.frombuffer(b"".join(packed_features), np.uint64)
        self._vocabulary = np.ascontiguousarray(
            flat_features.reshape(len(packed_features), -1).T
        )
        columns = self._vocabulary.take(self._code, axis=1)
        self._word, self._start, self._shape, self._may_end, self._may_start = columns[
            :5
        ]
        self._has_digit, self._is_word = columns[6:8] > 0
        self._spaced = np.ones(columns.shape[1], np.uint64)
        self._spaced[_OVERLAP_TOKENS + 1 : -_OVERLAP_TOKENS] = (
            bounds[1:, 0] > bounds[:-1, 1]
        )
        self._running = np.vstack([columns[5:], self._spaced]).cumsum(axis=1)

    def candidates(self, start: int, stop: int) -> CandidateSegments:
        """Return the candidate segments whose last token is in ``[start, stop)``."""
        ends = np.arange(start, stop) + _OVERLAP_TOKENS
        row, lookback, layout = self._segments(ends)
        features = self._features(ends[row] - lookback, ends[row], layout)
        return CandidateSegments(stop - start, row, lookback, np.array(features).T)

    def contenders(
        self, start: int, stop: int, model: SegmentModel
    ) -> Iterator[tuple[int, int]]:
        """Yield the token ranges of candidates that reach the model's minimum entity score.

        A segment's score is bounded by the sum of its maximum start, interior and end scores. These
        are shared between segments, and exact scores are computed only if the bound is high enough.
        """
        min_scores = model.least_evidence().astype(model.weights.dtype)

        def max_score(
            features: Iterable[np.ndarray], baseline: np.ndarray | int = 0
        ) -> np.ndarray:
            scores = sum(
                (model.weights.take(feature, axis=0) for feature in features), -baseline
            )
            return np.ascontiguousarray(scores.T).max(axis=0)

        starts = np.arange(start - MAX_SEGMENT_TOKENS + 1, stop) + _OVERLAP_TOKENS
        ends = starts[MAX_SEGMENT_TOKENS - 1 :]
        start_scores = max_score(
            self._opening(starts, np.ones(len(starts), bool)), min_scores
        )
        nonwords = np.flatnonzero(~self._is_word[starts])
        nonword_scores = max_score(
            self._opening(starts[nonwords], np.zeros(len(nonwords), bool)), min_scores
        )
        start_scores[nonwords] = np.maximum(start_scores[nonwords], nonword_scores)
        first_token_scores, last_token_scores = self._most_across(model)
        start_scores += first_token_scores[self._code[starts]]
        end_scores = (
            max_score(self._closing(ends)) + last_token_scores[self._code[ends]]
        )

        pattern_ids = _factorize(self._patterns()[ends])
        representatives = np.empty(pattern_ids.max() + 1, np.intp)
        representatives[pattern_ids] = ends
        interior_scores = np.full(
            (len(representatives), MAX_SEGMENT_TOKENS), -np.inf, start_scores.dtype
        )
        for chunk in _split_into_chunks(representatives, _STRETCH):
            row, lookback, layout = self._segments(chunk)
            last = chunk[row]
            interior_scores[pattern_ids[last - ends[0]], lookback] = max_score(
                self._inside(last - lookback, last, layout)
            )

        upper_bound = (
            interior_scores.take(pattern_ids, axis=0)
            + sliding_window_view(start_scores, MAX_SEGMENT_TOKENS)[:, ::-1]
        )
        is_viable = upper_bound >= -end_scores[:, None]
        for chunk in _split_into_chunks(
            np.flatnonzero(is_viable.any(axis=1)), _STRETCH
        ):
            row, lookback, layout = self._segments(ends[chunk], is_viable[chunk])
            last = ends[chunk[row]]
            meets_min = (
                max_score(self._features(last - lookback, last, layout), min_scores)
                >= 0
            )
            yield from zip(
                (last - lookback - _OVERLAP_TOKENS)[meets_min],
                (last + 1 - _OVERLAP_TOKENS)[meets_min],
            )

    def _most_across(self, model: SegmentModel) -> np.ndarray:
        """Return each distinct token's maximum cross-feature weight as first and as last token."""
        word, prefix, shape, _, may_start = self._vocabulary[:5]
        max_weights = np.ascontiguousarray(model.weights.T).max(axis=0)
        shapes = np.unique(np.append(shape[may_start > 0], shape[0]))[:, None]
        chunks = zip(
            _split_into_chunks(prefix, _STRETCH), _split_into_chunks(word, _STRETCH)
        )
        features = (
            self._across(prefixes, shapes, words, shapes) for prefixes, words in chunks
        )
        return np.hstack([max_weights.take(pair).max(axis=1) for pair in features])

    def _patterns(self) -> np.ndarray:
        """Return an id per token. Segments with equal length and end id share interior features."""
        # For a word without digits, the shape fully determines its contribution to span counts.
        is_plain_word = self._is_word & ~self._has_digit
        token_classes = np.where(
            is_plain_word, self._shape.astype(np.int64), -1 - self._code
        )
        pattern_ids = _factorize(2 * token_classes + self._spaced.astype(np.int64))
        width = 1
        while width < MAX_SEGMENT_TOKENS:
            pattern_ids = _factorize(
                pattern_ids * len(pattern_ids) + np.roll(pattern_ids, width)
            )
            width *= 2
        return pattern_ids

    def _segments(self, ends: np.ndarray, mask: np.ndarray | bool = True) -> tuple:
        """Return each valid segment's index into ``ends``, length minus one and layout hash."""
        last = ends[:, None]
        first = last - np.arange(MAX_SEGMENT_TOKENS)
        pad_counts = self._running[0]
        in_one_text = pad_counts[last] == pad_counts[first - 1]
        row, lookback = np.nonzero(
            self._may_end[last] * self._may_start[first] * in_one_text * mask
        )

        # Combine a span's token shapes and the gaps between them into a single hash.
        weights = mix64(np.arange(1, MAX_SEGMENT_TOKENS + 1, dtype=np.uint64))
        gaps = self._spaced[first] * weights
        return (
            row,
            lookback,
            ((self._shape[first] * weights + gaps).cumsum(axis=1) - gaps)[
                row, lookback
            ],
        )

    def _features(
        self, first: np.ndarray, last: np.ndarray, layout: np.ndarray
    ) -> list:
        shape, word_counts = self._shape, self._running[2]
        return [
            *self._inside(first, last, layout),
            *self._across(
                self._start[first], shape[first], self._word[last], shape[last]
            ),
            *self._opening(first, word_counts[last] > word_counts[first - 1]),
            *self._closing(last),
        ]

    def _inside(self, first: np.ndarray, last: np.ndarray, layout: np.ndarray) -> list:
        counts = self._running.take(last, axis=1) - self._running.take(
            first - 1, axis=1
        )
        _, n_digits, n_words, n_over_255, separator_counts, n_gaps = counts
        n_gaps = n_gaps - self._spaced[first]
        length = (last - first).astype(np.uint64)
        luhn = np.zeros(len(first), np.uint64)
        for i in np.flatnonzero((n_words == 0) & (n_digits >= 13) & (n_digits <= 19)):
            span = self._bounds[
                first[i] - _OVERLAP_TOKENS : last[i] + 1 - _OVERLAP_TOKENS
            ]
            luhn[i] = 1 + is_card_number(self._text[span[0, 0] : span[-1, 1]])
        return _hash_features(
            {
                0: (layout, layout),
                1: (layout, luhn),
                2: (luhn, n_gaps > 0),
                3: (separator_counts, np.minimum(n_gaps, 3)),
                4: (
                    separator_counts + (n_gaps << np.uint64(48)),
                    (n_over_255 > 0) + 2 * np.minimum(n_words, 1),
                ),
                5: (n_digits, np.minimum(n_words, 3)),
                6: (length, self._shape[first] + 3 * self._shape[last]),
            }
        )

    @staticmethod
    def _across(
        start: np.ndarray,
        first_shape: np.ndarray,
        word: np.ndarray,
        last_shape: np.ndarray,
    ) -> list:
        return _hash_features({7: (start, last_shape), 8: (word, first_shape)})

    def _opening(self, first: np.ndarray, has_words: np.ndarray) -> list:
        shape = self._shape[first]
        prev_shape = self._shape[first - 1] + self._spaced[first]
        prev_words = [
            self._word[first - offset] for offset in range(1, _CONTEXT_TOKENS + 1)
        ]
        context = [
            (word, attribute) for attribute in (has_words, shape) for word in prev_words
        ]
        pairs = {9: (prev_shape, shape), 11: (prev_shape, self._spaced[first - 1])}
        return _hash_features(
            pairs | dict(enumerate([(prev_words[1], prev_words[0]), *context], 13))
        )

    def _closing(self, last: np.ndarray) -> list:
        next_shape = self._shape[last + 1] + self._spaced[last + 1]
        return _hash_features(
            {
                10: (next_shape, self._shape[last]),
                12: (next_shape, self._spaced[last + 2]),
            }
        )


class TokenSequence(NamedTuple):
    """A token sequence of any length. ``bounds`` holds each token's start and end offsets."""

    text: str
    bounds: np.ndarray

    def stretches(
        self, start: int = 0, stop: int | None = None
    ) -> Iterator[CandidateSegments]:
        """Yield the candidate segments that end in ``[start, stop)``, in bounded batches."""
        stop = len(self.bounds) if stop is None else stop
        for batch_start in range(start, stop, _STRETCH):
            yield self.candidates(batch_start, min(batch_start + _STRETCH, stop))

    def candidates(self, start: int, stop: int) -> CandidateSegments:
        """Return the candidate segments whose last token is in ``[start, stop)``."""
        offset, window = self._excerpt(start, stop)
        return window.candidates(start - offset, stop - offset)

    def contested(self, model: SegmentModel) -> list[list[int]]:
        """Return the token ranges that may still contain an entity after score-based pruning."""
        covered = np.zeros(len(self.bounds), bool)
        for start in range(0, len(self.bounds), _SCREENED_AT_ONCE):
            stop = min(start + _SCREENED_AT_ONCE, len(self.bounds))
            offset, window = self._excerpt(start, stop)
            for first, end in window.contenders(start - offset, stop - offset, model):
                covered[offset + first : offset + end] = True
        return (
            np.flatnonzero(np.diff(covered, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )

    def _excerpt(self, start: int, stop: int) -> tuple[int, _TokenWindow]:
        offset = max(start - _OVERLAP_TOKENS, 0)
        return offset, _TokenWindow(
            self.text, self.bounds[offset : stop + _CONTEXT_TOKENS]
        )


def _iter_token_bounds(text: str) -> Iterator[np.ndarray]:
    """Yield token start and end offsets, one chunk of the text at a time."""
    start = 0
    while start < len(text):
        end = _TOKEN_BOUNDARY.search(text, start + _CHARACTERS_AT_ONCE).start()
        lengths = np.fromiter(map(len, _TOKEN.split(text[start:end])), np.int32)
        yield start + lengths.cumsum(dtype=np.int32)[:-1].reshape(-1, 2)
        start = end


def iter_token_sequences(text: str) -> Iterator[TokenSequence]:
    """Yield all of a text's tokens as a single sequence, or nothing if it has no tokens."""
    if _TOKEN.search(text):
        yield TokenSequence(text, np.concatenate(list(_iter_token_bounds(text))))

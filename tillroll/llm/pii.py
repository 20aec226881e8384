"""PII detection and redaction with a semi-Markov conditional random field.

The model scores entire candidate spans on their format, checksums and context, and jointly
predicts the boundaries and types of a token sequence's entities. It detects what fixed patterns
cannot: local phone numbers, obfuscated addresses, names, credentials, and adjacent numbers with no
clear delimiter. Fixed-pattern matches are always reported as well.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillroll.llm.pii_examples import (
    generate_synthetic_examples,
    generate_negative_examples,
)
from tillroll.llm.pii_features import TEXT_SEPARATOR, iter_token_sequences
from tillroll.llm.pii_patterns import KINDS, Span, pattern_spans
from tillroll.llm.semi_markov import (
    CandidateSegments,
    Segment,
    SegmentModel,
    fit_segment_model,
)
from tillroll.llm.words import map_texts

MAX_EXAMPLE_CHARACTERS = 500

_SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_SPANS_IN_ARROW = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)


def _training_examples(
    text: str, spans: Sequence[Span]
) -> Iterator[tuple[CandidateSegments, list[Segment]]]:
    """Yield each token sequence's candidates and those that exactly match a labelled span."""
    if len(text) > MAX_EXAMPLE_CHARACTERS:
        raise ValueError(
            f"an example may have {MAX_EXAMPLE_CHARACTERS} characters at most"
        )
    for sequence in iter_token_sequences(text):
        candidates = sequence.candidates(0, len(sequence.bounds))
        first, last = candidates.last - candidates.extra_length, candidates.last
        starts, ends = sequence.bounds[first, 0], sequence.bounds[last, 1]
        entities = [
            Segment(int(first[i]), int(last[i]) + 1, KINDS.index(kind) + 1)
            for kind, start, end in spans
            for i in np.flatnonzero((starts == start) & (ends == end))
        ]
        yield candidates, entities


def fit_span_model(
    examples: Iterable[tuple[str, Sequence[Span]]], epochs: int = 3, seed: int = 0
) -> SegmentModel:
    """Fit a model to sentences and their disjoint spans, ignoring spans that are not candidates."""
    train_set = [
        example
        for text, spans in examples
        for example in _training_examples(text, spans)
    ]
    return fit_segment_model(train_set, len(KINDS), epochs, seed)


@cache
def default_span_model(examples: int = 2500, seed: int = 0) -> SegmentModel:
    """Fit a model to ``examples`` synthetic sentences plus negatives, in place of labelled data."""
    train_set = [
        *generate_synthetic_examples(examples, seed),
        *generate_negative_examples(examples // 4, seed),
    ]
    return fit_span_model(train_set, seed=seed)


def predict_spans(text: str, model: SegmentModel) -> list[Span]:
    """Return the entity spans from the model's best segmentation of the full text."""
    spans = []
    for sequence in iter_token_sequences(text):
        for first, stop in sequence.contested(model):
            bounds, chunks = sequence.bounds[first:stop], sequence.stretches(
                first, stop
            )
            spans += [
                Span(KINDS[label - 1], int(bounds[start, 0]), int(bounds[end - 1, 1]))
                for start, end, label in model.best_segments(chunks, len(bounds))
            ]
    return spans


def _collect_spans(
    text: str, modelled: Sequence[Span]
) -> list[tuple[str, int, int, bool]]:
    base_spans = pattern_spans(text)
    covered = np.zeros(len(text), bool)
    for _, start, end in base_spans:
        covered[start:end] = True
    extra_spans = [
        span for span in modelled if not covered[span.start : span.end].all()
    ]
    spans = [
        *[(*span, True) for span in base_spans],
        *[(*span, False) for span in extra_spans],
    ]
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:]))


def _detect_spans_batch(texts: pa.Array, model: SegmentModel) -> list[list[tuple]]:
    # Scan the concatenated texts in one pass so that each word and pattern is scored only once.
    text_list = texts.to_pylist()
    offsets = list(
        accumulate((len(text) + len(TEXT_SEPARATOR) for text in text_list), initial=0)
    )
    predicted_spans = [[] for _ in text_list]
    for kind, start, end in predict_spans(TEXT_SEPARATOR.join(text_list), model):
        row = bisect_right(offsets, start) - 1
        predicted_spans[row].append(
            Span(kind, start - offsets[row], end - offsets[row])
        )
    return list(map(_collect_spans, text_list, predicted_spans))


def detect_pii(
    docs: DataFrame, model: SegmentModel | None = None, text: str = "text"
) -> DataFrame:
    """Add ``personal_data``, the PII spans in each full text, ordered by :data:`KINDS` and start.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. ``base`` spans
    come from the fixed patterns; model predictions are added unless those already cover them. Null
    or empty texts have no spans. Rows are processed independently and without a shuffle, so
    duplicates are preserved. Empty input produces empty output.
    """
    model = model or default_span_model()

    def detect(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans_batch(texts, model), _SPANS_IN_ARROW)

    return docs.withColumn("personal_data", map_texts(text, detect, _SPANS))


def _redact_text(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_pii(
    docs: DataFrame, model: SegmentModel | None = None, text: str = "text"
) -> DataFrame:
    """Replace the spans found by :func:`detect_pii` with placeholders such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, using the kind of the span that starts first.
    Null texts remain null.
    """
    model = model or default_span_model()

    def redact(texts: pa.Array) -> pa.Array:
        redacted = map(
            _redact_text, texts.to_pylist(), _detect_spans_batch(texts, model)
        )
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        text, when(col(text).isNotNull(), map_texts(text, redact, "string"))
    )

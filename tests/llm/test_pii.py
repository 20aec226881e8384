"""Test PII detection and redaction. All addresses, numbers, names and credentials are synthetic."""

import hashlib
import re
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    with_conflicting_columns,
    measure_peak_memory,
)
from tillroll.llm import pii, pii_features
from tillroll.llm.pii_examples import generate_synthetic_examples
from tillroll.llm.pii_patterns import KINDS, pattern_spans
from tillroll.llm.queries import personal_data_spans
from tillroll.llm.semi_markov import (
    CandidateSegments,
    SegmentModel,
    compute_expected_counts,
)
from tillroll.llm.tables import load

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, matched_text: str) -> bool:
    digits = [int(char) for char in reversed(matched_text) if char.isdigit()]
    luhn_sum = sum(
        int("0246813579"[digit]) if i % 2 else digit for i, digit in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_plain_patterns(text: str) -> list[tuple]:
    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def test_linear_time_matching_agrees_with_reference_regexes():
    rng = Random(0)
    fragments = [
        *"@@..  -+()aé0٣",
        "b.c",
        "1.2",
        ".255",
        ".256",
        ".0007",
        "+1 ",
        "4111111111111111",
    ]
    fragments += ["555", "1234"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(8000)]
    expected = list(map(by_plain_patterns, texts))
    assert list(map(pattern_spans, texts)) == expected
    assert {kind for spans in expected for kind, *_ in spans} == set(PATTERNS)
    assert (
        pattern_spans(f"{'9' * 200_000}.1.1 {'a' * 200_000}@ 1.1.1.{'9' * 9000}") == []
    )


def test_viterbi_and_expected_counts_match_brute_force():
    def iter_segmentations(start: int):
        if start == 5:
            yield []
        for end in range(start + 1, 6):
            for label in range(end > start + 1, 3):
                yield from (
                    [(start, end, label), *rest] for rest in iter_segmentations(end)
                )

    rng, (last_tokens, extra_tokens) = np.random.default_rng(3), np.tril_indices(5)
    candidates = CandidateSegments(
        5, last_tokens, extra_tokens, np.arange(len(last_tokens))[:, None]
    )
    model = SegmentModel(
        rng.normal(5, 2, (len(last_tokens), 2)), rng.normal(size=(3, 3))
    )
    scores = model.scores(candidates)
    paths = list(iter_segmentations(0))
    segment_masks = np.zeros((len(paths), *scores.shape), bool)
    transition_counts = np.zeros((len(paths), 3, 3))
    for i, path in enumerate(paths):
        for start, end, label in path:
            segment_masks[i, end - 1, end - start - 1, label] = True
        for prev_label, next_label in pairwise([0, *[label for *_, label in path], 0]):
            transition_counts[i, prev_label, next_label] += 1
    path_scores = [
        scores[s].sum() + (t * model.transitions).sum()
        for s, t in zip(segment_masks, transition_counts)
    ]
    path_probs = np.exp(path_scores) / np.exp(path_scores).sum()

    assert model.best_segments([candidates], 5) == [
        s for s in paths[path_probs.argmax()] if s[2]
    ]
    segment_marginals, transition_expectations = compute_expected_counts(
        scores[None], model.transitions
    )
    assert np.allclose(segment_marginals[0], np.tensordot(path_probs, segment_masks, 1))
    assert np.allclose(
        transition_expectations, np.tensordot(path_probs, transition_counts, 1)
    )


def test_model_is_accurate_on_held_out_sentences():
    counts = Counter()
    for text, spans in generate_synthetic_examples(400, seed=1):
        predicted = set(pii.predict_spans(text, pii.default_span_model()))
        counts.update(
            right=len(predicted & set(spans)), found=len(predicted), true=len(spans)
        )
    assert counts["right"] > 0.97 * max(counts["found"], counts["true"])
    with pytest.raises(ValueError):
        pii.fit_span_model([("1 " * 1000, [])])


def test_names_are_redacted_regardless_of_cue_case_or_format(frame):
    cues = ["Dr.", "DR.", "dr.", "Name:", "NAME:", "first_name:"]
    docs = frame(DOCUMENTS, [make_document(1, f"{cue} Mara Quill") for cue in cues])
    redacted = [row.text for row in pii.redact_pii(docs).collect()]
    assert redacted == [f"{cue} [NAME]" for cue in cues]


def test_model_learns_custom_name_cues():
    examples = [
        ("ask nurse Mara now", [("name", 10, 14)]),
        ("ask about Mara now", []),
    ] * 200
    model = pii.fit_span_model(examples)
    assert pii.predict_spans("ask nurse Mara now", model) == [("name", 10, 14)]
    assert pii.predict_spans("ask about Mara now", model) == []


@pytest.mark.parametrize("noise", [0, 0.5, 1.5])
def test_pruning_and_batching_do_not_change_spans(monkeypatch, noise):
    rng = np.random.default_rng(4)
    base_model = pii.default_span_model()
    params = base_model.weights, base_model.transitions
    model = SegmentModel(
        *(param + rng.normal(0, noise, param.shape) for param in params)
    )
    texts = [text for text, _ in generate_synthetic_examples(80, seed=3)]
    texts += [
        generate_text(2, 500),
        "",
        " ",
        "Dr.",
        "Mara Quill",
        "!" * 700,
        "078-05",
        "-1120",
    ]
    (sequence,) = pii_features.iter_token_sequences(" ".join(texts))
    unpruned_spans = [
        (KINDS[label - 1], sequence.bounds[start, 0], sequence.bounds[end - 1, 1])
        for start, end, label in model.best_segments(
            sequence.stretches(), len(sequence.bounds)
        )
    ]
    assert unpruned_spans and pii.predict_spans(sequence.text, model) == unpruned_spans
    monkeypatch.setattr(pii_features, "_SCREENED_AT_ONCE", 97)
    assert pii.predict_spans(sequence.text, model) == unpruned_spans
    unbatched_spans = [
        pii._detect_spans_batch(pa.array([text]), model)[0] for text in texts
    ]
    assert pii._detect_spans_batch(pa.array(texts), model) == unbatched_spans


def test_candidates_are_independent_of_chunk_size(monkeypatch):
    def extract_candidates(text: str) -> list[tuple]:
        return [
            (
                sequence.bounds.tolist(),
                np.vstack([c.features for c in sequence.stretches()]).tolist(),
            )
            for sequence in pii_features.iter_token_sequences(text)
        ]

    text = (
        " ".join(sentence for sentence, _ in generate_synthetic_examples(60, seed=2))
        + " jo[at](at)_x" * 9
    )
    expected = extract_candidates(text)
    monkeypatch.setattr(pii_features, "_CHARACTERS_AT_ONCE", 2)
    monkeypatch.setattr(pii_features, "_STRETCH", 1)
    assert extract_candidates(text) == expected


def test_peak_memory_stays_low_on_long_numeric_text():
    def count_tokens(text: str) -> int:
        return sum(
            c.tokens
            for sequence in pii_features.iter_token_sequences(text)
            for c in sequence.stretches()
        )

    (_, baseline_peak), (num_tokens, peak) = (
        measure_peak_memory(count_tokens, "7;" * n) for n in (2000, 30_000)
    )
    assert num_tokens == 60_000 and peak - baseline_peak < 50 * num_tokens
    for text in ("7" * 10**6, "x@" + "a." * 10**6):
        assert measure_peak_memory(pattern_spans, text)[1] < 5 * len(text)


def test_redaction_covers_pii_missed_by_patterns_and_preserves_other_text(frame):
    expected_redactions = {
        "Write to jo.ek@mail.example.org.": "Write to [EMAIL].",
        "or to joek [at] example [dot] org today": "or to [EMAIL] today",
        "é\U0001f600 +1 (555) 555-0100 4111111111111111 x": "é\U0001f600 [PHONE] [CARD] x",
        "Ask Dr. Mara Quill, or ring (555) 555-0142.": "Ask Dr. [NAME], or ring [PHONE].",
        "She lives at 12 Maple Street with a cat.": "She lives at [ADDRESS] with a cat.",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" on 192.0.2.7': 'token = "[SECRET]" on [IP]',
        f"{generate_text(1, 30_000)} 078-05-1120": f"{generate_text(1, 30_000)} [SSN]",
        "page 7, " * 2000 + "078-05-1120": "page 7, " * 2000 + "[SSN]",
    }
    non_pii_texts = [
        "Version 2.0 cost $1,250.00 on 2024-03-05 at 08:15:00.",
        "A token of love, 9.9.999.9",
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[make_document(1, text) for text in [*expected_redactions, *non_pii_texts]],
    ]
    docs = with_conflicting_columns(frame(DOCUMENTS, rows))
    redacted = [row.text for row in pii.redact_pii(docs).collect()]
    assert redacted == [expected_redactions.get(row[1], row[1]) for row in rows]
    detections = pii.detect_pii(docs).collect()
    assert [bool(row.personal_data) for row in detections] == [
        row[1] in expected_redactions for row in rows
    ]


def test_query_reports_both_pattern_and_model_spans(spark, medium_dir):
    texts = dict(
        load(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    rows = personal_data_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = by_plain_patterns(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search(
            "[0-9]{3}|@|([0-9]+\\.){3}", texts[row.doc_id]
        )
    assert any("secret:" in row.spans for row in rows)

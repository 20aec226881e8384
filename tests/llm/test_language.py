"""Test language identification on held-out texts in synthetic languages."""

import zlib
from collections import Counter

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
from tillroll.llm import language
from tillroll.llm.frames import sample_distinct
from tillroll.llm.language import fit_language_model, identify_language
from tillroll.llm.queries import document_languages
from tillroll.llm.tables import load

# The first two languages share most of their syllables.
SYLLABLES = {
    "aa": "ka to mi ru sen wa",
    "ab": "ka to mi ru sen lof",
    "cy": "да не ко ры ст",
}


def make_documents(seeds: range, num_words: int) -> list[tuple]:
    return [
        make_document(
            seed, generate_text(3 * seed + lang_index, num_words, syllables), lang
        )
        for lang_index, (lang, syllables) in enumerate(SYLLABLES.items())
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(frame):
    invalid_docs = [
        make_document(1, None, "xx"),
        make_document(2, "123", "xx"),
        make_document(3, "ka to", None),
    ]
    return fit_language_model(
        frame(DOCUMENTS, [*make_documents(range(100), 80), *invalid_docs])
    )


def test_query_is_accurate_on_held_out_split(spark, medium_dir):
    true_labels = dict(
        load(spark, medium_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = document_languages(spark, medium_dir).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_scores_are_calibrated_and_low_confidence_predictions_rejected(frame, model):
    docs = frame(
        DOCUMENTS,
        [*make_documents(range(100, 400), 1), *make_documents(range(400, 450), 100)],
    )
    rows = identify_language(docs, model).collect()
    short_docs = [row for row in rows if row.doc_id < 400]
    assert all(
        row.lang_pred == row.lang and not row.rejected
        for row in rows
        if row.doc_id >= 400
    )
    correct = np.array([row.lang_pred == row.lang for row in short_docs])
    accepted = np.array([not row.rejected for row in short_docs])
    assert np.mean([row.score for row in short_docs]) == pytest.approx(
        correct.mean(), abs=0.08
    )
    assert correct[accepted].mean() > 0.9 > correct[~accepted].mean()


def test_scores_full_text_and_handles_edge_cases(frame, model):
    mixed_doc = make_document(
        1,
        f"{generate_text(1, 2000, SYLLABLES['aa'])} {generate_text(2, 30_000, SYLLABLES['cy'])}",
    )
    rows = [mixed_doc, *EDGE_CASE_DOCUMENTS]
    predictions = identify_language(
        with_conflicting_columns(frame(DOCUMENTS, rows)), model
    ).collect()
    assert Counter(row[:5] for row in predictions) == Counter(rows)
    assert predictions[0].lang_pred == "cy"
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_chunked_subword_lookup_bounds_memory_and_preserves_scores(model, monkeypatch):
    predict = language._Predictor(model)
    long_text = "kato sen " * 200_000
    assert measure_peak_memory(predict, pa.array([long_text]))[1] < 25 * len(long_text)
    short_texts = pa.array(
        ["", *[row[1] for row in make_documents(range(20), 2)], "12", "ka"]
    )
    expected_scores = predict(short_texts).field("score").to_pylist()
    monkeypatch.setattr(language, "_PLACES_AT_ONCE", 7)
    assert predict(short_texts).field("score").to_pylist() == pytest.approx(
        expected_scores
    )


def test_sample_is_bounded_and_prioritizes_rare_labels(frame):
    rows = [("big", f"text {i}") for i in range(500)] + [("rare", "copy")] * 500
    sample = sample_distinct(
        frame("label string, value string", rows), per_label=20, max_rows=15
    )
    assert Counter(row.label for row in sample.collect()) == {"big": 14, "rare": 1}

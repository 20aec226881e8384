"""Test rule statistics against a Python reference, and the isolation forest on synthetic outliers."""

from collections import Counter
from random import Random

import numpy as np

from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm.forest import grow_forest
from tillroll.llm.quality import (
    UNCALIBRATED_THRESHOLD,
    filter_by_quality,
    fit_quality_model,
    score_quality,
    add_quality_statistics,
)
from tillroll.llm.tables import load

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str | None) -> tuple:
    encoded = (text or "").encode()
    words = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(byte in b"#*$%&|<>" for byte in encoded),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_and_rules_match_reference_on_edge_cases(frame):
    rng, fragments = Random(0), ["a", "b", "é#", " ", " ", "\n", "\r\n", "\t", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(300)]
    unique_words = [f"w{i}" for i in range(100)]
    texts += [" ".join(unique_words[:count] + unique_words[:25]) for count in (74, 75)]
    texts += [" ".join(unique_words[:count]) for count in (49, 50)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[make_document(doc_id, text) for doc_id, text in enumerate(texts)],
    ]
    stats_df = add_quality_statistics(with_conflicting_columns(frame(DOCUMENTS, rows)))
    model = fit_quality_model(
        stats_df, frame(LABELS_SCHEMA, [(None, 0), (9008, None), *[(9010, 1)] * 2])
    )
    scored_rows = score_quality(stats_df, model).collect()
    assert model.threshold == UNCALIBRATED_THRESHOLD
    assert Counter(row[:5] for row in scored_rows) == Counter(rows)
    stat_columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    for row in scored_rows:
        assert tuple(row[name] for name in stat_columns) == reference_statistics(
            row.text
        )
        assert not (row.kept and row.base_failed)
    filtered_rows = filter_by_quality(frame(DOCUMENTS, rows), model).collect()
    assert filtered_rows == [row[:5] for row in scored_rows if row.kept]


def test_predictions_match_held_out_labels(spark, medium_dir):
    labels = load(spark, medium_dir, "labels")
    stats_df = add_quality_statistics(load(spark, medium_dir, "documents"))
    scored_df = score_quality(
        stats_df, fit_quality_model(stats_df, labels.filter("doc_id % 2 = 0"))
    )
    held_out_df = scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter(
        "n_words >= 50"
    )
    predictions_df = held_out_df.selectExpr("quality", "int(kept)")
    pass_rates = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_threshold_is_calibrated_from_labels(frame):
    texts = [generate_text(seed, 150) for seed in range(200)]
    texts[:8] = [text.replace(" ", "$$$ ") for text in texts[:8]]
    rows = [
        make_document(doc_id, text)
        for doc_id, text in enumerate([*texts, *[texts[0]] * 100])
    ]
    stats_df = add_quality_statistics(frame(DOCUMENTS, rows))
    labels = frame(
        LABELS_SCHEMA, [(doc_id, int(doc_id >= 8)) for doc_id in range(0, 200, 2)]
    )
    rejected_df = score_quality(stats_df, fit_quality_model(stats_df, labels)).filter(
        "NOT kept"
    )
    assert {row.doc_id for row in rejected_df.collect()} == {
        *range(8),
        *range(200, 300),
    }


def test_isolation_forest_scores_outliers_higher():
    points = np.vstack([np.random.default_rng(0).normal(size=(255, 3)), [[9, 0, 0]]])
    scores = grow_forest(points, trees=50, tree_rows=256, seed=0).score(points)
    assert scores.argmax() == 255 and scores[255] > 0.7 > 0.5 > np.median(scores)
    for identical_points in (np.ones((20, 3)), np.ones((1, 3)), np.ones((0, 3))):
        assert np.allclose(grow_forest(identical_points, 5, 64, 0).score(points), 0.5)

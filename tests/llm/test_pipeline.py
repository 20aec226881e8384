"""Test each stage of the corpus pipeline on synthetic documents."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm.bpe import load_vocabulary
from tillroll.sources.scratch import materialize

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_processes_full_output_of_previous_stage(spark, frame, tmp_path):
    clean_rows = [
        make_document(n, generate_text(n, 200), source=f"s{n % 3}") for n in range(120)
    ]
    low_quality_rows = [
        make_document(200 + n, generate_text(200 + n, 200).replace(" ", "### "))
        for n in range(6)
    ]
    duplicates = [
        make_document(300, clean_rows[0][1]),
        make_document(301, replace_random_words(clean_rows[1][1], 1, 1)),
    ]
    pii_row = make_document(400, f"{generate_text(400, 200)} jo@example.org")
    labels = [(row[0], 1, 0) for row in clean_rows[::2]] + [
        (row[0], 0, 0) for row in low_quality_rows[::2]
    ]
    frame(LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")

    docs = frame(
        DOCUMENTS,
        [*clean_rows, *low_quality_rows, *duplicates, pii_row, *EDGE_CASE_DOCUMENTS],
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == frame(DOCUMENTS, []).dtypes
        docs = materialize(stage(spark, with_conflicting_columns(docs), str(tmp_path)))
        outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    deduplicated_ids = Counter(
        [*range(120), 400, 9008, 9010, 9011, 9011, -(2**63), None]
    )
    assert id_counts["quality_rules"] == deduplicated_ids + Counter(
        [300, 301, 9010, 9010]
    )
    assert id_counts["near_dedup"] == id_counts["pii"] == deduplicated_ids
    redacted_row = make_document(400, f"{generate_text(400, 200)} [EMAIL]")
    assert set(outputs["pii"]) - set(outputs["near_dedup"]) == {redacted_row}
    # One long document makes its source so large that the highest-weighted other source hits its cap.
    assert all(id_counts["source_mixing"][doc_id] == 2 for doc_id in range(0, 120, 3))
    assert id_counts["bpe"] == id_counts["source_mixing"] != deduplicated_ids
    decoded = load_vocabulary().decode(
        pa.array([row.token_ids for row in outputs["bpe"]])
    )
    assert sorted(decoded.to_pylist()) == sorted(
        row.text for row in outputs["source_mixing"]
    )
    assert all(row.round_trips for row in outputs["bpe"])


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, frame):
    docs = frame(DOCUMENTS, EDGE_CASE_DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES[2:]:
        ids = {row.doc_id for row in stage(spark, docs, "").collect()}
        assert ids == {row[0] for row in EDGE_CASE_DOCUMENTS}


def test_empty_input_produces_empty_output(spark, frame, tmp_path):
    frame(DOCUMENTS, []).write.parquet(f"{tmp_path}/documents.parquet")
    frame(LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Test source mixing against hand-computed targets and check sampling accuracy."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    uses_python_udf,
    with_conflicting_columns,
)
from tillroll.llm.mixing import cycled_weights, mix_sources, repeat_copies
from tillroll.llm.queries import source_mix


def group_by_source(rows: list) -> dict:
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.source].append(row)
    return grouped


def test_query_samples_within_half_a_document_of_each_target(spark, small_dir):
    result_df = source_mix(spark, small_dir)
    rows_by_source = group_by_source(result_df.collect())
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(r.size for r in rows) / 2
        )
        epochs = math.floor(rows[0].target / rows[0].source_size)
        assert {row.taken / row.size for row in rows} <= {epochs, min(epochs + 1, 2)}
    total_size = sum(rows[0].source_size for rows in rows_by_source.values())
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        1.5 * total_size
    )
    assert not uses_python_udf(result_df)


def test_mixing_redistributes_excess_budget_and_is_deterministic(frame):
    counts = {"B": 10, "a": 200, "é": 90, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = frame(
        DOCUMENTS,
        [make_document(n, "two words", source=s) for n, s in enumerate(sources)],
    )
    weights = cycled_weights(docs, (3, 1, 2))
    assert dict(weights.collect()) == {"B": 3, "a": 1, "é": 2, None: 3}
    mixed_df = mix_sources(docs, weights, budget=1.5)
    rows = mixed_df.collect()
    # With a 1,500-word budget, B is capped at 40, then é at 360, then the null source at 800.
    targets = {"B": 40, "a": 300, "é": 360, None: 800}
    assert {row.source: row.target for row in rows} == targets
    sampled_sizes_df = repeat_copies(mixed_df).groupBy("source").agg(F.sum("size"))
    assert dict(sampled_sizes_df.collect()) == targets
    assert sorted(
        mix_sources(docs.repartition(3), weights, budget=1.5).collect()
    ) == sorted(rows)


def test_higher_quality_documents_are_sampled_more_often(spark, frame):
    docs = spark.range(20_000).withColumns(
        {"source": lit("a"), "grade": col("id") % 2 + 1}
    )
    weights = frame("source string, weight int", [("a", 1)])
    mixed_df = mix_sources(
        docs, weights, 0.625, size=lit(1), quality="grade", identity=["id"]
    )
    # The threshold that drops half of the weight-1 documents drops a quarter of the weight-2 ones.
    sampling_rates = dict(mixed_df.groupBy("grade").avg("copies").collect())
    assert sampling_rates == pytest.approx({1: 0.5, 2: 0.75}, abs=0.015)


def test_mixing_preserves_edge_case_rows(frame):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        make_document(1, "", source="empty"),
        make_document(2, "a b", source="unlisted"),
    ]
    docs = with_conflicting_columns(frame(DOCUMENTS, rows))
    weights = frame(
        "source string, weight double", [("web", 1.0), (None, 1.0), ("empty", 1.0)]
    )
    actual = mix_sources(docs, weights, budget=5).collect()
    assert Counter(row[:5] for row in actual) == Counter(rows)
    assert all(row.size == len((row.text or "").encode().split()) for row in actual)
    expected_copies = {("web", 2), (None, 2), ("empty", 0), ("unlisted", 0)}
    assert {(row.source, row.copies) for row in actual} == expected_copies
    assert {row.key for row in actual} == {"x"}

"""Test the corpus queries against reference SQL, and on empty and all-null tables."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import DOCUMENTS
from tillroll.llm import duckdb_sql, queries

SCHEMAS = {
    "documents": DOCUMENTS,
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
EXPECTED_FOR_NULL_ROW = {
    queries.document_shards: (None, 1, 0, "bytes", 4, 0, None),
    queries.document_languages: (None, False, "und", 0.0, True),
    queries.personal_data_spans: (None, 0, 0, 0, 0, EMPTY_SHA256, ""),
    queries.source_mix: (None, 0, 0, 0.0, 0, None, 0),
    queries.document_quality: (None, 0, 0, 0, 0, 0, True, False, 0.5),
    queries.chat_perspectives: (None, "unknown", None, 0, [("assistant", None, "")]),
    queries.near_duplicate_documents: (None, 0, None, True),
    queries.document_licenses: (None, 0, 0, None, None, "", "", 0.0),
    queries.token_round_trip: (None, 0, EMPTY_SHA256, EMPTY_SHA256),
    queries.near_duplicate_embeddings: (None, 0, None, True),
}


@pytest.fixture(scope="module")
def folders(frame, tmp_path_factory) -> list[str]:
    """Create two data directories: one with empty tables, one with a single all-null row per table."""
    data_dirs = [str(tmp_path_factory.mktemp("corpus")) for _ in range(2)]
    for num_rows, data_dir in enumerate(data_dirs):
        for name, schema in SCHEMAS.items():
            frame(schema, [()] * num_rows).write.parquet(f"{data_dir}/{name}.parquet")
    return data_dirs


@pytest.mark.parametrize("query", EXPECTED_FOR_NULL_ROW)
def test_query_handles_empty_and_all_null_input(spark, folders, query):
    empty_result, (row,) = (query(spark, data_dir).collect() for data_dir in folders)
    assert empty_result == []
    assert row[: len(EXPECTED_FOR_NULL_ROW[query])] == EXPECTED_FOR_NULL_ROW[query]


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queries.document_quality, duckdb_sql.RULE_STATISTICS, id="quality"
        ),
        pytest.param(
            queries.document_licenses, duckdb_sql.NAMED_LICENSES, id="licenses"
        ),
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(query(spark, medium_dir).select(*expected.column_names), expected)

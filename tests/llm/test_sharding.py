"""Test shard assignment against a sequential pass over the sorted rows."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    uses_python_udf,
    with_conflicting_columns,
)
from tillroll.llm import sharding
from tillroll.llm.queries import document_shards
from tillroll.llm.tables import load


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int, int]], num_shards: int
):
    """Assert that (shard, slot, size) rows are sharded by cumulative-size midpoint, with no slot gaps."""
    total_size = sum(size for *_, size in assignments)
    offset = 0
    next_slot = Counter()
    for shard, slot, size in sorted(assignments):
        assert (shard, slot) == (
            (2 * offset + size) * num_shards // (2 * total_size),
            next_slot[shard],
        )
        offset += size
        next_slot[shard] += 1


def test_query_assigns_eight_balanced_shards_without_python_udfs(spark, small_dir):
    result_df = document_shards(spark, small_dir)
    rows = result_df.collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in load(spark, small_dir, "documents").collect()
    }
    expected = [
        (doc_id, len(encoded) + 1, zlib.crc32(encoded), "bytes")
        for doc_id, encoded in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_balanced_and_contiguous([(row.shard, row.slot, row.size) for row in rows], 8)
    assert (
        len({(row.text_crc32, row.shard) for row in rows})
        <= len(set(texts.values())) + 7
    )
    assert not uses_python_udf(result_df)


def test_edge_case_assignments_are_independent_of_range_sampling(frame):
    rows = [*EDGE_CASE_DOCUMENTS, *[make_document(7, "a repeated row " * 200)] * 150]
    docs = with_conflicting_columns(frame(DOCUMENTS, rows)).withColumn(
        "shard", lit("old")
    )
    single_range, multi_range = (
        sharding.assign_shards(docs, 5, ranges=count).collect() for count in (1, 40)
    )
    assert Counter(single_range) == Counter(multi_range)
    assert Counter(row[:5] for row in single_range) == Counter(rows)
    assert {(row.size, row.key, row["a.b"]) for row in single_range} == {
        ("x", "x", "x")
    }
    assert_balanced_and_contiguous(
        [(r.shard, r.slot, len((r.text or "").encode()) + 1) for r in single_range], 5
    )


def test_oversized_ranges_from_undersampling_are_split_again(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 1)
    is_hot_key = col("id") % 3 == 0
    skewed_df = spark.range(6000, numPartitions=2).select(
        when(is_hot_key, 0).otherwise(xxhash64("id")).alias("key"),
        lit(0).cast("long").alias("tie"),
        col("id").alias("serial"),
        lit(10).alias("size"),
    )
    _, ranges = sharding._balance_ranges(skewed_df, 60)
    assert sum(key_range.rows for key_range in ranges) == 6000
    assert max(key_range.rows for key_range in ranges) <= 201


def test_shards_are_written_in_slot_order(frame, tmp_path):
    docs = frame(
        DOCUMENTS, [make_document(doc_id, f"text {doc_id:03d}") for doc_id in range(90)]
    )
    sharding.write_shards(sharding.assign_shards(docs, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, 0)

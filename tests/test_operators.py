"""Tests comparing the operators with brute-force implementations on skewed data."""

import itertools
import random
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.brute_force import (
    edit_distance,
    group_by,
    low_median,
    merge_overlapping_sets,
)
from tests.compare import tuples
from tillroll.operators import ordered, upsert
from tillroll.operators.components import connected_components
from tillroll.operators.dedup import keep_unseen
from tillroll.operators.fuzzy import find_fuzzy_matches
from tillroll.operators.medians import with_medians
from tillroll.session import settings

KEYED_SCHEMA = "key string, seq bigint, value double"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    values = [0.0, 1.0, 1.0, 1.001, 1.002, -4.5, 1e9]
    return [
        (
            rng.choice(["hot"] * 5 + ["a", "b", ""]),
            seq,
            rng.choice(values) + rng.choice([0, 7]),
        )
        for seq in rng.sample(range(-500_000, 500_000), 400)
    ]


def test_keep_unseen_returns_first_row_per_new_key_and_is_null_safe(frame):
    df = frame(
        KEYED_SCHEMA,
        [("new", 2, 1.0), ("new", -1, 2.0), ("old", 3, 3.0), (None, 4, 4.0)],
    )
    existing_df = frame("key string", [("old",), (None,), (None,), ("gone",)])
    assert tuples(keep_unseen(df, existing_df, ["key"], "seq")) == [("new", -1, 2.0)]


@pytest.mark.parametrize(
    ("merge", "changed_value"),
    [
        (upsert.replace_rows, None),
        (upsert.replace_rows_gathered, None),
        (upsert.replace_known_fields, 2.0),
    ],
)
def test_upsert_inserts_updates_and_preserves_unmatched_keys(
    frame, merge, changed_value
):
    target_df = frame("key string, value double", [("changed", 1.0), ("kept", 1.0)])
    changes_df = frame(
        KEYED_SCHEMA, [("changed", -2, 2.0), ("changed", -1, None), ("new", 0, 3.0)]
    )
    merged_df = merge(target_df, changes_df, ["key"], ["seq"])
    assert tuples(merged_df) == [
        ("changed", changed_value),
        ("kept", 1.0),
        ("new", 3.0),
    ]
    assert tuples(merge(merged_df, changes_df, ["key"], ["seq"])) == tuples(merged_df)


def test_prefix_aggregates_accumulate_across_blocks(frame):
    rows = make_skewed_rows()
    result_df = ordered.with_prefix_aggregates(
        frame(KEYED_SCHEMA, rows),
        ["key"],
        ["seq"],
        ordered.seq_block(),
        ahead=ordered.row_count(),
        seq_sum=ordered.sum_fold("seq"),
        least=ordered.min_fold("value"),
    )
    expected = []
    for key, seq, value in rows:
        preceding = [row for row in rows if row[0] == key and row[1] < seq]
        min_value = min((row[2] for row in preceding), default=None)
        expected.append(
            (
                key,
                seq,
                value,
                len(preceding),
                sum(row[1] for row in preceding),
                min_value,
            )
        )
    assert tuples(result_df) == sorted(expected)


def test_ranks_are_consecutive_across_partitions(spark, frame):
    rows = make_skewed_rows()
    order_by = [desc("value"), "seq"]
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = ordered.with_rank(frame(KEYED_SCHEMA, rows), order_by, "rank")
        result_df = ordered.with_global_prefix_aggregates(
            ranked_df, order_by, ahead=ordered.row_count()
        )
    assert tuples(result_df) == sorted(
        (*row, i + 1, i) for i, row in enumerate(sorted_rows)
    )


@pytest.mark.parametrize("small_group_rows", [0, 100, 1000])
def test_sort_and_histogram_medians_match(frame, small_group_rows):
    rows = [*make_skewed_rows(), (None, 0, 5.0), (None, 1, 3.0)]
    median_exprs = {
        "centre": col("value"),
        "spread": F.abs(col("value") - col("centre")),
    }
    result_df = with_medians(
        frame(KEYED_SCHEMA, rows), ["key"], median_exprs, small_group_rows
    )
    expected = set()
    for key, group in group_by(rows, itemgetter(0)).items():
        median = low_median(row[2] for row in group)
        median_abs_deviation = low_median(abs(row[2] - median) for row in group)
        expected |= {
            (key, row[1], len(group), median, median_abs_deviation) for row in group
        }
    actual = tuples(result_df.select("key", "seq", "row_count", "centre", "spread"))
    assert set(actual) == expected
    assert len(actual) == len(rows)


def test_connected_components_handles_long_chains_and_hubs(frame):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = list(itertools.pairwise(chain)) + [
        (1000, spoke) for spoke in range(1001, 1100)
    ]
    edges += [tuple(rng.sample(range(2000, 2100), 2)) for _ in range(45)] + edges[:5]
    assignments = tuples(
        connected_components(frame("a int, b int", [*edges, (7000, 7000)]))
    )
    components = group_by(assignments, itemgetter(1)).values()
    assert {
        frozenset(node for node, _ in component) for component in components
    } == merge_overlapping_sets(edges)


@pytest.mark.parametrize("limit", [1, 2])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(frame, limit):
    rng = random.Random(3)
    words = sorted(
        {"".join(rng.choices("ab\U0001f600", k=rng.randrange(8))) for _ in range(150)}
    )
    texts_df = frame("text string, text_form string", [(word, word) for word in words])
    matches_df = find_fuzzy_matches(texts_df, texts_df.toDF("name", "name_form"), limit)
    pairs = [
        (text, name, edit_distance(text, name)) for text in words for name in words
    ]
    assert tuples(matches_df) == [pair for pair in pairs if pair[2] <= limit]

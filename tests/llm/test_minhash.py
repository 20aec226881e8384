"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    replace_random_words,
    min_component_ids,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm.minhash import drop_near_duplicates, near_duplicate_groups
from tillroll.llm.queries import near_duplicate_documents
from tillroll.llm.shingles import SimilarityConfig, compute_minhash_signatures
from tillroll.llm.tables import load


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_groups(rows: list, width: int) -> Counter:
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], width) for row in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    ]
    min_ids = min_component_ids(ids, edges)
    return Counter(
        (i, len(s), min_id, i == min_id)
        for i, s, min_id in zip(ids, shingle_sets, min_ids)
    )


def make_duplicate_clusters() -> list[tuple]:
    """Build a loose near-duplicate cluster, a chain of edits, and pairs with a long common prefix."""
    texts = [
        replace_random_words(generate_text(1, 200), seed, seed % 7)
        for seed in range(60)
    ]
    texts.append(generate_text(2, 150))
    for seed in range(10):
        texts.append(replace_random_words(texts[-1], seed, 2))
    texts += [
        f"{generate_text(3, 100)} {generate_text(100 + seed // 2, 25)} end{seed}"
        for seed in range(40)
    ]
    return [make_document(1000 - i, text) for i, text in enumerate(texts)]


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_groups(load(spark, small_dir, "documents").collect(), 4)
    assert (
        Counter(map(tuple, near_duplicate_documents(spark, small_dir).collect()))
        == expected
    )
    assert sum(not is_kept for *_, is_kept in expected) > 10


def test_groups_match_brute_force_with_split_blocks_and_edge_cases(frame):
    words = [f"w{i}" for i in range(14)]
    # These have 10, 8 and 6 shingles: the first two are exactly at the Jaccard threshold.
    boundary_rows = [
        make_document(2000 + count, " ".join(words[:count])) for count in (14, 12, 10)
    ]
    rows = [*make_duplicate_clusters(), *boundary_rows, *EDGE_CASE_DOCUMENTS]
    docs = with_conflicting_columns(frame(DOCUMENTS, rows))
    actual = Counter(
        map(tuple, near_duplicate_groups(docs, block_shingles=5000).collect())
    )
    assert actual == brute_force_groups(rows, 5)
    assert {
        (2014, 10, 2012, False),
        (2010, 6, 2010, True),
        (9005, 1, 9004, False),
    } < set(actual)
    assert actual[9010, 66, 9010, True] == 3


def test_deduplication_keeps_one_complete_row_per_group(frame):
    text = generate_text(5, 300)
    rows = [
        make_document(3, replace_random_words(text, 1, 1)),
        make_document(2, text),
        make_document(None, text),
    ]
    docs = with_conflicting_columns(frame(DOCUMENTS, [*rows, *EDGE_CASE_DOCUMENTS]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    # Matching is case-insensitive, so "ONE" is a duplicate of "one".
    expected = {rows[1], *[row for row in EDGE_CASE_DOCUMENTS if row[1] != "ONE"]}
    assert Counter(row[:5] for row in deduplicated_df.collect()) == Counter(expected)


@pytest.mark.parametrize("words", [12, 60, 2000])
def test_densified_signatures_estimate_jaccard_similarity(words):
    texts = [generate_text(seed, words) for seed in range(50)]
    texts += [
        f"{text} {generate_text(100 + seed, words // 2)}"
        for seed, text in enumerate(texts)
    ]
    shingle_sets = SimilarityConfig().shingle_sets(pa.array(texts))
    signatures = compute_minhash_signatures(shingle_sets, 240)
    assert all(
        np.isin(signature, hashes).all()
        for signature, hashes in zip(signatures, shingle_sets)
    )
    mean_jaccard = np.mean(
        [len(a) / len(b) for a, b in zip(shingle_sets[:50], shingle_sets[50:])]
    )
    assert (signatures[:50] == signatures[50:]).mean() == pytest.approx(
        mean_jaccard, abs=0.02
    )


def test_star_links_connects_leaves_dissimilar_to_centre_with_minimal_edges():
    texts = [
        generate_text(1, 200),
        *[replace_random_words(generate_text(2, 200), seed, 1) for seed in range(30)],
    ]
    shingle_sets = SimilarityConfig().shingle_sets(pa.array(texts))
    edges = SimilarityConfig().star_links(shingle_sets, np.arange(31), centres=31)
    assert sorted(edges) == [(1, leaf) for leaf in range(2, 31)]

"""Test license scanning against a brute-force phrase search and on synthetically altered notices."""

import re

import pytest

from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tillroll.llm.license_texts import NOTICES, PHRASES, Template
from tillroll.llm.licenses import scan_licenses


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_finds_all_phrase_occurrences_in_edge_case_documents(frame):
    texts = [
        "MIT license mit_LICENSE; mit mit\nlicense",
        "submit license, mit licenses, mit-licensé, MİT license, mit license",
        "general public x license, general license, the GNU General  Public-License",
        "apache license " * 3000,
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *[make_document(None, text) for text in texts * 2]]
    scanned = scan_licenses(with_conflicting_columns(frame(DOCUMENTS, rows)))
    actual = scanned.collect()
    assert len(actual) == len(rows) and not uses_python_udf(scanned)
    for row in actual:
        words = split_words(row.text)
        expected_spans = [
            (start, start + len(phrase), label, True, 1.0)
            for label, phrase in [
                (label, split_words(text)) for label, text, _ in PHRASES
            ]
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        assert (row.n_words, row.licenses, row.words) == (
            len(words),
            sorted(expected_spans),
            "x",
        )


def test_nearby_alignment_diagonals_merge_into_one_verified_span(frame):
    words = [f"w{i}" for i in range(40)]
    variants = {
        "whole": (words, [(5, 45, 1.0)]),
        "words added": ([*words[:20], "a", "b", *words[20:]], [(5, 47, 40 / 42)]),
        "words lost": ([*words[:10], *words[13:30], *words[31:]], [(5, 41, 36 / 40)]),
        "twice": (words * 2, [(5, 45, 1.0), (45, 85, 1.0)]),
        "half": (words[:20], []),
        "halves swapped": ([*words[20:], *words[:20]], []),
        "halves far apart": ([*words[:20], *["x"] * 30, *words[20:]], []),
    }
    rows = [
        make_document(1, f"{generate_text(1, 5)} {' '.join(variant)} end", source=name)
        for name, (variant, _) in variants.items()
    ]
    scanned = scan_licenses(
        frame(DOCUMENTS, rows), [Template("own", " ".join(words))]
    ).collect()
    actual = {
        row.source: [(s.start, s.end, s.score) for s in row.licenses] for row in scanned
    }
    assert actual == {name: spans for name, (_, spans) in variants.items()}


def test_every_notice_is_found_inside_a_comment(frame):
    rows = [
        make_document(1, "\n * ".join(n.text.upper().split()), source=n.label)
        for n in NOTICES
    ]
    docs = frame(DOCUMENTS, rows)
    for row in scan_licenses(docs).collect():
        assert [(s.label, s.score) for s in row.licenses if not s.exact] == [
            (row.source, 1.0)
        ]
    with pytest.raises(ValueError):
        scan_licenses(docs, [Template("wordless", "...")])

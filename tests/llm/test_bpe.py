"""Test that BPE encoding matches the tokenizers library and round-trips exactly."""

import hashlib
import os
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    measure_peak_memory,
)
from tillroll.llm.bpe import DEFAULT_FILE, decode_tokens, encode_texts, load_vocabulary
from tillroll.llm.queries import token_round_trip
from tillroll.llm.tables import load

TEXT_FRAGMENTS = [
    *"'''   \n\n\t\r\x0b\x1c\x85\xa0\u2028\u3000\x00stmdlrveS.,!-07²٣éßЖ你\u0301\U0001f600",
    *[
        "'ll",
        "'re",
        "the",
        " of",
        "ing",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "aaa",
        "====",
    ],
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_matches_library_on_random_texts(vocabulary, library_ids):
    rng = Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5000)
    ]
    code_points = [
        code for code in range(0, 0x32000, 37) if not 0xD800 <= code < 0xE000
    ]
    texts += [f"a{chr(code)}1{chr(code)} {chr(code)}'s" for code in code_points]
    texts += ["a" * 999, " " * 500, "=-" * 300, "".join(rng.choices("etaoin", k=5000))]
    encoded = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert vocabulary.decode(encoded).to_pylist() == texts


@pytest.mark.parametrize("text", ["", "x", "<|endoftext|>", "a" * 100])
def test_encodes_batch_with_at_most_one_fragment(vocabulary, library_ids, text):
    assert vocabulary.encode(pa.array([text])).to_pylist() == [library_ids(text)]


@pytest.mark.parametrize("letters", ["a", " ", "ACGT", "0123456789"])
def test_long_unsplittable_text_uses_bounded_memory(vocabulary, library_ids, letters):
    text = "".join(Random(0).choices(letters, k=300_001))
    encoded, peak_bytes = measure_peak_memory(
        vocabulary.encode, pa.array([text, text[:99]])
    )
    assert encoded.to_pylist() == [library_ids(text), library_ids(text[:99])]
    assert peak_bytes < 100 * len(text)


@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_library_for_any_merge_order(tmp_path, seed):
    rng = Random(seed)
    merges = [
        ("a", "b"),
        ("a", "a"),
        ("b", "a"),
        ("ab", "a"),
        ("aa", "a"),
        ("ab", "ab"),
    ]
    rng.shuffle(merges)
    tokens = [*ByteLevel.alphabet(), *map("".join, merges)]
    tokenizer = Tokenizer(
        BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    texts = ["".join(rng.choices("ab", k=length)) for length in range(1, 200)]
    encoded = load_vocabulary(f"{tmp_path}/tokenizer.json").encode(pa.array(texts))
    assert encoded.to_pylist() == [tokenizer.encode(text).ids for text in texts]


def test_splits_words_at_unmergeable_byte_pairs(vocabulary):
    fragments, _ = vocabulary.split(pa.array(["iraqZone here"]))
    assert fragments.to_pylist() == [b"iraq", b"Zone", b" here"]


def test_query_digests(spark, small_dir, library_ids):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (row.doc_id, len(ids), digest(",".join(map(str, ids))), digest(row.text))
        for row in load(spark, small_dir, "documents").collect()
        for ids in [library_ids(row.text)]
    ]
    assert sorted(token_round_trip(spark, small_dir).collect()) == sorted(expected)


def test_edge_case_documents_round_trip(frame, vocabulary, library_ids):
    docs = with_conflicting_columns(frame(DOCUMENTS, EDGE_CASE_DOCUMENTS))
    rows = decode_tokens(encode_texts(docs, vocabulary), vocabulary).collect()
    assert Counter(row[:5] for row in rows) == Counter(EDGE_CASE_DOCUMENTS)
    assert all(
        (r.token_ids, r.decoded) == (library_ids(r.text), r.text or "") for r in rows
    )


def test_decoding_tolerates_invalid_token_ids(frame, vocabulary, library_ids):
    id_lists = [
        None,
        [None, -1, 10**6, *library_ids("ok")],
        library_ids("\U0001f600")[:1],
    ]
    decoded_df = decode_tokens(
        frame("token_ids array<int>", [(ids,) for ids in id_lists]), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "ok", "\ufffd"]


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

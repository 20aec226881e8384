"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two bytes that are not adjacent in any vocabulary token can never be merged, so a text can be
split between them without changing its encoding. Together with the tokenizer's own word
boundaries, these splits produce short fragments that repeat often. A task encodes each distinct
fragment of a batch once, independently of the others, and concatenates the results.
"""

import heapq
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillroll.llm.pretokenizer import find_word_starts
from tillroll.llm.words import list_array, map_texts, struct_array

DEFAULT_FILE = "byte_bpe_50k.json"

# Per iteration, fragments up to this length merge one pair; longer ones merge all pairs of a rank.
_SHORT_FRAGMENT = 64
_SLICE_BYTES = 2**21
_PAIR_BATCH_SIZE = 2**20


def _bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def _flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, including the end offset."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


class _RankQueue:
    """Priority queue of pending merge positions, popped in batches by rank, lowest first."""

    def __init__(self):
        self._heap: list[int] = []
        self._places: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, None])
        ):
            if rank not in self._places:
                heapq.heappush(self._heap, rank)
            self._places.setdefault(rank, []).append(positions[start:end])

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        while self._heap:
            rank = heapq.heappop(self._heap)
            positions = np.sort(np.concatenate(self._places.pop(rank)))
            yield rank, positions[np.append(True, positions[1:] != positions[:-1])]


def _drop_overlapping_pairs(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    """Filter sorted pairs to non-overlapping ones: every other pair in a run of equal tokens."""
    indices = np.arange(len(lefts), dtype=np.int32)
    is_run_start = np.append(True, lefts[1:] != rights[:-1])
    return lefts[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed byte-level BPE tokenizer, created by :func:`load_vocabulary`."""

    tokens: pa.Array  # token bytes, indexed by id
    byte_ids: np.ndarray
    merges: pd.Index  # id pairs packed into one integer each, ordered by rank
    merged_ids: np.ndarray
    first_use: np.ndarray  # for each id, the lowest rank of any merge that consumes it
    joinable: np.ndarray  # for each byte pair, whether any token contains it
    added_ids: dict[bytes, int]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``len(self.merges)`` if it has no merge."""
        ranks = self.merges.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )
        ranks[ranks < 0] = len(self.merges)
        return ranks

    def _merge_short(
        self, ids: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge each fragment's lowest-rank pair per iteration, setting consumed ids to -1."""
        no_merge = len(self.merges)
        ranks = np.append(
            self._ranks(ids[positions[:-1]], ids[positions[1:]]), np.int32(no_merge)
        )
        ranks[np.cumsum(lengths) - 1] = no_merge
        while len(lengths):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ranks)), starts
            )
            active = best >> 32 < no_merge
            keep = np.repeat(active, lengths)
            idx = best[active] & 0xFFFFFFFF
            starts = starts[active]
            lengths = lengths[active]
            ids[positions[idx]], ids[positions[idx + 1]] = (
                self.merged_ids[ranks[idx]],
                -1,
            )
            keep[idx + 1], ranks[idx] = False, no_merge
            inner = idx[idx > starts]
            ranks[inner - 1] = self._ranks(
                ids[positions[inner - 1]], ids[positions[inner]]
            )
            inner = idx[idx + 2 < starts + lengths]
            ranks[inner] = self._ranks(ids[positions[inner]], ids[positions[inner + 2]])
            keep = np.flatnonzero(keep)
            positions = positions[keep]
            ranks = ranks[keep]
            lengths = lengths - 1

    def _merge_long(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge fragments of any length, one rank per iteration, setting consumed ids to -1."""
        # Each fragment is a doubly linked list whose ends point to a shared trailing -1 sentinel.
        ids, ends, queue = (
            np.append(ids, np.int32(-1)),
            np.cumsum(lengths),
            _RankQueue(),
        )
        positions = np.arange(len(ids), dtype=np.int32)
        next_pos, prev_pos = positions + 1, positions - 1
        next_pos[ends - 1] = next_pos[-1] = prev_pos[ends - lengths] = -1

        def enqueue_pairs(lefts: np.ndarray) -> None:
            for start in range(0, len(lefts), _PAIR_BATCH_SIZE):
                batch = lefts[start : start + _PAIR_BATCH_SIZE]
                ranks = self._ranks(ids[batch], ids[next_pos[batch]])
                mergeable = ranks < len(self.merges)
                queue.push(ranks[mergeable], batch[mergeable])

        enqueue_pairs(positions)
        for rank, pos in queue:
            (left, right), merged_id = (
                divmod(self.merges[rank], 2**32),
                self.merged_ids[rank],
            )
            pos = pos[(ids[pos] == left) & (ids[next_pos[pos]] == right)]
            if not len(pos):
                continue
            # Defer this rank's other pairs if a lower-rank merge could consume the new token.
            pos, deferred = np.split(
                pos, [1 if self.first_use[merged_id] < rank else len(pos)]
            )
            pos = _drop_overlapping_pairs(pos, next_pos[pos])
            ids[pos], ids[next_pos[pos]] = merged_id, -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            enqueue_pairs(np.concatenate([prev_pos[pos], pos, deferred]))
        return ids[:-1]

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        data, offsets = _flatten_bytes(fragments)
        ids = self.byte_ids[data]
        lengths = np.diff(offsets)
        is_regular = np.ones(len(fragments), bool)
        added_indices = pc.index_in(
            pa.array(list(self.added_ids), pa.large_binary()), fragments
        )
        for idx, token_id in zip(added_indices.to_pylist(), self.added_ids.values()):
            if idx is not None:
                is_regular[idx] = False
                ids[offsets[idx] : offsets[idx + 1]] = -1
                ids[offsets[idx]] = token_id
        is_short = is_regular & (lengths <= _SHORT_FRAGMENT)
        self._merge_short(
            ids, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        is_long = is_regular & ~is_short
        long_byte_mask = np.repeat(is_long, lengths)
        ids[long_byte_mask] = self._merge_long(ids[long_byte_mask], lengths[is_long])
        token_positions = np.flatnonzero(ids >= 0)
        return list_array(
            ids[token_positions], np.diff(np.searchsorted(token_positions, offsets))
        )

    def _added_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self.added_ids:
            return []
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        raw = data.tobytes()
        return [
            m.span()
            for bounds in pairwise(offsets)
            for m in pattern.finditer(raw, *bounds)
        ]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the fragments of all texts and each text's offsets into the fragment array."""
        data, offsets = _flatten_bytes(texts)
        added_spans = self._added_spans(data, offsets)
        boundaries = find_word_starts(
            data, np.append(offsets, np.array(added_spans, np.int64))
        )
        boundaries[1:-1] |= ~self.joinable.take(_byte_pairs(data))
        for start, end in added_spans:
            boundaries[start + 1 : end] = False
        boundaries = np.flatnonzero(boundaries)
        return _to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        fragments, offsets = self.split(texts)
        distinct = fragments.dictionary_encode()
        encoded = self._encode_fragments(distinct.dictionary).take(distinct.indices)
        return pa.ListArray.from_arrays(encoded.offsets.take(offsets), encoded.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.tokens))
        tokens = self.tokens.take(pa.array(flat_ids, mask=is_unknown)).fill_null(b"")
        joined = pc.binary_join(
            list_array(tokens, ids.value_lengths().fill_null(0)), b""
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``tokenizer.json``, defaulting to :data:`DEFAULT_FILE` in ``$TOKENIZER_DIR``.

    Only the submitting machine needs the file. Its truncation and padding settings are ignored.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    _require_byte_level(config)
    ids = config["model"]["vocab"]
    byte_chars = _bytes_to_unicode()
    added_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
    tokens = {token_id: content for content, token_id in added_ids.items()}
    for token, token_id in ids.items():
        if token_id not in tokens:
            tokens[token_id] = token.translate(char_to_byte).encode("latin-1")
    joinable = np.zeros(2**16, bool)
    joinable[[a << 8 | b for token in tokens.values() for a, b in pairwise(token)]] = (
        True
    )
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    pairs = np.array(
        [(ids[left], ids[right]) for left, right in merges], np.int64
    ).reshape(-1, 2)
    first_use = np.full(max(tokens) + 1, len(merges), np.int32)
    np.minimum.at(first_use, pairs, np.arange(len(merges), dtype=np.int32)[:, None])
    return Vocabulary(
        tokens=pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        ),
        byte_ids=np.array([ids[char] for char in byte_chars], np.int32),
        merges=pd.Index(pairs[:, 0] << 32 | pairs[:, 1]),
        merged_ids=np.array([ids[left + right] for left, right in merges], np.int32),
        first_use=first_use,
        joinable=joinable,
        added_ids=added_ids,
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` for each full text, plus the ``decoded`` text if ``round_trip`` is set.

    The ids match the tokenizers library: no special tokens are added, but any that appear
    literally in the text are mapped to their ids. Null or empty text yields no ids. Rows are
    encoded independently without a shuffle, so duplicates are preserved. Empty input returns an
    empty DataFrame.
    """
    if not round_trip:
        ids = map_texts(text, vocabulary.encode, "array<int>", _SLICE_BYTES)
        return docs.withColumn("token_ids", ids)

    def encode_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return struct_array(token_ids=ids, decoded=vocabulary.decode(ids))

    result = map_texts(
        text, encode_decode, "token_ids array<int>, decoded string", _SLICE_BYTES
    )
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded`` text for each list of ids, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(vocabulary.decode, batches)

    return df.withColumn("decoded", arrow_udf(decode, "string")(ids))

"""Vectorized word tokenization and n-gram hashing for batches of texts within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

from tillroll.functions.columns import ColumnLike, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Per-row memory overhead, which applies even if the text is empty.
_ROW_BYTES = 256

# Several copies of a batch exist during transfer to Python, all outside the executor's heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def word_count(text: ColumnLike, pattern: str = WORD_PATTERN) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(as_column(text), lit(pattern)), lit(0)).cast("long")


def sanitize_text(text: ColumnLike) -> Column:
    """Convert null to an empty string and replace invalid UTF-8 so Python can decode the text."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def iter_text_slices(
    batches: Iterable[pa.Array], size: int = 2**20
) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` bytes to bound working memory, without splitting any text."""
    for texts in batches:
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
        slice_starts = np.flatnonzero(np.diff(end_offsets // size, prepend=-1))
        for start, end in pairwise([*slice_starts, len(texts)]):
            yield texts[start:end]


def map_texts(
    text: ColumnLike,
    func: Callable[[pa.Array], pa.Array],
    schema: str,
    size: int = 2**20,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of whole texts, with nulls replaced by empty text.

    If :data:`BATCH_SETTING` is unset, it is set to :data:`BATCH_BYTES` for the rest of the session,
    since Spark reads it only when the column is evaluated. A text over the limit is not split.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_text_slices(batches, size))

    return arrow_udf(apply, schema)(sanitize_text(text))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every input bit affects every output bit."""
    # The constants are those of the SplitMix64 generator.
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordBatch(NamedTuple):
    """The words of a batch of texts, flattened into one dictionary-encoded sequence."""

    vocabulary: pa.Array
    code: np.ndarray  # vocabulary index of each word
    text: np.ndarray  # index of the text containing each word
    counts: np.ndarray  # number of words in each text

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.cumsum(self.counts)[self.text] - np.arange(len(self.text))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word n-gram starting at each word, truncated at the end of its text."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[self.code]
        ngram_hashes = word_hashes.copy()
        remaining = self.remaining()
        for offset in range(1, width):
            ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
            ngram_hashes[:-offset] += word_hashes[offset:] * (
                remaining[:-offset] > offset
            )
        return mix64(ngram_hashes)


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace, consistent with :data:`WORD_PATTERN`."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.greater(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
    word_ids = encoded.indices.to_numpy().astype(np.intp)
    return WordBatch(
        encoded.dictionary,
        word_ids,
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )

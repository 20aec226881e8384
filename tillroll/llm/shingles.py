"""Task-local shingling, one-permutation MinHash signatures and exact Jaccard verification."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.words import mix64, split_words, iter_text_slices

_HALF_HASH_BITS = np.uint64(32)


def _assign_bins(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return (
        (hashes >> _HALF_HASH_BITS) * np.uint64(num_bins) >> _HALF_HASH_BITS
    ).astype(np.intp)


def _build_probe_table(num_bins: int) -> np.ndarray:
    """Build a table whose ``[donor, bin]`` entry encodes the donor's probe rank and its index.

    Each bin probes itself first and the others in random order, so the minimum entry among
    non-empty donor bins identifies the one to use.
    """
    priorities = mix64(np.arange(num_bins * num_bins, dtype=np.uint64)).reshape(
        num_bins, num_bins
    )
    np.fill_diagonal(priorities, 0)
    ranks = priorities.argsort(axis=0).argsort(axis=0)
    return (ranks * num_bins + np.arange(num_bins)[:, None]).astype(
        np.min_scalar_type(num_bins * num_bins)
    )


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_bins: int
) -> np.ndarray:
    """Return each set's minimum hash in each of ``num_bins`` equal bins; zeros for an empty set.

    Uses optimal densification (Shrivastava, 2017): an empty bin copies the first non-empty bin in
    a random probe sequence that depends only on the empty bin's index.
    """
    hashes = np.concatenate(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    flat_indices = np.repeat(
        np.arange(len(shingle_sets)) * num_bins, sizes
    ) + _assign_bins(hashes, num_bins)
    min_hashes = np.full((len(shingle_sets), num_bins), np.iinfo(np.uint64).max)
    is_filled = np.zeros((len(shingle_sets), num_bins), bool)
    np.minimum.at(min_hashes.ravel(), flat_indices, hashes)
    is_filled.ravel()[flat_indices] = True

    probes = _build_probe_table(num_bins)
    densified = np.zeros_like(min_hashes)
    for row in np.flatnonzero(sizes):
        densified[row] = min_hashes[row, probes[is_filled[row]].min(axis=0) % num_bins]
    return densified


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH banding parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band about once in 200,000 times.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6

    def __post_init__(self):
        if (
            min(self.words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        shingle_sets = []
        for text_slice in iter_text_slices([texts]):
            words = split_words(pc.ascii_lower(text_slice))
            ngram_hashes = words.window_hashes(self.words)
            starts = np.cumsum(words.counts) - words.counts
            ends = starts + np.maximum(words.counts - self.words + 1, words.counts > 0)
            for start, end in zip(starts.tolist(), ends.tolist()):
                hashes = np.sort(ngram_hashes[start:end])
                shingle_sets.append(
                    np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
                )
        return shingle_sets

    def band_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket key for each band of each set's signature."""
        signatures = compute_minhash_signatures(
            shingle_sets, self.bands * self.band_rows
        ).reshape(len(shingle_sets), -1, self.bands)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[:, row])
        return keys.view(np.int64)

    def least_overlap(self, union_size: np.ndarray | int) -> np.ndarray | int:
        """Return the exact minimum intersection size that meets the Jaccard threshold."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return -(-union_size * ratio.numerator // ratio.denominator)

    def star_links(
        self, shingle_sets: list[np.ndarray], components: np.ndarray, centres: int
    ) -> list[tuple[int, int]]:
        """Return a minimal edge list merging the components matched by the first ``centres`` sets.

        Each of those sets in turn is the centre of a star graph and is compared with all later
        sets by exact Jaccard similarity. The search stops once all later sets are in the centre's
        connected component, usually after the first centre.
        """
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, doc_freq = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[shingle_ids] > 1
        set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
        shingle_ids = shingle_ids[is_shared]
        offsets = np.searchsorted(set_ids, np.arange(len(shingle_sets) + 1))
        is_candidate = np.diff(offsets) >= self.least_overlap(sizes)

        edges, components = [], components.copy()
        for centre in np.flatnonzero(is_candidate[:centres]):
            component = components[centre]
            tail = slice(offsets[centre + 1], None)
            if (components[centre:] == component).all():
                break
            in_centre = np.zeros(len(doc_freq), bool)
            in_centre[shingle_ids[offsets[centre] : offsets[centre + 1]]] = True
            overlaps = np.bincount(
                set_ids[tail][in_centre[shingle_ids[tail]]], minlength=len(shingle_sets)
            )
            is_match = overlaps >= self.least_overlap(sizes + sizes[centre] - overlaps)
            for other in set(components[is_match].tolist()) - {component}:
                edges.append((int(component), other))
                components[components == other] = component
        return edges

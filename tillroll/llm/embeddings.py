"""Near-duplicate vector detection with a pivot-permutation index (Amato and Savino, 2008).

Each vector is added to the inverted lists of its nearest *pivots*, reference points sampled from
the data. Any two vectors in a list form a candidate pair, which is verified by exact cosine
similarity. With more pivots and denser data, matching vectors share fewer pivots, so the number of
lists per vector grows with the pivot count and is then tuned on true matches from the input.

The lists store quantized codes of one byte per component instead of vectors. The quantization
error is bounded, so the codes prune most candidates without false negatives, and a full vector is
shuffled only to the tiles where it may have a match.

Large duplicate clusters are not compared pairwise. Identical vectors are deduplicated, and vectors
within half the threshold angle of the same pivot all match by the triangle inequality.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    desc,
    explode,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.tiles import TILE_KEY, replicate_to_tiles
from tillroll.llm.words import list_array, struct_array
from tillroll.operators.components import connected_components
from tillroll.operators.joins import broadcast_if_small, join_lookup
from tillroll.sources.scratch import materialize, materialize_counted, release

_INVERTED_LIST_KEY = ["dimensions", "pivot"]
_POSTING_KEY = [*_INVERTED_LIST_KEY, *TILE_KEY, "block", "node"]
_CELLS_PER_BATCH = 2**21
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class PivotIndex:
    """Sizing parameters for the index.

    The index is fitted on a sample of ``pivots_per_root`` times the square root of the number of
    distinct vectors, capped at ``max_pivots``. Every vector is added to at least ``posted`` lists,
    and to as many as needed for each of ``probes`` sampled vectors to share a list with its
    farthest match. A task holds two blocks of a list. Blocks have ``block_rows`` vectors, or more
    if the average list needs it, up to ``block_components`` values.
    """

    pivots_per_root: float = 8
    max_pivots: int = 16_384
    posted: int = 8
    probes: int = 2000
    block_rows: int = 1024
    block_components: int = 2**22

    def pivots_for(self, n_vectors: int) -> int:
        """Return the pivot sample size for ``n_vectors`` distinct vectors."""
        return min(
            math.ceil(self.pivots_per_root * math.sqrt(n_vectors)), self.max_pivots
        )

    def posted_for(self, n_pivots: int) -> int:
        """Return the minimum lists per vector, to cover matches too rare for the probes to find."""
        return max(self.posted, math.ceil(math.sqrt(n_pivots) / 3))

    def block_rows_for(self, n_vectors: int, dimensions: int) -> int:
        """Return a block size that fits a typical list, as splitting one replicates its rows."""
        avg_list_size = n_vectors * self.posted // self.pivots_for(n_vectors)
        max_rows = self.block_components // (dimensions + self.posted)
        return max(self.block_rows, min(2 * avg_list_size, max_rows))


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    points = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and keeps the squares from overflowing or underflowing.
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _with_digest(df: DataFrame, vector: str, vec_id: str) -> DataFrame:
    """Select ids and vectors with a 128-bit ``digest``, null if the vector cannot be normalized."""
    values = F.col(vector)
    # NaN sorts above infinity, and a null component sorts first.
    sorted_values = sort_array(values)
    min_value = get(sorted_values, 0)
    max_value = array_max(values)
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    digest = struct(xxhash64(values).alias("a"), xxhash64(lit(1), values).alias("b"))
    return df.select(
        F.col(vec_id).alias("vec_id"),
        values.alias("vector"),
        when(is_finite & ((min_value != 0) | (max_value != 0)), digest).alias("digest"),
    )


def _choose_pivots(
    distinct_df: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Sample well-separated unit vectors of the most common dimension."""
    dim_counts = distinct_df.groupBy("dimensions").count()
    most_common = dim_counts.orderBy(desc("count"), "dimensions").first()
    if most_common is None:
        return np.ones((1, 1))
    sample_size = index.pivots_for(most_common["count"])
    candidates = distinct_df.filter(F.col("dimensions") == most_common["dimensions"])
    sample = candidates.orderBy("digest").limit(sample_size).select("vector").toArrow()
    points = _normalize_rows(sample["vector"].combine_chunks())
    # Multiple pivots in one cluster would scatter its vectors across their lists.
    keep = np.ones(len(points), bool)
    for i, point in enumerate(points):
        if keep[i]:
            keep[i + 1 :] &= points[i + 1 :] @ point < threshold**2
    return points[keep]


def _group_by_dimension(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to its row indices and normalized vectors."""
    dims = vectors.value_lengths().to_numpy()
    rows_by_dim = {dim: np.flatnonzero(dims == dim) for dim in np.unique(dims)}
    return {
        dim: (rows, _normalize_rows(vectors.take(rows)))
        for dim, rows in rows_by_dim.items()
    }


def _farthest_matches(
    distinct_df: DataFrame, probes: pa.Array, threshold: float
) -> pa.Table:
    """Find the farthest matching ``vector`` for each ``probe`` by brute-force search."""
    probe_groups = _group_by_dimension(probes)
    step = max(_CELLS_PER_BATCH // len(probes), 1)
    n_probes = len(probes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_cos, farthest = np.full(n_probes, np.inf), {}
        blocks = (
            batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
        )
        for block_groups in (_group_by_dimension(block["vector"]) for block in blocks):
            for dim in block_groups.keys() & probe_groups.keys():
                (probe_ids, points), (_, candidates) = (
                    probe_groups[dim],
                    block_groups[dim],
                )
                cosines = points @ candidates.T
                for row in np.flatnonzero(cosines.max(axis=1) >= threshold):
                    col = np.where(
                        cosines[row] >= threshold, cosines[row], np.inf
                    ).argmin()
                    if cosines[row, col] < min_cos[probe := probe_ids[row]]:
                        min_cos[probe], farthest[probe] = (
                            cosines[row, col],
                            candidates[col].copy(),
                        )
        if matched := list(farthest):
            vectors = list(farthest.values())
            yield pa.record_batch(
                {"probe": matched, "cosine": min_cos[matched], "vector": vectors}
            )

    schema = "probe long, cosine double, vector array<double>"
    matches = distinct_df.select("vector").mapInArrow(search, schema)
    return (
        matches.groupBy("probe")
        .agg(min_by("vector", "cosine").alias("vector"))
        .toArrow()
    )


def _estimate_lists_per_vector(
    distinct_df: DataFrame, pivots: np.ndarray, threshold: float, index: PivotIndex
) -> int:
    """Estimate the number of lists per vector needed for every probe to find its farthest match."""
    n_lists = index.posted_for(len(pivots))
    if n_lists >= len(pivots):
        return len(pivots)
    # Sample from the opposite end of the order to the pivots, whose matches are easier to find.
    sample = (
        distinct_df.orderBy(desc("digest"))
        .limit(index.probes)
        .select("vector")
        .toArrow()
    )
    probes = sample["vector"].combine_chunks()
    matches = _farthest_matches(distinct_df, probes, threshold)
    probe_groups = _group_by_dimension(probes.take(matches["probe"].combine_chunks()))
    for dim, (_, match_points) in _group_by_dimension(
        matches["vector"].combine_chunks()
    ).items():
        for pair in np.stack([probe_groups[dim][1], match_points], axis=1):
            first, second = np.argsort(
                -_resize_vectors(pair, pivots.shape[1]) @ pivots.T
            )
            while not np.isin(first[:n_lists], second[:n_lists]).any():
                n_lists += 1
    return n_lists


def _quantize(points: np.ndarray) -> list[bytes]:
    """Quantize each point to int8, scaling its largest absolute component to 127."""
    scaled = points * (127 / np.abs(points).max(axis=1, keepdims=True))
    return [code.tobytes() for code in np.rint(scaled).astype(np.int8)]


def _encode_vector(pivots: np.ndarray, n_nearest: int) -> Column:
    """Compute a vector's ranked ``nearest`` pivots, its ``cosine`` to the first, and its ``code``."""
    step = max(_CELLS_PER_BATCH // len(pivots), 1)
    id_dtype, id_sql_type = (
        (np.int16, "short") if len(pivots) <= 2**15 else (np.int32, "int")
    )

    def encode_batch(vectors: pa.Array) -> pa.Array:
        nearest = np.zeros((len(vectors), n_nearest), id_dtype)
        cosine = np.zeros(len(vectors))
        dims = vectors.value_lengths().to_numpy()
        codes = np.empty(len(vectors), object)
        for dim in np.unique(dims):
            dim_rows = np.flatnonzero(dims == dim)
            for rows in np.split(dim_rows, range(step, len(dim_rows), step)):
                points = _normalize_rows(vectors.take(rows))
                codes[rows] = np.array(_quantize(points), object)
                cosines = _resize_vectors(points, pivots.shape[1]) @ pivots.T
                top_k = np.argpartition(-cosines, n_nearest - 1, axis=1)[:, :n_nearest]
                order = np.argsort(-np.take_along_axis(cosines, top_k, axis=1), axis=1)
                nearest[rows] = np.take_along_axis(top_k, order, axis=1)
                cosine[rows] = cosines.max(axis=1) if dim == pivots.shape[1] else 0
        nearest_lists = list_array(nearest.ravel(), [n_nearest] * len(vectors))
        return struct_array(
            nearest=nearest_lists, cosine=cosine, code=pa.array(codes, pa.binary())
        )

    schema = f"nearest array<{id_sql_type}>, cosine double, code binary"
    return arrow_udf(encode_batch, schema)("vector")


def _resize_vectors(points: np.ndarray, width: int) -> np.ndarray:
    """Resize points to the pivot dimension by zero-padding and summing chunks of ``width``."""
    padded = np.pad(points, [(0, 0), (0, -points.shape[1] % width)])
    return padded.reshape(len(points), -1, width).sum(axis=1)


def _share_a_pivot(left: np.ndarray, right: np.ndarray, below: int) -> np.ndarray:
    """Check whether each pair of nearest-pivot lists shares a pivot id less than ``below``."""
    has_pivot = np.zeros((max(left.max(), right.max()) + 1, len(right)), bool)
    has_pivot[right, np.arange(len(right))[:, None]] = right < below
    shared = np.zeros((len(left), len(right)), bool)
    for pivots in left.T:
        shared |= has_pivot[pivots]
    return shared


def _candidate_pairs(tile: pa.Table) -> Iterator[tuple]:
    """Yield batches of ``left`` and ``right`` row indices with a mask of their candidate pairs."""
    block, family = (tile[name].to_numpy() for name in ("block", "family"))
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", *TILE_KEY))
    nearest = tile["nearest"].combine_chunks().flatten().to_numpy().astype(np.int32)
    nearest = nearest.reshape(len(tile), -1)
    by_family = np.argsort(family)

    def split_block(block_id: int) -> list[np.ndarray]:
        rows = by_family[block[by_family] == block_id]
        return np.split(rows, range(_ROWS_PER_BATCH, len(rows), _ROWS_PER_BATCH))

    for left, right in product(split_block(low), split_block(high)):
        pairs = (np.less if low == high else np.not_equal)(
            family[left, None], family[right]
        )
        if pairs.any():
            # Deduplicate pairs across lists by keeping each only in its first shared list.
            pairs &= ~_share_a_pivot(nearest[left], nearest[right], below=pivot)
        if pairs.any():
            yield _drop_unpaired(left, right, pairs)


def _screen_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the posting keys of rows with a candidate that the quantized codes cannot prune."""
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.int8).reshape(
        len(tile), -1
    )
    norms = np.sqrt(np.einsum("ij,ij->i", codes, codes, dtype=np.float64))[:, None]
    # Rounding changes each component by at most 0.5, which gives this bound on the angular
    # error. The error in the cosine is no larger than the error in the angle.
    error = np.arcsin(np.minimum(math.sqrt(codes.shape[1]) / 2 / norms, 1))
    has_candidate = np.zeros(len(tile), bool)
    for left, right, pairs in _candidate_pairs(tile):
        cosines = (codes[left] / norms[left]) @ (codes[right] / norms[right]).T
        pairs &= cosines + error[left] >= threshold - error[right].T
        left, right, _ = _drop_unpaired(left, right, pairs)
        has_candidate[left] = has_candidate[right] = True
    return tile.select(_POSTING_KEY).filter(has_candidate)


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched node's ``links`` count and connected ``root`` family within the tile."""
    family, copies = (tile[name].to_numpy() for name in ("family", "copies"))
    vectors = tile["vector"].combine_chunks()
    links = np.zeros(len(tile), np.int64)
    root = family.copy()
    for left, right, pairs in _candidate_pairs(tile):
        pairs &= (
            _normalize_rows(vectors.take(left)) @ _normalize_rows(vectors.take(right)).T
            >= threshold
        )
        left, right, pairs = _drop_unpaired(left, right, pairs)
        links[left] += pairs @ copies[right]
        links[right] += copies[left] @ pairs
        for row, match_mask in zip(left, pairs):
            matched_roots = root[right[match_mask]]
            if (matched_roots != root[row]).any():
                root[np.isin(root, matched_roots)] = root[row]
    columns = {"node": tile["node"], "links": links, "family": family, "root": root}
    return pa.table(columns).filter(links > 0)


def _drop_unpaired(left: np.ndarray, right: np.ndarray, pairs: np.ndarray) -> tuple:
    rows = pairs.any(axis=1)
    columns = pairs.any(axis=0)
    return left[rows], right[columns], pairs[rows][:, columns]


def _build_index(df: DataFrame, threshold: float, index: PivotIndex) -> DataFrame:
    """Deduplicate vectors and add their ``nearest`` pivots, ``code`` and ``family``.

    Vectors within half the threshold angle of the same pivot share a family. Every other vector
    forms its own.
    """
    by_digest = df.dropna(subset="digest").groupBy("digest")
    distinct_df = materialize(
        by_digest.agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
        .withColumn("dimensions", size("vector"))
        .withColumn("node", monotonically_increasing_id())
    )
    pivots = _choose_pivots(distinct_df, threshold, index)
    encoded = _encode_vector(
        pivots, _estimate_lists_per_vector(distinct_df, pivots, threshold, index)
    )
    is_near_pivot = encoded["cosine"] > math.cos(math.acos(threshold) / 2) + 1e-9
    family = when(is_near_pivot, -1 - encoded["nearest"][0]).otherwise(F.col("node"))
    index_columns = {
        "nearest": encoded["nearest"],
        "code": encoded["code"],
        "family": family,
    }
    nodes = materialize(distinct_df.withColumns(index_columns))
    release(distinct_df)
    return nodes


def _find_edges(nodes: DataFrame, threshold: float, index: PivotIndex) -> DataFrame:
    """Prune candidates in all lists by their codes, then verify the rest on the full vectors."""
    stats = nodes.agg(F.count("*"), F.max("dimensions"), F.max(size("nearest")))
    n_vectors, dimensions, n_lists = stats.first()
    index = replace(index, posted=n_lists or index.posted)
    postings = nodes.select(
        "dimensions", "node", "family", "nearest", "code"
    ).withColumns({"pivot": explode("nearest"), "load": lit(1)})
    block_rows = (
        index.block_rows_for(n_vectors, dimensions) if n_vectors else index.block_rows
    )
    tiles = replicate_to_tiles(postings, _INVERTED_LIST_KEY, block_rows).drop("load")
    candidates, count = materialize_counted(
        tiles.groupBy(*_INVERTED_LIST_KEY, *TILE_KEY).applyInArrow(
            lambda tile: _screen_tile(tile, threshold),
            tiles.select(*_POSTING_KEY).schema,
        )
    )
    vectors = nodes.select("node", "family", "copies", "nearest", "vector")
    by_tile = vectors.join(broadcast_if_small(candidates, count), "node").groupBy(
        *_INVERTED_LIST_KEY, *TILE_KEY
    )
    schema = "node long, links long, family long, root long"
    edges = materialize(
        by_tile.applyInArrow(lambda tile: _verify_tile(tile, threshold), schema)
    )
    release(candidates)
    return edges


def near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    index: PivotIndex = PivotIndex(),
    vector: str = "embedding",
    vec_id: str = "vec_id",
) -> DataFrame:
    """Return one row per vector with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Candidate pairs from the index are linked if their double-precision cosine similarity is at
    least the threshold. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    minimum id in the connected component, and ``kept`` flags the row with that id. Use
    :func:`measure_recall` to estimate how many links the index misses.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked,
    nor are vectors of different dimensions. Duplicate rows link to each other. A null id is used
    as ``component_id`` only if the component has no other id. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    hashed_df = _with_digest(df, vector, vec_id)
    nodes = _build_index(hashed_df, threshold, index)
    edges = _find_edges(nodes, threshold, index)
    components = connected_components(edges.select("family", "root").toDF("a", "b"))
    node_stats = nodes.select("digest", "node", "family")
    for join_key, lookup in (
        ("family", nodes.groupBy("family").agg(F.sum("copies").alias("relatives"))),
        ("node", edges.groupBy("node").agg(F.sum("links").alias("links"))),
        ("family", components.toDF("family", "component")),
    ):
        node_stats = join_lookup(node_stats, lookup, [join_key], "left")
    members = materialize(
        join_lookup(hashed_df, node_stats, ["digest"], "left").select(
            "vec_id",
            zeroifnull(F.col("relatives") - 1 + zeroifnull("links")).alias("n_links"),
            coalesce("component", "family").alias("component"),
        )
    )
    release(nodes, edges, components)

    by_component = members.dropna(subset="component").groupBy("component")
    min_ids = by_component.agg(F.min("vec_id").alias("first"))
    component_id = coalesce("first", "vec_id")
    return join_lookup(members, min_ids, ["component"], "left").select(
        "vec_id",
        "n_links",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def measure_recall(
    df: DataFrame,
    result: DataFrame,
    threshold: float = 0.9,
    queries: int = 2000,
    vector: str = "embedding",
    vec_id: str = "vec_id",
) -> float:
    """Estimate the recall of a :func:`near_duplicate_vectors` result; 1 if there are no true links.

    A random sample of at most ``queries`` rows is compared with all rows. Ids must be unique.
    """
    valid_df = _with_digest(df, vector, vec_id).dropna(subset="digest")
    sample_df = valid_df.orderBy(xxhash64("vec_id")).limit(queries)
    sample = (
        result.join(broadcast(sample_df), "vec_id")
        .select("vector", "n_links")
        .toArrow()
    )
    probes = sample["vector"].combine_chunks()
    probes_by_dim = {
        dim: _normalize_rows(probes.filter(probes.value_lengths().to_numpy() == dim))
        for dim in set(probes.value_lengths().to_pylist())
    }
    step = max(_CELLS_PER_BATCH // queries, 1)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = 0
        blocks = (
            batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
        )
        for vectors in (block["vector"] for block in blocks):
            for dim, points in probes_by_dim.items():
                if len(
                    candidates := vectors.filter(
                        vectors.value_lengths().to_numpy() == dim
                    )
                ):
                    matches += np.count_nonzero(
                        _normalize_rows(candidates) @ points.T >= threshold
                    )
        yield pa.record_batch({"matches": [matches]})

    match_counts = valid_df.select("vector").mapInArrow(count_matches, "matches long")
    true_links = (match_counts.agg(F.sum("matches")).first()[0] or 0) - len(sample)
    return sum(sample["n_links"].to_pylist()) / true_links if true_links > 0 else 1.0

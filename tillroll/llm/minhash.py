"""Near-duplicate detection with one-permutation MinHash, LSH banding and star-shaped candidates.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each band of a node's signature maps to a bucket. A bucket yields one candidate edge per member,
   to its minimum node ID, rather than all pairs. The edges to one centre form a *star*.
3. A task verifies a star on full shingle sets. A leaf that does not match the centre becomes a
   centre for the others, so edges between leaves are not lost.
4. A star too large for one task is verified in blocks, each including the centre. If that leaves
   several components, an exact similarity join on rare shingles finds the cross-block edges.

Only the texts of nodes that share a bucket are ever shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.frames import pack_input, unpack_input
from tillroll.llm.shingles import SimilarityConfig
from tillroll.llm.tiles import TILE_KEY, replicate_to_tiles
from tillroll.llm.words import (
    list_array,
    map_texts,
    struct_array,
    iter_text_slices,
    sanitize_text,
)
from tillroll.operators.components import connected_components
from tillroll.operators.joins import broadcast_if_small, join_lookup
from tillroll.sources.scratch import materialize, materialize_counted, release

BLOCK_SHINGLES = 400_000

# Fixed cost in shingles added to each text, which also bounds the number of texts per block.
_OVERHEAD_PER_TEXT = 1000
_ROW_KEY = ["doc_id", "text_hash"]
_STRIPES, _COUNTERS_PER_STRIPE = 16, 2**14
_ROUNDING_TOLERANCE = 1e-9


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set ``digest`` and LSH ``buckets``."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(texts)
        return struct_array(
            n_shingles=np.array([len(shingles) for shingles in sets]),
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            ),
            buckets=list_array(
                similarity.band_keys(sets).ravel(), [similarity.bands] * len(sets)
            ),
        )

    sketch = map_texts(
        "text", sketch_batch, "n_shingles long, digest binary, buckets array<long>"
    )
    return docs.select(*_ROW_KEY, sketch.alias("sketch")).select(*_ROW_KEY, "sketch.*")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node with a unique ID for each distinct, non-empty shingle set."""
    distinct = sketches.filter(col("n_shingles") > 0).dropDuplicates(["digest"])
    return distinct.withColumns(
        {
            "node": monotonically_increasing_id(),
            "load": col("n_shingles") + _OVERHEAD_PER_TEXT,
        }
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per node and ``bucket``, with the bucket's array index in ``place``."""
    return nodes.select(
        "node", "family", "load", posexplode("buckets").alias("place", "bucket")
    )


def _build_star_edges(postings: DataFrame) -> DataFrame:
    """Connect each ``node`` to its bucket's ``centre``, for buckets spanning multiple clusters."""
    buckets = postings.groupBy("bucket").agg(
        F.min("node").alias("centre"),
        (F.min("family") < F.max("family")).alias("mixed"),
    )
    edges = join_lookup(postings, buckets.filter("mixed"), ["bucket"])
    return edges.select("centre", "node").distinct()


def _get_node_texts(stars: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one ``text`` for each node that belongs to a star."""
    star_nodes = nodes.join(stars, "node", "left_semi").select(
        *_ROW_KEY, "node", "load"
    )
    lookup, count = materialize_counted(star_nodes)
    joined = join_lookup(docs, broadcast_if_small(lookup, count), _ROW_KEY).select(
        "node", "load", "text"
    )
    texts = materialize(joined.dropDuplicates(["node"]))
    release(lookup)
    return texts


def _verify_tiles(
    tiles: DataFrame, keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` between each tile's clusters; a tile has fewer edges than members."""

    def verify(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
        blocks = tile["block"].to_numpy()
        sets = similarity.shingle_sets(tile["text"].combine_chunks())
        edges = similarity.star_links(
            sets, tile["family"].to_numpy(), sum(blocks == blocks[0])
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    columns = dict.fromkeys([*keys, "block", "node", "family", "text"])
    return tiles.select(*columns).groupBy(*keys).applyInArrow(verify, "a long, b long")


def _build_star_blocks(
    stars: DataFrame, texts: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each leaf to one ``block`` of its star and replicate the centre to every block."""
    loads = join_lookup(stars, texts.select("node", "load"), ["node"]).groupBy("centre")
    block_counts = loads.agg(ceil(F.sum("load") / block_shingles).alias("blocks"))
    blocks = when(col("node") == col("centre"), sequence(lit(0), col("blocks") - 1))
    blocks = blocks.otherwise(array(pmod(xxhash64("node"), "blocks")))
    return join_lookup(stars, block_counts, ["centre"]).withColumn(
        "block", explode(blocks)
    )


def _count_shingles(texts: DataFrame, similarity: SimilarityConfig) -> np.ndarray:
    """Estimate shingle frequencies in a fixed-size array, indexed by hash modulo its size."""
    n_counters = _STRIPES * _COUNTERS_PER_STRIPE

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.int64)
        for chunk in iter_text_slices(batch["text"] for batch in batches):
            np.add.at(
                counts, np.concatenate(similarity.shingle_sets(chunk)) % n_counters, 1
            )
        stripes = list_array(counts, [_COUNTERS_PER_STRIPE] * _STRIPES)
        yield pa.record_batch({"stripe": np.arange(_STRIPES), "counts": stripes})

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS_PER_STRIPE, np.int64)
        for batch in batches:
            counts += (
                batch["counts"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            )
        yield pa.record_batch({"stripe": batch["stripe"][:1], "counts": [counts]})

    schema = "stripe long, counts array<long>"
    partial = texts.select("text").mapInArrow(count_partition, schema)
    totals = (
        partial.groupBy("stripe")
        .applyInArrow(sum_counts, schema)
        .toArrow()
        .sort_by("stripe")
    )
    return totals["counts"].combine_chunks().flatten().to_numpy()


def _apply_positional_filter(postings: DataFrame, threshold: float) -> DataFrame:
    """Drop a node from a bucket if too few shingles remain from that position to match any member.

    A matching pair is always retained in the bucket of its first shared shingle.
    """
    size = col("load") - _OVERHEAD_PER_TEXT
    min_sizes = postings.groupBy("bucket").agg(F.min(size).alias("smallest"))
    min_overlap = (size + col("smallest")) * (
        threshold / (1 + threshold) - _ROUNDING_TOLERANCE
    )
    return join_lookup(postings, min_sizes, ["bucket"]).filter(
        size - col("place") >= min_overlap
    )


def _find_exact_edges(
    members: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Find edges between the members' clusters using prefix filtering (Chaudhuri et al., 2006).

    Under a global shingle ordering, two matching sets must share a shingle in their prefixes.
    Ordering rare shingles first keeps texts that share only boilerplate in separate buckets.
    """
    counts = _count_shingles(members, similarity)

    def extract_prefixes(texts: pa.Array) -> pa.Array:
        prefixes = []
        for shingles in similarity.shingle_sets(texts):
            order = np.argsort(counts[shingles % len(counts)], kind="stable")
            prefixes.append(
                shingles[
                    order[: len(shingles) - similarity.least_overlap(len(shingles)) + 1]
                ]
            )
        return list_array(
            np.concatenate(prefixes).view(np.int64), list(map(len, prefixes))
        )

    buckets = map_texts("text", extract_prefixes, "array<long>").alias("buckets")
    indexed = materialize(members.select("node", "family", "load", buckets))
    postings = materialize(
        _apply_positional_filter(_explode_buckets(indexed), similarity.threshold)
    )
    stars = materialize(_build_star_edges(postings))
    tiles = replicate_to_tiles(
        join_lookup(stars, members, ["node"]), ["centre"], block_shingles
    )
    edges = materialize(_verify_tiles(tiles, ["centre", *TILE_KEY], similarity))
    release(indexed, postings, stars)
    return edges


def _merge_clusters(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each cluster ID (``family``) with its connected component ID, if it has one."""
    joined = join_lookup(df, components.toDF("family", "component"), ["family"], "left")
    return joined.withColumn("family", coalesce("component", "family")).drop(
        "component"
    )


def _cluster_nodes(
    nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Map each ``digest`` to a cluster ID (``family``) shared by all connected nodes."""
    singletons = {"family": col("node")}
    stars = materialize(
        _build_star_edges(_explode_buckets(nodes.withColumns(singletons)))
    )
    texts = _get_node_texts(stars, nodes, docs)
    blocks = materialize(_build_star_blocks(stars, texts, block_shingles))
    tiles = join_lookup(blocks.withColumns(singletons), texts, ["node"])
    merges = [
        connected_components(_verify_tiles(tiles, ["centre", "block"], similarity))
    ]

    split_stars = _merge_clusters(
        blocks.filter(col("blocks") > 1).withColumns(singletons), merges[0]
    )
    mixed = split_stars.groupBy("centre").agg(
        (F.min("family") < F.max("family")).alias("mixed")
    )
    candidates = join_lookup(split_stars, mixed.filter("mixed"), ["centre"]).select(
        "node", "family"
    )
    unresolved, count = materialize_counted(candidates.distinct())
    if count:
        members = join_lookup(texts, broadcast_if_small(unresolved, count), ["node"])
        edges = _find_exact_edges(members, similarity, block_shingles)
        merges.append(connected_components(edges))
        release(edges)

    clusters = nodes.withColumns(singletons).select("digest", "family")
    for components in merges:
        clusters = _merge_clusters(clusters, components)
    clusters = materialize(clusters)
    release(stars, texts, blocks, unresolved, *merges)
    return clusters


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's shingle count and the key of its group's canonical row (``first``)."""
    sketches = materialize(_compute_sketches(docs, similarity))
    nodes = materialize(_build_nodes(sketches))
    clusters = _cluster_nodes(nodes, docs, similarity, block_shingles)
    sort_key = struct(col("doc_id").isNull().alias("nameless"), *_ROW_KEY)
    members = materialize(
        join_lookup(sketches.drop("buckets"), clusters, ["digest"], "left")
    )
    release(sketches, nodes, clusters)
    canonical = (
        members.dropna(subset="family")
        .groupBy("family")
        .agg(F.min(sort_key).alias("first"))
    )
    grouped = join_lookup(members, canonical, ["family"], "left")
    return grouped.select(
        *_ROW_KEY, "n_shingles", coalesce("first", sort_key).alias("first")
    )


def _pack_documents(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    return pack_input(
        docs, doc_id=col(doc_id), text_hash=xxhash64(text), text=sanitize_text(text)
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two texts match if the Jaccard similarity of their word shingle sets meets the threshold.
    ASCII case and whitespace are normalized, and a text shorter than the shingle size is a single
    shingle. ``component_id`` is the minimum ID in the connected component, and the document with
    that ID is kept. Each task compares at most about twice ``block_shingles`` shingles.

    Null texts and texts without words have no shingles and match nothing. Duplicate rows each get
    an output row, as do rows that share an ID, each grouped by its own text. A null ID identifies
    a group only if it has no other ID. Other columns are ignored. Empty input produces empty
    output.
    """
    component = col("first.doc_id")
    return _assign_groups(
        _pack_documents(docs, text, doc_id), similarity, block_shingles
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the full row with the minimum ID from each of the :func:`near_duplicate_groups`.

    Only one is kept even if that ID or the entire row is duplicated. Rows without words are all
    kept.
    """
    keyed = _pack_documents(docs, text, doc_id)
    grouped = _assign_groups(keyed, similarity, block_shingles).filter(
        col("n_shingles") > 0
    )
    is_canonical = struct("first.doc_id", "first.text_hash") == struct(*_ROW_KEY)
    key_counts = grouped.groupBy(*_ROW_KEY, is_canonical.alias("leads")).count()
    duplicates, count = materialize_counted(
        key_counts.filter(~col("leads") | (col("count") > 1))
    )
    deduplicated = join_lookup(
        keyed, broadcast_if_small(duplicates, count), _ROW_KEY, "left_anti"
    )
    canonical_keys = duplicates.filter("leads")
    if not canonical_keys.isEmpty():
        copies = join_lookup(
            keyed, broadcast_if_small(canonical_keys, count), _ROW_KEY, "left_semi"
        )
        deduplicated = deduplicated.unionByName(copies.dropDuplicates(_ROW_KEY))
    return unpack_input(deduplicated)

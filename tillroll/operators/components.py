"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the node that has the lowest random priority among itself
and its neighbours. Self-loops are dropped, so the graph shrinks geometrically and even a long chain
converges in a logarithmic number of iterations. Each iteration is materialized to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, struct

from tillroll.functions.draws import random_bits
from tillroll.operators.joins import broadcast_if_small, join_lookup
from tillroll.sources.scratch import materialize, materialize_counted, release

# A hub takes its lowest-priority neighbour's label in one iteration. Reusing the seed propagates
# that label to its other neighbours in the next.
_STEPS_PER_SEED = 2

# Late iterations have few edges; without coalescing they would write as many files as the first.
_EDGES_PER_TASK = 50_000


def _propagate_labels(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *[
            struct(
                random_bits(seed, "contraction", endpoint).alias("lot"),
                col(endpoint).alias("name"),
            )
            for endpoint in ("a", "b")
        ]
    )
    candidates = edges.select(
        min_endpoint.alias("offer"), explode(array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    lookup = labels.toDF(node_col, "_new_name")
    joined = join_lookup(df, lookup, [node_col], "left")
    return joined.withColumn(node_col, coalesce("_new_name", node_col)).drop(
        "_new_name"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` label of each ``node`` linked to another by an edge ``(a, b)``.

    A component is labelled with an arbitrary member node. The result is materialized, and all
    intermediate data is released from shared storage.
    """
    edges, edge_count = materialize_counted(_normalize_edges(edges))
    label_history = {}
    while edge_count:
        seed = len(label_history) // _STEPS_PER_SEED
        num_partitions = edge_count // _EDGES_PER_TASK + 1
        labels, node_count = materialize_counted(
            _propagate_labels(edges, seed).coalesce(num_partitions)
        )
        label_history[labels] = node_count
        lookup = broadcast_if_small(labels, node_count)
        relabelled = _relabel_nodes(_relabel_nodes(edges, "a", lookup), "b", lookup)
        contracted, edge_count = materialize_counted(
            _normalize_edges(relabelled).coalesce(num_partitions)
        )
        release(edges)
        edges = contracted

    # Resolve labels in reverse order so that each iteration's table is joined only once.
    components = edges.toDF("node", "component")
    resolved_count = 0
    for labels, node_count in reversed(label_history.items()):
        components = _relabel_nodes(
            labels, "component", broadcast_if_small(components, resolved_count)
        )
        resolved_count = node_count
    components = materialize(components)
    release(edges, *label_history)
    return components

"""Partition arbitrarily large groups into tiles small enough for pairwise comparison in one task.

Members of the same known connected component (``family``) do not need to be compared. A large
group is split into blocks, and a tile is a pair of blocks. If the group's largest component is
itself large, it gets dedicated blocks. These are not paired with each other, so the cost of a
large cluster of duplicates is linear in its size rather than quadratic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.joins import broadcast_if_small, join_lookup
from tillroll.sources.scratch import materialize_counted

TILE_KEY = ("low_block", "high_block")


def replicate_to_tiles(
    members_df: DataFrame, group_keys: Sequence[str], block_load: int
) -> DataFrame:
    """Assign each member a ``block`` and replicate it to every :data:`TILE_KEY` with that block.

    Members have a unique ``node``, a ``family`` and a ``load``. Within a group, any two members of
    different components are paired exactly once: in the tile of their common block, or on opposite
    sides of the tile of their two blocks. Groups with a single component produce no tiles.
    """
    component_loads_df = members_df.groupBy(*group_keys, "family").agg(
        F.sum("load").alias("load")
    )
    group_stats_df = component_loads_df.groupBy(*group_keys).agg(
        F.sum("load").alias("total"), F.max(struct("load", "family")).alias("lead")
    )
    should_isolate = (col("total") > block_load) & (col("lead.load") > block_load / 2)
    isolated_load = when(should_isolate, col("lead.load")).otherwise(0)
    block_plans_df = group_stats_df.filter(col("total") > col("lead.load")).select(
        *group_keys,
        when(should_isolate, col("lead.family")).alias("lead_family"),
        ceil(isolated_load / block_load).alias("lead_blocks"),
        ceil((col("total") - isolated_load) / block_load).alias("other_blocks"),
    )
    joined_df = join_lookup(
        members_df, broadcast_if_small(*materialize_counted(block_plans_df)), group_keys
    )

    isolated_blocks = col("lead_blocks")
    other_blocks = col("other_blocks")
    node_hash = xxhash64("node")
    is_isolated = col("family") == col("lead_family")
    block = when(
        is_isolated, other_blocks + pmod(node_hash, isolated_blocks)
    ).otherwise(pmod(node_hash, other_blocks))
    partner_ids = sequence(
        lit(0),
        when(is_isolated, other_blocks).otherwise(other_blocks + isolated_blocks) - 1,
    )
    replicated_df = joined_df.withColumn("block", block).withColumn(
        "partner", explode(partner_ids)
    )
    return replicated_df.select(
        *members_df.columns,
        "block",
        least("block", "partner").alias("low_block"),
        greatest("block", "partner").alias("high_block"),
    )

"""Mix sources to target weights using weighted sampling without replacement.

Each source is first repeated for as many full epochs as fit in its target. For the remainder, each
document gets an exponential random key divided by its quality weight (Efraimidis and Spirakis,
2006), and documents are selected in key order until their cumulative size fills the target. Only
keys and sizes are sorted. The result is one cutoff key per source, so texts need not be shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    regexp_replace,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tillroll.functions.columns import ColumnLike, as_column
from tillroll.functions.draws import random_fraction
from tillroll.llm.frames import pack_input, unpack_input
from tillroll.llm.words import word_count
from tillroll.operators.joins import broadcast_if_small, join_lookup
from tillroll.operators.ordered import sum_fold, with_prefix_aggregates, with_rank
from tillroll.sources.scratch import materialize, materialize_counted, release

MIN_QUALITY = 1e-6


def prose_ratio(text: ColumnLike = "text") -> Column:
    """Return a simple quality weight: the fraction of characters that are letters or whitespace."""
    text = as_column(text)
    non_prose_length = length(regexp_replace(text, r"[\p{L}\s]+", ""))
    return 1 - try_divide(non_prose_length, length(text))


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(col(source).alias("source")).distinct()
    ranked = with_rank(sources, [col("source").asc_nulls_last()], "rank")
    cycle_idx = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, cycle))), cycle_idx).alias("weight")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's limit."""
    size = col("source_size")
    weight = col("weight")
    limit = size * float(max_epochs)
    scale = 0.0
    while True:
        capped = (weight > 0) & (limit <= weight * scale)
        total, allocated, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(capped, limit).otherwise(0)),
            F.sum(when(~capped, weight)),
        ).first()
        next_scale = (
            (budget * total - allocated) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(limit, weight * scale))
        scale = next_scale


def _cutoffs(sample_keys: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the last key per ``source_number`` that brings the prefix sum closer to ``rest``."""
    candidates = join_lookup(sample_keys, sources.filter(col("rest") > 0), ["source"])
    # The density of log(key) is below 1 regardless of the weights, so for a source with n keys
    # each block holds fewer than sqrt(n) of them.
    block = floor(log("key") * sqrt("keys"))
    projected = candidates.select(
        "source_number", "key", "size", "rest", block.alias("block")
    )
    prefix_sums = with_prefix_aggregates(
        projected, ["source_number"], ["key"], col("block"), before=sum_fold("size")
    )
    selected = prefix_sums.filter(col("before") + col("size") / 2 < col("rest"))
    return selected.groupBy("source_number").agg(F.max("key").alias("cutoff"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    size: ColumnLike | None = None,
    quality: ColumnLike | None = None,
    source: str = "source",
    identity: Sequence[ColumnLike] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and each row's ``copies`` in the mix.

    ``weights`` has a ``weight`` per ``source``. A total of ``budget`` times the corpus size is
    allocated by weight, with each source capped at ``max_epochs`` epochs. A source's sampled size
    is within half a document of its target. ``size`` defaults to the word count and ``quality``
    to :func:`prose_ratio`. Sampling keys depend only on the seed and ``identity``, so results are
    reproducible.

    Null is treated as its own source, and sources without a positive weight are not sampled. A
    null size, like a null or empty text, counts as 0, and a null, NaN or non-positive quality as
    :data:`MIN_QUALITY`. Duplicate rows all count, but share a key and are sampled as one larger
    document. Empty input produces empty output.
    """
    size = word_count("text") if size is None else as_column(size)
    quality = (prose_ratio() if quality is None else as_column(quality)).cast("double")
    clamped_quality = greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))
    uniform = greatest(random_fraction(seed, "mix", *identity), lit(2.0**-54))
    keyed = pack_input(
        docs,
        source=col(source),
        size=greatest(size.cast("long"), lit(0)),
        key=-log(uniform) / least(clamped_quality, lit(1 / MIN_QUALITY)),
    )
    sample_keys = materialize(
        keyed.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )

    totals = sample_keys.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("keys")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_sources, count = materialize_counted(
        join_lookup(totals, source_weights, ["source"], "left")
        .withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
        .withColumn("source_number", monotonically_increasing_id())
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = _with_targets(weighted_sources, budget, max_epochs).withColumns(
        {"epochs": epochs, "rest": col("target") - epochs * col("source_size")}
    )
    cutoffs = _cutoffs(sample_keys, broadcast_if_small(sources, count))
    plan = materialize(sources.join(cutoffs, "source_number", "left"))
    release(sample_keys, weighted_sources)

    extra_copy = when(col("key") <= col("cutoff"), 1).otherwise(0)
    return unpack_input(
        join_lookup(keyed, broadcast_if_small(plan, count), ["source"]),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=(col("epochs") + extra_copy).cast("int"),
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies with a zero-based ``epoch``."""
    selected = mixed.filter(col("copies") > 0)
    return selected.withColumn("epoch", explode(sequence(lit(0), col("copies") - 1)))

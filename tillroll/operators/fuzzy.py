"""Fuzzy matching of texts to names within a small edit distance, without a cross join.

If a name is split into k + 1 segments, k edits leave at least one intact near its original offset
(Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). An equi-join on segments therefore finds every
match, and each text needs the same small number of probes regardless of its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    struct,
    substr,
    xxhash64,
)

from tillroll.operators.joins import join_lookup


def _segment_key(
    text: Column, name_length: Column, shift: Column, num_segments: int
) -> Column:
    """Build the join key for segment ``number`` of ``text``, offset by ``shift`` characters."""
    segment_index = col("number")
    start, end = (
        floor(name_length * boundary / num_segments)
        for boundary in (segment_index, segment_index + 1)
    )
    segment = substr(text, (start + shift + 1).cast("int"), (end - start).cast("int"))
    return xxhash64(name_length, segment_index, segment).alias("_segment")


def _probe_positions(max_distance: int) -> Column:
    """Return the segment shifts to probe for each text-minus-name length difference (``longer``)."""
    probes = [
        struct(lit(length_diff), lit(segment_index), lit(shift))
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_index in range(max_distance + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_distance - segment_index
    ]
    return array(*probes).cast("array<struct<longer int, number int, shift int>>")


def find_fuzzy_matches(
    texts: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Return the ``(text, name)`` pairs whose normalized forms are within ``max_distance`` edits.

    ``texts`` must have ``text`` and ``text_form``; ``names`` must have ``name`` and ``name_form``.
    ``distance`` is the Levenshtein distance in code points.
    """
    num_segments = max_distance + 1
    name_form = col("name_form")
    text_form = col("text_form")
    segments = names.withColumn(
        "number", explode(lit(list(range(num_segments))))
    ).select(
        "name",
        name_form,
        _segment_key(name_form, length(name_form), lit(0), num_segments),
    )
    name_length = length(text_form) - col("longer")
    max_name_length = names.agg(F.max(length(name_form))).scalar()
    probes = (
        texts.filter(length(text_form) <= max_name_length + max_distance)
        .select("text", text_form, inline(_probe_positions(max_distance)))
        .select("*", _segment_key(text_form, name_length, col("shift"), num_segments))
    )
    return (
        join_lookup(probes, segments, ["_segment"])
        .select("text", "name", levenshtein(text_form, name_form).alias("distance"))
        .filter(col("distance") <= max_distance)
        .distinct()
    )

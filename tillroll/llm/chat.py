"""Build training examples from dialogues, one from each participant's perspective.

Each participant in turn takes the assistant role, while the others become named users. The loss
mask covers that participant's messages. System turns are not attributed to any participant.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    crc32,
    explode_outer,
    format_string,
    length,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillroll.functions.columns import floor_div
from tillroll.operators.joins import broadcast_if_small, join_lookup
from tillroll.sources.scratch import materialize, materialize_counted, release

UNKNOWN_SPEAKER = "unknown"

# A part may grow to this multiple of turns_per_part before skewed turn numbers are split up.
_SKEW_FACTOR = 4


@dataclass(frozen=True)
class ChatTemplate:
    """Message headers and delimiters, ChatML by default. ``%s`` is the user name placeholder."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def _split_skewed_turns(
    turns: DataFrame, turn_counts: DataFrame, turns_per_part: int
) -> DataFrame:
    """Map each turn number in an oversized block to its ``part`` and its number of ``pieces``.

    A turn number with more than ``turns_per_part`` distinct turns gets its own part. The runs of
    turn numbers between these hot keys stay together, up to the size limit.
    """
    keys = ["conv_id", "block"]
    max_turns = _SKEW_FACTOR * turns_per_part
    # Row counts include duplicates, so they only prefilter the blocks that need a distinct count.
    large = (
        turn_counts.groupBy(*keys)
        .agg(F.sum("rows").alias("rows"))
        .filter(col("rows") > max_turns)
    )
    large, count = materialize_counted(large.select(*keys))
    message_key = struct("speaker", sha2("content", 256))
    turn_sizes = (
        join_lookup(turns, broadcast_if_small(large, count), keys, "left_semi")
        .groupBy(*keys, "turn")
        .agg(count_distinct(message_key).alias("size"))
    )
    size = col("size")
    is_hot_key = (col("size") > turns_per_part).cast("int")
    block_window = Window.partitionBy(*keys)
    run_window = Window.partitionBy(*keys, "run")
    offset = F.sum(size).over(run_window.orderBy("turn")) - size
    skewed_turns = (
        turn_sizes.withColumn("total", F.sum(size).over(block_window))
        .filter(col("total") > max_turns)
        .withColumn(
            "run", 2 * F.sum(is_hot_key).over(block_window.orderBy("turn")) - is_hot_key
        )
        .withColumn(
            "earlier",
            when(F.sum(size).over(run_window) > max_turns, offset).otherwise(0),
        )
        .select(
            "conv_id",
            "turn",
            struct(
                "run", floor_div("earlier", max_turns - turns_per_part).alias("lap")
            ).alias("part"),
            ceil(size / turns_per_part).alias("pieces"),
        )
    )
    lookup = broadcast_if_small(*materialize_counted(skewed_turns))
    release(large)
    return lookup


def _chunk_turns(
    turns: DataFrame, turn_counts: DataFrame, turns_per_part: int
) -> DataFrame:
    """Deduplicate turns and collect them into sorted arrays of bounded length."""
    lookup = _split_skewed_turns(turns, turn_counts, turns_per_part)
    tiebreaker = crc32(concat("speaker", "content"))
    salted = join_lookup(turns, lookup, ["conv_id", "turn"], "left").withColumn(
        "piece", zeroifnull(shiftright(tiebreaker * col("pieces"), 32))
    )
    sorted_turns = sort_array(
        collect_set(struct("turn", tiebreaker, "speaker", "content"))
    )
    return salted.groupBy("conv_id", "block", "part", "piece").agg(
        sorted_turns.alias("turns")
    )


def _long_dialogue_speakers(
    turn_counts: DataFrame, turns_per_part: int, system: str
) -> DataFrame:
    """Return the speakers of multi-part dialogues, since a single part may not include them all."""
    block = struct("block")
    is_multipart = (F.min(block) != F.max(block)) | (
        F.sum("rows") > _SKEW_FACTOR * turns_per_part
    )
    multipart = (
        turn_counts.groupBy("conv_id")
        .agg(is_multipart.alias("several"))
        .filter("several")
    )
    all_speakers = turn_counts.filter(col("speaker") != system).select(
        "conv_id", "speaker"
    )
    speakers = join_lookup(all_speakers, multipart, ["conv_id"], "left_semi").distinct()
    return broadcast_if_small(*materialize_counted(speakers))


def _build_message(turn: Column, system: str) -> Column:
    role = (
        when(turn["speaker"] == system, "system")
        .when(turn["speaker"] == col("assistant"), "assistant")
        .otherwise("user")
    )
    name = when(role == "user", turn["speaker"])
    return struct(
        role.alias("role"), name.alias("name"), turn["content"].alias("content")
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    sanitized_name = regexp_replace(message["name"], r"\s", "_")
    header = (
        when(message["role"] == "system", template.system)
        .when(message["role"] == "assistant", template.assistant)
        .otherwise(format_string(template.user, sanitized_name))
    )
    return concat(header, message["content"], lit(template.end + template.separator))


def _loss_mask(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        end = acc["end"] + length(_render_message(message, template))
        span = struct(
            (acc["end"] + len(template.assistant)).alias("start"),
            (end - len(template.separator)).alias("end"),
        )
        spans = when(message["role"] == "assistant", array_append(acc["spans"], span))
        return struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    initial = struct(lit(0).cast("long").alias("end"), empty_spans.alias("spans"))
    return aggregate(messages, initial, accumulate_spans)["spans"]


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
    speaker: str = "role",
    system: str = "system",
) -> DataFrame:
    """Render every dialogue of ``(conv_id, turn, <speaker>, text)`` rows once per participant.

    Each output row has the ``assistant``, the ``messages`` from that participant's perspective,
    their rendered ``text``, and a ``loss_mask``: the spans of the assistant's messages including
    end markers, as end-exclusive code point offsets. Masks are computed from message lengths, so
    a marker inside a message cannot shift them.

    A dialogue is split into a new row every ``turns_per_part`` turn numbers, or sooner if those
    numbers cover far more distinct turns than that. A skewed turn number gets its own rows, while
    the turns before it stay together, as do those after it. Ordering an assistant's rows by
    ``first_turn`` and ``piece`` reconstructs the full dialogue; nothing is truncated.

    Rows with a null ``conv_id`` form one dialogue, null turn numbers sort first, a null speaker
    becomes :data:`UNKNOWN_SPEAKER` and null text is treated as empty. Ties on turn number are
    broken by the CRC-32 of speaker and text. Exact duplicate rows are treated as redeliveries and
    deduplicated. A dialogue with only system turns has a null assistant and an empty mask. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        floor_div("turn", turns_per_part).alias("block"),
        coalesce(col(speaker), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce("text", lit("")).alias("content"),
    )
    turn_counts = materialize(
        normalized.groupBy("conv_id", "block", "speaker").agg(
            F.count("*").alias("rows")
        )
    )
    parts = _chunk_turns(normalized, turn_counts, turns_per_part)
    multipart_speakers = _long_dialogue_speakers(turn_counts, turns_per_part, system)
    release(turn_counts)

    part_speakers = array_remove(array_distinct("turns.speaker"), system)
    participants = when(col("speaker").isNull(), part_speakers).otherwise(
        array("speaker")
    )
    perspectives = (
        join_lookup(parts, multipart_speakers, ["conv_id"], "left")
        .withColumn("assistant", explode_outer(participants))
        .withColumn(
            "messages", transform("turns", lambda turn: _build_message(turn, system))
        )
    )
    rendered = transform("messages", lambda message: _render_message(message, template))
    return perspectives.select(
        "conv_id",
        "assistant",
        col("turns")[0]["turn"].alias("first_turn"),
        "piece",
        "messages",
        array_join(rendered, "").alias("text"),
        _loss_mask(col("messages"), template).alias("loss_mask"),
    )

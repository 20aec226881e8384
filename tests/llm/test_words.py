"""Test Arrow batching of the text passed to Python UDFs."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import explode, lit, repeat

from tillroll.llm.words import BATCH_BYTES, BATCH_SETTING, map_texts, struct_array
from tillroll.session import settings


def test_batch_size_is_bounded_and_oversized_text_is_not_split(spark):
    def measure_batch(texts: pa.Array) -> pa.Array:
        batch_sizes = pa.array([texts.get_total_buffer_size()] * len(texts))
        return struct_array(length=pc.binary_length(texts), batch=batch_sizes)

    lengths = [BATCH_BYTES // 8] * 40 + [2 * BATCH_BYTES]
    df = spark.range(1, numPartitions=1).select(explode(lit(lengths)).alias("length"))
    sizes_col = map_texts(
        repeat(lit("a"), "length"), measure_batch, "length int, batch long"
    )
    actual = [row[0] for row in df.select(sizes_col).collect()]
    assert [row.length for row in actual] == lengths
    assert actual[0].batch < 1.5 * BATCH_BYTES


def test_map_texts_preserves_user_configured_batch_size(spark):
    with settings(spark, {BATCH_SETTING: "32m"}):
        map_texts("text", pc.utf8_length, "int")
        assert spark.conf.get(BATCH_SETTING) == "32m"

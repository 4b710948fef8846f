"""A Bloom filter stored as a table of 64-bit words, so that it can scale beyond a single machine.

All bits of a value are in one word, so a membership test takes a single join. The false positive
rate is about 1 in 250.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import join_lookup

_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6


def _word_index(value_col: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("word"), value_col), F.lit(num_words))


def _bit_mask(value_col: str) -> Column:
    digest = F.xxhash64(F.lit("bits"), value_col)
    positions = (
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_VALUE)
    )
    one = F.lit(1).cast("bigint")
    bits = (F.call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_bloom_filter(df: DataFrame, value_col: str) -> DataFrame:
    """Build a Bloom filter on `value_col`, as rows of `word`, `bits` and `words` (filter size)."""
    cardinality = df.agg(F.approx_count_distinct(value_col)).first()[0]
    num_words = cardinality // _VALUES_PER_WORD + 1
    return (
        df.groupBy(_word_index(value_col, num_words).alias("word"))
        .agg(F.bit_or(_bit_mask(value_col)).alias("bits"))
        .withColumn("words", F.lit(num_words).cast("bigint"))
    )


def with_bloom_membership(
    df: DataFrame, value_col: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, true if `bloom_filter` might contain the value (no false negatives)."""
    size_row = bloom_filter.select("words").first()
    indexed = df.withColumn(
        "word", _word_index(value_col, size_row["words"] if size_row else 1)
    )
    might_contain = (
        F.col("bits").bitwiseAND(_bit_mask(value_col)).eqNullSafe(_bit_mask(value_col))
    )
    return join_lookup(indexed, bloom_filter, "word").select(
        *df.columns, might_contain.alias(output_col)
    )

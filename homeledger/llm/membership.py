"""A small filter for rows that a join will need, applied before anything is shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 8 MB of bits, whatever the number of ids. Beyond some tens of millions of ids it lets most rows
# pass, which costs time but never a row.
FILTER_BITS = 1 << 26


def _bit(ids: Column) -> Column:
    return F.xxhash64(ids.cast("long"), F.lit(41)).bitwiseAND(FILTER_BITS - 1)


def may_be_among(ids: DataFrame, value: Column) -> Column:
    """Whether ``value`` may be one of ``ids`` (one column of numbers); false only if it isn't."""
    bit = _bit(F.col(ids.columns[0]))
    words = ids.select(F.shiftright(bit, 6).alias("word"), F.expr("1L").alias("one"), bit.alias("bit")).groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(one, cast(bit & 63 AS int))")).alias("bits")).toPandas()
    held = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    held[words["word"].to_numpy("int64")] = words["bits"].to_numpy("int64")
    shared = ids.sparkSession.sparkContext.broadcast(held)

    def test(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for bits in batches:
            at = bits.to_numpy("int64")
            yield pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return F.pandas_udf(test, "boolean")(_bit(value))

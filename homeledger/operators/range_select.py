"""The k-th smallest value within any range of places, for many ranges at once.

Values are numbered by size, and each number is read digit by digit, largest digit first. For every
digit there is a table: with the rows ordered by the digits before it and then by place, it holds how many rows
have each digit so far. Two lookups per range tell how many of its values go on with each digit, and so
with which digit the k-th does. One equality join per digit thus finds all answers. The number of digits
grows with the logarithm of the number of rows, and no range is ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

BASE = 16


def running_counts(df: DataFrame, order: Sequence[str], digit: Column) -> DataFrame:
    """(place, counts): how often each digit below BASE occurs among the first ``place`` rows in ``order``, a total order."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = df.withColumn("_digit", digit.cast("int")).repartitionByRange(parts, *order).sortWithinPartitions(
        *order).select(F.spark_partition_id().alias("part"), "_digit")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, seen = np.zeros(BASE, dtype=np.int64), 0
        for batch in batches:
            if not len(batch):
                continue
            counts = before + np.cumsum(batch.column("_digit").to_numpy()[:, None] == np.arange(BASE), axis=0)
            lists = pa.ListArray.from_arrays(np.arange(0, counts.size + 1, BASE, dtype=np.int32), counts.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), pa.array(np.arange(seen + 1, seen + len(batch) + 1)), lists], ["part", "place", "counts"])
            before, seen = counts[-1], seen + len(batch)

    local = staged.mapInArrow(count, "part int, place long, counts array<long>").checkpoint()
    # One row a part: what all parts before it hold.
    totals = sorted(local.groupBy("part").agg(F.max("place"), F.max_by("counts", "place")).collect())
    before, rows = np.zeros(BASE + 1, dtype=np.int64), []
    for part, size, counts in totals:
        rows.append((part, int(before[0]), before[1:].tolist()))
        before = before + np.array([size, *counts])
    earlier = spark.createDataFrame(rows, "part int, _places long, _counts array<long>")
    return local.join(F.broadcast(earlier), "part").select(
        (F.col("place") + F.col("_places")).alias("place"),
        F.zip_with("counts", "_counts", lambda a, b: a + b).alias("counts"))


def _held_by_range(digit: int) -> Column:
    """How many rows of the range have ``digit``."""
    return F.aggregate("_held", F.lit(0).cast("long"), lambda total, x: total + x["sign"] * F.get(x["counts"], F.lit(digit)))


def kth_in_ranges(ranked: DataFrame, size: int, asked: DataFrame) -> DataFrame:
    """The number of each range's k-th smallest value: query and number.

    ``ranked`` (place, number) has ``size`` rows, with places from 1 and numbers by value from 0. ``asked``
    holds query (unique), k and bounds: a short array of (sign, place). A range has the rows up to the
    places with sign 1, less those up to the places with sign -1, so it can have gaps. It must have k rows.
    """
    digits = 1
    while BASE ** digits < size:
        digits += 1
    state = asked.select("query", F.col("k").cast("long"), "bounds", F.lit(0).cast("long").alias("_head"))
    for digit in range(digits - 1, -1, -1):
        unit = BASE ** digit
        table = running_counts(
            ranked.withColumn("_head", F.floor(F.col("number") / (unit * BASE))), ["_head", "place"],
            F.floor(F.col("number") / unit) % BASE)
        # Numbers have no gaps, so where the rows with a head begin, and all counts before them, follow from the head.
        # The outer form, as for the plain one Spark would work out all bounds twice to see whether there are any.
        looked_up = state.select("query", "k", "_head", F.explode_outer("bounds").alias("_bound")).withColumn(
            "place", F.col("_head") * (unit * BASE) + F.col("_bound.place")).join(table, "place", "left")
        counts = F.when(F.col("_bound.place") > 0, F.transform("counts", lambda n: n - F.col("_head") * unit)).otherwise(
            F.array_repeat(F.lit(0).cast("long"), BASE))
        held = looked_up.withColumn("_held", F.struct(F.col("_bound.sign").alias("sign"), counts.alias("counts"))).groupBy(
            "query", "k", "_head").agg(F.collect_list("_held").alias("_held"))
        # The k-th has the first digit with which the digits up to it reach k.
        start = F.struct(F.lit(0).alias("digit"), F.col("k").alias("left"), F.lit(False).alias("found"))
        following = F.aggregate(
            F.array(*[_held_by_range(d) for d in range(BASE)]), start,
            lambda at, n: F.when(at["found"] | (at["left"] <= n), F.struct(
                at["digit"].alias("digit"), at["left"].alias("left"), F.lit(True).alias("found"))).otherwise(F.struct(
                    (at["digit"] + 1).alias("digit"), (at["left"] - n).alias("left"), F.lit(False).alias("found"))))
        state = held.withColumn("_next", following).select(
            "query", F.col("_next.left").alias("k"), F.transform("_held", lambda x: F.struct(
                x["sign"].alias("sign"), F.get(x["counts"], F.col("_next.digit")).alias("place"))).alias("bounds"),
            (F.col("_head") * BASE + F.col("_next.digit")).alias("_head"))
    return state.select("query", F.col("_head").alias("number"))

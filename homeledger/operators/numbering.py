"""Global running sums over a total order, without a single-task window.

``Window.orderBy`` without a partition moves every row into one task.  Here the
rows are range-partitioned on the order (so a hot key is split across tasks),
sorted inside each partition, and numbered in the JVM from each row's place in
its partition (weighted sums take one pass per partition over Arrow batches);
each partition's total is then shifted by the totals of the partitions before
it, a table with one row per partition.  The result is the
same whatever the partition count: it depends only on the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import checkpoint_dir

PART = "_part"


def _target_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_sum(df: DataFrame, order: Sequence[Column], value: Column | None = None,
                out: str = "_cum", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` (default 1, the 1-based position) in ``order``.

    ``order`` must be a total order (end it with a unique column) so the result is deterministic.
    The locally summed rows are checkpointed once to the shared checkpoint folder, so the
    partition totals and the rows they shift come from the same materialized partitioning.
    """
    checkpoint_dir(df.sparkSession)
    n = partitions or _target_partitions(df)
    if value is None:
        # Positions need no Python: after the sort, monotonically_increasing_id holds the
        # partition index in its upper bits and the row's place within the partition below.
        staged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                  .withColumn(PART, F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))
        local = staged.withColumn(
            "_local", F.col("_mid") - F.shiftleft(F.col(PART).cast("long"), 33) + 1
        ).withColumn("_idx", F.col("_local")).withColumn("_val", F.lit(1).cast("long")).drop(
            "_mid").checkpoint(eager=True)
        return _shift(local, out)
    val = value.cast("long")
    staged = (df.withColumn("_val", val).repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn(PART, F.spark_partition_id()))
    schema = StructType(staged.schema.fields + [StructField("_local", LongType(), False),
                                                StructField("_idx", LongType(), False)])

    def local_cumsum(batches):
        carry, seen = 0, 0
        for pdf in batches:
            cs = pdf["_val"].cumsum() + carry
            if len(cs):
                carry = int(cs.iloc[-1])
            pdf["_local"] = cs.astype("int64")
            pdf["_idx"] = range(seen, seen + len(pdf))
            seen += len(pdf)
            yield pdf

    local = staged.mapInPandas(local_cumsum, schema).checkpoint(eager=True)
    return _shift(local, out)


def _shift(local: DataFrame, out: str) -> DataFrame:
    """Add the totals of all earlier partitions to each partition's local running sums."""
    totals = local.groupBy(PART).agg(F.max_by("_local", "_idx").alias("_tot"))
    # One row per partition: the prefix over partitions runs in a single small task.
    offsets = totals.select(
        PART, (F.sum("_tot").over(Window.orderBy(PART)) - F.col("_tot")).alias("_off"))
    joined = local.join(F.broadcast(offsets), PART, "left")
    return joined.withColumn(out, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("long")).drop(
        "_val", "_local", "_idx", "_off", PART)


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "_pos") -> DataFrame:
    """1-based position of each row in ``order`` (a total order)."""
    return running_sum(df, order, None, out)


def rank_desc(df: DataFrame, value: str, tiebreak: Sequence[str], out: str = "rank") -> DataFrame:
    """SQL ``rank()`` over ``value DESC NULLS FIRST``: 1 + rows with a strictly greater value.

    Positions come from ``global_positions``; equal values take their smallest position.
    """
    order = [F.desc_nulls_first(value)] + [F.asc(c) for c in tiebreak]
    pos = global_positions(df, order, "_pos").alias("_a")
    first = pos.groupBy(F.col(value).alias("_v")).agg(F.min("_pos").alias("_first")).alias("_b")
    cond = F.col(f"_a.{value}").eqNullSafe(F.col("_b._v"))
    joined = pos.join(first, cond, "left")
    return joined.select("_a.*", F.col("_b._first").cast("int").alias(out)).drop("_pos")

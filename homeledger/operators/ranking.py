"""Top-k and first-row-per-group building blocks.

Both avoid sending a whole group to one task: the first row of each group is
a hash aggregate over an ordering struct (partial aggregation on the map side,
so a hot group costs one row per map task), and a global top-k is a
``TakeOrderedAndProject`` that keeps k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_first_key(col: str) -> list[Column]:
    """Struct fields that sort ascending like ``col DESC NULLS FIRST``."""
    c = F.col(col)
    return [c.isNotNull(), -c]


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    keep: Sequence[str]) -> DataFrame:
    """One row per group: the row with the smallest ``order`` struct, columns ``keep``.

    ``order`` is a list of ascending sort expressions; build descending keys with
    ``desc_nulls_first_key``.  Runs as a partial plus final aggregate.
    """
    fields = [e.alias(f"_o{i}") for i, e in enumerate(order)]
    payload = [F.col(c).alias(c) for c in keep if c not in group]
    best = F.min(F.struct(*fields, *payload)).alias("_best")
    out = df.groupBy(*group).agg(best)
    return out.select(*group, *[F.col(f"_best.{c}").alias(c) for c in keep if c not in group])


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order``.

    Spark inserts a partial ``WindowGroupLimit`` before the shuffle, so each map
    task forwards at most k rows per group and a hot group does not pile up.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    rn = rank_col or "_rn"
    out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= k)
    return out if rank_col else out.drop(rn)

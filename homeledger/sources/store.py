"""Writing result tables so that a set of tables appears together or not at all.

Parquet has no multi-table commit.  ``publish`` writes every table of a change
into a fresh attempt folder and only then appends one manifest row per table;
readers see an attempt only once its manifest rows exist.  A rerun after a stop
finds the committed attempt and returns it instead of applying the change
again, and an interrupted attempt is never read.  Input tables are never
overwritten.  This assumes one writer per folder.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir

MANIFEST = "_manifest"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from storage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so that Spark knows its true size."""
    return write_parquet(df, f"{checkpoint_dir(df.sparkSession)}/staged/{name}-{uuid.uuid4().hex}")


def published(spark: SparkSession, folder: str) -> dict[str, DataFrame] | None:
    """The tables of the committed attempt in ``folder``, or None if nothing was committed."""
    try:
        manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
        # One row per table of each committed attempt: a handful of rows.
        rows = manifest.select("attempt", "table_name").collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    attempt = min(r["attempt"] for r in rows)
    names = sorted({r["table_name"] for r in rows if r["attempt"] == attempt})
    return {n: spark.read.parquet(f"{folder}/attempts/{attempt}/{n}") for n in names}


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame],
            partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Write all ``tables`` under ``folder`` and commit them together; reuse a committed run.

    ``partition_by`` names, per table, columns to split its files by.
    """
    done = published(spark, folder)
    if done is not None:
        return done
    attempt = uuid.uuid4().hex

    def write(name: str) -> None:
        writer = tables[name].write.mode("errorifexists")
        if partition_by and partition_by.get(name):
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{folder}/attempts/{attempt}/{name}")

    # The tables are independent writes; Spark runs their jobs side by side.  The
    # manifest is written only after every one of them has finished.
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
        for fut in [pool.submit(write, name) for name in tables]:
            fut.result()
    rows = [(attempt, name) for name in tables]
    marker = spark.createDataFrame(rows, "attempt string, table_name string").coalesce(1)
    marker.write.mode("append").parquet(f"{folder}/{MANIFEST}")
    return published(spark, folder)

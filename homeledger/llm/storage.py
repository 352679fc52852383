"""Reading input tables and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


# Rows that go to Python at once. Texts are long, and Spark's own default of 10,000 rows would take an
# executor's memory several times over: in the JVM, on the way and in Python.
BATCH_ROWS = 2000
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Keep the session's Arrow batches to ``BATCH_ROWS`` rows from now on; a smaller setting stays."""
    set_rows = int(spark.conf.get(BATCH_CONF))
    if not 0 < set_rows <= BATCH_ROWS:
        spark.conf.set(BATCH_CONF, str(BATCH_ROWS))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the Parquet folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path below the shared checkpoint folder; nothing is there yet."""
    return f"{checkpoint_dir(spark)}/homeledger-llm/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    Later steps then read files that outlive any executor, see the same rows however often
    they run, and give Spark the table's true size when it chooses a join.
    """
    bound_batches(df.sparkSession)
    path = shared_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import functools
import hashlib
import json
import pathlib
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "homeledger.output.dir"


def build_session(master: str | None = None, app_name: str = "homeledger",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and skew handling on, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory set on the context).  Jobs never
    fall back to a machine-local folder: without a shared folder they refuse to run.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        # A single-machine session has no cluster folder; it gets a private one.
        path = tempfile.mkdtemp(prefix="homeledger-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root of the tables jobs publish: ``homeledger.output.dir`` or a folder beside the checkpoints."""
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/homeledger-output"


@functools.lru_cache(maxsize=1)
def code_digest() -> str:
    """Digest of this package's source, so a changed job never reuses an older run's output."""
    root = pathlib.Path(__file__).resolve().parent
    h = hashlib.sha256()
    for path in sorted(root.rglob("*.py")):
        h.update(path.relative_to(root).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:12]


def run_key(*parts: object) -> str:
    """A stable folder name for one job run, derived from its inputs, parameters and code."""
    text = json.dumps([code_digest()] + [str(p) for p in parts], sort_keys=True)
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A digest of every input file's path, size and time of change; no file is opened for it."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
    row = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("_h")).agg(
        F.count("_h"), F.sum("_h")).first()
    return f"{row[0]}:{row[1]}"


def job_folder(spark: SparkSession, job: str, data_dir: str, *parts: object) -> str:
    """Folder of a job's run over ``data_dir`` as it is now.

    Unchanged inputs map to the same folder, so a stopped run resumes and a finished one is
    reused. Any changed, added or removed file leads to a new folder and a new run.
    """
    return f"{output_dir(spark)}/{job}/{run_key(data_dir, input_state(spark, data_dir), *parts)}"

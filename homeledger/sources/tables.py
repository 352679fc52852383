"""Reading the brokerage tables from a folder of Parquet files.

A ``Tables`` object maps table names to DataFrames.  Tables are read on first
use with their declared schema, so a job only scans the files it needs, and
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..schema import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file's columns differ from the table's declared schema."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_file_schema(spark: SparkSession, path: str, name: str) -> None:
    """Refuse a file whose column names or types differ from the declared schema (footer read only)."""
    found = spark.read.parquet(path).schema
    want = SCHEMAS[name]
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    exp = [(f.name, f.dataType.simpleString()) for f in want.fields]
    if got != exp:
        raise SchemaMismatch(f"{path}: columns {got} do not match the schema of {name}: {exp}")


def read_table(spark: SparkSession, folder: str, name: str, check: bool = False) -> DataFrame:
    path = table_path(folder, name)
    if check:
        check_file_schema(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables(Mapping):
    """Brokerage state: table name to DataFrame, read lazily from ``folder``.

    ``overrides`` replaces or adds tables, which is how a mutation hands its
    result to the next job without touching the stored files.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __contains__(self, name: object) -> bool:
        if name in self._frames:
            return True
        try:
            self[name]
        except (KeyError, AnalysisException):
            return False
        return True

    def __iter__(self):
        names = set(self._frames)
        if self.folder is not None:
            names |= set(SCHEMAS)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new state with some tables replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)

    def subset(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}

    def register_views(self, names: Iterable[str] | None = None) -> list[str]:
        """Register the tables as session temp views, so ``spark.sql`` can query them by name."""
        done = []
        for name in names if names is not None else list(self):
            if name in self:
                self[name].createOrReplaceTempView(name)
                done.append(name)
        return done


def open_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """A state made of in-memory DataFrames, as tests and callers build it."""
    return Tables(spark, None, frames)

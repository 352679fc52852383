"""Headed CSV in and out with declared schemas.

Fields holding the delimiter, a quote or a newline are quoted, quotes inside
are doubled, padding is kept, and an empty string is written as "" while null is written as an
empty field, so the two stay distinct on the way back in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schema import HOMES_WITHOUT_NEIGHBORHOOD, RAW_TABLES, SCHEMAS
from .tables import Tables

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               # Timestamps keep their microseconds and zone offset.
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV; ``mode`` is 'overwrite' or 'append'."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False,
             failfast: bool = True, by_position: bool = False) -> DataFrame:
    """Read headed CSV with a declared schema, never inferred; a malformed row fails the read.

    The headers must be the schema's names, unless columns are taken ``by_position``.
    ``multiline`` allows newlines inside quoted fields but stops a file from being split.
    """
    opts = dict(CSV_OPTIONS)
    opts.pop("emptyValue")
    # An unquoted empty field is null and a quoted one ("") an empty string: the null
    # marker is set to a character that never appears, so "" is not mistaken for it.
    opts["nullValue"] = "\u0000"
    opts["mode"] = "FAILFAST" if failfast else "PERMISSIVE"
    opts["multiLine"] = "true" if multiline else "false"
    opts["enforceSchema"] = "true" if by_position else "false"
    return spark.read.schema(schema).options(**opts).csv(path)


def read_csv_table(spark: SparkSession, folder: str, name: str, multiline: bool = False) -> DataFrame:
    """Read ``folder/<name>.csv`` with the table's declared schema, columns matched by header."""
    return read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", SCHEMAS[name], multiline)


def open_csv_tables(spark: SparkSession, folder: str, names=None, multiline: bool = False):
    """A table mapping over ``folder/<name>.csv`` (files or folders of part files), schemas declared.

    Homes stored before the neighborhood column existed are read with the seven
    older columns and given a null ``neighborhood_id``.
    """
    frames = {}
    for name in names or RAW_TABLES:
        path = f"{folder.rstrip('/')}/{name}.csv"
        if name == "homes":
            header = spark.read.option("header", "true").csv(path).columns
            if "neighborhood_id" not in header:
                old = read_csv(spark, path, HOMES_WITHOUT_NEIGHBORHOOD, multiline)
                frames[name] = old.withColumn("neighborhood_id", F.lit(None).cast("long"))
                continue
        frames[name] = read_csv_table(spark, folder, name, multiline)
    return Tables(spark, None, frames)

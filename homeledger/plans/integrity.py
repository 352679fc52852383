"""Integrity checks: keys, unique columns, value domains, references and dependencies.

Parquet tables carry no constraints, so the rules of the schema module are
checked on the data.  Every check is a group-by or an anti join per rule, and
the per-table findings are stacked with ``unionByName`` into one result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import (
    DOMAIN_RULES, FOREIGN_KEYS, ID_TABLES, LISTING_STATUSES, PRIMARY_KEYS, RATING_RANGE,
    STATE_TABLES, UNIQUE_COLUMNS,
)
from ..session import job_folder
from ..sources.store import publish
from ..sources.tables import Tables, open_tables


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------------------------- primary keys

def key_findings(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Repeated key values (identical rows included) and the count of rows with a null key part.

    Rows are grouped on the key columns themselves; only the few repeated keys are
    formatted as text.
    """
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    text = F.concat_ws(",", *[F.col(c).cast("string") for c in key])
    repeated = counts.where(~any_null & (F.col("n_rows") > 1)).select(text.alias("key_value"), "n_rows")
    nulls = counts.where(any_null).agg(F.sum("n_rows").cast("long").alias("n_rows")).where(
        F.col("n_rows") > 0).select(F.lit(None).cast("string").alias("key_value"), "n_rows")
    return repeated.unionByName(nulls).select(F.lit(table).alias("table_name"), "key_value", "n_rows")


def check_primary_keys(db: Tables, tables: Sequence[str] = STATE_TABLES) -> DataFrame:
    """Null or repeated primary keys in every table; no row means every key is present and unique."""
    return _stack([key_findings(db[t], t, PRIMARY_KEYS[t]) for t in tables])


def _pk_sql() -> str:
    parts = []
    for t in STATE_TABLES:
        key = PRIMARY_KEYS[t]
        text = " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in key)
        nulls = " OR ".join(f"{c} IS NULL" for c in key)
        parts.append(
            f"SELECT '{t}' AS table_name, {text} AS key_value, count(*) AS n_rows FROM {t} "
            f"WHERE NOT ({nulls}) GROUP BY {', '.join(key)} HAVING count(*) > 1")
        parts.append(
            f"SELECT '{t}', NULL, count(*) FROM {t} WHERE {nulls} HAVING count(*) > 0")
    return "\nUNION ALL\n".join(parts)


CHECK_PRIMARY_KEYS_SQL = _pk_sql()


# --------------------------------------------------------------------------- unique columns

def check_unique(db: Tables) -> DataFrame:
    """Values held by more than one row in a must-be-unique column; nulls never collide."""
    frames = []
    for table, column in UNIQUE_COLUMNS:
        counts = db[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
        frames.append(counts.where(F.col("n_rows") > 1).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"), "n_rows"))
    return _stack(frames)


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n_rows "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_COLUMNS)


# --------------------------------------------------------------------------- domains

def _domain_ok(column: str, kind: str):
    c = F.col(column)
    if kind == "rating":
        return c.between(*RATING_RANGE)
    return c.isin(LISTING_STATUSES)


def check_domains(db: Tables) -> DataFrame:
    """Ratings outside 1-10 and statuses other than exactly 'available' or 'sold'; null passes."""
    frames = []
    for table, column, kind in DOMAIN_RULES:
        df = db[table]
        row_id = df.columns[0]
        bad = df.where(F.col(column).isNotNull() & ~_domain_ok(column, kind))
        frames.append(bad.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(row_id).alias("row_id"), F.col(column).cast("string").alias("bad_value")).distinct())
    return _stack(frames)


CHECK_DOMAINS_SQL = """
SELECT DISTINCT 'neighborhoods' AS table_name, 'school_rating' AS column_name, neighborhood_id AS row_id,
       CAST(school_rating AS VARCHAR) AS bad_value
FROM neighborhoods WHERE school_rating IS NOT NULL AND school_rating NOT BETWEEN 1 AND 10
UNION ALL
SELECT DISTINCT 'schools', 'rating', school_id, CAST(rating AS VARCHAR)
FROM schools WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 10
UNION ALL
SELECT DISTINCT 'listings', 'status', listing_id, status
FROM listings WHERE status IS NOT NULL AND status NOT IN ('available', 'sold')
"""


# --------------------------------------------------------------------------- foreign keys

def check_foreign_keys(db: Tables) -> DataFrame:
    """Non-null references naming a missing parent, with the rows carrying each missing id."""
    frames = []
    for fk in FOREIGN_KEYS:
        parent = db[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct()
        # Rows are counted per referenced id first: the anti join then sees each id once.
        counts = db[fk.table].where(F.col(fk.column).isNotNull()).groupBy(fk.column).agg(
            F.count(F.lit(1)).alias("n_rows"))
        missing = counts.join(parent, fk.column, "left_anti")
        frames.append(missing.select(
            F.lit(fk.table).alias("table_name"), F.lit(fk.column).alias("column_name"),
            F.col(fk.column).alias("missing_id"), "n_rows"))
    return _stack(frames)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fk.table}' AS table_name, '{fk.column}' AS column_name, c.{fk.column} AS missing_id, "
    f"count(*) AS n_rows FROM {fk.table} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column}) GROUP BY c.{fk.column}"
    for fk in FOREIGN_KEYS)


# --------------------------------------------------------------------------- integrity_report

def summarize_findings(pk: DataFrame, uq: DataFrame, dom: DataFrame, fk: DataFrame) -> DataFrame:
    """Violations per table and rule: findings and the rows behind them."""
    parts = [
        pk.select("table_name", F.lit("primary_key").alias("rule"), "n_rows"),
        uq.select("table_name", F.concat(F.lit("unique:"), "column_name").alias("rule"), "n_rows"),
        dom.select("table_name", F.concat(F.lit("domain:"), "column_name").alias("rule"),
                   F.lit(1).cast("long").alias("n_rows")),
        fk.select("table_name", F.concat(F.lit("foreign_key:"), "column_name").alias("rule"), "n_rows"),
    ]
    return _stack(parts).groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("n_findings"), F.sum("n_rows").cast("long").alias("n_rows"))


def integrity_report(db: Tables, folder: str) -> DataFrame:
    """Run all four checks, write each one's findings to its own folder, and summarise them."""
    written = publish(db["homes"].sparkSession, folder, {
        "primary_keys": check_primary_keys(db),
        "unique": check_unique(db),
        "domains": check_domains(db),
        "foreign_keys": check_foreign_keys(db),
    })
    return summarize_findings(written["primary_keys"], written["unique"], written["domains"],
                              written["foreign_keys"])


INTEGRITY_REPORT_SQL = f"""
WITH pk AS ({CHECK_PRIMARY_KEYS_SQL}),
uq AS ({CHECK_UNIQUE_SQL}),
dm AS ({CHECK_DOMAINS_SQL}),
fk AS ({CHECK_FOREIGN_KEYS_SQL}),
allf AS (
  SELECT table_name, 'primary_key' AS rule, n_rows FROM pk
  UNION ALL SELECT table_name, 'unique:' || column_name, n_rows FROM uq
  UNION ALL SELECT table_name, 'domain:' || column_name, 1 FROM dm
  UNION ALL SELECT table_name, 'foreign_key:' || column_name, n_rows FROM fk
)
SELECT table_name, rule, count(*) AS n_findings, CAST(sum(n_rows) AS BIGINT) AS n_rows
FROM allf GROUP BY table_name, rule
"""


# --------------------------------------------------------------------------- check_dependency

def check_dependency(db: Tables, table: str = "listings",
                     lhs: Sequence[str] = ("property_id", "listing_date"),
                     rhs: Sequence[str] = ("listing_id",)) -> DataFrame:
    """Determinant values (no part null) that map to more than one distinct dependent value."""
    df = db[table]
    cond = F.lit(True)
    for c in lhs:
        cond = cond & F.col(c).isNotNull()
    dep = F.struct(*[F.col(c) for c in rhs])
    agg = df.where(cond).groupBy(*lhs).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(dep).alias("n_distinct"))
    return agg.where(F.col("n_distinct") > 1)


CHECK_DEPENDENCY_SQL = """
SELECT property_id, listing_date, count(*) AS n_rows, count(DISTINCT listing_id) AS n_distinct
FROM listings WHERE property_id IS NOT NULL AND listing_date IS NOT NULL
GROUP BY property_id, listing_date HAVING count(DISTINCT listing_id) > 1
"""


# --------------------------------------------------------------------------- next_ids

def next_ids(db: Tables, tables: Sequence[str] = ID_TABLES) -> DataFrame:
    """The next free id of every single-id table: largest id plus one, or 1 when empty."""
    frames = []
    for t in tables:
        key = PRIMARY_KEYS[t][0]
        frames.append(db[t].agg(
            (F.coalesce(F.max(key), F.lit(0)) + 1).cast("long").alias("next_id")
        ).select(F.lit(t).alias("table_name"), "next_id"))
    return _stack(frames)


NEXT_IDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(coalesce(max({PRIMARY_KEYS[t][0]}), 0) + 1 AS BIGINT) AS next_id FROM {t}"
    for t in ID_TABLES)


# --------------------------------------------------------------------------- jobs

def check_primary_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_primary_keys(open_tables(spark, data_dir))


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_unique(open_tables(spark, data_dir))


def check_domains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_domains(open_tables(spark, data_dir))


def check_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_foreign_keys(open_tables(spark, data_dir))


def integrity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity_report(open_tables(spark, data_dir), job_folder(spark, "integrity_report", data_dir))


def check_dependency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_dependency(open_tables(spark, data_dir))


def next_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_ids(open_tables(spark, data_dir))

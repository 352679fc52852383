"""Loading raw brokerage files into clean, typed tables with a quarantine.

Each raw table is read with its declared schema (a file whose columns differ is
refused), exact repeated rows collapse to one, and every remaining row is
tagged with the first rule it breaks: a key carried by two differing rows, a
rating or status outside its domain, or a reference to a row missing from the
parent's clean table.  Parents are loaded first.  Each table is written in one
pass, split into ``load_status=clean`` and ``load_status=quarantined`` files,
and committed on its own, so a rerun after a stop skips the tables already
loaded and never writes one twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import (
    DOMAIN_RULES, FOREIGN_KEYS, HOMES_WITHOUT_NEIGHBORHOOD, LISTING_STATUSES, LOAD_ORDER, PRIMARY_KEYS, RATING_RANGE,
    SCHEMAS, STATE_TABLES,
)
from ..session import job_folder
from ..sources.csv_io import open_csv_tables, read_csv
from ..sources.store import publish, published, staged
from ..sources.tables import Tables, read_table
from .addresses import backfill_home_neighborhoods
from .integrity import next_ids

STATUS = "load_status"


def _domain_ok(column: str, kind: str):
    c = F.col(column)
    ok = c.between(*RATING_RANGE) if kind == "rating" else c.isin(LISTING_STATUSES)
    return c.isNull() | ok


def tag_rows(table: str, raw: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of ``raw`` with ``rule``: null when clean, else the first rule broken."""
    key = PRIMARY_KEYS[table]
    # Dealt out by key once, both equal rows and rows of one key lie together.
    rows = raw.repartition(*key).distinct()
    null_key = F.lit(False)
    for c in key:
        null_key = null_key | F.col(c).isNull()
    tagged = rows.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    checks = [(null_key, "null_key"), (F.col("_copies") > 1, "duplicate_key")]
    for t, column, kind in DOMAIN_RULES:
        if t == table:
            checks.append((~_domain_ok(column, kind), f"domain:{column}"))
    if table != "desk_requests":
        for fk in FOREIGN_KEYS:
            if fk.table != table:
                continue
            flag = f"_has_{fk.column}"
            parent = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct().withColumn(
                flag, F.lit(True))
            tagged = tagged.join(parent, fk.column, "left")
            checks.append((F.col(fk.column).isNotNull() & F.col(flag).isNull(), f"foreign_key:{fk.column}"))
    rule = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        rule = F.when(cond, F.lit(name)).otherwise(rule)
    cols = SCHEMAS[table].fieldNames()
    return tagged.select(*cols, rule.alias("rule"))


def load_levels() -> list[list[str]]:
    """Tables grouped so that every table's parents sit in an earlier group."""
    level: dict[str, int] = {}
    for table in LOAD_ORDER:
        parents = [fk.parent for fk in FOREIGN_KEYS if fk.table == table and table != "desk_requests"]
        level[table] = 1 + max((level[p] for p in parents), default=-1)
    return [[t for t in LOAD_ORDER if level[t] == n] for n in range(max(level.values()) + 1)]


def load_table(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str, table: str,
              parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Load one table; returns (its clean rows as stored, its row of counts)."""
    if fmt == "csv":
        # Line breaks may stand in quoted text; homes may still lack their neighborhood column.
        raw = open_csv_tables(spark, raw_dir, [table], multiline=True)[table]
    else:
        raw = read_table(spark, raw_dir, table, check=True)
    tagged = tag_rows(table, raw, parents).withColumn("table_name", F.lit(table)).withColumn(
        STATUS, F.when(F.col("rule").isNull(), "clean").otherwise("quarantined"))
    stored = publish(spark, f"{out_dir}/{table}", {"rows": tagged}, {"rows": [STATUS]})["rows"]
    clean = stored.where(F.col(STATUS) == "clean").select(*SCHEMAS[table].fieldNames())
    summary = stored.groupBy().agg(
        F.count_if(F.col(STATUS) == "clean").alias("rows_loaded"),
        F.count_if(F.col(STATUS) == "quarantined").alias("rows_quarantined"))
    rows_read = raw.agg(F.count(F.lit(1))).scalar()
    counts = summary.select(
        F.lit(table).alias("table_name"), rows_read.alias("rows_read"),
        (rows_read - F.col("rows_loaded") - F.col("rows_quarantined")).alias("duplicates_dropped"),
        "rows_quarantined", "rows_loaded")
    return clean, counts


def load_brokerage_tables(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load the twelve raw tables into ``out_dir``; one row of counts per table.

    ``fmt`` is 'parquet' (files ``<name>.parquet``) or 'csv' (headed ``<name>.csv``).
    Tables whose parents are all loaded are submitted together from driver threads,
    so Spark runs their jobs side by side; each table is still committed on its own.
    """
    parents: dict[str, DataFrame] = {}
    counts: dict[str, DataFrame] = {}
    for group in load_levels():
        with ThreadPoolExecutor(max_workers=len(group)) as pool:
            futures = {t: pool.submit(load_table, spark, raw_dir, out_dir, fmt, t, dict(parents)) for t in group}
            for table, fut in futures.items():
                parents[table], counts[table] = fut.result()
    out = None
    for table in LOAD_ORDER:
        out = counts[table] if out is None else out.unionByName(counts[table])
    return out


def clean_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A loaded table's clean rows."""
    stored = published(spark, f"{out_dir}/{table}")
    if stored is None:
        raise FileNotFoundError(f"{table} has not been loaded into {out_dir}")
    return stored["rows"].where(F.col(STATUS) == "clean").select(*SCHEMAS[table].fieldNames())


def quarantine(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A loaded table's quarantined rows with the rule each broke."""
    stored = published(spark, f"{out_dir}/{table}")
    return stored["rows"].where(F.col(STATUS) == "quarantined").select(
        "table_name", "rule", *SCHEMAS[table].fieldNames())


def set_up_from_csv(spark: SparkSession, csv_dir: str, folder: str) -> DataFrame:
    """Set up the brokerage's eleven tables from headed CSV files and find each home's neighborhood.

    Columns are taken by position.  Homes come in their older form without a neighborhood, which is
    found from the address.  A row with too few or too many fields, or with a value that doesn't fit
    its column, stops the run with an error that names the file, and no table is published.  Returns
    the homes; ``next_ids`` in ``folder``'s "ids" run holds the next free id of each table.
    """
    tables = {}
    for name in STATE_TABLES:
        schema = HOMES_WITHOUT_NEIGHBORHOOD if name == "homes" else SCHEMAS[name]
        tables[name] = read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema, multiline=True, by_position=True)
    if (done := published(spark, folder)) is None:
        # Addresses are matched on parsed rows: a scan of two columns wouldn't notice a bad row.
        for name in ("homes", "neighborhoods"):
            tables[name] = staged(tables[name], f"{name}-from-csv")
        tables["homes"] = backfill_home_neighborhoods(Tables(spark, None, tables))
        done = publish(spark, folder, tables)
    publish(spark, f"{folder}/ids", {"next_ids": next_ids(Tables(spark, None, done))})
    return done["homes"]


def _load_sql() -> str:
    ctes = []
    for t in LOAD_ORDER:
        key = PRIMARY_KEYS[t]
        on = " AND ".join(f"x.{c} = d.{c}" for c in key)
        conds = [" AND ".join(f"d.{c} IS NOT NULL" for c in key),
                 f"(SELECT count(*) FROM d_{t} x WHERE {on}) = 1"]
        for tt, col, kind in DOMAIN_RULES:
            if tt == t:
                ok = f"d.{col} BETWEEN 1 AND 10" if kind == "rating" else f"d.{col} IN ('available', 'sold')"
                conds.append(f"(d.{col} IS NULL OR {ok})")
        if t != "desk_requests":
            for fk in FOREIGN_KEYS:
                if fk.table == t:
                    conds.append(f"(d.{fk.column} IS NULL OR d.{fk.column} IN "
                                 f"(SELECT {fk.parent_column} FROM c_{fk.parent}))")
        ctes.append(f"d_{t} AS (SELECT DISTINCT * FROM {t})")
        ctes.append(f"c_{t} AS (SELECT d.* FROM d_{t} d WHERE {' AND '.join(conds)})")
    rows = [f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
            f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM d_{t}) AS duplicates_dropped, "
            f"(SELECT count(*) FROM d_{t}) - (SELECT count(*) FROM c_{t}) AS rows_quarantined, "
            f"(SELECT count(*) FROM c_{t}) AS rows_loaded" for t in LOAD_ORDER]
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(rows)


LOAD_BROKERAGE_TABLES_SQL = _load_sql()


def load_brokerage_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_brokerage_tables(spark, data_dir, job_folder(spark, "load_brokerage_tables", data_dir))

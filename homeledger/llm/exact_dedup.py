"""Exact duplicate removal by minimal perfect hashing over known digests.

The distinct SHA-256 digests of a corpus form an index. They are split into buckets by digest, and
each bucket gets a minimal perfect hash: a small pilot per group of digests sends every digest to a
slot of its own, with no slot left over. A slot holds the whole digest and its winner's id. A
lookup computes one slot and compares all 32 bytes, so a text that isn't in the index is never
mistaken for one that is; such newcomers are grouped among themselves.

Equal texts meet in partial aggregates, so a text with any number of copies costs one row a task.
A null text equals an empty one. Of equal texts the row with the largest doc_id stays; rows that
repeat an id count as copies and are kept or dropped together. A row without an id is a copy of any
equal text that has one. Where no equal text has an id, ``keep_id`` is null and the rows stay. An
empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import materialize, read_table

# Digests per bucket on average: small enough to build in memory in milliseconds at any corpus size.
BUCKET_DIGESTS = 512
# Digests that share a pilot, on average.
PILOT_DIGESTS = 4
INDEX_SCHEMA = "bucket long, pilots binary, digests binary, keep_ids binary, no_id binary, sizes binary"


def _words(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)


def _slots(words: np.ndarray, pilots: np.ndarray, slots: int) -> np.ndarray:
    """The slot of each digest: its third word stirred with its pilot."""
    with np.errstate(over="ignore"):
        x = words[:, 2] ^ (pilots.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        return ((x ^ (x >> np.uint64(32))) % np.uint64(slots)).astype(np.int64)


def _pilot_groups(words: np.ndarray, pilots: int) -> np.ndarray:
    return (words[:, 1] % np.uint64(pilots)).astype(np.int64)


def find_pilots(words: np.ndarray) -> np.ndarray:
    """Pilots that give each of the distinct digests a slot of its own among ``len(words)`` slots."""
    n = len(words)
    count = max(1, n // PILOT_DIGESTS)
    group = _pilot_groups(words, count)
    order = np.argsort(group, kind="stable")
    sizes = np.bincount(group, minlength=count)
    ends = np.cumsum(sizes)
    taken = np.zeros(n, dtype=bool)
    pilots = np.zeros(count, dtype=np.uint32)
    # The fullest groups choose first, while most slots are free.
    for g in np.argsort(-sizes, kind="stable"):
        k = sizes[g]
        if k == 0:
            break
        own = words[order[ends[g] - k:ends[g]]]
        start, tries = 0, 64
        while True:
            trial = np.arange(start, start + tries, dtype=np.uint32)
            at = _slots(np.repeat(own, tries, axis=0), np.tile(trial, k), n).reshape(k, tries)
            fits = ~taken[at].any(axis=0)
            if k > 1:
                ordered = np.sort(at, axis=0)
                fits &= (ordered[1:] != ordered[:-1]).all(axis=0)
            if fits.any():
                first = int(np.argmax(fits))
                pilots[g] = trial[first]
                taken[at[:, first]] = True
                break
            start, tries = start + tries, min(4096, tries * 2)
    return pilots


def _build_bucket(table: pa.Table) -> pa.Table:
    words = _words(table.column("digest").to_pylist())
    pilots = find_pilots(words)
    slot = _slots(words, pilots[_pilot_groups(words, len(pilots))], len(words))
    place = np.argsort(slot)
    # Null ids are kept apart, as an integer column that has one turns into floats in NumPy.
    keep_ids = table.column("keep_id")
    return pa.table({
        "bucket": table.column("bucket")[:1], "pilots": [pilots.tobytes()], "digests": [words[place].tobytes()],
        "keep_ids": [keep_ids.fill_null(0).to_numpy()[place].tobytes()],
        "no_id": [keep_ids.is_null().to_numpy()[place].tobytes()],
        "sizes": [table.column("group_size").to_numpy()[place].tobytes()]})


def _look_up_bucket(index: pa.Table, asked: pa.Table) -> pa.Table:
    """Winner and group size of each asked digest; null where the slot holds another digest."""
    digests = asked.column("digest")
    if len(asked) == 0 or len(index) == 0:
        none = pa.nulls(len(asked), pa.int64())
        return pa.table({"digest": digests, "keep_id": none, "group_size": none})
    row = index.to_pylist()[0]
    held = np.frombuffer(row["digests"], dtype="<u8").reshape(-1, 4)
    pilots = np.frombuffer(row["pilots"], dtype=np.uint32)
    words = _words(digests.to_pylist())
    slot = _slots(words, pilots[_pilot_groups(words, len(pilots))], len(held))
    miss = (held[slot] != words).any(axis=1)
    keep_ids, sizes = (np.frombuffer(row[blob], dtype=np.int64)[slot] for blob in ("keep_ids", "sizes"))
    no_id = np.frombuffer(row["no_id"], dtype=bool)[slot]
    return pa.table({"digest": digests, "keep_id": pa.array(keep_ids, mask=miss | no_id),
                     "group_size": pa.array(sizes, mask=miss)})


def _bucket_of(digest, buckets: int):
    """Bucket by the digest's first seven bytes, a non-negative number."""
    return F.pmod(F.conv(F.hex(F.substring(digest, 1, 7)), 16, 10).cast("long"), F.lit(buckets))


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of the whole text as UTF-8 bytes."""
    return docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)).alias("digest"))


def build_index(digests: DataFrame) -> tuple[DataFrame, int]:
    """The perfect-hash index over the distinct digests of ``digests``, and its number of buckets."""
    history = materialize(digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "digest-history")
    buckets = max(1, history.count() // BUCKET_DIGESTS)
    index = history.withColumn("bucket", _bucket_of(F.col("digest"), buckets)).groupBy("bucket").applyInArrow(
        _build_bucket, INDEX_SCHEMA)
    return materialize(index, "digest-index"), buckets


def look_up(digests: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Per distinct digest: keep_id and group_size from the index, or from its own group if it is new."""
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("_own_keep"), F.count(F.lit(1)).alias("_own_size"))
    asked = groups.withColumn("bucket", _bucket_of(F.col("digest"), buckets))
    found = index.groupBy("bucket").cogroup(asked.select("bucket", "digest").groupBy("bucket")).applyInArrow(
        _look_up_bucket, "digest binary, keep_id long, group_size long")
    return groups.join(found, "digest").select(
        "digest", F.when(F.col("group_size").isNull(), F.col("_own_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", "_own_size").alias("group_size"))


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256."""
    digests = materialize(text_digests(docs), "text-digests")
    index, buckets = build_index(digests)
    resolved = look_up(digests, index, buckets)
    return digests.join(resolved, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text no row with a larger doc_id repeats."""
    # Written first: Spark then knows how few ids there are and can leave the texts where they lie.
    dropped = materialize(mark_duplicates(docs).filter(~F.col("kept")).select("doc_id", "text_sha256").distinct(),
                          "dropped-copies")
    named = docs.join(dropped.select("doc_id").dropna().distinct(), "doc_id", "left_anti").filter(F.col("doc_id").isNotNull())
    # Rows without an id can only be told by their texts.
    copied = dropped.filter(F.col("doc_id").isNull()).select(F.col("text_sha256").alias("_copied"))
    unnamed = docs.filter(F.col("doc_id").isNull()).join(
        copied, F.sha2(F.coalesce(F.col("text"), F.lit("")), 256) == F.col("_copied"), "left_anti")
    return named.select(*docs.columns).union(unnamed.select(*docs.columns))


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each group of identical texts."""
    return mark_duplicates(read_table(spark, data_dir, "documents"))

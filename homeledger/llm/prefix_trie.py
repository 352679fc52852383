"""The trie of conversations: which ones begin alike, and how far.

A node stands for the first turns of some conversations, from the root (no turns) on. Serving or
training on each shared beginning once saves its bytes for all conversations but one.

Every beginning has a digest: a running sum over the turns, whose terms depend on content and depth. So texts
are hashed where they lie and never move, and a very long conversation is summed up by many tasks.

Conversations are grouped by the digests of successive blocks of ``BLOCK_TURNS`` turns first: one row a block, and
copies become one row with a count. Only where a group goes on with different blocks are the turns
inside those blocks compared, each distinct block once. A block without siblings is a plain chain of nodes.
Sums over subtrees are gathered in steps that double their reach, so the number of steps grows with the
logarithm of the longest conversation.

Turns are ordered by ``turn``, null first, and equal ones by their content's hash. A null role or text is
empty. Rows without a conv_id belong to no conversation and are left out. An empty table gives an
empty result; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .storage import materialize

BLOCK_TURNS = 4
ROOT = bytes(16)
# Odd factors of the two running sums: a turn's hash counts that often per turn before it.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
LOCAL = "part int, conv_id long, place long, sums binary, hash_1 long, hash_2 long, n_bytes long"


def hash_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, two hashes of role and text, and the text's bytes in UTF-8."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", *[F.xxhash64(F.lit(k), role, text).alias(f"hash_{k}") for k in (1, 2)],
        F.octet_length(text).cast("long").alias("n_bytes"))


def _column(pairs: np.ndarray) -> pa.Array:
    """Rows of two 64-bit numbers as binary values of 16 bytes."""
    offsets = np.arange(len(pairs) + 1, dtype=np.int32) * 16
    return pa.Array.from_buffers(pa.binary(), len(pairs), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(pairs))])


def _pairs(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(-1, 2)


def _powers(exponents: np.ndarray) -> np.ndarray:
    """FACTORS to the power of each exponent, modulo 2^64."""
    found, factor = np.ones((len(exponents), 2), dtype=np.uint64), FACTORS
    while exponents.any():
        found[exponents % 2 == 1] *= factor
        factor, exponents = factor * factor, exponents // 2
    return found


def _hashes(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(f"hash_{k}").to_numpy().view(np.uint64) for k in (1, 2)], axis=1)


def place_turns(hashed: DataFrame) -> DataFrame:
    """Every turn of ``hash_turns`` with its depth (from 1) and digests: ``key`` of all turns up to it, ``parent`` of those before."""
    spark = hashed.sparkSession
    checkpoint_dir(spark)
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("hash_1"), F.asc("hash_2")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = hashed.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, before, carried = None, 0, np.zeros(2, dtype=np.uint64)
        for batch in batches:
            if not len(batch):
                continue
            conv = batch.column("conv_id").to_numpy()
            first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
            sizes = np.diff(np.append(first, len(conv)))
            place = np.arange(1, len(conv) + 1) - np.repeat(first, sizes)
            goes_on = conv[0] == last
            if goes_on:
                place[:sizes[0]] += before
            term = _hashes(batch) * _powers(place)
            sums = np.cumsum(term, axis=0, dtype=np.uint64)
            sums -= np.repeat((sums - term)[first], sizes, axis=0)
            if goes_on:
                sums[:sizes[0]] += carried
            last, before, carried = conv[-1], int(place[-1]), sums[-1].copy()
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("part", "conv_id")], pa.array(place), _column(sums),
                 *[batch.column(c) for c in ("hash_1", "hash_2", "n_bytes")]], [c.split()[0] for c in LOCAL.split(", ")])

    local = staged.mapInArrow(add_up, LOCAL).checkpoint()
    # What the first conversation of each part has in the parts before it: one row a part.
    ends = local.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "place", "sums")).alias("last"))
    carry, conv, before, total = {}, None, 0, np.zeros(2, dtype=np.uint64)
    for row in sorted(ends.collect()):
        goes_on = row["first"] == conv
        if goes_on:
            carry[row["part"]] = (conv, before, total)
        own = np.frombuffer(bytes(row["last"]["sums"]), dtype=np.uint64)
        if goes_on and row["last"]["conv_id"] == conv:
            before, total = before + row["last"]["place"], total + own * _powers(np.array([before]))[0]
        else:
            conv, before, total = row["last"]["conv_id"], row["last"]["place"], own

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, part, place = (batch.column(c).to_numpy().copy() for c in ("conv_id", "part", "place"))
            sums = _pairs(batch.column("sums")).copy()
            for number in np.intersect1d(part, list(carry)).tolist():
                name, earlier, total = carry[number]
                own = (part == number) & (conv == name)
                sums[own] = total + sums[own] * _powers(np.array([earlier]))
                place[own] += earlier
            before = sums - _hashes(batch) * _powers(place)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("conv_id", "hash_1", "hash_2", "n_bytes")], pa.array(place), _column(sums),
                 _column(before)], ["conv_id", "hash_1", "hash_2", "n_bytes", "depth", "key", "parent"])

    return materialize(local.mapInArrow(
        shift, "conv_id long, hash_1 long, hash_2 long, n_bytes long, depth long, key binary, parent binary"), "placed-turns")


def find_nodes(placed: DataFrame) -> DataFrame:
    """Every node below the root: key, parent, depth, n_bytes (of its last text), n_convs and conv_id, its smallest member."""
    steps = F.array_sort(F.collect_list(F.struct("depth", "key", "parent", "n_bytes")))
    # At most BLOCK_TURNS turns are gathered in a block.
    blocks = placed.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("_block")).agg(steps.alias("_steps"))
    distinct = materialize(blocks.groupBy(
        F.element_at("_steps", 1)["parent"].alias("_start"), F.element_at("_steps", -1)["key"].alias("_end")).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("_steps").alias("_steps")), "turn-blocks")
    siblings = distinct.groupBy("_start").agg(F.count(F.lit(1)).alias("_siblings"))
    told = distinct.join(siblings, "_start").select("_siblings", "n_convs", "conv_id", F.explode("_steps").alias("_step"))
    nodes = told.select("_siblings", "_step.*", "n_convs", "conv_id")
    alone = nodes.filter("_siblings = 1").drop("_siblings")
    compared = nodes.filter("_siblings > 1").groupBy("depth", "key", "parent", "n_bytes").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return alone.unionByName(compared)


def sum_subtrees(nodes: DataFrame) -> DataFrame:
    """Per node (key, parent, leaf, saved) the sums of ``leaf`` and ``saved`` over its subtree: key, n_leaves, saved_tokens."""
    # Sums reach down fewer than 2^k levels after k steps, and ``up`` is the node 2^k levels above.
    state = nodes.select("key", F.col("parent").alias("up"), F.col("leaf").cast("long").alias("n_leaves"),
                         F.col("saved").alias("saved_tokens"))
    while True:
        state = materialize(state, "subtree-sums")
        below = state.filter(F.col("up").isNotNull())
        if below.isEmpty():
            return state.drop("up")
        more = below.groupBy(F.col("up").alias("key")).agg(
            F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved"))
        higher = below.select(F.col("key").alias("up"), F.col("up").alias("_higher"))
        state = state.join(more, "key", "left").join(higher, "up", "left").select(
            "key", F.col("_higher").alias("up"), (F.col("n_leaves") + F.coalesce("_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("_saved", F.lit(0))).alias("saved_tokens"))


def digest_ids(ended: DataFrame) -> DataFrame:
    """Per key the SHA-256 of its conv_ids in ascending order, comma-joined: key and ends_sha256.

    Such a digest must read the ids in order, so those of one key pass one task; it holds one batch at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            keys, ids = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
            first = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
            done = []
            for start, end in zip(first, [*first[1:], len(keys)]):
                if keys[start] != key:
                    if key is not None:
                        done.append((key, state.hexdigest()))
                    key, state = keys[start], hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids[start:end])).encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(
                (pa.binary(), pa.string()))], ["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    return ended.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        digest, "key binary, ends_sha256 string")


def trie_of(hashed: DataFrame, members: DataFrame) -> DataFrame:
    """The trie of the turns of ``hash_turns``; ``members`` holds every conv_id once, with or without turns.

    Per node: conv_id (its smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves (of its
    subtree), saved_tokens (bytes that sharing saves in its subtree) and ends_sha256 (of the conversations
    that end there).
    """
    placed = place_turns(hashed)
    root = members.agg(F.count("conv_id").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("key"), F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("n_bytes"), "n_convs", "conv_id")
    nodes = materialize(find_nodes(placed).unionByName(root), "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = materialize(nodes.join(children, "key", "left").fillna(0, ["n_children"]), "trie-children")
    sums = sum_subtrees(counted.select("key", "parent", (F.col("n_children") == 0).alias("leaf"),
                                       ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")))
    last = placed.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    ends = digest_ids(members.select("conv_id").join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("key", F.lit(ROOT)).alias("key")))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return counted.join(sums, "key").join(ends, "key", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def build_trie(turns: DataFrame) -> DataFrame:
    """The trie of conversations (conv_id, turn, role, text); see ``trie_of``."""
    hashed = hash_turns(turns)
    return trie_of(hashed, hashed.select("conv_id").distinct())

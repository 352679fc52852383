"""Near-duplicate vectors by sorted projections.

In each pass the vectors are ordered by a key of concatenated random hashes: the signs of random
projections. Vectors at a small angle share most signs and tend to stand close together, so each is
compared with a bounded window of those before it. Pairs whose cosine reaches the threshold are
links, and the links of all passes form components. A window ends where a task's range of keys
does; the other passes, ordered by other keys, cover such borders.

Learned embeddings often point roughly the same way, which would give them nearly equal signs. So
projections are taken from the label's mean direction. The more vectors a label has, and the closer
together they lie, the more of them stand between two similar ones: the number of passes follows
from both and from the share of similar pairs that is to be found (see ``passes_needed``).

A window can't show all links of a dense spot. So the links themselves are counted inside the
components, exactly, by multiplying blocks of vectors: only counts leave a task, never the pairs.
Equal vectors are handled as one with a number of copies.

Only vectors with equal, non-null labels and equal length are compared. Vectors that are null,
empty or zero, or that hold null or non-finite components, link with nothing and stand alone. Rows
that repeat an id are vectors of their own with the same id. Rows without an id are compared like all
others but never name a component, so one that only such rows form is null. An empty table gives an
empty result; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .storage import materialize, read_table

# Share of the pairs right at the threshold that some pass is to find; closer pairs are found more often.
RECALL = 0.999
LEAST_PASSES = 16
# Signs in a key; vectors that share them all are ordered by id.
KEY_BITS = 32
WINDOW = 64
BLOCK_VECTORS = 1024


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, scaled to length 1 in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """The comparable vectors, equal ones as one: label, vector, first (the smallest vec_id), copies and a number ``node``.

    Single precision is kept, as it takes half the room in the shuffles.
    """
    kind = vectors.schema["embedding"].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    found = vectors.filter(usable).groupBy(F.col("label").cast("string"), F.col("embedding").cast(kind).alias("vector")).agg(
        F.min("vec_id").cast("long").alias("first"), F.count(F.lit(1)).alias("copies"))
    # Written once, the numbers stay the same for all later steps.
    return materialize(found.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")


def mean_directions(distinct: DataFrame) -> DataFrame:
    """Per label and vector length: mean (of the vectors scaled to length 1) and size."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array([f"{n}:{label}" for n, label in zip(*(batch.column(c).to_pylist() for c in ("length", "label")))])
            for name in np.unique(names):
                own = batch.filter(pa.array(names == name))
                yield pa.RecordBatch.from_arrays(
                    [own.column("label")[:1], own.column("length")[:1], pa.array([len(own)], pa.int64()),
                     pa.array([_matrix(own.column("vector")).sum(axis=0)], pa.list_(pa.float64()))],
                    ["label", "length", "size", "total"])

    def combine(table: pa.Table) -> pa.Table:
        size = sum(table.column("size").to_pylist())
        total = np.array(table.column("total").to_pylist()).sum(axis=0)
        return pa.table({"label": table.column("label")[:1], "length": table.column("length")[:1],
                         "size": [size], "mean": pa.array([total / size], pa.list_(pa.float64()))})

    # One row per label and batch is left to combine.
    return distinct.select("label", F.size("vector").alias("length"), "vector").mapInArrow(
        add_up, "label string, length int, size long, total array<double>").groupBy("label", "length").applyInArrow(
        combine, "label string, length int, size long, mean array<double>")


def passes_needed(size: int, threshold: float, spread: float = 1.0, recall: float = RECALL, window: int = WINDOW) -> int:
    """Passes that find about ``recall`` of the pairs at ``threshold`` among ``size`` vectors.

    ``spread`` is one minus the mean cosine of any two of them: 1 for evenly spread vectors. Seen from
    their mean, a pair at the threshold has a wider angle the closer they all lie. A pass finds a
    pair if it shares the leading signs that leave about ``window`` vectors together. Each sign is
    shared with a probability of one minus the pair's angle over a half turn.
    """
    if size <= window:
        return LEAST_PASSES
    # Where most pairs are similar anyway, they need no finding one by one.
    cosine = max(0.5, 1 - (1 - threshold) / max(spread, 1e-9))
    found = (1 - math.acos(min(1.0, cosine)) / math.pi) ** math.log2(size / window)
    return LEAST_PASSES if found >= recall else max(
        LEAST_PASSES, math.ceil(math.log(1 - recall) / math.log(1 - found)))


def projection_keys(distinct: DataFrame, means: DataFrame, passes: int, seed: int = 7) -> DataFrame:
    """Each vector once a pass, with its key in that pass."""
    kind = distinct.schema["vector"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch.column("length"))
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                random = np.random.default_rng([seed, length])
                mean = own.column("mean").flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1)
                units = _matrix(own.column("vector")) - mean
                for number in range(passes):
                    signs = units @ random.standard_normal((length, KEY_BITS)) > 0
                    key = signs @ (1 << np.arange(KEY_BITS, dtype=np.int64)[::-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), number), pa.int64()), own.column("label"), own.column("length"),
                         pa.array(key), own.column("node"), own.column("vector")],
                        ["pass", "label", "length", "key", "node", "vector"])

    return distinct.withColumn("length", F.size("vector")).join(means.drop("size"), ["label", "length"]).select(
        "label", "length", "node", "vector", "mean").mapInArrow(
        keys, f"pass long, label string, length int, key long, node long, vector {kind}")


def window_links(keyed: DataFrame, threshold: float, window: int = WINDOW) -> DataFrame:
    """Edges (a, b) between vectors within ``window`` places of each other whose cosine reaches ``threshold``."""
    order = ["pass", "label", "length", "key", "node"]
    partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: dict = {}
        for batch in batches:
            groups = np.array([f"{p}:{n}:{label}" for p, n, label in zip(
                *(batch.column(c).to_pylist() for c in ("pass", "length", "label")))])
            ends = np.append(np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(groups)) if len(groups) else []
            start = 0
            for end in ends:
                own = batch.slice(start, end - start)
                name, start = groups[start], end
                nodes, units = own.column("node").to_numpy(), _matrix(own.column("vector"))
                if name in before:
                    nodes, units = np.append(before[name][0], nodes), np.vstack([before[name][1], units])
                before = {name: (nodes[-window:], units[-window:])}
                for step in range(1, min(window, len(nodes) - 1) + 1):
                    near = np.einsum("ij,ij->i", units[step:], units[:-step]) >= threshold
                    if near.any():
                        yield pa.RecordBatch.from_arrays([pa.array(nodes[step:][near]), pa.array(
                            nodes[:-step][near])], ["a", "b"])

    return keyed.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(
        compare, "a long, b long").distinct()


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Per node of ``members`` (component, size, node, copies, vector): how many vectors of the others link to it."""
    placed = members.withColumn("_blocks", F.ceil(F.col("size") / BLOCK_VECTORS)).withColumn(
        "_block", F.pmod(F.xxhash64("node"), F.col("_blocks")))
    every = F.sequence(F.lit(0), F.col("_blocks") - 1)
    columns = ["component", "node", "copies", "vector", "asks"]
    # Small components share cells; in a large one each block asks every block.
    packs = max(1, members.count() // BLOCK_VECTORS)
    small = placed.filter("_blocks = 1").withColumn("asks", F.lit(None).cast("boolean")).withColumn(
        "cell", F.pmod(F.xxhash64("component"), F.lit(packs)).cast("string"))
    large = placed.filter("_blocks > 1").withColumn("_other", F.explode(every))
    asking = large.withColumn("asks", F.lit(True)).withColumn("cell", F.concat_ws(":", "component", "_block", "_other"))
    asked = large.withColumn("asks", F.lit(False)).withColumn("cell", F.concat_ws(":", "component", "_other", "_block"))

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("component")
        component = table.column("component").to_numpy()
        ends = np.append(np.flatnonzero(component[1:] != component[:-1]) + 1, len(component))
        found, start = [], 0
        for end in ends:
            own = table.slice(start, end - start)
            start = end
            node, copies = own.column("node").to_numpy(), own.column("copies").to_numpy()
            units = _matrix(own.column("vector").combine_chunks())
            asks = np.array([a is not False for a in own.column("asks").to_pylist()])
            other = np.array([a is not True for a in own.column("asks").to_pylist()])
            near = units[asks] @ units[other].T >= threshold
            near &= node[asks][:, None] != node[other][None, :]
            found.append((node[asks], near @ copies[other]))
        return pa.table({"node": pa.array(np.concatenate([f[0] for f in found])),
                         "links": pa.array(np.concatenate([f[1] for f in found]), pa.int64())})

    cells = [df.select("cell", *columns) for df in (small, asking, asked)]
    return cells[0].union(cells[1]).union(cells[2]).groupBy("cell").applyInArrow(
        count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def similar_pairs(distinct: DataFrame, threshold: float, recall: float = RECALL, window: int = WINDOW) -> DataFrame:
    """Links (a, b) between the nodes of ``distinct`` that some pass finds: about ``recall`` of those at the threshold."""
    means = materialize(mean_directions(distinct), "mean-directions")
    # How long the mean direction is tells how close together the vectors lie. Rounded, few combinations are left.
    spread = F.ceil(20 * (1 - F.aggregate("mean", F.lit(0.0), lambda total, x: total + x * x))) / 20
    shapes = means.groupBy(spread.alias("spread")).agg(F.max("size").alias("size")).collect()
    passes = max([passes_needed(r["size"], threshold, r["spread"], recall, window) for r in shapes], default=LEAST_PASSES)
    return materialize(window_links(projection_keys(distinct, means, passes), threshold, window), "vector-links")


def find_near_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = RECALL,
                      window: int = WINDOW) -> DataFrame:
    """Per vector: vec_id, n_links, component_id (the smallest vec_id that links reach) and kept."""
    distinct = distinct_vectors(vectors)
    components = connected_components(similar_pairs(distinct, threshold, recall, window))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = materialize(distinct.join(components, "node").join(sizes, "component").select(
        "component", "size", "node", "first", "copies", F.col("vector").cast("array<double>")), "linked-vectors")
    lowest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = members.select("component", "node").join(lowest, "component").join(count_links(members, threshold), "node", "left")
    named = distinct.join(linked, "node", "left").select(
        "label", F.col("vector").alias("embedding"), F.coalesce("component_id", "first").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    asked = vectors.select("vec_id", F.col("label").cast("string"), F.col("embedding").cast(named.schema["embedding"].dataType))
    return asked.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", F.col("vec_id")).cast("long").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return find_near_vectors(read_table(spark, data_dir, "embeddings"))

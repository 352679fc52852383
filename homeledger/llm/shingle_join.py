"""Near-duplicate documents: an exact Jaccard join of shingle sets, split by size.

Two documents link when the Jaccard similarity of their sets of word runs reaches a threshold.
Whether any two sets may do so shows in keys that both of them emit:

* Small sets enumerate their subsets of each size that two similar sets must have in common. Two
  similar small sets share such a subset.
* Large sets would have too many. They enter inverted lists instead, under the contents of parts
  of the hash range. There is one part more than two similar sets can have differences, so at
  least one part has the same contents in both. Sets are dealt to levels by size, and each enters
  the lists of every level where a similar set may be.

The boundary between small and large lies where a set's subsets cost more than its entries in the
lists. Runs that a great share of all documents use are left out of the parts: differences can only
get fewer, so nothing is missed, and common lines don't fill the lists.

Sets that share a key, directly or through others, form a cluster. Documents that quote the same
passages can chain many groups of copies into one cluster. Such a large cluster is split again by
inverted lists of its sets' rarest runs, which similar sets must share and which quotes seldom reach.

Inside each cluster the sets themselves are compared, in blocks, and only a spanning forest of the links leaves a task. In a
large cluster everything is first compared with one block; after that only sets outside its largest
component still need comparing. So a group of any number of near copies is neither expanded into
pairs nor gathered in one task.

Sets are named by 64-bit digests, and documents with equal sets are handled as one. Null texts and
texts without words have empty sets and link with nothing. Rows that repeat an id are documents of
their own with the same id. Rows without an id are compared like all others; they never name a
group, so a group of such rows alone has a null component. An empty table gives an empty result;
extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .membership import may_be_among
from .shingles import mix, shingle_sets, text_slices
from .storage import materialize, read_table

# Cost of one entry in an inverted list, which must be scanned and verified, in enumerated subsets.
LIST_ENTRY_COST = 8
# Ratio of the sizes at which one level ends and begins.
LEVEL_RATIO = 1.5
# Runs in at least this share of all documents, and in this many, are left out of the parts.
COMMON_SHARE, COMMON_LEAST = 0.001, 50
# Bytes of text whose sets, or whose keys, are held and sorted together in a task.
SLICE_BYTES = 4 << 20
# Sets per block of a comparison.
BLOCK_SETS = 256


def _differences(percent: int, size: int) -> int:
    """Most elements by which two similar sets differ when the smaller has ``size`` elements."""
    return (100 - percent) * size // percent


def _subset_sizes(percent: int, size: int) -> range:
    """Sizes that the common part of a set of ``size`` elements and a similar set may have."""
    return range(-(-percent * size // 100), size + 1)


def small_limit(percent: int) -> int:
    """The largest size whose subsets cost no more than its entries in the inverted lists."""
    size = 1
    while True:
        subsets = sum(math.comb(size + 1, k) for k in _subset_sizes(percent, size + 1))
        if subsets > LIST_ENTRY_COST * (_differences(percent, size + 1) + 1):
            return size
        size += 1


def _levels(percent: int, size: int) -> list[tuple[int, int]]:
    """(level, largest size in it) of every level in which a set of ``size`` elements may have a similar one
    that isn't larger, or is its own level."""
    def end(level: int) -> int:
        return math.ceil(LEVEL_RATIO ** (level + 1)) - 1

    level = int(math.log(size, LEVEL_RATIO)) if size > 1 else 0
    while end(level) < size:
        level += 1
    while level and end(level - 1) >= size:
        level -= 1
    found = [(level, end(level))]
    while level and 100 * end(level - 1) >= percent * size:
        level -= 1
        found.append((level, end(level)))
    return found


def _subset_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """One row per set (a row of ``elements``, all of one size): keys of its subsets of the sizes two similar sets have in common."""
    size = elements.shape[1]
    stirred = mix(elements)
    total = stirred.sum(axis=1, dtype=np.uint64)[:, None]
    keys = []
    for k in _subset_sizes(percent, size):
        left_out = np.array(list(combinations(range(size), size - k)), dtype=np.int64).reshape(math.comb(size, k), size - k)
        lost = np.zeros((len(elements), len(left_out)), dtype=np.uint64)
        for column in left_out.T:
            lost += stirred[:, column]
        keys.append(mix(total - lost + np.uint64(k)))
    return np.concatenate(keys, axis=1)


def _part_keys(elements: np.ndarray, sizes: np.ndarray, parts: np.ndarray, spare: np.ndarray,
               tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the contents of each set's ``parts`` of the hash range, and the number of each key's set."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    part = ((elements >> np.uint64(32)) * parts[owner]) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (part[1:] != part[:-1]))[:len(part)])
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    if len(first):
        stirred = mix(elements ^ np.uint64(0x5BD1E995))
        keys.append(mix(np.add.reduceat(stirred, first) + mix(part[first] + tags[owner[first]])))
        owners.append(owner[first])
    filled = np.bincount(owner[first], minlength=len(sizes))
    ends = np.cumsum(filled)
    for i in np.flatnonzero(parts.astype(np.int64) - filled > spare):
        # So many parts are empty that the equal ones may all be: emptiness is a content too.
        empty = np.setdiff1d(np.arange(parts[i], dtype=np.uint64), part[first[ends[i] - filled[i]:ends[i]]])
        keys.append(mix(mix(empty + tags[i]) ^ np.uint64(0xE1)))
        owners.append(np.full(len(empty), i))
    return np.concatenate(keys), np.concatenate(owners)


def set_keys(elements: np.ndarray, sizes: np.ndarray, common: np.ndarray, percent: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of many sets and the number of each key's set; two similar, different sets have a key in common.

    ``elements`` holds the sets' sorted hashes one set after the other, ``sizes`` how many each has. All sets are
    worked on together, as most have few elements.
    """
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    starts = np.cumsum(sizes) - sizes
    for size in range(1, limit + 1):
        if _differences(percent, size):
            own = np.flatnonzero(sizes == size)
            for few in np.array_split(own, -(-len(own) // 1024)) if len(own) else ():
                found = _subset_keys(elements[starts[few][:, None] + np.arange(size)], percent)
                keys.append(found.ravel())
                owners.append(np.repeat(few, found.shape[1]))
    levels = {n: _levels(percent, n) for n in np.unique(sizes).tolist()
              if 100 * n >= percent * (limit + 1) and _differences(percent, n)}
    owner = np.repeat(np.arange(len(sizes)), sizes)
    if len(common):
        rare = common[np.minimum(np.searchsorted(common, elements), len(common) - 1)] != elements
        elements, owner = elements[rare], owner[rare]
    left = np.bincount(owner, minlength=len(sizes))
    for step in range(max(map(len, levels.values()), default=0)):
        at = {n: found[step] for n, found in levels.items() if len(found) > step}
        # A few parts to spare, as some parts of any set are empty.
        differences = {n: _differences(percent, largest) for n, (_, largest) in at.items()}
        own = np.flatnonzero(np.isin(sizes, list(at)))
        taken = np.zeros(len(sizes), dtype=bool)
        taken[own] = True
        differ = np.array([differences[n] for n in sizes[own].tolist()], dtype=np.int64)
        spare = 2 + differ // 16
        tags = np.array([at[n][0] << 32 for n in sizes[own].tolist()], dtype=np.uint64)
        found, whose = _part_keys(elements[taken[owner]], left[own], (differ + 1 + spare).astype(np.uint64), spare, tags)
        keys.append(found)
        owners.append(own[whose])
    return np.concatenate(keys), np.concatenate(owners)


def set_ids(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit digests of the sets that stand one after the other in ``elements``, as signed numbers."""
    sums = np.zeros(len(sizes), dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        sums[filled] = np.add.reduceat(mix(elements ^ np.uint64(0xA5A5)), (np.cumsum(sizes) - sizes)[filled])
    return mix(sums + sizes.astype(np.uint64)).view(np.int64)


def _flat_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of all texts, one after the other, and their sizes."""
    sets = list(shingle_sets(column, words))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.array([len(s) for s in sets], dtype=np.int64)


def _group_pairs(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries by key; returns the order, each key's first place, and each entry's smallest id of its key."""
    order = np.lexsort((ids, keys))
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    lowest = np.repeat(ids[order][first], np.diff(np.append(first, len(keys))))
    return order, first, lowest


def profile_sets(docs: DataFrame, words: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, n_shingles, set_id) of every document, and (shingle, n) counted where it repeats."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            runs, sizes = _flat_sets(batch.column("text"), words)
            names = set_ids(runs, sizes)
            runs.sort()
            # A sorted run that equals the one ``least`` - 1 places on is there so many times.
            least = max(2, math.ceil(COMMON_SHARE * len(sizes)))
            met = np.unique(runs[:1 - least][runs[:1 - least] == runs[least - 1:]])
            n = np.searchsorted(runs, met, side="right") - np.searchsorted(runs, met)
            yield pa.RecordBatch.from_arrays([
                pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([sizes], pa.list_(pa.int64())),
                pa.array([names], pa.list_(pa.int64())),
                pa.array([met.view(np.int64)], pa.list_(pa.int64())),
                pa.array([n.astype(np.int64)], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "shingle", "n"])

    profiles = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        profile, ", ".join(f"{c} array<long>" for c in ("doc_id", "n_shingles", "set_id", "shingle", "n"))), "set-profiles")

    def rows(*columns: str) -> DataFrame:
        return profiles.select(F.explode(F.arrays_zip(*columns)).alias("_row")).select("_row.*")

    return rows("doc_id", "n_shingles", "set_id"), rows("shingle", "n")


def candidate_edges(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Edges (a, b) between set ids that connect all sets sharing a key."""
    limit = small_limit(percent)
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            elements, sizes = _flat_sets(batch.column("text"), words)
            names = set_ids(elements, sizes)
            once = np.zeros(len(sizes), dtype=bool)
            once[np.unique(names, return_index=True)[1]] = True
            once &= sizes > 0
            keys, owners = set_keys(elements[np.repeat(once, sizes)], sizes[once], common, percent, limit)
            if not len(keys):
                continue
            ids = names[once][owners]
            # One entry a key leaves the batch; the others are tied to it under a key of its own.
            order, first, lowest = _group_pairs(keys, ids)
            tied = np.unique(np.stack([lowest, ids[order]]), axis=1)
            tied = tied[:, tied[0] != tied[1]]
            centres = np.unique(tied[0])
            tie_key = lambda x: mix(x.view(np.uint64) ^ np.uint64(0x71E))
            keys = np.concatenate([keys[order][first], tie_key(tied[0]), tie_key(centres)])
            ids = np.concatenate([ids[order][first], tied[1], centres])
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            keys, ids = keys[order], ids[order]
            full = np.flatnonzero(np.diff(ends))
            yield pa.RecordBatch.from_arrays([
                pa.array(full, pa.int64()),
                pa.array([keys[ends[b]:ends[b + 1]].tobytes() for b in full], pa.binary()),
                pa.array([ids[ends[b]:ends[b + 1]].tobytes() for b in full], pa.binary())], ["bucket", "keys", "ids"])

    def meet(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), dtype=np.uint64)
        ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), dtype=np.int64)
        order, _, lowest = _group_pairs(keys, ids)
        pairs = np.stack([ids[order], lowest])
        pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
        return pa.table({"a": pa.array(pairs[0], pa.int64()), "b": pa.array(pairs[1], pa.int64())})

    return docs.select("text").mapInArrow(emit, "bucket long, keys binary, ids binary").groupBy("bucket").applyInArrow(
        meet, "a long, b long")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the common parts of all pairs of sets."""
    elements, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    width = max(1, (1 << 22) // len(sets))
    if len(elements) <= width:
        held = np.zeros((len(sets), len(elements)), dtype=np.float32)
        held[row, column] = 1
        return held @ held.T
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, len(elements), width):
        lo, hi = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[row[lo:hi], column[lo:hi] - start] = 1
        total += held @ held.T
    return total


def _forest(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect exactly the sets which links connect: each set with its component's first."""
    common = _overlaps(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    linked = 100.0 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label[None, :], len(sets)).min(axis=1)
        lower = np.minimum(lower, label)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    moved = label != np.arange(len(sets))
    return ids[moved], ids[label[moved]]


def _compare(cells: DataFrame, percent: int) -> DataFrame:
    """Forest edges (a, b) of the links inside each cluster of each cell (cell, cluster, set_id, elements)."""

    def compare(table: pa.Table) -> pa.Table:
        cluster = table.column("cluster").to_numpy()
        ids, blobs = table.column("set_id").to_numpy(), table.column("elements")
        order = np.argsort(cluster, kind="stable")
        first = np.append(np.flatnonzero(np.append(True, np.diff(cluster[order]) != 0)), len(order))
        found = [(np.zeros(0, np.int64),) * 2]
        for lo, hi in zip(first[:-1], first[1:]):
            own = order[lo:hi]
            _, once = np.unique(ids[own], return_index=True)
            own = own[once]
            if len(own) > 1:
                sets = [np.frombuffer(blobs[int(i)].as_buffer(), dtype=np.uint64) for i in own]
                found.append(_forest(ids[own], sets, percent))
        return pa.table({c: pa.array(np.concatenate([f[k] for f in found]), pa.int64()) for k, c in enumerate("ab")})

    return cells.groupBy("cell").applyInArrow(compare, "a long, b long")


def split_large(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` (cluster, size, set_id, elements) with their large clusters split; sets left alone there are gone.

    With runs ordered by their use in the cluster, rarest first, two similar sets have one in common
    among the first of each: as many as may be missing from the other, and one more.
    """
    large = sets.filter(F.col("size") > BLOCK_SETS)

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_SETS):
                own = batch.slice(start, BLOCK_SETS)
                held = [np.frombuffer(x.as_buffer(), dtype=np.int64) for x in own.column("elements")]
                n = np.array([len(x) for x in held], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own.column(c).to_numpy(), n)) for c in ("cluster", "set_id")]
                    + [pa.array(np.repeat(n, n)), pa.array(np.concatenate(held))], ["cluster", "set_id", "n", "run"])

    runs = large.select("cluster", "set_id", "elements").mapInArrow(
        list_runs, "cluster long, set_id long, n long, run long")
    # A run that no other set has takes up a place among a set's first, but leads nowhere.
    uses = runs.groupBy("cluster", "run").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1")
    held = runs.join(uses, ["cluster", "run"]).groupBy("cluster", "set_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("uses", "run"))).alias("_held"))
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    places = (first - F.col("n") + F.size("_held")).cast("int")
    lists = materialize(held.filter(places > 0).select(
        "cluster", "set_id", F.explode(F.slice("_held", F.lit(1), places)).alias("_run")).select(
        "cluster", "set_id", "_run.run"), "rare-runs")
    lowest = lists.groupBy("cluster", "run").agg(F.min("set_id").alias("b"))
    parts = connected_components(lists.join(lowest, ["cluster", "run"]).select(F.col("set_id").alias("a"), "b"))
    sizes = parts.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    named = materialize(parts.join(sizes, "component").select(
        F.col("component").alias("cluster"), "size", F.col("node").alias("set_id")), "split-clusters")
    return sets.filter(F.col("size") <= BLOCK_SETS).unionByName(
        large.select("set_id", "elements").join(named, "set_id").select(*sets.columns))


def _linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the sets (cluster, size, set_id, elements) that links connect."""
    blocks = F.ceil(F.col("size") / BLOCK_SETS)
    placed = sets.withColumn("_blocks", blocks).withColumn("_block", F.pmod(F.xxhash64("set_id"), F.col("_blocks")))
    total = sets.count()
    small = placed.filter("_blocks = 1").withColumn("cell", F.concat_ws(
        ":", F.pmod(F.xxhash64("cluster"), F.lit(max(1, total // BLOCK_SETS)))))
    large = placed.filter("_blocks > 1")
    # The first block goes to every other one's cell.
    cells = F.when(F.col("_block") == 0, F.sequence(F.lit(1), F.col("_blocks") - 1)).otherwise(F.array("_block"))
    spread = large.withColumn("_cell", F.explode(cells)).withColumn("cell", F.concat_ws(":", "cluster", "_cell"))
    columns = ["cell", "cluster", "set_id", "elements"]
    edges = materialize(_compare(small.select(columns).union(spread.select(columns)), percent), "set-links")
    linked = connected_components(edges)
    labels = materialize(large.select("cluster", "set_id").join(
        linked, F.col("set_id") == F.col("node"), "left").select(
        "cluster", "set_id", F.coalesce("component", "set_id").alias("component")), "large-clusters")
    parts = labels.groupBy("cluster", "component").count()
    main = parts.groupBy("cluster").agg(F.max(F.struct("count", "component")).alias("_main"), F.sum("count").alias("_all"))
    outside = materialize(labels.join(main, "cluster").filter(F.col("component") != F.col("_main.component")).select(
        "cluster", "set_id", F.ceil((F.col("_all") - F.col("_main.count")) / BLOCK_SETS).alias("_others")), "outside-sets")
    if outside.isEmpty():
        return linked
    # Every remaining pair has a set outside the largest component: those meet all blocks.
    queries = outside.withColumn("_row", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("_others")))
    rows = queries.select("cluster", "_others").distinct()
    left = large.join(queries.select("set_id", "_row"), "set_id").withColumn(
        "_at", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).withColumn(
        "cell", F.concat_ws(":", "cluster", "_row", "_at"))
    right = large.join(rows, "cluster").withColumn("_row", F.explode(F.sequence(F.lit(0), F.col("_others") - 1))).withColumn(
        "cell", F.concat_ws(":", "cluster", "_row", "_block"))
    more = _compare(left.select(columns).union(right.select(columns)), percent)
    return connected_components(edges.union(more))


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    Documents link when their sets of runs of ``words`` words have a Jaccard similarity of at least
    ``percent`` hundredths.
    """
    profiles, repeated = profile_sets(docs, words)
    least = max(COMMON_LEAST, COMMON_SHARE * profiles.count())
    # At most the mean set size over COMMON_SHARE runs: a few megabytes whatever the corpus.
    common = np.sort(np.array([r[0] for r in repeated.groupBy("shingle").agg(F.sum("n").alias("n")).filter(
        F.col("n") >= least).select("shingle").collect()], dtype=np.int64).view(np.uint64))
    clusters = connected_components(candidate_edges(docs, words, percent, common))
    # The first id is null where only rows without an id have the set.
    stands = profiles.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("_first"))
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    wanted = materialize(clusters.join(sizes, "component").join(stands, F.col("node") == F.col("set_id")).select(
        F.col("_first").alias("_doc"), F.col("component").alias("cluster"), "size", "set_id"), "clustered-sets")

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            elements, sizes = _flat_sets(batch.column("text"), words)
            names = [name if size else None for name, size in zip(set_ids(elements, sizes).tolist(), sizes.tolist())]
            sets = np.split(elements, np.cumsum(sizes)[:-1])
            # Another text with the same doc_id isn't the set that was asked for.
            own = pa.array([name is not None and asked in (None, name)
                            for asked, name in zip(batch.column("set_id").to_pylist(), names)], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("cluster", "size")], pa.array(names, pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["cluster", "size", "set_id", "elements"]).filter(own)

    def sets_of(texts: DataFrame) -> DataFrame:
        return texts.select("cluster", "size", "set_id", "text").mapInArrow(
            collect_sets, "cluster long, size long, set_id long, elements binary")

    # Most documents are in no cluster: they are left out before the texts are shuffled.
    likely = docs.filter(may_be_among(wanted.select("_doc").dropna(), F.col("doc_id")))
    found = sets_of(likely.select(F.col("doc_id").alias("_id"), "text").join(wanted, F.col("_id") == F.col("_doc")))
    # Texts without an id can only be told by their sets.
    unnamed = sets_of(docs.filter(F.col("doc_id").isNull()).select(
        "text", *[F.lit(None).cast("long").alias(c) for c in ("cluster", "size", "set_id")])).select("set_id", "elements")
    asked = wanted.filter(F.col("_doc").isNull()).select("cluster", "size", "set_id")
    sets = materialize(found.unionByName(
        unnamed.join(asked, "set_id").dropDuplicates(["set_id"])), "sets")
    linked = _linked_sets(split_large(sets, percent), percent)
    named = stands.join(linked, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "_first", F.coalesce("component", "set_id").alias("component"))
    lowest = named.groupBy("component").agg(F.min("_first").alias("component_id"))
    return profiles.join(named.join(lowest, "component").select("set_id", "component_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")).alias("component_id"))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their group of similar documents, and those without an id."""
    dropped = materialize(join_similar(docs, words, percent).filter(
        F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "similar-documents")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def shingle_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: runs of four words, similarity 0.85."""
    return join_similar(read_table(spark, data_dir, "documents"), words=4, percent=85)

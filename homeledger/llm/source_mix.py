"""Mixing document sources to target weights.

Sizes (words) are summed per source. A source's target is its weighted share of the mix; no
source is repeated more than ``max_repeats`` times, and what a capped source can't fill goes to
the others by weight. A document then appears ``floor(rate)`` times, where the rate is target
over size of its source, plus once more with the fraction's probability, drawn from a hash of its
id: every rerun makes the same mix. Only one row per source is ever shuffled.

Null or blank texts have size 0. A null source is a source of its own, the last in order. Rows
that repeat an id are drawn alike. An empty table gives an empty mix. Extra columns are ignored
by ``plan_mix`` and kept by ``emit_mix``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.numbering import global_positions
from .storage import materialize, read_table
from .words import split_words

COPIES = "_mix_copies"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.size(split_words(text)).cast("long")


def _source_key(source: Column) -> Column:
    """The source as a join key that a null also matches."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_rates(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5,
                 max_repeats: int = 2) -> DataFrame:
    """Per source: ``_key``, ``source_size``, ``target`` and ``rate`` (copies per document).

    ``weights`` go to the sources in code-point order, repeating; ``share`` is the size of the
    whole mix as a multiple of all documents' size.
    """
    sizes = docs.select("source", word_count(F.col("text")).alias("_size")).groupBy("source").agg(
        F.sum("_size").alias("source_size"))
    placed = global_positions(sizes, [F.asc_nulls_last("source")], "_place")
    cycle = F.array(*[F.lit(int(w)) for w in weights])
    sources = materialize(placed.select(
        _source_key(F.col("source")).alias("_key"), "source_size",
        F.element_at(cycle, (F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1).cast("int")).alias("_weight"),
        (F.col("source_size") * max_repeats).alias("_cap")), "mix-sources")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # Raise the common level until no source below its cap would have to pass it. Each step is one
    # small aggregate, and caps more sources than the one before.
    level, capped_before = 0.0, -1
    while True:
        capped = F.col("_cap") <= F.lit(level) * F.col("_weight")
        row = sources.agg(F.count_if(capped), F.sum(F.when(capped, F.col("_cap"))),
                          F.sum(F.when(~capped, F.col("_weight")))).first()
        if row[0] == capped_before or not row[2]:
            break
        capped_before, level = row[0], (budget - (row[1] or 0)) / row[2]
    target = (F.col("_cap").cast("double") if not row[2]
              else F.least(F.col("_cap").cast("double"), F.lit(level) * F.col("_weight")))
    return sources.select("_key", "source_size", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))


def _copies(rate: Column, doc_id: Column, seed: int) -> Column:
    """Whole part of the rate, plus one copy where the id's hash falls below the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def plan_mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5,
             max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """Per document: doc_id, size, source_size, target, and taken: the words the mix takes of it."""
    rates = source_rates(docs, weights, share, max_repeats)
    sized = docs.select("doc_id", word_count(F.col("text")).alias("size"), _source_key(F.col("source")).alias("_key"))
    return sized.join(rates, "_key").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * _copies(F.col("rate"), F.col("doc_id"), seed)).alias("taken"))


def emit_mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5,
             max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its own columns."""
    rates = source_rates(docs, weights, share, max_repeats).select("_key", F.col("rate").alias("_mix_rate"))
    keyed = docs.withColumn("_mix_key", _source_key(F.col("source")))
    drawn = keyed.join(rates, keyed["_mix_key"] == rates["_key"]).withColumn(
        COPIES, _copies(F.col("_mix_rate"), F.col("doc_id"), seed)).filter(F.col(COPIES) > 0)
    return drawn.withColumn(COPIES, F.explode(F.array_repeat(F.lit(0), F.col(COPIES).cast("int")))).select(
        *[F.col(c) for c in docs.columns])


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    return plan_mix(read_table(spark, data_dir, "documents"))

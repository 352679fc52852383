"""From raw documents to a tokenized training corpus, one stage after another.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last return the
columns of ``documents``. Between stages the documents are written to shared storage and read
again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeledger.llm import byte_pair, compression_quality, exact_dedup, shingle_join, source_mix
from homeledger.llm.storage import materialize, read_table


def reject_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return compression_quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return shingle_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until their sources have their target weights."""
    return source_mix.emit_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return byte_pair.encode(docs, byte_pair.read_ranks())


STAGES = [
    ("quality", reject_poor_texts),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, data_dir)
        if number < len(STAGES):
            docs = materialize(docs, name)
    return docs

"""Searching the free text of inspection notes through a stored word index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from ..session import job_folder
from ..sources.store import publish, published
from ..sources.tables import open_tables

SEARCHES = ("mold basement", "roof repair", "electrical panel outdated", "fenêtres à changer")


def note_words(text: Column) -> Column:
    """The words of a text: runs of letters and digits in lower case, accents kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), 1)


def write_note_index(inspections: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the index of all notes to ``folder``, or return the one that is there.

    ``postings`` has a row per word and note, sorted by word over files of even size: a search reads
    only the row groups that hold its words, and a word that every note has is spread over several
    files.  ``words`` counts the notes of each word, ``totals`` the notes and their words.
    """
    spark = inspections.sparkSession
    if (done := published(spark, folder)) is not None:
        return done
    notes = inspections.where(F.col("feedback").isNotNull()).select(
        "inspection_id", "property_id", note_words(F.col("feedback")).alias("_words"))
    totals = notes.agg(F.count(F.lit(1)).alias("notes"), F.coalesce(F.sum(F.size("_words")), F.lit(0)).alias("words"))
    # A note's words are counted inside its row; nothing is shuffled before the sort.
    uses = F.transform(F.array_distinct("_words"), lambda w: F.struct(
        w.alias("word"), F.size(F.filter("_words", lambda x: x == w)).alias("uses")))
    postings = notes.select("inspection_id", "property_id", F.size("_words").alias("length"), F.inline(uses))
    return publish(spark, folder, {
        "postings": postings.repartitionByRange("word", "inspection_id").sortWithinPartitions("word", "inspection_id"),
        "words": postings.groupBy("word").agg(F.count(F.lit(1)).alias("notes")).repartitionByRange("word"),
        "totals": totals})


def search_notes(index: dict[str, DataFrame], searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best notes of each search by BM25, best first; ties go to the smallest inspection_id.

    Case, punctuation, word order and repeated words of a search don't matter.  A search without a
    word that any note has gives no row.
    """
    spark = index["postings"].sparkSession
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select(
        "search", F.explode(F.array_distinct(note_words(F.col("search")))).alias("word"))
    # The words of the searches given, as literals: they are pushed down to the scans.
    wanted = F.col("word").isin([r[0] for r in asked.select("word").distinct().collect()])
    totals = index["totals"].select(F.col("notes").alias("_all"), F.try_divide("words", "notes").alias("_mean"))
    count, all_notes = F.col("notes"), F.col("_all")
    rarity = asked.join(index["words"].where(wanted), "word").join(F.broadcast(totals)).select(
        "search", "word", "_mean", F.log(1 + (all_notes - count + 0.5) / (count + 0.5)).alias("_rarity"))
    part = F.col("_rarity") * 2.2 * F.col("uses") / (F.col("uses") + 0.3 + 0.9 * F.col("length") / F.col("_mean"))
    scored = index["postings"].where(wanted).join(F.broadcast(rarity), "word").groupBy("search", "inspection_id").agg(
        F.first("property_id").alias("property_id"), F.round(F.sum(part), 6).alias("score"))
    return top_k_per_group(scored, ["search"], [F.desc("score"), F.asc("inspection_id")], k, "rank").select(
        "search", "rank", "inspection_id", "property_id", "score")


INSPECTION_NOTE_SEARCH_SQL = r"""
WITH notes AS (
  SELECT inspection_id, property_id, regexp_extract_all(lower(feedback), '[\p{L}\p{Nd}]+') AS w
  FROM inspections WHERE feedback IS NOT NULL
), t AS (SELECT count(*) AS n, avg(len(w)) AS mean FROM notes),
asked AS (
  SELECT DISTINCT search, unnest(string_split(search, ' ')) AS word
  FROM (VALUES ('mold basement'), ('roof repair'), ('electrical panel outdated'), ('fenêtres à changer')) s(search)
), df AS (SELECT word, (SELECT count(*) FROM notes WHERE list_contains(w, word)) AS df FROM (SELECT DISTINCT word FROM asked)),
hits AS (
  SELECT search, inspection_id, property_id, len(w) AS size, len(list_filter(w, lambda x: x = word)) AS f, df
  FROM asked JOIN df USING (word) JOIN notes ON list_contains(w, word)
), scored AS (
  SELECT search, inspection_id, property_id,
         round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * size / mean)), 6) AS score
  FROM hits, t GROUP BY ALL
)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, inspection_id) AS INTEGER) AS rank,
       inspection_id, property_id, score
FROM scored QUALIFY rank <= 10
"""


def inspection_note_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "inspection_note_search", data_dir)
    return search_notes(write_note_index(open_tables(spark, data_dir)["inspections"], folder), SEARCHES)

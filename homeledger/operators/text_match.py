"""Finding which names occur inside which texts, without comparing every pair.

Neighborhood names are matched against addresses ignoring case, either as
plain text or as a LIKE pattern ('%' any run, '_' any one character).  A
nested-loop join would compare every address with every name.  Instead each
name is reduced to one short key that any match must contain: the rarest
``GRAM``-character piece of its longest wildcard-free segment (or the whole
segment when shorter).  Texts are split into their distinct pieces of the key
lengths in use, joined to the keys by equality, and only those candidates are
confirmed with the full test.  Names with no literal character (empty, or only
wildcards) match every text long enough and are handled apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import staged
from .ranking import first_per_group

GRAM = 4
SMALL_KEYS = 8 << 20  # Keys of up to so many bytes are sent to every task.
ROW_BYTES = 32


def _prepared_patterns(patterns: DataFrame, pid: str, pat: str, wildcards: bool) -> DataFrame:
    p = patterns.where(F.col(pat).isNotNull()).select(F.col(pid).alias("_pid"), F.lower(F.col(pat)).alias("_p"))
    segs = F.split(F.col("_p"), "[%_]", -1) if wildcards else F.array(F.col("_p"))
    longest = F.array_sort(segs, lambda a, b: F.length(b) - F.length(a))[0]
    under = F.length("_p") - F.length(F.regexp_replace("_p", "_", "")) if wildcards else F.lit(0)
    return p.withColumn("_seg", longest).withColumn("_len", F.length("_seg")).withColumn("_under", under)


def _pattern_keys(p: DataFrame) -> DataFrame:
    """One equality key per distinct pattern: its rarest GRAM-piece, or its whole short segment."""
    distinct = p.select("_p", "_seg", "_len").distinct()
    long_ = distinct.where(F.col("_len") >= GRAM)
    pieces = long_.select("_p", F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.col("_len") - GRAM + 1), lambda i: F.substring(F.col("_seg"), i, GRAM)
    ))).alias("_key"))
    freq = pieces.groupBy("_key").agg(F.count(F.lit(1)).alias("_f"))
    ranked = pieces.join(freq, "_key")
    chosen = first_per_group(ranked, ["_p"], [F.col("_f"), F.col("_key")], ["_key"])
    short = distinct.where((F.col("_len") > 0) & (F.col("_len") < GRAM)).select("_p", F.col("_seg").alias("_key"))
    keyed = chosen.select("_p", "_key").unionByName(short).withColumn("_klen", F.length("_key"))
    return keyed.join(distinct.select("_p", "_seg"), "_p")


def _pieces(lengths: list[int]) -> Column:
    """Every piece of the text ``_t`` in the key lengths in use; a piece that occurs twice comes twice."""
    return F.explode(F.concat(*[F.regexp_extract_all("_t", F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in lengths]))


def _confirm(wildcards: bool):
    """The full test on a candidate; names without a wildcard use a plain substring test."""
    plain = F.contains(F.col("_t"), F.col("_p"))
    if wildcards:
        wild = F.col("_p").contains("%") | F.col("_p").contains("_")
        # A backslash in a name stands for itself, so it is doubled for LIKE.
        literal = F.replace(F.col("_p"), F.lit("\\"), F.lit("\\\\"))
        like = F.like(F.col("_t"), F.concat(F.lit("%"), literal, F.lit("%")))
        # Patterns are compiled row by row, so only for texts that hold the name's longest literal part.
        return F.when(~wild, plain).when(F.contains(F.col("_t"), F.col("_seg")), like).otherwise(False)
    return plain


def _keyed_matches(t: DataFrame, p: DataFrame, wildcards: bool) -> DataFrame:
    """(_tid, _p) for patterns with at least one literal character; a pair may come more than once."""
    keys = staged(_pattern_keys(p), "pattern-keys")
    sizes = keys.groupBy("_klen").agg(F.sum(2 * F.octet_length("_p") + F.octet_length("_key") + ROW_BYTES).alias("_size")).collect()
    lengths = sorted({GRAM} | {r["_klen"] for r in sizes})
    keys = keys.drop("_klen")
    key = _pieces(lengths).alias("_key")
    if sum(r["_size"] for r in sizes) <= SMALL_KEYS:
        # Few keys go to the texts: a candidate is confirmed where its text lies, and only matches move.
        return t.select("_tid", "_t", key).join(F.broadcast(keys), "_key").where(
            _confirm(wildcards)).select("_tid", "_p")
    # Many keys: pieces move with the text's id alone, and candidates (a few per text) fetch the text back.
    cands = t.select("_tid", key).distinct().join(keys, "_key").select("_tid", "_p", "_seg").distinct()
    return cands.join(t, "_tid").where(_confirm(wildcards)).select("_tid", "_p")


def _texts(texts: DataFrame, tid: str, text: str) -> DataFrame:
    return texts.where(F.col(text).isNotNull()).select(F.col(tid).alias("_tid"), F.lower(F.col(text)).alias("_t"))


def min_matching_id(texts: DataFrame, tid: str, text: str, patterns: DataFrame, pid: str, pat: str,
                    wildcards: bool = True) -> DataFrame:
    """For each text with a match, the smallest id of a pattern found in it: (tid, match_id)."""
    t = _texts(texts, tid, text)
    p = _prepared_patterns(patterns, pid, pat, wildcards)
    per_pattern = p.groupBy("_p").agg(F.min("_pid").alias("_pid"))
    keyed = _keyed_matches(t, p, wildcards).join(per_pattern, "_p")
    # Patterns without a literal character: only the smallest id per required length matters.
    universal = p.where(F.col("_len") == 0).groupBy("_under").agg(F.min("_pid").alias("_pid"))
    loose = t.join(F.broadcast(universal), F.length("_t") >= F.col("_under")).select("_tid", "_pid")
    both = keyed.select("_tid", "_pid").unionByName(loose)
    return both.groupBy("_tid").agg(F.min("_pid").alias("match_id")).withColumnRenamed("_tid", tid)


def matching_pairs(texts: DataFrame, tid: str, text: str, patterns: DataFrame, pid: str, pat: str,
                   wildcards: bool = False) -> DataFrame:
    """Every (text id, pattern id) pair where the pattern occurs in the text: (tid, match_id)."""
    t = _texts(texts, tid, text)
    p = _prepared_patterns(patterns, pid, pat, wildcards)
    keyed = _keyed_matches(t, p, wildcards).distinct().join(p.select("_p", "_pid"), "_p").select("_tid", "_pid")
    universal = p.where(F.col("_len") == 0).select("_pid", "_under")
    loose = t.join(universal, F.length("_t") >= F.col("_under")).select("_tid", "_pid")
    return keyed.unionByName(loose).select(F.col("_tid").alias(tid), F.col("_pid").alias("match_id"))

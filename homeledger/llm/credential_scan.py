r"""Finding credentials, alone or in complementary parts.

Three kinds are reported wherever they stand: values assigned to a secret's name, cloud access
identifiers, and long hexadecimal strings.

Other strings are credentials only in company. A bare random-looking token, a login name or a
service address says little; a token near an identifier or an address is a usable credential set.
These weak candidates are linked by an interval join on the gap between them, from one's end to the
other's start. Positions are cut into bins, every part stands in all bins that it covers, and each
candidate meets its own and the neighbouring bins of the same document. A bin keeps only the first
start and the last end of each sort, which is all that the distance test needs, so a document with
any number of parts never forms pairs.

Positions count code points, ends are exclusive. A null text is empty and has no spans. Parts are linked
within texts, not ids: rows without an id or with a repeated one have the results of their own texts. An
empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import materialize, read_table
from .words import text_keys

# kind: pattern, group whose length counts, least length. The order breaks ties between spans.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Weak parts: a token of mixed upper case, lower case and digits; a named login; a service address.
WEAK = {
    "token": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])"
              r"[A-Za-z0-9+/_-]{20,}", 0, 20),
    "login": (r"""(?i)(?<![a-z])(?:user(?:name)?|login|client_id|account)["']?\x20*[:=]\x20*["']?[a-z0-9_.@-]{3,}""", 0, 0),
    "endpoint": (r"(?i)(?:https?|s3|jdbc:[a-z]+|mongodb|redis|amqp)://[a-z0-9.-]+[^\s\"'<>]*", 0, 0),
}
KINDS = [*STRONG, *WEAK]
# What each kind contributes to a credential set, and what must be near a weak kind to report it.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret",
         "token": "secret", "login": "identifier", "endpoint": "endpoint"}
SPAN = "struct<start:int,kind:int,end:int>"
TEXT = ["_key_1", "_key_2"]


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Sorted spans of a pattern's matches. A match starts where the pieces and matches before it end."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
                         F.transform(matches, F.char_length).alias("length"),
                         F.transform(measured, F.char_length).alias("measured"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = (state["at"] + part["gap"]).cast("int")
        end = (start + F.coalesce(part["length"], F.lit(0))).cast("int")
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["measured"] >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, empty, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_parts(docs: DataFrame) -> DataFrame:
    """doc_id, the key of its text, and the spans of every kind, strong (``strong``) and weak (``weak``)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    each = docs.select("doc_id", *text_keys(), *[_spans(text, k, *rule).alias(k) for k, rule in (STRONG | WEAK).items()])
    return each.select("doc_id", *TEXT, F.concat(*STRONG).alias("strong"), F.concat(*WEAK).alias("weak"))


def link_parts(parts: DataFrame, distance: int = 200) -> DataFrame:
    """Weak spans at most ``distance`` characters away from a complementary part: a text's key and array ``linked``.

    A weak secret needs an identifier or an endpoint, a weak identifier or endpoint needs a secret.
    """
    roles = F.array(*[F.lit(ROLES[k]) for k in KINDS])
    # One wider than the distance: parts that are near enough never have a whole bin between them.
    width = distance + 1
    placed = parts.filter(F.size("weak") > 0).select(*TEXT, "strong", "weak").dropDuplicates(TEXT).select(
        *TEXT, F.explode(F.concat("strong", "weak")).alias("span")).select(
        *TEXT, "span", (F.element_at(roles, F.col("span.kind") + 1) == "secret").alias("_secret"),
        F.explode(F.sequence(F.floor(F.col("span.start") / width), F.floor((F.col("span.end") - 1) / width))).alias("_bin"))
    ends = placed.groupBy(*TEXT, "_bin", "_secret").agg(
        F.min("span.start").alias("_first"), F.max("span.end").alias("_last"))
    # Each bin's ends are offered to the candidates of the bin itself and of both neighbours.
    offered = ends.select(*TEXT, (~F.col("_secret")).alias("_secret"), "_first", "_last",
                          F.explode(F.array(*[F.col("_bin") + d for d in (-1, 0, 1)])).alias("_bin"))
    near = (F.col("span.start") - F.col("_last") <= distance) & (F.col("_first") - F.col("span.end") <= distance)
    weak = placed.filter(F.col("span.kind") >= len(STRONG))
    return weak.join(offered, [*TEXT, "_bin", "_secret"]).filter(near).groupBy(*TEXT).agg(
        F.collect_set("span").alias("linked"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(F.array_distinct(spans)), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def scan_credentials(docs: DataFrame, distance: int = 200) -> DataFrame:
    """Per document: counts of each strong kind, a digest of their spans, and all reported spans."""
    parts = materialize(find_parts(docs), "credential-parts")
    linked = link_parts(parts, distance)
    strong = F.col("strong")
    return parts.join(linked, TEXT, "left").select(
        "doc_id", *[_count_kind(strong, k).alias(f"n_{k}") for k in STRONG],
        F.sha2(_listed(strong), 256).alias("base_sha256"),
        _listed(F.concat(strong, F.coalesce("linked", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def credential_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return scan_credentials(read_table(spark, data_dir, "documents"))

"""Cutting texts into words with column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"


def split_words(text: Column, gap: str = SPACE) -> Column:
    """The words between runs of ``gap``, a character class; none for null.

    Splitting at the gaps is several times faster than matching the words, whose class is a
    complement that the regular-expression engine can't turn into a table.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{gap}+", -1), "")


def text_keys(text: str = "text") -> list[Column]:
    """Two hashes, 128 bits together, that tell whole texts apart: a key that every row has, unlike an id. Null equals empty."""
    return [F.xxhash64(F.lit(k), F.coalesce(F.col(text), F.lit(""))).alias(f"_key_{k}") for k in (1, 2)]

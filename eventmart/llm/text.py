"""Column expressions that split texts into words and shingles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def space_words(text: Column) -> Column:
    """The runs of characters between ASCII white space, in order; none for null."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.filter(parts, lambda word: word != "")


def shingle_hashes(words: str, length: int) -> Column:
    """XXH64 (seed 42) of each run of ``length`` words, repeats included.

    ``words`` names an array column.  A text of fewer words has one shingle, all of them
    joined; a text without words has none.
    """
    following = ", ".join(f"get({words}, i + {k})" for k in range(1, length))
    joined = f"concat_ws(' ', x, {following})" if following else "x"
    return F.expr(f"slice(transform({words}, (x, i) -> xxhash64({joined})), 1, "
                  f"greatest(size({words}) - {length - 1}, 1))")

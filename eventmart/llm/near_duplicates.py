"""Near-duplicate documents by SimHash: fingerprints within a few bits are linked.

Two fingerprints at most ``2 * r`` bits apart have a value between them that is at most ``r``
bits from either.  So every distinct fingerprint emits all values within ``r`` bits, and
fingerprints that meet in a value are linked.  With 64 bits and r = 1 that is 65 values per
fingerprint, and at most 65 distinct fingerprints can meet in one value, however many
documents carry them.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from eventmart.llm.components import components, stored
from eventmart.llm.simhash import BITS, distance, hex_digits
from eventmart.session import entry_point, ship_package
from eventmart.sources.tables import read_table

#: Hashes whose bits are counted at once, to bound the memory that a very long text takes.
CHUNK = 1 << 20


def ball(radius: int) -> list[int]:
    """The masks of at most ``radius`` bits, as signed 64-bit numbers."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1)
             for bits in combinations(range(BITS), n)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def shingle_fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of characters between ASCII white space, with A-Z in lower case.  The votes
    are the XXH64 hashes (seed 42) of ``shingle`` words joined by spaces, or of all words if
    there are fewer.  A bit is 1 if over half the hashes set it.  No word: 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, starts = b" ".join(words), [0, *accumulate(len(word) + 1 for word in words)]
    last = starts[shingle:] or starts[-1:]
    hashes = np.fromiter((xxh64_intdigest(joined[start:end - 1], 42) for start, end in zip(starts, last)),
                         np.uint64, len(last))
    votes = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                for part in np.array_split(hashes, len(hashes) // CHUNK + 1))
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """``shingle_fingerprint`` of each text, in Arrow batches."""
    @F.pandas_udf(LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingle_fingerprint(text, shingle)).astype("int64")
    return fingerprints(F.coalesce(text, F.lit("")))


def near_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_distance`` bits apart.

    ``max_distance`` must be even.  Fingerprints that meet in a value are linked through the
    smallest of them instead of pairwise: all of them lie within the distance of each other.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    masks = F.array(*map(F.lit, ball(max_distance // 2)))
    emitted = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    met = (emitted.groupBy(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
           .agg(F.sort_array(F.collect_list("fingerprint")).alias("members")).where("size(members) > 1"))
    pairs = met.select(F.col("members")[0].alias("a"), F.explode("members").alias("b")).where("a != b")
    return pairs.distinct().where(distance(F.col("a"), F.col("b")) <= max_distance)


def fingerprint_groups(marked: DataFrame, max_distance: int = 2) -> DataFrame:
    """``fingerprint, root, component_id`` for each distinct fingerprint of ``marked``.

    ``root`` is a fingerprint that stands for the group, whether or not its documents have ids.
    """
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(near_links(distinct, max_distance))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(least, "root").select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without ``text`` and with ``fingerprint``, ``root`` and ``component_id``.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_distance``
    bits, the document itself included.  Texts without words have fingerprint 0 and are linked
    like any other; null is an empty text.  Repeated rows stay repeated.  A row without a doc_id
    gets the component of its fingerprint, which is null if no member has an id.
    """
    ship_package(docs.sparkSession)
    marked = stored(docs.withColumn("fingerprint", fingerprint_column(F.col("text"), shingle)).drop("text"))
    return marked.join(fingerprint_groups(marked, max_distance), "fingerprint", "left")


def one_of_each(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near copies, one for each group.

    It is the row with the smallest doc_id; rows without one come last.  Only its key is looked
    for in ``docs``, so a group of any size costs one row for each task.
    """
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))
    keyed = docs.withColumn("_row", F.unhex(F.md5(F.concat_ws(":", name, F.coalesce("text", F.lit(""))))))
    grouped = near_duplicates(keyed.select("doc_id", "_row", "text"), shingle, max_distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = grouped.groupBy("root").agg(F.min(order).alias("first")).select("first._row")
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


@entry_point
def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its group of near copies."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")

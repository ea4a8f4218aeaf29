"""Document fingerprints: SimHash over weighted words, and a search for all that are near.

Everything here is DataFrame functions.  The search keeps a table of the fingerprints for each
choice of bit blocks that must agree: fingerprints within the radius differ in few blocks, so
they agree in all the others, and meet in one table at least.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.llm.components import stored
from eventmart.llm.simhash import BITS, distance, hex_digits, vote
from eventmart.session import entry_point
from eventmart.sources.tables import read_table

RADIUS = 3
#: Documents whose near fingerprints are searched for: those with ids divisible by this.
QUERY_STEP = 50
#: Ranges of ids in which the order of documents is found.
RANGES = 1000


def word_fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``fingerprint`` of each key's ``text``.

    The terms are lower-case words.  A word's weight grows with the square of its length, from
    1 to 16, since short words are common to most texts of a language.
    """
    word = F.explode(F.split(F.lower(F.col(text)), r"[\s\p{Punct}]+")).alias("_word")
    size = F.least(F.char_length("_word"), F.lit(12))
    terms = texts.select(*keys, word).select(*keys, F.xxhash64("_word").alias("_hash"),
                                             F.ceil(size * size / 9).alias("_share"))
    return vote(terms, keys, "_hash", F.col("_share"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def block_masks(radius: int, blocks: int = 6) -> list[int]:
    """One mask for each choice of ``blocks - radius`` blocks, as signed 64-bit numbers."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block, blocks - radius)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs (query, fingerprint) at most ``radius`` (0 to 5) bits apart, each pair once.

    Both tables have distinct values in a column ``fingerprint``.
    """
    masks = F.array(*map(F.lit, block_masks(radius)))

    def tables(values: DataFrame, name: str) -> DataFrame:
        each = values.select(F.col("fingerprint").alias(name), F.posexplode(masks).alias("place", "mask"))
        return each.select(name, "place", F.col(name).bitwiseAND(F.col("mask")).alias("block"))

    differ = F.col("query").bitwiseXOR(F.col("fingerprint"))
    met = tables(queries, "query").join(tables(fingerprints, "fingerprint"), ["place", "block"])
    return met.where(F.bit_count(differ) <= radius).select("query", "fingerprint").distinct()


def previous_rows(rows: DataFrame) -> DataFrame:
    """``row, before`` (row, n_chars): the row before each one by doc_id; before the first, the last.

    Rows without an id come first, and rows of one id are ordered by their key.  Ids are dealt
    into ranges of about equal size; only the last row of each range is looked at across ranges.
    """
    slim = stored(rows.select("row", "doc_id", F.char_length("text").cast("long").alias("n_chars")).distinct())
    edges = slim.select(F.percentile_approx("doc_id", [i / RANGES for i in range(1, RANGES)], 10 * RANGES)).first()[0]
    below = F.size(F.filter(F.array(*map(F.lit, sorted(set(edges or [])))), lambda edge: edge < F.col("doc_id")))
    placed = slim.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(below))
    order = F.struct("doc_id", "row", "n_chars")
    last = placed.groupBy("range").agg(F.max(order).alias("last"))
    over = Window.partitionBy(F.lit(0)).orderBy("range")
    final = F.max("last").over(Window.partitionBy(F.lit(0)))
    entry = last.select("range", F.coalesce(F.lag("last").over(over), final).alias("entry"))  # a row per range
    within = F.lag(order).over(Window.partitionBy("range").orderBy("doc_id", "row"))
    return (placed.withColumn("within", within).join(F.broadcast(entry), "range")
            .select("row", F.coalesce("within", "entry").alias("before")))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited copy that ends like the next one begins.

    The last quarter of a text gives way to as many characters from the start of the next
    document by doc_id; the last document takes them from the first.  ``near_edited`` and
    ``near_next`` are the likeness of the document's fingerprint to the edited text's and to
    the next document's, ``next_id``.  A null text is empty.  Repeated rows are one document.
    """
    text = F.coalesce("text", F.lit(""))
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))
    rows = docs.select("doc_id", text.alias("text"), F.unhex(F.md5(F.concat_ws(":", name, text))).alias("row"))
    before = stored(previous_rows(rows))
    # Both joins need the same columns, so Spark shuffles the texts once for the two of them.
    heads = rows.join(before, "row").select(
        F.col("before.row").alias("row"), F.col("doc_id").alias("next_id"),
        F.expr("left(text, cast(before.n_chars div 4 as int))").alias("head"))
    size = F.char_length("text")
    both = (rows.join(heads, "row").withColumn("n_chars", size.cast("long"))
            .withColumn("edited", F.expr("concat(left(text, char_length(text) - char_length(text) div 4), head)")))
    keys = ["row", "doc_id", "n_chars", "next_id", "edited_sha256", "is_edited"]
    versions = both.withColumn("edited_sha256", F.sha2("edited", 256)).select(
        *keys[:5], F.posexplode(F.array("text", "edited")).alias("is_edited", "version"))
    marked = word_fingerprints(versions, keys, "version")
    value = [F.max(F.when(F.col("is_edited") == n, F.col("fingerprint"))).alias(alias)
             for n, alias in enumerate(("fingerprint", "edited_fingerprint"))]
    found = stored(marked.groupBy(*keys[:5]).agg(*value))
    following = found.select("row", F.col("fingerprint").alias("next_fingerprint")).join(before, "row").select(
        F.col("before.row").alias("row"), "next_fingerprint")
    return found.join(following, "row").select(
        *keys[1:5], "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def count_near(marked: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``marked`` with ``n_near``: how many other documents have a fingerprint within ``radius`` bits.

    Only documents whose id is divisible by 50 are looked up; the others have null.
    """
    is_query = F.coalesce(F.col("doc_id") % QUERY_STEP == 0, F.lit(False))
    sizes = marked.groupBy("fingerprint").agg(F.count("*").alias("n"))
    pairs = near_fingerprints(marked.where(is_query).select("fingerprint").distinct(), sizes, radius)
    near = pairs.join(sizes, "fingerprint").groupBy(F.col("query").alias("fingerprint")).agg(F.sum("n").alias("n"))
    return marked.join(near, "fingerprint", "left").withColumn("n_near", F.when(is_query, F.col("n") - 1)).drop("n")


@entry_point
def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of its edited text and of the next document."""
    found = count_near(stored(compare_edited(read_table(spark, tables_dir, "documents"))))
    return found.select("doc_id", "n_chars", "edited_sha256", hex_digits(F.col("fingerprint")).alias("fingerprint"),
                        hex_digits(F.col("edited_fingerprint")).alias("edited_fingerprint"),
                        "near_edited", "near_next", "next_id", "n_near")

"""How text filters interact: what each one removes on its own, first, later, or only together with others.

Each text is read once, as UTF-8 bytes, by a transducer: tables say what each byte is and what the step from
the byte before it means. Documents are then counted by the set of filters they fail, which says all about every
order of the filters.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.llm.components import stored
from eventmart.session import entry_point, ship_package
from eventmart.sources.tables import read_table

SPACE, LETTER, CAPITAL, SYMBOL, CONTINUED = range(5)
#: What each byte is: white space, A-Z, a symbol, the continuation of a UTF-8 character, or another part of a word.
KIND = np.full(256, LETTER, np.uint8)
KIND[[0x20, *range(0x09, 0x0E)]] = SPACE
KIND[[*range(ord("A"), ord("Z") + 1)]] = CAPITAL
KIND[[*b"#$%&*|"]] = SYMBOL
KIND[0x80:0xC0] = CONTINUED
#: From the kind of one byte to that of the next: 1 if a word begins or ends between them.
EDGE = np.zeros((5, 5), np.uint8)
EDGE[SPACE, 1:] = EDGE[1:, SPACE] = 1

COUNTS = "words long, distinct_words long, capitals long, symbols long, code_points long"


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, different words, A-Z, symbols and code points of a text in UTF-8.

    Words go into a hash table by their bytes, so two words count as one only if they are equal.
    """
    kinds = KIND[np.frombuffer(b" " + text + b" ", np.uint8)]
    edges = np.flatnonzero(EDGE[kinds[:-1], kinds[1:]]).tolist()
    different = {text[begin:end] for begin, end in zip(edges[::2], edges[1::2])}
    found = np.bincount(kinds, minlength=5)
    return len(edges) // 2, len(different), int(found[CAPITAL]), int(found[SYMBOL]), len(text) - int(found[CONTINUED])


def count_text(spark: SparkSession, text: Column) -> Column:
    """``text_counts`` of each text; null is empty."""
    ship_package(spark)

    @F.pandas_udf(COUNTS)
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(text_counts, texts), columns=[field.split()[0] for field in COUNTS.split(", ")])
    return counts(F.coalesce(text, F.lit("")).cast("binary"))


def judged(docs: DataFrame, tests: dict[str, Column]) -> DataFrame:
    """``docs`` with its texts replaced by what the audit needs of them.

    ``failed`` holds the letters of ``tests`` whose condition is true, and ``digest`` is the text's SHA-256,
    a null text being empty.
    """
    failed = F.concat(*[F.when(test, letter).otherwise("") for letter, test in tests.items()])
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return docs.withColumns({"failed": failed, "digest": digest}).drop("text")


def failures(rows: DataFrame, copies: str, keys: list[str]) -> DataFrame:
    """How many rows fail each set of filters, by ``keys``: (keys, failed, docs).

    ``rows`` are ``judged`` by conditions that depend on the text alone. The filter ``copies`` is failed by each
    text that a smaller doc_id has, too; a null doc_id is the greatest, and repeated rows with one doc_id are no
    copies of each other. Many copies are counted before they are brought together.
    """
    each = rows.groupBy("doc_id", "digest", "failed", *keys).agg(F.count("*").alias("n"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")
    grouped = each.groupBy("digest", "failed", *keys).agg(
        F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n")).alias("least"))
    least = F.min("least.place").over(Window.partitionBy("digest"))
    grouped = grouped.withColumn("originals", F.when(F.col("least.place") == least, F.col("least.n")).otherwise(0))
    split = grouped.select(*keys, F.explode(F.array(
        F.struct("failed", F.col("originals").alias("n")),
        F.struct(F.concat("failed", F.lit(copies)).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))).alias("part_of"))
    return split.groupBy(*keys, "part_of.failed").agg(F.sum("part_of.n").alias("docs")).where("docs > 0")


def interactions(failed: DataFrame, letters: str, part: str = "part") -> DataFrame:
    """What each filter does at each step of each order, from ``failures`` by ``part``, ``good`` and ``toxic``.

    Per part, ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (they fail its filter but were removed before), ``unique_fails`` (they fail no other filter),
    ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``: what the filter removes, summed
    over all orders. A document that fails k filters is removed by each of them in one k-th of the orders.
    """
    orders = ["".join(order) for order in permutations(letters)]
    failed = stored(failed)
    step = F.explode(F.sequence(F.lit(1), F.lit(len(letters))))
    table = (failed.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders)))).withColumn("step", step)
             .withColumn("_letter", F.expr("substr(filter_order, step, 1)"))
             .withColumn("_before", F.expr("substr(filter_order, 1, step - 1)")))
    fails = F.contains(F.col("failed"), F.col("_letter"))
    gone = F.expr("translate(failed, _before, '') != failed")

    def docs(condition: Column, weight: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("docs") * weight).otherwise(0)).cast("long")

    return table.groupBy(part, "filter_order", "step").agg(
        docs(~fails & ~gone).alias("kept"), docs(fails & ~gone).alias("removed"), docs(fails & gone).alias("redundant"),
        docs(F.col("failed") == F.col("_letter")).alias("unique_fails"), docs(fails & ~gone & F.col("good")).alias("good_lost"),
        docs(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        docs(fails, F.expr(f"{len(orders)} div greatest(length(failed), 1)")).alias("shapley"))


@entry_point
def run_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five filters over all documents, by language: short (A), repetitive (B), capitals (C), symbols (D), copies (E)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    docs = docs.withColumn("counts", count_text(spark, F.col("text")))
    tests = {"A": F.expr("counts.words < 100"), "B": F.expr("100 * counts.distinct_words < 80 * counts.words"),
             "C": F.expr("100 * counts.capitals > 10 * counts.code_points"), "D": F.expr("counts.symbols > 0")}
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    rows = judged(docs, tests).drop("counts").join(labels, "doc_id", "left")
    return interactions(failures(rows, "E", ["part", "good", "toxic"]), "ABCDE")

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    Later steps don't repeat the work that led to it, also after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _large_star(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to its smallest neighbour (or itself)."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of these."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.where("a != b").union(least)


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b): the smallest node it is connected to.

    Large-star and small-star steps alternate until each node links to its root only, which
    takes a number of steps that grows with the logarithm of the longest path.  The links
    stay a distributed table in every step and their number never grows.
    """
    state = F.struct(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("hash"))
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct())
    before = links.agg(state).first()[0]
    while before.n:
        links = stored(_small_star(_large_star(links).distinct()).distinct())
        after = links.agg(state).first()[0]
        if after == before:
            break
        before = after
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())

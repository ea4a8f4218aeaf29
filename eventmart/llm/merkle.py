"""A Merkle manifest of a dataset: one digest for all of it, and a proof for each row.

Rows are the leaves of one tree per group, in the order of their ids, and the trees' roots are the
leaves of a top tree. Every ``ARITY`` neighbours become one node. Trees are cut into superblocks of
``ARITY ** HEIGHT`` leaves: each superblock is reduced to its root, these roots are treated in the
same way, and on the way back each superblock meets the siblings outside it in one task, which
adds those inside it. So no task ever holds a whole tree, whatever a group's share of the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.llm.components import stored
from eventmart.session import entry_point, ship_package
from eventmart.sources.tables import read_table

ARITY = 3
#: Levels of a tree that one task builds: 2,187 leaves at a time.
HEIGHT = 7
PROVEN = "before array<string>, after array<string>, subroot string, root string, folded string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; null as ``-``."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def levels(count: Column) -> Column:
    """How many levels lie above ``count`` nodes until one is left."""
    powers = F.array(*[F.lit(ARITY ** i) for i in range(39)])
    return F.size(F.filter(powers, lambda power: power < count))


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds to each node its ``place`` in its ``tree``, from 0, by ``order``, and the tree's node ``count``.

    Nodes are sorted over all tasks, so a tree may be spread over many. Each task's share of a tree
    is numbered in sequence, and only the shares' sizes are added up.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stored(ranges.withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)
    shares = ranges.groupBy("tree", task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("tree", "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(tree).alias("count"))
    return (ranges.withColumn("_task", task).join(shares, ["tree", "_task"])
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift"))


def superblock_roots(nodes: DataFrame) -> DataFrame:
    """The root of each superblock, as a node of the smaller tree above the superblocks."""
    reduced = F.expr(f"""aggregate(array_repeat(0, least({HEIGHT}, _levels)), transform(array_sort(_nodes), x -> x.node),
        (run, _) -> transform(sequence(0, size(run) - 1, {ARITY}), i -> sha2(array_join(slice(run, i + 1, {ARITY}), ''), 256)))[0]""")
    size = ARITY ** HEIGHT
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / size).alias("place"), F.ceil(F.col("count") / size).alias("above"),
                           levels(F.col("count")).alias("_levels")).agg(F.collect_list(F.struct("place", "node")).alias("_nodes"))
    return blocks.select("tree", "place", F.col("above").alias("count"), reduced.alias("node"))


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def fold(node: str, before: list[str], after: list[str]) -> str:
    """The root that a leaf and its proof lead to: at each level, the siblings before and after it."""
    for left, right in zip(before, after):
        node = digest(left, node, right)
    return node


def siblings(nodes: list[str], height: int) -> list[tuple[list[str], list[str]]]:
    """For each level, from the leaves up, what stands before and after each node in its run."""
    found = []
    for _ in range(height):
        runs = [nodes[i:i + ARITY] for i in range(0, len(nodes), ARITY)]
        found.append((["".join(run[:i]) for run in runs for i in range(len(run))],
                      ["".join(run[i + 1:]) for run in runs for i in range(len(run))]))
        nodes = [digest(*run) for run in runs]
    return found


def with_proofs(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """``nodes`` with their proofs, ``before`` and ``after``, and ``folded``, the root that ``shown`` leads to.

    ``outer`` has the proof of each superblock's root, and the ``subroot`` and ``root`` above it; both
    sides of a superblock meet in one task.
    """
    rows = nodes.withColumn("_block", F.floor(F.col("place") / ARITY ** HEIGHT)).withColumn(
        "_height", F.least(levels(F.col("count")), F.lit(HEIGHT)))
    names = nodes.columns

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        inside = siblings(block["node"].tolist(), int(block["_height"].iloc[0]))
        before, after = ([[level[side][i // ARITY ** height] for height, level in enumerate(inside)] + list(above[name])
                          for i in range(len(block))] for side, name in enumerate(("before", "after")))
        folded = [fold(*proof) for proof in zip(block["shown"], before, after)]
        return block[names].assign(before=before, after=after, subroot=above["subroot"], root=above["root"], folded=folded)

    ship_package(nodes.sparkSession)
    known = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in nodes.schema)
    outer = outer.select(F.col("tree").alias("_tree"), F.col("place").alias("_block"), "before", "after", "subroot", "root")
    return rows.groupBy("tree", "_block").cogroup(outer.groupBy("_tree", "_block")).applyInPandas(finish, f"{known}, {PROVEN}")


def proven(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``with_proofs`` for trees of any size.

    ``above`` takes the trees' roots, as nodes, and returns what is above each one: the ``outer`` of
    ``with_proofs``.
    """
    rising = [nodes]
    size = nodes.agg(F.max("count")).first()[0] or 1
    while size > 1 or len(rising) == 1:
        rising.append(stored(superblock_roots(rising[-1])))
        size = -(-size // ARITY ** HEIGHT)
    outer = above(rising.pop())
    for inner in reversed(rising[1:]):
        outer = with_proofs(inner.withColumn("shown", F.col("node")), outer)
    return with_proofs(nodes, outer)


def top_tree(roots: DataFrame) -> DataFrame:
    """What is above each tree's root: the top tree, whose leaves are these roots in the order of ``tree``."""
    leaves = roots.select(F.lit("").alias("tree"), F.col("tree").alias("below"), "node", F.col("node").alias("shown"))
    none = F.array().cast("array<string>")
    proofs = proven(placed(leaves, ["below"]), lambda root: root.select(
        "tree", "place", none.alias("before"), none.alias("after"), F.col("node").alias("subroot"), F.col("node").alias("root")))
    return proofs.select(F.col("below").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after",
                         F.col("node").alias("subroot"), "root")


def manifest(rows: DataFrame, order: list[str]) -> DataFrame:
    """A Merkle proof for each row of ``rows``.

    ``rows`` has ``source`` (a tree each; null is one, too), the columns of ``order``, which place a row in
    its tree, ``leaf``, its digest, and ``shown``, the digest of the copy to check. Added are ``subroot``,
    its tree's root, ``root``, that of the top tree over all of them by source, ``before`` and ``after``, the
    siblings on both sides at each level up to ``root``, and ``folded``, the root that ``shown`` leads
    to. Repeated rows are leaves of their own; ties in ``order`` go by digest. No rows give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))  # null comes first
    nodes = rows.select("source", *order, "shown", F.col("leaf").alias("node"), tree.alias("tree"))
    return proven(placed(nodes, [*order, "node"]), top_tree).select(
        "source", *order, F.col("node").alias("leaf"), "subroot", "root", "before", "after", "folded")


@entry_point
def run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the documents, and whether copies that lost the line breaks of every other text are found out."""
    docs = read_table(spark, tables_dir, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"),
                         row_digest(*fields, changed).alias("shown"))
    proof = F.array_join(F.zip_with("before", "after", lambda before, after: F.concat(before, after)), "")
    return manifest(leaves, ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))

"""Scores of texts under a Kneser-Ney model of any size, whose counts are spread over tasks by the middle word.

A run of three words is counted where its middle word belongs, and so are the runs of two that it begins and ends with.
So texts meet all counts they need in one shuffle.  Slices of the middle words are counted and scored one after another,
which keeps the files of each shuffle small beside the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.session import run_folder, ship_package

#: Slices are told apart by so many bits of the middle word's hash.
SLICE_BITS = 3
#: Texts begin with two starts and end with an end, after which nothing is predicted.
START, END, NOTHING = (np.uint64(x) for x in (0x5851F42D4C957F2D, 0x14057B7EF767814F, 0x2545F4914F6CDD1D))
MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
DEALT = "bucket int, known boolean, ids array<long>, text array<int>, a array<long>, b array<long>, c array<long>"


def gram(*words):
    """The key of a run of words from their hashes, given as columns or as numpy arrays of unsigned integers."""
    key = words[0]
    for word in words[1:]:
        if isinstance(key, Column):
            key = F.shiftleft(key, 21).bitwiseOR(F.shiftrightunsigned(key, 43)).bitwiseXOR(word)
        else:
            key = (key << np.uint64(21) | key >> np.uint64(43)) ^ word
    return key


def amounts(sizes: list[int]) -> list[float]:
    """What to take off counts of one, of two, and of three or more, from how many counts are one, two, three and four."""
    share = sizes[0] / max(1, sizes[0] + 2 * sizes[1])
    return [min(k, max(0.1, k - (k + 1) * share * sizes[k] / max(1, sizes[k - 1]))) for k in range(1, 4)]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of each word, from eight bytes at a time."""
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    padded = np.concatenate([np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)])
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    at, size = ends[:-1], np.diff(ends)
    found = mixed(size.astype(np.uint64) + np.uint64(1))
    left = np.flatnonzero(size)
    at, size = at[left], size[left]
    while len(left):
        found[left] = mixed(found[left] ^ eights[at] & MASKS[np.minimum(size, 8)])
        more = size > 8
        left, at, size = left[more], at[more] + 8, size[more] - 8
    return found


def runs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The number of the text and the three hashes of each run of three words."""
    words = pc.ascii_split_whitespace(texts)
    sizes = words.value_lengths().to_numpy().astype(np.int64)
    ends = np.cumsum(sizes + 4)
    framed = np.full(ends[-1], START)
    framed[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)) * 4 + 2, sizes)] = word_hashes(words.flatten())
    framed[ends - 2], framed[ends - 1] = END, NOTHING
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes + 2)
    at = np.arange(len(text)) + 2 * text.astype(np.int64)
    return text, framed[at], framed[at + 1], framed[at + 2]


def bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.shiftrightunsigned(word, SLICE_BITS), F.lit(buckets)).cast("int")


def dealt(texts: DataFrame, part: int, buckets: int, known: bool) -> DataFrame:
    """The runs of ``id, text`` whose middle word is in slice ``part``: a row for each bucket of words and batch of texts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            text, a, b, c = runs(batch.column("text"))
            own = b & np.uint64((1 << SLICE_BITS) - 1) == part
            own = np.flatnonzero(own & (c != NOTHING) if known else own)
            place = (b[own] >> np.uint64(SLICE_BITS)) % np.uint64(buckets)
            order = own[np.argsort(place.astype(np.uint16 if buckets < 1 << 16 else np.uint32), kind="stable")]
            sizes = np.bincount(place.astype(np.int64), minlength=buckets)
            used = np.flatnonzero(sizes)
            offsets = pa.array(np.append(0, np.cumsum(sizes[used])), pa.int32())
            ids = np.zeros(0, np.int64) if known else batch.column("id").to_numpy()
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order].view(kind))) for x, kind in
                     ((text, np.int32), (a, np.int64), (b, np.int64), (c, np.int64))]
            each = pa.array(np.arange(len(used) + 1) * len(ids), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array([known] * len(used), pa.bool_()),
                 pa.ListArray.from_arrays(each, pa.array(np.tile(ids, len(used)))), *lists], ["bucket", "known", "ids", "text", "a", "b", "c"])

    return texts.select("id", F.trim(F.lower(F.coalesce("text", F.lit("")))).alias("text")).mapInArrow(rows, DEALT)


def flat(table: pa.Table, name: str) -> np.ndarray:
    found = pc.list_flatten(table.column(name)).to_numpy()
    return found.view(np.uint64) if found.dtype == np.int64 else found


class Table:
    """Numbers by key."""

    def __init__(self, keys: np.ndarray, *numbers: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.numbers = keys[order], [x[order] for x in numbers]

    def find(self, wanted: np.ndarray, *missing: float) -> list[np.ndarray]:
        """The numbers of each wanted key, or ``missing``."""
        if not len(self.keys):
            return [np.full(len(wanted), x, float) for x in missing]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        same = self.keys[at] == wanted
        return [np.where(same, x[at], other) for x, other in zip(self.numbers, missing)]


def counts(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each different run of three words is first, how often it is there, and the same of the runs of two that end them."""
    _, first, n = np.unique(gram(a, b, c), return_index=True, return_counts=True)
    _, second, m = np.unique(gram(b[first], c[first]), return_index=True, return_counts=True)
    return first, n, first[second], m


def discounted(contexts: np.ndarray, keys: np.ndarray, n: np.ndarray, off: list[float]) -> tuple[Table, Table]:
    """The discounted counts by key; and by context their total and the share that the discounts leave to shorter runs."""
    taken = np.array([0, *off])[np.minimum(n, 3)]
    found, place = np.unique(contexts, return_inverse=True)
    total = np.bincount(place, n, len(found))
    return Table(keys, n - taken), Table(found, total, np.bincount(place, taken, len(found)) / np.maximum(total, 1))


def pairs(rows: pa.Table) -> pa.Table:
    """The different runs of two words, how many words they follow, and how many runs of three are there once to four times."""
    a, b, c = (flat(rows, x) for x in "abc")
    _, n, pair, m = counts(a, b, c)
    sizes = np.zeros((4, len(pair)), np.int64)
    sizes[:, :1] = np.bincount(np.minimum(n, 5), minlength=6)[1:5, None]
    return pa.table({"b": b[pair].view(np.int64), "c": c[pair].view(np.int64), "n": m} | {f"n{k + 1}": sizes[k] for k in range(4)})


def scorer(unknown: float, off_two: list[float], off_three: list[float]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores the runs of some middle words by the known runs around these, and by how likely each word is by itself."""
    def scored(rows: pa.Table, words: pa.Table) -> pa.Table:
        known, asked = rows.filter(rows.column("known")), rows.filter(pc.invert(rows.column("known")))
        a, b, c = (flat(known, x) for x in "abc")
        first, n, pair, m = counts(a, b, c)
        three, after_two = discounted(gram(a[first], b[first]), gram(a[first], b[first], c[first]), n, off_three)
        two, after_one = discounted(b[pair], gram(b[pair], c[pair]), m, off_two)
        one = Table(words.column("key").to_numpy().view(np.uint64), words.column("p").to_numpy())
        ids = flat(asked, "ids")
        batches = np.cumsum([0, *pc.list_value_length(asked.column("ids")).to_pylist()])[:-1]
        text = flat(asked, "text") + np.repeat(batches, pc.list_value_length(asked.column("text")).to_numpy())
        a, b, c = (flat(asked, x) for x in "abc")
        (p,), (alone,) = one.find(gram(b, c), 1), one.find(b, unknown)
        gain = 1.0  # how much likelier the last word is after the others than by itself
        for table, after, context in ((two, after_one, (b,)), (three, after_two, (a, b))):
            (own,), (total, rest) = table.find(gram(*context, c), 0), after.find(gram(*context), 1, 1)
            gain = own / total / p + rest * gain
        real = c != NOTHING
        total = np.log10(np.where(b == START, 1, alone)) + np.log10(np.where(real, gain, 1))
        size, total = np.bincount(text, real, len(ids)), np.bincount(text, total, len(ids))
        there = np.bincount(text, minlength=len(ids)) > 0
        return pa.table({"id": ids[there].view(np.int64), "n_words": size[there].astype(np.int64), "total": total[there]})

    return scored


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each query that ends in here."""
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table in the shared folder."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scores(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id, lang, n_words, total``: the summed log10 probability of the texts of each doc_id, as learnt from ``trusted``."""
    spark = docs.sparkSession
    ship_package(spark)
    # A bucket takes little memory, and a text gets a sum from each.
    buckets = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")) // 4)
    asked = docs.withColumn("id", F.xxhash64("doc_id", "lang"))
    with shuffles_removed(spark):
        # Stored, since each slice reads these texts twice and choosing them can take a join.
        known = written(trusted.select(F.lit(0).cast("long").alias("id"), "text"), "trusted")
        two = [written(dealt(known, part, buckets, True).groupBy("bucket").applyInArrow(
            pairs, "b long, c long, n long, n1 long, n2 long, n3 long, n4 long"), "pairs") for part in range(1 << SLICE_BITS)]
        every = reduce(DataFrame.union, two)
        one = written(every.groupBy("c").agg(F.count("*").alias("n")), "words")
        off_three = amounts(list(every.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0)) for k in range(1, 5)]).first()))
        off_one, off_two = (amounts(list(x.agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).first())) for x in (one, every))
        taken = F.when(F.col("n") == 1, off_one[0]).when(F.col("n") == 2, off_one[1]).otherwise(off_one[2])
        whole = one.agg(F.count("*").alias("words"), F.sum("n").alias("total"), F.sum(taken).alias("taken")).first()
        unknown = whole.taken / whole.total / (whole.words + 1) if whole.words else 1.0
        alone = one.select("c", ((F.col("n") - taken) / F.lit(whole.total or 1) + unknown).alias("p"))
        found = []
        for part, own in enumerate(two):
            words = own.join(alone, "c").select(bucket(F.col("b"), buckets).alias("bucket"), gram(F.col("b"), F.col("c")).alias("key"), "p").union(
                alone.where(F.col("c").bitwiseAND(F.lit((1 << SLICE_BITS) - 1)) == part).select(bucket(F.col("c"), buckets), "c", "p"))
            rows = dealt(known, part, buckets, True).union(dealt(asked, part, buckets, False))
            sums = rows.groupBy("bucket").cogroup(words.groupBy("bucket")).applyInArrow(
                scorer(unknown, off_two, off_three), "id long, n_words long, total double")
            found.append(written(sums.groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total")), "scores"))
        sums = reduce(DataFrame.union, found).groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total"))
        return written(asked.select("id", "doc_id", "lang").distinct().join(sums, "id").drop("id"), "scores")

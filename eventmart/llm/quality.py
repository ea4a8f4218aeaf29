"""Text quality as perplexity under an interpolated modified Kneser-Ney model of trusted text.

Spark counts the n-grams of all trusted texts.  While these are few, every task looks the words of its texts up in a copy of
the counts; else the counts stay spread over the tasks, and the words are sent to them.  Both ways give the same scores.  A text is
kept unless its perplexity is above what trusted texts of its language have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import middle_words
from eventmart.llm.components import stored
from eventmart.llm.middle_words import amounts, gram, written
from eventmart.session import entry_point, ship_package
from eventmart.sources.tables import read_table

#: Words of usual perplexity that every text is taken to have beside its own, so that a few
#: words are not judged as strictly as a page.
PRIOR = 30
#: The quantile of trusted texts up to which a text is kept, and the slack beyond it as a share of
#: its distance from the median.
QUANTILE, SLACK = 0.995, 0.25
OTHER = "other"
#: Words scored at once.
PART = 200_000
#: Up to so many characters of trusted text, every task gets a copy of the counts.
HELD = 15_000_000
#: What texts begin and end with. No word has a space in it.
START, END = "<s> ", "</s> "


def trigrams(text: Column) -> Column:
    """The hashes of the words of a text, with two starts before them and an end after them."""
    words = F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"\s+")
    marked = F.concat(F.array(F.lit(START), F.lit(START)), words, F.array(F.lit(END)))
    return F.transform(marked, lambda word: F.xxhash64(word))


def spread(docs: DataFrame, *keys: str) -> DataFrame:
    """A row with a, b and c for each word of each text, and one for its end."""
    hashed = docs.select(*keys, trigrams(F.col("text")).alias("h"))
    shifted = F.arrays_zip(*[F.expr(f"slice(h, {start}, size(h) - 2)") for start in (1, 2, 3)])
    return hashed.select(*keys, F.inline(shifted)).toDF(*keys, "a", "b", "c")


class Counts:
    """Numbers by key, in a few bytes a key since every executor gets a copy.

    Keys are hashes. Their leading bits choose a group of about one key, and of the rest 32 bits are compared.
    Equal numbers are kept once.
    """

    def __init__(self, keys: np.ndarray, *numbers: np.ndarray, missing: tuple[float, ...]):
        order = np.argsort(keys)
        bits = max(1, len(keys).bit_length() - 1)
        self.shift = np.uint64(64 - bits)
        sizes = np.bincount((keys >> self.shift).astype(np.int64), minlength=1 << bits)
        self.sizes = sizes.astype(np.min_scalar_type(sizes.max()))
        self.keys = keys[order].astype(np.uint32)
        rows = np.column_stack([np.append(values[order], other).astype(np.float32) for values, other in zip(numbers, missing)])
        different, places = np.unique(rows.view(f"u{rows.itemsize * rows.shape[1]}").ravel(), return_inverse=True)
        self.numbers = different.view(np.float32).reshape(-1, rows.shape[1]).T
        self.places = places.astype(np.min_scalar_type(len(different)))

    @cached_property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.sizes, dtype=np.int32)]).astype(np.int32)

    def __getitem__(self, wanted: np.ndarray) -> list[np.ndarray]:
        """The numbers of each wanted key, or those for a missing one."""
        group, key = (wanted >> self.shift).astype(np.int64), wanted.astype(np.uint32)
        at, end = self.starts[group], self.starts[group + 1]
        found = np.full(len(wanted), len(self.keys), np.int32)
        left = np.flatnonzero(at < end)
        at, end = at[left], end[left]
        while len(left):
            same = self.keys[at] == key[left]
            found[left[same]] = at[same]
            more = ~same & (at + 1 < end)
            left, at, end = left[more], at[more] + 1, end[more]
        places = self.places[found]
        return [values[places] for values in self.numbers]


@dataclass
class Model:
    """Discounted counts of one to three words, and what the discounts leave to shorter runs after each context."""

    one: Counts
    two: Counts
    three: Counts
    after_one: Counts
    after_two: Counts

    def probability(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        """How likely word ``c`` is after ``a`` and ``b``, all given by their hashes."""
        (p,) = self.one[c]
        for counts, after, context in ((self.two, self.after_one, (b,)), (self.three, self.after_two, (a, b))):
            total, rest = after[gram(*context)]
            (count,) = counts[gram(*context, c)]
            p = count / total + rest * p
        return p

    def score(self, hashes: np.ndarray) -> float:
        """The log10 probability of a text from the hashes of its words, framed as ``trigrams`` does, a part at a time."""
        total = 0.0
        for i in range(0, len(hashes) - 2, PART):
            part = hashes[i:i + PART + 2]
            total += float(np.log10(self.probability(part[:-2], part[1:-1], part[2:]), dtype=float).sum())
        return total


def discounts(grams: DataFrame) -> Column:
    """What to take off each count ``n``: one amount for counts of one, of two, and of three or more."""
    off = amounts(list(grams.agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).first()))
    return F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2])


def counted(trusted: DataFrame) -> dict[str, DataFrame]:
    """``n`` of each run of one to three words: trigrams are counted, shorter ones by the number of words that they follow."""
    three = written(spread(trusted).groupBy("a", "b", "c").agg(F.count("*").alias("n")), "ngrams")
    two = written(three.groupBy("b", "c").agg(F.count("*").alias("n")), "ngrams")
    return {"one": two.groupBy("c").agg(F.count("*").alias("n")), "two": two, "three": three, "texts": trusted}


def learn(trusted: DataFrame) -> Model:
    """A model of the texts of ``trusted`` in memory."""
    return held(counted(trusted))


def held(grams: dict[str, DataFrame]) -> Model:
    """The model of these counts, which has about two numbers for each of them and comes to the driver."""
    one, two, three = grams["one"], grams["two"], grams["three"]
    tables = {}
    for name, grams, words in (("one", one, ["c"]), ("two", two, ["b", "c"]), ("three", three, ["a", "b", "c"])):
        taken = discounts(grams)
        tables[name] = grams.select(gram(*map(F.col, words)).alias("key"), (F.col("n") - taken).alias("x"), F.lit(0.0).alias("y"))
        context = gram(*map(F.col, words[:-1])) if words[1:] else F.lit(0).cast("long")
        tables[f"after_{name}"] = grams.groupBy(context.alias("key")).agg(
            F.sum("n").alias("x"), (F.sum(taken) / F.sum("n")).alias("y"))
    found = {}
    for name, table in tables.items():
        columns = table.select("key", F.col("x").cast("float"), F.col("y").cast("float")).toArrow()
        found[name] = columns["key"].to_numpy().view(np.uint64), columns["x"].to_numpy(), columns["y"].to_numpy()
    keys, counts, _ = found["one"]
    _, totals, rests = found["after_one"]
    total, rest = (totals[0], rests[0]) if len(totals) else (1.0, 1.0)
    unknown = rest / (len(keys) + 1)  # every word has this share, and so has the unknown one
    return Model(one=Counts(keys, counts / total + unknown, missing=(unknown,)),
                 two=Counts(*found["two"][:2], missing=(0,)), three=Counts(*found["three"][:2], missing=(0,)),
                 after_one=Counts(*found["after_two"], missing=(1, 1)), after_two=Counts(*found["after_three"], missing=(1, 1)))


def word_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang, n_words, total``: the summed log10 probability of the texts of each doc_id."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("h")
            words, ends = hashes.flatten().to_numpy().view(np.uint64), np.cumsum(hashes.value_lengths().to_numpy())
            totals = [shared.value.score(words[start:end]) for start, end in zip([0, *ends[:-1]], ends)]
            sizes = pa.array(np.diff(ends, prepend=0) - 2, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), sizes, pa.array(totals, pa.float64())],
                                             ["doc_id", "lang", "n_words", "total"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "lang", trigrams(F.col("text")).alias("h")).mapInArrow(
        scored, f"doc_id {kind}, lang string, n_words long, total double")
    return rows.groupBy("doc_id", "lang").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total"))


def joined_scores(docs: DataFrame, grams: dict[str, DataFrame]) -> DataFrame:
    """What ``word_scores`` returns, with the counts spread over the tasks."""
    return middle_words.scores(docs, grams["texts"])


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``perplexity`` and ``keep`` for each (doc_id, lang) of ``docs``.

    ``trusted`` has the ids of good texts.  The hash of its id puts each text in one of two halves, and the trusted texts of one
    half train the model that scores the other.  So all of them train, and as none is scored by a model that knows it, all of them
    show what perplexity is usual in their language.  A language without any is judged by all of them.  An empty or null text has only
    its end to score.  Rows that share doc_id and lang are scored together.
    """
    ids = trusted.select("doc_id").distinct()
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    scores = []
    for own in (0, 1):
        known = docs.where(half != own).join(ids, "doc_id", "left_semi").select("text")
        scored = docs.where(half == own)
        few = (known.agg(F.sum(F.char_length("text"))).first()[0] or 0) <= HELD
        scores.append(word_scores(scored, learn(known)) if few else joined_scores(scored, {"texts": known}))
    scored = stored(scores[0].union(scores[1]))
    mean = -F.col("total") / F.col("n_words")
    usual = scored.join(ids, "doc_id", "left_semi")
    language = F.coalesce("lang", F.lit(OTHER))
    groups = usual.select(F.explode(F.array_distinct(F.array(language, F.lit(OTHER)))).alias("group"), "n_words", mean.alias("mean"))
    medians = groups.groupBy("group").agg(F.percentile_approx("mean", 0.5).alias("median"))
    drawn = (F.col("mean") * F.col("n_words") + F.col("median") * PRIOR) / (F.col("n_words") + PRIOR)
    limits = groups.join(F.broadcast(medians), "group").groupBy("group", "median").agg(
        F.percentile_approx(drawn, QUANTILE, 100_000).alias("q"))
    known = {row.group: (row.median, row.q) for row in limits.collect()}  # a row per language
    if not known:
        return scored.select("doc_id", "lang", "n_words", F.pow(F.lit(10.0), mean).alias("perplexity"), F.lit(True).alias("keep"))

    def limit(pick) -> Column:
        picked = {group: pick(*found) for group, found in known.items()}
        table = F.create_map(*[F.lit(x) for pair in picked.items() for x in pair])
        return F.coalesce(F.try_element_at(table, language), F.lit(picked[OTHER]))

    highest = limit(lambda median, q: q + SLACK * (q - median))
    own = (-F.col("total") + limit(lambda median, q: median) * PRIOR) / (F.col("n_words") + PRIOR)
    return scored.select("doc_id", "lang", "n_words", F.pow(F.lit(10.0), mean).alias("perplexity"),
                         (own <= highest).alias("keep"))


@entry_point
def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the texts labelled as good, and whether to keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
    return judge(docs, trusted)


@entry_point
def run_source_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's number of documents, their median perplexity and the share to keep, to judge a source as a whole.

    The median is approximate, within a thousandth of the ranks. Documents without a source are a group of their own.
    """
    judged = run_quality(spark, tables_dir)
    sources = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source")
    same = F.struct("doc_id", "lang")  # unlike the columns themselves, equal where a value is null
    found = sources.select("source", same.alias("text")).join(judged.select(same.alias("text"), "perplexity", "keep"), "text")
    return found.groupBy("source").agg(F.count("*").alias("documents"), F.percentile_approx("perplexity", 0.5, 1000).alias("median_perplexity"),
                                       F.avg(F.col("keep").cast("double")).alias("share_kept"))

"""Text probability under a unigram model that sums over every way to segment each word.

A word is one piece of the vocabulary learnt from the corpus, or a chain of pieces of an existing
byte-level vocabulary.  A forward recursion adds up all chains, and the word's probability is the
mix of both.  Word frequencies are kept per language, and a document's probability is the
average over languages, since a text is mostly in one.  Texts of rarer languages and texts without
a language count as one more.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.byte_bpe import RANKS_FILE, coder, load_ranks
from eventmart.llm.components import stored
from eventmart.session import entry_point
from eventmart.sources.tables import read_table

#: Share of a language's own frequency in the mix with that of all languages.
OWN = 0.9
#: The most frequent words, whose scores every task holds; the others are joined.
FREQUENT = 50_000
#: The most languages told apart; rarer ones count as one together.
LANGUAGES = 12
#: Documents whose words are counted together before they leave a task.
CHUNK = 2000


def words(text: str | None) -> list[bytes]:
    """Runs of characters between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, place, n`` from ``text, place``: counts by word and place in parts of each batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            counts: dict[int | None, Counter] = {}
            for row in batch.slice(start, CHUNK).to_pylist():
                counts.setdefault(row["place"], Counter()).update(words(row["text"]))
            for place, found in counts.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array(list(found), pa.binary()), pa.array([place] * len(found), pa.int32()),
                    pa.array(list(found.values()), pa.int64())], ["word", "place", "n"])


def count_pieces(ranks: Broadcast):
    """Counts by piece over the words of a task, each word segmented once as the vocabulary does."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, found = coder(ranks.value).tokens, Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                found.update(tokens(word))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())],
                                         ["piece", "n"])
    return count


def spelling(matcher, scores: dict[int, float], word: bytes) -> float:
    """The natural log of the summed probability of all chains of pieces that spell ``word``."""
    reached = [0.0] + [-math.inf] * len(word)
    for last, (piece, before) in matcher.iter(word.decode("latin-1")):
        chain, other = reached[last - before] + scores[piece], reached[last + 1]
        high, low = (chain, other) if chain > other else (other, chain)
        reached[last + 1] = high + math.log1p(math.exp(low - high))
    return reached[-1]


def score_words(ranks: Broadcast, pieces: Broadcast, totals: list[float], novel: float):
    """Adds ``scores`` to ``word, n, by_place``: the word's log10 probability in each language."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, (piece_scores, end) = coder(ranks.value).matcher, pieces.value
        everywhere = totals[-1]
        for batch in batches:
            scores = []
            for row in batch.to_pylist():
                spelt = novel * math.exp(spelling(matcher, piece_scores, row["word"]) + end)
                overall = row["n"] / everywhere
                known = [(1 - novel) * (OWN * own / total + (1 - OWN) * overall)
                         for own, total in zip(row["by_place"], totals)]
                floor = spelling(matcher, piece_scores, row["word"]) + end + math.log(novel) if not spelt else 0
                scores.append([math.log10(p + spelt) if p + spelt else floor / math.log(10) for p in known])
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"),
                                              pa.array(scores, pa.list_(pa.float64()))], ["word", "n", "scores"])
    return score


def score_frequent(frequent: Broadcast, languages: int):
    """Per document the sums over frequent words, and a row for each other word.

    The sums come under a word with a space and the id, which no text contains: the join that
    follows deals them out evenly and finds nothing for them.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            rows = iter(batch.to_pylist())
            while part := list(islice(rows, CHUNK)):
                columns: list[list] = [[] for _ in range(6)]
                for doc_id, text in ((row["doc_id"], row["text"]) for row in part):
                    found = Counter(words(text))
                    sums, base, n_known = [0.0] * languages, 0.0, 0
                    rare = []
                    for item in found.items():
                        entry = known.get(item[0])
                        if entry is None:
                            rare.append(item)
                        else:
                            n = item[1]
                            base += n * entry[0]
                            n_known += n
                            sums = [total + n * one for total, one in zip(sums, entry[1])]
                    own = [(b" %d" % (doc_id or 0), found.total())] + rare
                    columns[0] += [doc_id] * len(own)
                    columns[1] += [word for word, _ in own]
                    columns[2] += [n for _, n in own]
                    for column, value in zip(columns[3:], (base, n_known, sums)):
                        column += [value] + [None] * len(rare)
                kinds = [pa.int64(), pa.binary(), pa.int64(), pa.float64(), pa.int64(), pa.list_(pa.float64())]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)),
                                                 ["doc_id", "word", "n", "base", "n_known", "sums"])
    return score


def score_documents(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Log10 probabilities of the texts of each doc_id, learnt from the rows where ``learn`` is true.

    ``docs`` has the columns doc_id, text, lang and learn.  ``base_score`` adds one to every count
    of a word or of the end of a text; ``score`` is the model's.  Texts are scored whole, a null
    one as empty.  Rows that share a doc_id, null included, are scored together as several texts.
    """
    spark = docs.sparkSession
    learnt = docs.where("learn")
    sizes = learnt.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    labels = [(row.lang, row["count"]) for row in sizes.where("lang is not null").limit(LANGUAGES).collect()]
    ends = learnt.count()
    place = F.when(F.col("learn"), F.coalesce(
        *[F.when(F.col("lang") == lang, i) for i, (lang, _) in enumerate(labels)], F.lit(len(labels))))
    texts = [n for _, n in labels]
    if ends > sum(texts) or not texts:
        texts.append(ends - sum(texts))
    counted = docs.select("text", place.cast("int").alias("place")).mapInArrow(count_words, "word binary, place int, n long")
    by_place = F.array(*[F.coalesce(F.sum(F.when(F.col("place") == i, F.col("n"))), F.lit(0)) for i in range(len(texts))])
    lexicon = stored(counted.groupBy("word").agg(
        F.coalesce(F.sum(F.when(F.col("place").isNotNull(), F.col("n"))), F.lit(0)).alias("n"), by_place.alias("by_place")))

    seen = lexicon.where("n > 0")
    facts = seen.agg(F.count("*").alias("types"), F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once"),
                     *[F.sum(F.col("by_place")[i]).alias(f"n{i}") for i in range(len(texts))]).first()
    tokens = (facts.n or 0) + ends
    pieces = dict(seen.select("word").mapInArrow(count_pieces(ranks), "piece int, n long")
                  .groupBy("piece").agg(F.sum("n")).collect())  # as many rows as the vocabulary has at most
    rank_count = len(coder(ranks.value).ranks)
    used = sum(pieces.values()) + facts.types + 0.01 * rank_count + 1
    scores = {piece: math.log((pieces.get(piece, 0) + 0.01) / used) for piece in coder(ranks.value).bytes_of}
    piece_scores = spark.sparkContext.broadcast((scores, math.log((facts.types + 1) / used)))
    totals = [max(1, (facts[f"n{i}"] or 0) + n) for i, n in enumerate(texts)] + [max(1, tokens)]
    novel = (facts.once + 1) / (tokens + 2)
    scored = stored(lexicon.mapInArrow(score_words(ranks, piece_scores, totals, novel),
                                       "word binary, n long, scores array<double>"))

    top = scored.where("n > 0").orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = spark.sparkContext.broadcast({bytes(row.word): (math.log10(row.n + 1), row.scores) for row in top})
    parts = docs.select("doc_id", "text").mapInArrow(
        score_frequent(frequent, len(texts)),
        "doc_id long, word binary, times long, base double, n_known long, sums array<double>")
    joined = parts.join(scored, "word", "left")
    own = F.col("sums").isNotNull()
    times = F.col("times")
    sums = [F.sum(F.when(own, F.col("sums")[i]).otherwise(times * F.col("scores")[i])).alias(f"s{i}")
            for i in range(len(texts))]
    total = joined.groupBy("doc_id").agg(
        F.count_if(own).alias("texts"), F.sum(F.when(own, times)).alias("n_words"),
        F.sum(F.when(own, F.col("n_known")).when(F.col("n") > 0, times).otherwise(0)).alias("n_known"),
        F.sum(F.when(own, F.col("base")).otherwise(times * F.log10(F.col("n") + 1))).alias("base"), *sums)

    n_tokens = F.col("n_words") + F.col("texts")
    base = (F.col("base") + F.col("texts") * math.log10(ends + 1)
            - n_tokens * math.log10(tokens + facts.types + (ends > 0) + 1))
    end = math.log10((ends + 1) / (tokens + 2))
    priors = [math.log10((n + 1) / (ends + len(texts))) for n in texts]
    each = [F.col(f"s{i}") + F.lit(prior) for i, prior in enumerate(priors)]
    best = F.greatest(*each) if len(each) > 1 else each[0]
    mixed = best + F.log10(sum((F.pow(F.lit(10.0), one - best) for one in each), F.lit(0.0)))
    return total.select("doc_id", n_tokens.alias("n_tokens"),
                        (F.col("n_known") + F.when(F.lit(ends > 0), F.col("texts")).otherwise(0)).alias("n_known"),
                        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
                        (mixed + F.col("texts") * end).alias("score"))


@entry_point
def run_text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, by a model that saw six sevenths of them."""
    ranks = load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", (~held_out).alias("learn"))
    found = score_documents(docs, ranks)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Language identification: known words first, shorter and shorter character runs for the rest."""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.components import stored
from eventmart.session import entry_point, ship_package
from eventmart.sources.tables import read_table

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: Character runs of unseen words, longest first. A word is framed by spaces.
RUNS = (5, 4, 3, 2, 1)
PREDICTION = "lang_pred string, score double"


class LanguageModel:
    """Log frequencies of words and character runs in each language.

    ``words`` and ``runs`` map a term to its counts by language. Every count gets 0.5 added, and
    each table is a distribution per language. All frequencies are rows of one table, with room at its end
    for those of unseen words that were met before, so a model takes the same memory however long it is used.
    """

    REMEMBERED = 100_000

    def __init__(self, languages: list[str], words: dict[str, list[float]], runs: dict[str, list[float]]):
        self.languages = languages
        by_length = [{run: n for run, n in runs.items() if len(run) == length} for length in RUNS]
        tables = [np.zeros((1, len(languages)))] + [self._log_frequencies(counts) for counts in (words, *by_length)]
        self.table = np.concatenate(tables).astype(np.float32)  # row 0 says nothing
        self.words = {word: row for row, word in enumerate(words, 1)}
        self.runs = {run: row for row, run in enumerate((run for counts in by_length for run in counts), len(words) + 1)}
        self.unseen: dict[str, int] = {}
        self.known = len(self.table)

    def _log_frequencies(self, counts: dict[str, list[float]]) -> np.ndarray:
        table = np.array(list(counts.values()), float).reshape(len(counts), len(self.languages)) + 0.5
        return np.log(table / table.sum(axis=0)) if counts else table

    def row(self, word: str) -> int:
        """The row with the word's log frequencies, or for an unseen word the mean over its character runs."""
        found = self.words.get(word) or self.unseen.get(word)
        if found is None:
            found = self.unseen[word] = self.known + len(self.unseen)
            self.table[found] = self.table[self._runs_of(f" {word} ")].mean(axis=0)
        return found

    def _runs_of(self, framed: str) -> list[int]:
        for length in RUNS:
            found = [self.runs[run] for i in range(len(framed) - length + 1)
                     if (run := framed[i:i + length]) in self.runs]
            if found:
                return found
        return [0]

    def evidence(self, words: list[str], counts: list[int]) -> np.ndarray:
        """The log frequencies of all words added up, a bounded number of different words at a time."""
        if len(self.table) == self.known:
            self.table = np.concatenate([self.table, np.zeros((self.REMEMBERED, len(self.languages)), np.float32)])
        total = np.zeros(len(self.languages))
        for i in range(0, len(words), self.REMEMBERED):
            part = words[i:i + self.REMEMBERED]
            if len(self.unseen) + len(part) > self.REMEMBERED:
                self.unseen.clear()
            total += np.array(counts[i:i + self.REMEMBERED], float) @ self.table[[self.row(word) for word in part]]
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share, by the mean evidence of a word; ties go to the first in the alphabet.

        The share is that of a ten-word text with the same mean, so that it doesn't approach 1
        just because a text is long.
        """
        words = Counter(LETTERS.findall((text or "").lower()))
        if not self.languages or not any(char.isalpha() for word in words for char in word):
            return UNKNOWN, 0.0
        evidence = self.evidence(list(words), list(words.values())) / words.total() * min(10, words.total())
        shares = np.exp(evidence - evidence.max())
        best = int(shares.argmax())
        return self.languages[best], float(shares[best] / shares.sum())


def training_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` labelled documents of each language, by the hash of their ids; all of rarer ones."""
    labelled = docs.where("lang is not null and text is not null and doc_id is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("_size"))  # a row per language
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return labelled.join(F.broadcast(sizes), "lang").where(place * F.col("_size") < per_language).drop("_size")


def learn(docs: DataFrame, per_language: int = 2000, terms: int = 40_000) -> LanguageModel:
    """A model from the ``text`` and ``lang`` of ``docs``.

    It counts words in a sample of about ``per_language`` documents of each language, and keeps the
    ``terms`` most frequent words and as many character runs of each length, so its size has
    a bound whatever the corpus. Ties go to the first in the alphabet.
    """
    word = F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)"))
    counted = training_sample(docs, per_language).select("lang", word.alias("term")).groupBy("lang", "term").count()
    counted = stored(counted)
    by_word = counted.groupBy("term").agg(F.sum("count").alias("n"), F.map_from_entries(
        F.collect_list(F.struct("lang", "count"))).alias("by_lang"))
    framed = counted.withColumn("term", F.concat(F.lit(" "), "term", F.lit(" ")))

    def runs(length: int) -> DataFrame:
        each = F.expr(f"transform(sequence(1, greatest(length(term) - {length - 1}, 1)), i -> substr(term, i, {length}))")
        return (framed.select("lang", "count", F.explode(each).alias("term")).where(F.length("term") == length)
                .groupBy("lang", "term").agg(F.sum("count").alias("count"))
                .groupBy("term").agg(F.sum("count").alias("n"), F.map_from_entries(
                    F.collect_list(F.struct("lang", "count"))).alias("by_lang")))

    def most_frequent(found: DataFrame, kind: str) -> DataFrame:
        return found.orderBy(F.desc("n"), "term").limit(terms).select(F.lit(kind).alias("kind"), "term", "by_lang")

    tables = [most_frequent(by_word, "word"), *(most_frequent(runs(length), "run") for length in RUNS)]
    kept = reduce(DataFrame.union, tables).toPandas()
    languages = sorted({lang for by_lang in kept.by_lang for lang in by_lang})
    table = {kind: {term: [by_lang.get(lang, 0) for lang in languages]
                    for term, by_lang in zip(rows.term, rows.by_lang)} for kind, rows in kept.groupby("kind")}
    return LanguageModel(languages, table.get("word", {}), table.get("run", {}))


def predict(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of each text; ``und`` and 0 for null or a text without letters."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def predictions(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(shared.value.predict, texts), columns=["lang_pred", "score"])
    # Not for its results: a filter on the prediction would otherwise compute it a second time.
    return predictions.asNondeterministic()(F.coalesce(text, F.lit("")))


@entry_point
def run_language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that saw three quarters of them."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = learn(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", predict(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")

"""Benchmark decontamination: BM25 search of every passage in an index of the test items.

The index holds the test items, the passages of the documents are the queries.  Each item's
scores are divided by the score that it gives itself, so one threshold serves items of any
length.  Blocks of items keep the largest score that each term can add (block-max WAND):
passages and blocks whose bounds stay below the threshold are passed over without scoring.
What is retrieved counts only if the passage holds the item's question and its answer.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.session import entry_point, ship_package
from eventmart.sources.tables import read_table

#: BM25's term saturation and length normalisation.
K1, B = 1.2, 0.75
#: Items are indexed in parts of at most this many words; passages are twice as long and
#: overlap by half, so that every part lies whole in one of them.
PART = 64
PASSAGE = 2 * PART
BLOCK = 16
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Settings:
    """``retrieved``: least share of an item part's own score. ``question``, ``answer``: least
    share of the word runs of each that the passage must hold, as runs of ``run`` words."""

    retrieved: float = 0.6
    question: float = 0.6
    answer: float = 0.6
    run: int = 3


def runs(words: list[str], length: int) -> set[tuple[str, ...]]:
    """The distinct runs of ``length`` words, or all the words as one run if there are fewer."""
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def question_and_answer(text: str, least: int) -> tuple[list[str], list[str]]:
    """An item's words in two parts; the answer is the last sentences of ``least`` words together.

    If that leaves no question, either part is half of the words.
    """
    sentences = [WORD.findall(part) for part in re.split(r"[.?!\n]+", text.lower())]
    words, answer = [word for part in sentences for word in part], 0
    while answer < least and sentences:
        answer += len(sentences.pop())
    cut = len(words) - answer or (len(words) + 1) // 2
    return words[:cut], words[cut:] or words


def added(table: dict[str, tuple[np.ndarray, np.ndarray]], words: list[str], is_open: np.ndarray | None = None) -> np.ndarray:
    """The sums of the words' values by place, over places in open blocks only if these are given."""
    places, values = (np.concatenate(column) for column in zip(*map(table.__getitem__, words)))
    if is_open is not None:
        kept = is_open[places // BLOCK]
        places, values = places[kept], values[kept]
    return np.bincount(places, values)


class ItemIndex:
    """An inverted index of test items with a score bound for each term and block of items."""

    def __init__(self, items: list[tuple[int, str]], settings: Settings = Settings()):
        self.settings = settings
        self.checks = {}
        parts = []
        for item_id, text in items:
            words = WORD.findall((text or "").lower())
            if not words:
                continue
            halves = question_and_answer(text, settings.run)
            self.checks[item_id] = [(n := min(len(half), settings.run), runs(half, n)) for half in halves]
            count = -(-len(words) // PART)
            edges = [len(words) * i // count for i in range(count + 1)]
            parts += [(item_id, Counter(words[low:high])) for low, high in zip(edges, edges[1:])]
        self.item_of = [item_id for item_id, _ in parts]
        mean = sum(words.total() for _, words in parts) / max(1, len(parts))
        spread = Counter(word for _, words in parts for word in words)
        postings: dict[str, dict[int, float]] = defaultdict(dict)
        for part, (_, words) in enumerate(parts):
            norm = K1 * (1 - B + B * words.total() / mean)
            score = {word: math.log(1 + (len(parts) - spread[word] + 0.5) / (spread[word] + 0.5)) * n * (K1 + 1) / (n + norm)
                     for word, n in words.items()}
            own = sum(score.values())
            for word, value in score.items():
                postings[word][part] = value / own
        blocks: dict[str, dict[int, float]] = defaultdict(dict)
        for word, found in postings.items():
            for part, value in found.items():
                blocks[word][part // BLOCK] = max(value, blocks[word].get(part // BLOCK, 0.0))
        self.most = {word: max(found.values()) for word, found in blocks.items()}
        self.postings, self.blocks = ({word: (np.array(list(found)), np.array(list(found.values())))
                                       for word, found in table.items()} for table in (postings, blocks))

    def retrieve(self, words: list[str]) -> set[int]:
        """All items of which a part scores at least the threshold for this passage."""
        known = list(self.most.keys() & words)
        least = self.settings.retrieved
        if sum(map(self.most.__getitem__, known)) < least:
            return set()
        is_open = added(self.blocks, known) >= least
        if not is_open.any():
            return set()
        best = np.flatnonzero(added(self.postings, known, is_open) >= least)
        return {self.item_of[part] for part in best.tolist()}

    def holds(self, words: list[str], item_id: int) -> bool:
        """Whether a text has enough of the item's question and of its answer."""
        shares = [len(half & runs(words, length)) / len(half) for length, half in self.checks[item_id]]
        return shares[0] >= self.settings.question and shares[1] >= self.settings.answer

    def leaked(self, text: str | None) -> list[int]:
        """The items that the text contains, in order of their ids."""
        words = WORD.findall((text or "").lower())
        found: set[int] = set()
        for start in range(0, max(1, len(words) - PASSAGE // 2), PASSAGE // 2):
            found |= self.retrieve(words[start:start + PASSAGE])
        return sorted(item_id for item_id in found if self.holds(words, item_id))


def build_index(benchmark: DataFrame, most_bytes: int = 64 << 20, settings: Settings = Settings()) -> Broadcast:
    """The index of all items (item_id, text) on every executor.

    Test sets are small and don't grow with the corpus; one beyond ``most_bytes`` is refused.
    Items without an id or without words are never found.  Repeated items count once.
    """
    spark = benchmark.sparkSession
    ship_package(spark)
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > most_bytes:
        raise ValueError(f"{size} bytes of test items; pass them in parts of at most {most_bytes}")
    rows = [(row.item_id, row.text) for row in items.orderBy("item_id", "text").collect()]
    return spark.sparkContext.broadcast(ItemIndex(rows, settings))


def leaked_items(text: Column, index: Broadcast) -> Column:
    """The ids of the test items that each text contains; none for null."""
    @F.pandas_udf("array<long>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(index.value.leaked)
    return found(F.coalesce(text, F.lit("")))


@entry_point
def run_leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the test items it contains."""
    index = build_index(read_table(spark, tables_dir, "benchmark"))
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", leaked_items(F.col("text"), index).alias("item_ids"))
    return found.withColumn("contaminated", F.size("item_ids") > 0)

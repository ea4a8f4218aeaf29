import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from eventmart.llm.byte_bpe import RANKS_FILE, load_ranks
from eventmart.llm.lattice import score_documents, spelling, words
from tests.llm.rows import documents, odd_texts, sentence


def test_spelling_adds_up_all_segmentations():
    import ahocorasick
    scores = {0: math.log(0.2), 1: math.log(0.3), 2: math.log(0.1), 3: math.log(0.05)}
    pieces = {"a": 0, "b": 1, "ab": 2, "aba": 3}
    matcher = ahocorasick.Automaton()
    for piece, number in pieces.items():
        matcher.add_word(piece, (number, len(piece) - 1))
    matcher.make_automaton()

    def slow(word):
        return sum(math.exp(scores[n]) * slow(word[len(piece):]) for piece, n in pieces.items() if word.startswith(piece)) if word else 1.0
    for word in ("a", "ab", "abab", "aabbaba"):
        assert math.isclose(math.exp(spelling(matcher, scores, word.encode())), slow(word))
    assert spelling(matcher, scores, b"ab" * 5000) < -1000  # far below the smallest float


def test_base_scores_and_better_model(spark):
    rng = random.Random(8)
    langs = ["en", "de"] * 100
    texts = [sentence(rng, lang, 60) for lang in langs] + odd_texts()
    docs = documents(spark, texts, langs + [None] * len(odd_texts())).withColumn("learn", F.col("doc_id") % 5 != 0)
    ranks = load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    rows = {row.doc_id: row for row in score_documents(docs, ranks).collect()}
    tokens = {i: words(text) + [None] for i, text in enumerate(texts)}
    count = Counter(token for i, found in tokens.items() if i % 5 for token in found)
    total, types = count.total(), len(count)
    assert len(rows) == len(texts)
    for i, found in tokens.items():
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(found), total)
        assert rows[i].n_known == sum(count[token] > 0 for token in found)
        assert math.isclose(rows[i].base_score, sum(math.log10((count[token] + 1) / (total + types + 1)) for token in found), abs_tol=1e-6)
        assert rows[i].score < 0 and math.isfinite(rows[i].score)
    held_out = [i for i in range(200) if i % 5 == 0]
    assert sum(rows[i].score for i in held_out) > sum(rows[i].base_score for i in held_out)


def test_shared_ids_and_empty_table(spark):
    ranks = load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = documents(spark, ["a b", "a b", None]).withColumn("learn", F.lit(True))
    shared = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert [(row.doc_id, row.n_tokens) for row in score_documents(shared, ranks).collect()] == [(None, 7)]
    assert score_documents(docs.limit(0), ranks).count() == 0


def test_texts_of_rare_or_no_language_score_as_if_theirs_were_told_apart(spark, monkeypatch):
    rng = random.Random(9)
    ranks = load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    langs = ["en"] * 60 + ["de"] * 20
    docs = documents(spark, [sentence(rng, lang, 40) for lang in langs], langs).withColumn("learn", F.lit(True))

    def scores(table):
        return {row.doc_id: row.score for row in score_documents(table, ranks).collect()}
    apart = scores(docs)
    unlabelled = scores(docs.withColumn("lang", F.when(F.col("lang") == "en", F.col("lang"))))
    alone = scores(docs.where("lang = 'de'"))
    without = scores(docs.where("lang = 'de'").withColumn("lang", F.lit(None).cast("string")))
    monkeypatch.setattr("eventmart.llm.lattice.LANGUAGES", 1)
    for got, want in ((unlabelled, apart), (scores(docs), apart), (without, alone)):
        assert got.keys() == want.keys() and all(math.isclose(got[i], want[i], abs_tol=1e-6) for i in want)

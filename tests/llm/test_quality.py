import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.llm.quality import Counts, counted, joined_scores, judge, learn, run_source_quality, word_scores
from tests.llm.rows import documents, odd_texts, sentence


def framed(text):
    return ["<s>", "<s>", *(text or "").lower().strip().split(), "</s>"]


def plain_model(texts):
    """Interpolated modified Kneser-Ney smoothing of three words, written out with counters."""
    runs = Counter(run for text in texts for run in zip(framed(text), framed(text)[1:], framed(text)[2:]))
    orders = [runs]
    for _ in range(2):
        orders.append(Counter(run[1:] for run in orders[-1]))
    orders.reverse()

    def off(counts, n):
        size = [sum(1 for x in counts.values() if x == k) for k in range(1, 5)]
        share, k = size[0] / max(1, size[0] + 2 * size[1]), min(n, 3)
        return min(k, max(0.1, k - (k + 1) * share * size[k] / max(1, size[k - 1])))

    def probability(*words):
        p = None
        for length, counts in enumerate(orders, 1):
            run = words[3 - length:]
            after = [n for other, n in counts.items() if other[:-1] == run[:-1]]
            if length == 1:
                p = 1 / (len(counts) + 1)
            if after:
                left = sum(off(counts, n) for n in after)
                own = counts[run] - off(counts, counts[run]) if run in counts else 0
                p = (own + left * p) / sum(after)
        return p

    return probability, [word for (word,) in orders[0]]


def test_equals_the_smoothing_written_out(spark):
    rng = random.Random(13)
    known = [" ".join(rng.choices("abcdefgh", [8, 6, 5, 4, 3, 2, 1, 1], k=12)) for _ in range(40)]
    probability, words = plain_model(known)
    for context in (("a", "b"), ("h", "h"), ("<s>", "<s>"), ("zz", "a"), ("zz", "zz")):
        assert math.isclose(sum(probability(*context, word) for word in [*words, "never seen"]), 1)
    texts = known[:5] + ["a b zz a b", "h h h g g", "zz yy", "A  B\nc", "a " * 300]
    found = {row.doc_id: row for row in word_scores(documents(spark, texts), learn(documents(spark, known))).collect()}
    for i, text in enumerate(texts):
        runs = list(zip(framed(text), framed(text)[1:], framed(text)[2:]))
        assert found[i].n_words == len(runs)
        assert math.isclose(found[i].total, sum(math.log10(probability(*run)) for run in runs), rel_tol=1e-5)
    joined = {row.doc_id: row for row in joined_scores(documents(spark, texts), counted(documents(spark, known))).collect()}
    assert {i: row.n_words for i, row in joined.items()} == {i: row.n_words for i, row in found.items()}
    assert all(math.isclose(row.total, found[i].total, rel_tol=1e-5) for i, row in joined.items())


def test_long_texts_are_scored_in_parts_with_the_same_result(spark, monkeypatch):
    model = learn(documents(spark, ["a b c a b d", "b c a"]))
    hashes = np.array([row[0] for row in spark.range(40).select(F.xxhash64(F.col("id") % 3)).collect()]).view(np.uint64)
    whole = model.score(hashes)
    monkeypatch.setattr("eventmart.llm.quality.PART", 7)
    assert math.isclose(model.score(hashes), whole)


def test_counts_find_every_key_and_no_other():
    keys = np.random.default_rng(5).integers(0, 2**64, 5000, np.uint64)
    counts = Counts(keys[:4000], np.arange(4000, dtype=np.float32), missing=(-1,))
    assert counts[keys][0].tolist() == [*range(4000), *[-1] * 1000]
    assert Counts(keys[:0], np.zeros(0, np.float32), missing=(7,))[keys[:2]][0].tolist() == [7, 7]


def test_noise_goes_and_good_texts_stay(spark):
    rng = random.Random(14)
    good = [sentence(rng, "en", 80) for _ in range(120)]
    noise = [" ".join(f"{word}%%%" for word in sentence(rng, "en", 80).split()) for _ in range(20)]
    docs = documents(spark, good + noise + odd_texts(), ["en"] * 100 + [None] * (40 + len(odd_texts())))
    trusted = spark.range(100).withColumnRenamed("id", "doc_id")
    keep = {row.doc_id: row.keep for row in judge(docs, trusted).collect()}
    assert len(keep) == len(good + noise + odd_texts())
    assert sum(keep[i] for i in range(120)) >= 118 and not any(keep[i] for i in range(120, 140))


def test_a_rare_language_has_training_texts_of_its_own(spark):
    rng = random.Random(15)
    good = [sentence(rng, "de", 80) for _ in range(60)]
    noise = [" ".join(f"{word}%%%" for word in sentence(rng, "de", 80).split()) for _ in range(20)]
    texts = good + noise + [sentence(rng, "en", 80) for _ in range(1500)]
    docs = documents(spark, texts, ["de"] * 80 + ["en"] * 1500)
    trusted = docs.where("doc_id < 60 or lang = 'en'").select("doc_id")
    found = {row.doc_id: row for row in judge(docs, trusted).where("lang = 'de'").collect()}
    assert sum(found[i].keep for i in range(60)) >= 58 and not any(found[i].keep for i in range(60, 80))


@pytest.mark.parametrize("held", [0, 10**6])
def test_every_trusted_text_trains(spark, monkeypatch, held):
    monkeypatch.setattr("eventmart.llm.quality.HELD", held)
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(12)]
    docs = documents(spark, texts * 9)  # the first twelve are trusted, and each has copies in both halves
    found = judge(docs, spark.range(12).withColumnRenamed("id", "doc_id")).where("doc_id >= 12")
    best = found.groupBy(F.col("doc_id") % 12).agg(F.min("perplexity").alias("least"), F.max("perplexity").alias("most")).collect()
    assert len(best) == 12 and all(row.least < 0.6 * row.most for row in best)


def test_spread_counts_leave_few_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr("eventmart.llm.quality.HELD", 0)
    rng = random.Random(19)
    texts = [" ".join(f"{rng.randrange(10**6)}" for _ in range(200)) for _ in range(1000)]

    def size():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size()))

    before = size()
    judge(documents(spark, texts), spark.range(1000).withColumnRenamed("id", "doc_id")).count()
    assert size() - before < sum(map(len, texts))


def test_without_trusted_texts_everything_stays(spark):
    docs = documents(spark, ["a b", "a b", None])
    assert all(row.keep for row in judge(docs, spark.range(0).withColumnRenamed("id", "doc_id")).collect())
    assert judge(docs.limit(0), spark.range(3).withColumnRenamed("id", "doc_id")).count() == 0


def test_texts_of_one_id_are_scored_together(spark):
    docs = documents(spark, ["a b", "a b"]).withColumn("doc_id", F.lit(1).cast("long"))
    assert [row.n_words for row in word_scores(docs, learn(docs)).collect()] == [6]


def test_every_document_counts_for_its_source(spark, tmp_path):
    rng = random.Random(18)
    texts = [sentence(rng, "en", 60) for _ in range(40)] + [" ".join(f"{w}%%%" for w in sentence(rng, "en", 60).split()) for _ in range(10)]
    docs = documents(spark, [*texts, None, ""]).withColumn("source", F.when(F.col("doc_id") < 40, "good").when(F.col("doc_id") < 50, "noise"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(30).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    found = {row.source: row for row in run_source_quality(spark, str(tmp_path)).collect()}
    assert {source: row.documents for source, row in found.items()} == {"good": 40, "noise": 10, None: 2}
    assert found["good"].share_kept > 0.9 and found["noise"].share_kept == 0
    assert found["good"].median_perplexity < found["noise"].median_perplexity

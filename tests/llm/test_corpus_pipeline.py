import random

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, sentence

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(15)
    texts = [sentence(rng, "en", 300) for _ in range(20)]
    item = sentence(rng, "en", 20)
    texts += texts[:5] + [f"{texts[5]} {item}", f"{texts[6]} me@example.org"] + odd_texts()  # made-up address
    documents(spark, texts, ["en"] * len(texts)).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    sizes = []
    for place, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{place}")
        docs = spark.read.parquet(f"{scratch}/{place}")
        sizes.append(docs.count())
        if place < 4:
            assert docs.columns == COLUMNS
        if place == 3:
            assert {row.text[-7:] for row in docs.collect() if row.doc_id == 26} == {"<EMAIL>"}
    no_letter, copies, leaks = 4, 6, 1
    assert sizes == [len(texts) - no_letter, len(texts) - no_letter - copies] + [len(texts) - no_letter - copies - leaks] * 3
    assert all(row.intact for row in docs.collect())


def test_stages_accept_an_empty_table(spark, scratch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, ["a"]).limit(0), scratch).count() == 0


def test_documents_without_any_language_stay(spark):
    docs = documents(spark, ["Some words here.", None, "12 + 3!", "", "日本語"])
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert [(row.doc_id, row.lang) for row in kept.orderBy("doc_id").collect()] == [(0, None), (4, None)]

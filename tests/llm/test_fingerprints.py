import hashlib
import random

from pyspark.sql import functions as F

from eventmart.llm.fingerprints import compare_edited, count_near, near_fingerprints
from tests.llm.rows import SCHEMA, documents, odd_texts, sentence


def test_search_equals_all_pairs(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(63) for _ in range(40)]
    values = list({value ^ sum({1 << rng.randrange(64) for _ in range(n)}) for value in values for n in range(6)})
    table = spark.createDataFrame([(value - (1 << 64) if value >> 63 else value,) for value in values], "fingerprint long")
    for radius in (0, 1, 3, 5):
        pairs = near_fingerprints(table, table, radius).collect()
        assert len(pairs) == sum((a ^ b).bit_count() <= radius for a in values for b in values)
        assert len(set(map(tuple, pairs))) == len(pairs)


def test_edited_text_ends_like_the_next_begins(spark):
    rng = random.Random(4)
    texts = [sentence(rng, "en", 80) for _ in range(60)] + odd_texts()
    rows = {row.doc_id: row for row in compare_edited(documents(spark, texts, first=100)).collect()}
    whole = [text or "" for text in texts]
    assert len(rows) == len(texts)
    for i, text in enumerate(whole):
        following, quarter = whole[(i + 1) % len(whole)], len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        row = rows[100 + i]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.n_chars == len(text)
        assert row.near_next == 1 - (row.fingerprint ^ rows[100 + (i + 1) % len(whole)].fingerprint).bit_count() / 64 or row.fingerprint < 0 \
            or rows[100 + (i + 1) % len(whole)].fingerprint < 0
    assert sum(rows[100 + i].near_edited > rows[100 + i].near_next for i in range(59)) >= 57
    assert rows[163].fingerprint == rows[168].fingerprint  # the same text twice


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b", None, None, None), (1, "c d", None, None, None), (1, "c d", None, None, None), (1, "e f", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit(1)).withColumn("before", F.lit(1))
    assert compare_edited(docs).count() == 3  # repeated rows are one document
    assert compare_edited(docs.limit(0)).count() == 0


def test_near_documents_are_counted_for_every_fiftieth(spark):
    marked = spark.createDataFrame([(0, 5), (1, 5), (50, 7), (51, 31 << 40)], "doc_id long, fingerprint long")
    assert {row.doc_id: row.n_near for row in count_near(marked).collect()} == {0: 2, 1: None, 50: 2, 51: None}

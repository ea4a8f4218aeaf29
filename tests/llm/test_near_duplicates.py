import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventmart.llm.components import components
from eventmart.llm.near_duplicates import near_duplicates, near_links, one_of_each, shingle_fingerprint
from tests.llm.rows import SCHEMA, documents, odd_texts, sentence


def slow_fingerprint(text):
    words = [word for word in "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        dict.fromkeys([9, 10, 11, 12, 13], " ")).split(" ") if word]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values, distance):
    """The smallest index reachable from each value, over all pairs."""
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            root[i] = min(root[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= distance)
    return root


def test_fingerprint_of_odd_texts():
    for text in odd_texts() + ["A b\x0bC  d", "É é É é x"]:
        assert shingle_fingerprint(text) & (1 << 64) - 1 == slow_fingerprint(text)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = [sentence(rng, "en", 400) for _ in range(12)]
    texts += [text.replace("th", "ht", 1) for text in texts[:6]] + texts[:3] * 5 + odd_texts()
    docs = documents(spark, texts, first=10).withColumn("root", F.lit("own")).withColumn("fingerprint", F.lit("own"))
    got = {row.doc_id: row.component_id for row in near_duplicates(docs).collect()}
    want = groups([slow_fingerprint(text) for text in texts], 2)
    assert got == {10 + i: 10 + root for i, root in enumerate(want)}


def test_links_connect_all_values_within_the_distance(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(5)]
    values = list({centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (1 << 64) - 1
                   for centre in centres for _ in range(30)})
    signed = [value - (1 << 64) if value >> 63 else value for value in values]
    links = near_links(spark.createDataFrame([(value,) for value in signed], "fingerprint long"))
    root = {row.node: row.root for row in components(links).collect()}
    want = groups(values, 2)
    for i, value in enumerate(signed):
        assert (root.get(value, value) == root.get(signed[want[i]], signed[want[i]]))
    assert len({root.get(value, value) for value in signed}) == len(set(want))


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {row.root for row in components(links).collect()} == {0}


def test_odd_distance_is_refused(spark):
    with pytest.raises(ValueError):
        near_links(spark.createDataFrame([(1,)], "fingerprint long"), 3)


def test_one_row_stays_of_each_group(spark):
    rows = [(3, "a b c d e", None, None, 9), (1, "a b c d e", "en", "s", 9), (1, "a b c d e", "en", "s", 9),
            (None, "a b c d e", None, None, None), (None, None, None, None, None), (None, None, None, None, None), (7, "other words here", None, None, 1)]
    kept = one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((row.doc_id or 0, row.text or "") for row in kept) == [(0, ""), (1, "a b c d e"), (7, "other words here")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0 and one_of_each(empty).columns == empty.columns

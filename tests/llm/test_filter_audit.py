import random
import re
from itertools import permutations

from eventmart.llm.filter_audit import run_filter_audit, text_counts
from tests.llm.rows import SCHEMA, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(re.findall("[#$%&*|]", text)), len(text))


def fails(docs, doc):
    text = doc[1] or ""
    words, different, capitals, symbols, chars = plain_counts(text)
    tests = {"A": words < 100, "B": 100 * different < 80 * words, "C": 100 * capitals > 10 * chars, "D": symbols > 0,
             "E": any(other[0] < doc[0] and (other[1] or "") == text for other in docs)}
    return {letter for letter, failed in tests.items() if failed}


def audited(docs, labels):
    """The audit, by removing documents filter after filter in every order."""
    failed = {doc[0]: fails(docs, doc) for doc in docs}
    found, shapley = {}, {}
    for part in {doc[2] or "" for doc in docs}:
        ids = [doc[0] for doc in docs if (doc[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                failing = {i for i in ids if letter in failed[i]}
                removed = left & failing
                found[part, order, step] = [
                    len(left - failing), len(removed), len(failing - left), sum(failed[i] == {letter} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed)]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(removed)
                left -= failing
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in found.items()}


def test_counts_equal_those_of_patterns():
    rng = random.Random(8)
    texts = ["".join(rng.choices("abAB#|é日🎉 \t\n\x0b\x0c\r\x1c\x85\xa0", k=rng.randint(0, 80))) for _ in range(2000)]
    for text in texts + [text or "" for text in odd_texts()]:
        assert text_counts(text.encode()) == plain_counts(text)


def test_audit_equals_removing_documents(spark, scratch):
    rng = random.Random(9)
    texts = [" ".join(rng.choices([f"{letter}{i}" for letter in "wA#" for i in range(rng.choice([40, 4000]))][:rng.choice([60, 5000])],
                                  k=rng.choice([50, 100, 200]))) for _ in range(40)]
    texts += texts[:12] * 3 + odd_texts()
    rng.shuffle(texts)
    docs = [(i, text, rng.choice(["en", "de", None, ""]), "s", 1) for i, text in enumerate(texts)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, len(docs), 2)}
    spark.createDataFrame(docs, SCHEMA).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, *both) for i, both in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    rows = run_filter_audit(spark, scratch).collect()
    assert len(rows) == 3 * 120 * 5
    assert {tuple(row)[:3]: tuple(row)[3:] for row in rows} == audited(docs, labels)


def test_repeated_rows_are_no_copies_of_each_other(spark, scratch):
    docs = [(1, "a", "en", "s", 1)] * 3 + [(None, "a", "en", "s", 1), (2, "a", "en", "s", 1)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    first = run_filter_audit(spark, scratch).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed) == (3, 2)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert run_filter_audit(spark, scratch).count() == 0

import re

from pyspark.sql import functions as F

from eventmart.llm.licences import TEMPLATES, find_licences, word_pairs
from tests.llm.rows import documents, odd_texts


def slow(text, likeness=0.8):
    """The licence of each passage by comparing it to every template."""
    plain = text or ""
    found = {}
    for unit in plain.split("\n") + re.split(r"\n[^\w\n]*\n", plain) + [plain]:
        own = set(word_pairs(unit))
        score, name = max((2 * len(own & set(pairs)) / (len(own) + len(pairs)), name) for name, text in TEMPLATES if (pairs := word_pairs(text)))
        if score >= likeness:
            found[name] = max(score, found.get(name, 0))
    return found


def test_equals_comparing_everything(spark):
    notices = [text for _, text in TEMPLATES]
    texts = [f"Some words here.\n{text.upper()}\nMore words." for text in notices] + [text.replace(" ", "\n", 1) for text in notices]
    texts += [" ".join(text.split()[:-n]) for text in notices for n in (1, 2, 4)] + [f"{notices[0]}\n\n{notices[3]}", "free of the MIT license"]
    texts += odd_texts()
    docs = documents(spark, texts).withColumn("licences", F.lit("own"))
    for row in find_licences(docs).collect():
        got = {one.licence: round(one.likeness, 9) for one in row.licences}
        assert list(got.values()) == sorted(got.values(), reverse=True)
        assert got == {name: round(score, 9) for name, score in slow(row.text).items()}, row.text


def test_empty_table(spark):
    assert find_licences(documents(spark, ["a"]).limit(0)).count() == 0

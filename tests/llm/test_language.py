import random

from eventmart.llm.language import UNKNOWN, learn, predict
from tests.llm.rows import SCHEMA, documents, odd_texts, sentence


def test_unseen_texts_and_words(spark):
    rng = random.Random(6)
    langs = ["en", "de"] * 60
    model = learn(documents(spark, [sentence(rng, lang, 40) for lang in langs], langs))
    assert model.languages == ["de", "en"]
    right = [model.predict(sentence(rng, lang, 15))[0] == lang for lang in langs]
    assert sum(right) >= 118
    assert model.predict("schungkeitverschung")[0] == "de"  # no known word, only known runs


def test_odd_rows(spark):
    rng = random.Random(7)
    docs = documents(spark, [sentence(rng, "en", 30), None, "", "x"], ["en", "en", None, None])
    model = learn(docs)
    found = documents(spark, odd_texts())
    found = found.select("text", predict(spark, found["text"], model).alias("found")).collect()
    for row in found:
        has_letter = any(char.isalpha() for char in row.text or "")
        assert (row.found.lang_pred == UNKNOWN) == (not has_letter) and 0 <= row.found.score <= 1


def test_nothing_to_learn_from(spark):
    assert learn(spark.createDataFrame([], SCHEMA)).predict("any text") == (UNKNOWN, 0.0)

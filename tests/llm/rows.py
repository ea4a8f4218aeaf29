"""Documents for the tests. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ["th", "er", "on", "an", "ing", "ed", "wh", "ly"], "de": ["sch", "ung", "ei", "au", "ß", "keit", "ver", "ö"]}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)) + "."


def documents(spark, texts, langs=None, first=0):
    langs = langs or [None] * len(texts)
    rows = [(first + i, text, lang, "test", None if text is None else len(text)) for i, (text, lang) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list:
    """Null, empty, blank, one word, no letter, a very long word and a very long text, other scripts."""
    return [None, "", " \n\t ", "word", "123 456!", "x" * 50_000, "a b c d " * 20_000, "日本語 テキスト 🎉 naïve É", "word"]

import math
import random
from collections import Counter

import pytest

from eventmart.llm.decontaminate import B, K1, ItemIndex, Settings, build_index, leaked_items
from tests.llm.rows import documents, odd_texts, sentence

RNG = random.Random(9)
ITEMS = [(i, f"{sentence(RNG, 'en', RNG.randint(8, 30))} {sentence(RNG, 'en', RNG.randint(2, 9))}") for i in range(60)]


def slow_scores(items, query):
    """BM25 of every item for a passage, as a share of the item's own score."""
    texts = {i: Counter(text.replace(".", "").split()) for i, text in items}
    mean = sum(text.total() for text in texts.values()) / len(texts)
    spread = Counter(word for text in texts.values() for word in text)

    def score(text, asked):
        return sum(math.log(1 + (len(texts) - spread[word] + 0.5) / (spread[word] + 0.5)) * n * (K1 + 1)
                   / (n + K1 * (1 - B + B * text.total() / mean)) for word, n in text.items() if word in asked)
    return {i: score(text, query) / score(text, text) for i, text in texts.items()}


def test_retrieval_equals_scoring_every_item():
    index = ItemIndex(ITEMS, Settings(retrieved=0.4))
    for _ in range(200):
        passage = sentence(RNG, "en", 60).replace(".", "").split() + RNG.choice(ITEMS)[1].replace(".", "").split()[:RNG.randint(0, 20)]
        want = {i for i, score in slow_scores(ITEMS, set(passage)).items() if score >= 0.4}
        assert index.retrieve(passage) == want


def test_items_are_found_anywhere_in_long_texts_and_clean_texts_pass(spark):
    index = build_index(spark.createDataFrame(ITEMS + [(None, "x y"), (99, None), (98, ""), ITEMS[0]], "item_id long, text string"))
    clean = [sentence(RNG, "en", 700) for _ in range(30)]
    leaky = [f"{text[:at]} {ITEMS[i][1]} {text[at:]}" for i, (text, at) in enumerate(zip(clean, range(0, 3000, 100)))]
    docs = documents(spark, clean + leaky + odd_texts())
    found = {row.doc_id: row.items for row in docs.select("doc_id", leaked_items(docs.text, index).alias("items")).collect()}
    assert all(found[i] == [] for i in range(30)) and all(found[30 + i] == [i] for i in range(30))
    assert all(found[60 + i] == [] for i in range(len(odd_texts())))


def test_question_without_its_answer_is_no_leak():
    text = "one two three four five six seven eight. nine ten eleven twelve"
    index = ItemIndex([(1, text)])
    assert index.leaked(f"so {text} so") == [1]
    assert index.leaked("one two three four five six seven eight and then something else entirely") == []


def test_limits(spark):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    with pytest.raises(ValueError):
        build_index(items, most_bytes=2)
    assert build_index(items.limit(0)).value.leaked("a b c") == []

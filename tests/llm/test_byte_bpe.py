import os
import random

import numpy as np
import tiktoken

from eventmart.llm.byte_bpe import RANKS_FILE, SPLIT, coder, encoded_documents, load_ranks
from tests.llm.rows import SCHEMA, documents, odd_texts


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def test_tokens_equal_those_of_merging():
    with open(path(), "rb") as file:
        own = coder(file.read())
    other = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=own.ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdeinrst  '.,\n0189éßñ日🎉", k=200)) for _ in range(300)]
    for text in texts + [text or "" for text in odd_texts()] + ["I'll don't 'S", "  x\n\n  y ", "<|endoftext|>"]:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_round_trip_of_a_table(spark):
    ranks = load_ranks(spark, path())
    docs = documents(spark, odd_texts() + ["same", "same"])
    rows = encoded_documents(docs, ranks).collect()
    assert [bytes(row.decoded).decode() for row in rows] == [row.text or "" for row in rows]
    assert encoded_documents(spark.createDataFrame([], SCHEMA), ranks).count() == 0

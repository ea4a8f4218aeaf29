import os
import random
from functools import cache
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventmart.llm import token_files
from tests.llm.rows import SCHEMA, documents, odd_texts, sentence


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


@cache
def whole():
    return Tokenizer.from_file(path())


def plain(text):
    """The ids of a whole text, by the tokenizer itself."""
    return whole().encode(text or "", add_special_tokens=False).ids + [token_files.END]


def test_words_give_the_ids_of_whole_texts():
    with open(path(), encoding="utf-8") as file:
        own = token_files.coder(file.read())
    rng = random.Random(4)
    texts = ["".join(rng.choices("aeinrstß  '.,\n\t\r\x0b\x1c\x85\xa0́　019ÉéñΣς日🎉", k=200)) for _ in range(500)]
    texts += ["".join(map(chr, rng.choices(range(limit), k=200))) for limit in (128, 600) for _ in range(500)]
    for text in texts + [text or "" for text in odd_texts()] + ["I'll DON'T 's ' s", "a<|endoftext|> b", "e ́x"]:
        assert np.frombuffer(own.encode(text, 1), "<u2").tolist() == whole().encode(text, add_special_tokens=False).ids + [1]


def test_files_are_read_back_in_order(spark, scratch):
    rng = random.Random(6)
    texts = odd_texts() + [sentence(rng, "en", rng.randint(1, 300)) for _ in range(400)] + ["same"] * 50
    docs = documents(spark, texts, first=7)
    docs.repartition(6).withColumnRenamed("source", "file").write.parquet(f"{scratch}/documents.parquet")
    rows = sorted(token_files.run_token_files(spark, scratch).collect())
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = plain(text)
        assert tuple(row)[1:] == (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_one_document_is_read_by_itself(spark, scratch):
    tokenizer = token_files.load_tokenizer(spark, path())
    rows = [(5, "Five words are in here"), (3, None), (5, "again"), (None, "no id")]
    index = token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/t", tokenizer)
    found = token_files.read_tokens(index.where("doc_id = 5").orderBy("start"), f"{scratch}/t", tokenizer).collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in found] == [plain(rows[0][1]), plain("again")]
    assert [row.start for row in found] == [len(plain("no id")) + 1, len(plain("no id")) + 1 + found[0].n_tokens]
    other = index.selectExpr("doc_id", "file", "offset", "size", "'other' as dictionary")
    with pytest.raises(Exception, match="another dictionary"):
        token_files.read_tokens(other, f"{scratch}/t", tokenizer).collect()


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert token_files.run_token_files(spark, scratch).count() == 0

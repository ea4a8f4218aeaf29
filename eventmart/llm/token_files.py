"""Token ids on disk: each document compressed by itself with a shared dictionary, and an index to find it.

A folder holds ``dictionary`` (trained on a sample of serialized id arrays, so that short documents compress
well, too), ``tokens/<number>.zst`` (documents in the order of their ids, one compressed frame each)
and ``index``, a Parquet table with a row for each document: its file, place in it, number of tokens and the
dictionary's hash. One document is read back by fetching its frame alone.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventmart.session import entry_point, run_folder, ship_package
from eventmart.sources.raw import filesystem_of
from eventmart.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END = 1
#: Up to here characters are composed and have one lower-case form wherever they stand.
LATIN = "\u017F"
LETTERS, DIGITS = r"a-z\xAA\xB5\xBA\xC0-\xD6\xD8-\xF6\xF8-\u017F", r"0-9\xB2\xB3\xB9\xBC-\xBE"
#: What the tokenizer merges by itself in a lower-case Latin word.
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^\t-\r \x85\xA0{LETTERS}{DIGITS}]+").findall
#: The characters that stand for bytes when merging: printable ones for themselves, the others from 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARS = [chr(byte if byte in PRINTABLE else 0x100 + sum(b not in PRINTABLE for b in range(byte))) for byte in range(0x100)]
INDEX = "doc_id long, file string, offset long, size long, n_tokens long, dictionary string"


class WordCoder(dict):
    """Token ids of a word, as little-endian integers of ``width`` bytes, by the word.

    The tokenizer lower-cases, drops white space and never joins what it separates, so a text's ids are those of its
    words in turn. A word in Latin letters goes to its merging step at once, which takes a third of the time. A
    bounded number of words is remembered, frequent ones longest.
    """

    REMEMBERED = 400_000

    def __init__(self, tokenizer: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.merge = self.tokenizer.model.tokenize
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.pack(self.tokens(word))
        if len(word) < 100:
            self[word] = ids
        return ids

    def tokens(self, word: str) -> list[int]:
        if max(word, default="") <= LATIN and not any(token in word for token in self.special):
            pieces = PIECES(word.lower())
            if not (word.isascii() and word.isprintable()):
                pieces = ["".join([BYTE_CHARS[byte] for byte in piece.encode()]) for piece in pieces]
            return [token.id for piece in pieces for token in self.merge(piece)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, text: str, end: int) -> bytes:
        if len(self) > self.REMEMBERED:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) + self.pack([end])


@lru_cache(maxsize=2)
def coder(tokenizer: str) -> WordCoder:
    """The coder for a tokenizer file's content, built once in each worker process."""
    return WordCoder(tokenizer)


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file, read on the driver and sent to the executors. Its size is that of the vocabulary."""
    ship_package(spark)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def train_dictionary(docs: DataFrame, tokenizer: Broadcast, end: int, sample: int = 4000, longest: int = 8192,
                     size: int = 65_536) -> bytes:
    """A compression dictionary of at most ``size`` bytes, or none if there is too little text to train one.

    It learns from the ids of about ``sample`` documents of at most ``longest`` bytes, drawn by the hash of
    their doc_id, so what the driver holds has a bound whatever the corpus. Longer documents compress well without.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = docs.where((place * docs.count() < sample) & (F.octet_length("text") <= longest)).select("doc_id", "text").orderBy("doc_id", "text").collect()
    ids = [coder(tokenizer.value).encode(row.text, end) for row in drawn]
    try:
        return zstandard.train_dictionary(size, ids).as_bytes()
    except zstandard.ZstdError:  # too few or too short samples
        return b""


def write_tokens(docs: DataFrame, folder: str, tokenizer: Broadcast, end: int = END) -> DataFrame:
    """Writes the token ids of each text, and ``end`` after them, into a new ``folder``; returns the index.

    Documents are sorted by doc_id over all files; those with the same one go by text, nulls first. A
    null text is empty. A special token's string in a text becomes that token. A task that is repeated
    writes a file of its own, and only the files of tasks that ended well are in the index.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer, end)
    spark.createDataFrame([(dictionary,)], "content binary").write.parquet(f"{folder}/dictionary")
    name = hashlib.sha256(dictionary).hexdigest()
    shared = spark.sparkContext.broadcast(dictionary)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = filesystem_of(f"{folder}/tokens")
        files.create_dir(base, recursive=True)
        file, offset = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zst", 0
        compress = zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(shared.value)).compress
        encode, width = coder(tokenizer.value).encode, coder(tokenizer.value).width
        with files.open_output_stream(f"{base}/{file}", compression=None) as out:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    ids = encode(text, end)
                    frame = compress(ids)
                    out.write(frame)
                    rows.append((doc_id, file, offset, len(frame), len(ids) // width, name))
                    offset += len(frame)
                yield pd.DataFrame(rows, columns=["doc_id", "file", "offset", "size", "n_tokens", "dictionary"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.withColumn("text", F.coalesce("text", F.lit(""))).mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a folder of token files, a row each, with ``start``: how many tokens stand before it.

    Only the files' totals are added up in one place, a row for each file.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return index.join(files, "file").withColumn(
        "start", F.col("_before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).drop("_before")


def read_tokens(index: DataFrame, folder: str, tokenizer: Broadcast) -> DataFrame:
    """Rows of the index with ``ids``: little-endian unsigned 32-bit integers, read from the token files.

    Only the frames of the rows given are read. A dictionary other than the one they were written with is an error.
    """
    spark = index.sparkSession
    shared = spark.sparkContext.broadcast(bytes(spark.read.parquet(f"{folder}/dictionary").first().content))
    names = index.columns

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = filesystem_of(f"{folder}/tokens")
        name = hashlib.sha256(shared.value).hexdigest()
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value)).decompress
        dtype, opened, source = f"<u{coder(tokenizer.value).width}", None, None
        for batch in batches:
            if (batch["dictionary"] != name).any():
                raise ValueError(f"documents in {folder} were written with another dictionary")
            ids = []
            for file, offset, size in zip(batch["file"], batch["offset"], batch["size"]):
                if file != opened:
                    source, opened = files.open_input_file(f"{base}/{file}"), file
                frame = source.read_at(size, offset)
                ids.append(np.frombuffer(decompress(frame), dtype).astype("<u4").tobytes())
            yield batch[names].assign(ids=ids)

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in index.schema)
    return index.mapInPandas(read, f"{schema}, ids binary")


@entry_point
def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, read back from the files written: where its tokens start, how many there are, and their checksum."""
    tokenizer = load_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    folder = run_folder(spark, "tokens")
    index = write_tokens(read_table(spark, tables_dir, "documents"), folder, tokenizer)
    return read_tokens(index, folder, tokenizer).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

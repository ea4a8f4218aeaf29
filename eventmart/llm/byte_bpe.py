"""Byte-level BPE: texts to token ids and back.

The encoder doesn't replay merges.  It takes the longest token that starts at each position
and steps back to a shorter one, or to the token before, where two neighbours would not stay
apart if their bytes were merged by rank.  A sequence whose neighbours all stay apart is the one
that merging gives, and each position is tried a bounded number of times, so the time is linear
in the text.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from eventmart.session import entry_point, ship_package
from eventmart.sources.tables import read_table

#: How the public vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts in ASCII, for the faster pattern library.
SPLIT_ASCII = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteBpe(dict):
    """Token ids of a piece of text, as little-endian unsigned 32-bit integers, by the piece.

    ``ranks`` gives each token's id by its bytes; a lower id merges first.  All single bytes
    must be tokens.  A bounded number of pieces and of pairs of tokens is remembered.
    """

    REMEMBERED = 100_000

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.older: dict[str, bytes] = {}  # what was remembered before, so that frequent pieces stay
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT).findall
        self.split_ascii = re.compile(SPLIT_ASCII, re.ASCII).findall
        self.size = {rank: len(token) for token, rank in ranks.items()}
        self.apart: dict[int, bool] = {}
        self.shorter: dict[int, int | None] = {}
        self.matcher = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.matcher.add_word(token.decode("latin-1"), (rank, len(token) - 1))
        self.matcher.make_automaton()

    def encode(self, text: str) -> bytes:
        if len(self) > self.REMEMBERED:
            self.older = dict(self)
            self.clear()
        if len(self.apart) > 4 * self.REMEMBERED:
            self.apart.clear()
        pieces = self.split_ascii(text) if text.isascii() else self.split(text)
        return b"".join(map(self.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.older.get(piece) or pack(self.tokens(piece.encode()))
        return ids

    def tokens(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [0] * len(piece)
        for last, (token, before) in self.matcher.iter(piece.decode("latin-1")):
            longest[last - before] = token  # the longest ends last
        size, apart = self.size, self.apart
        found: list[int] = []
        closed: set[int] = set()  # positions from which no sequence reaches the end
        start, token, before = 0, longest[0], -1
        while True:
            end = start + size[token]
            fits = apart.get(before << 32 | token)
            if fits is None:
                fits = self.stay_apart(before, token)
            if fits and end not in closed:
                found.append(token)
                if end == len(piece):
                    return found
                start, token, before = end, longest[end], token
            elif (prefix := self.next_shorter(token)) is not None:
                token = prefix
            else:
                closed.add(start)
                token = found.pop()
                start -= size[token]
                before = found[-1] if found else -1

    def next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self.shorter:
            whole = self.bytes_of[token]
            self.shorter[token] = next((self.ranks[whole[:n]] for n in range(len(whole) - 1, 0, -1)
                                        if whole[:n] in self.ranks), None)
        return self.shorter[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both gives these two tokens (``left`` -1: ``right`` alone)."""
        parts = [self.bytes_of[token] for token in (left, right) if token >= 0]
        fits = self.apart[left << 32 | right] = self.merged(b"".join(parts)) == parts
        return fits

    def merged(self, piece: bytes) -> list[bytes]:
        """The tokens left when the neighbours of lowest rank merge until none can."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while True:
            joined = [(self.ranks[both], i) for i in range(len(parts) - 1)
                      if (both := parts[i] + parts[i + 1]) in self.ranks]
            if not joined:
                return parts
            at = min(joined)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]


@lru_cache(maxsize=2)
def coder(rank_lines: bytes) -> ByteBpe:
    """The coder for a rank file's content, built once in each worker process."""
    pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in pairs})


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """A rank file (base64 token and rank per line), read on the driver and sent to the executors.

    Its size is that of the vocabulary, about 1 MB for 50,000 tokens, whatever the corpus.
    """
    ship_package(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, ranks: Broadcast) -> Column:
    """The token ids of each text, as little-endian unsigned 32-bit integers; null is empty."""
    @F.pandas_udf(BinaryType())
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(coder(ranks.value).encode)
    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that token ids stand for: the encoded text's UTF-8; null is empty."""
    @F.pandas_udf(BinaryType())
    def texts(packed: pd.Series) -> pd.Series:
        return packed.map(coder(ranks.value).decode)
    return texts(F.coalesce(ids, F.lit(b"")))


def encoded_documents(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, the text that decoding these gives.

    Every row stays, repeated ones too; a null or empty text has no tokens.
    """
    return docs.withColumn("token_ids", encode(F.col("text"), ranks)).withColumn(
        "decoded", decode(F.col("token_ids"), ranks))


@entry_point
def run_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of tokens and digests of the ids and of the decoded text."""
    ranks = load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    coded = encoded_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return coded.select("doc_id", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))

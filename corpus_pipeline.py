"""From crawled documents to token ids: the stages that prepare a training corpus.

Each stage takes all documents that the one before has kept, from Parquet, and all but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import byte_bpe, decontaminate, language, near_duplicates, pii
from eventmart.session import entry_point, run_folder
from eventmart.sources.tables import read_table


@entry_point
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets ``lang`` to the language found, and drops texts that are in none: null or without a letter.

    Where no document has a language to learn from, ``lang`` stays as it is.
    """
    model = language.learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(spark, F.col("text"), model)
    kept = docs.withColumn("_found", found).where(F.col("_found.lang_pred") != language.UNKNOWN)
    return kept.withColumn("lang", F.col("_found.lang_pred")).select(*docs.columns)


@entry_point
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints are linked by at most two differing bits."""
    return near_duplicates.one_of_each(docs, shingle=3, max_distance=2)


@entry_point
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    index = decontaminate.build_index(read_table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(decontaminate.leaked_items(F.col("text"), index)) == 0)


@entry_point
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind, as in ``<EMAIL>``, and keeps every document."""
    redacted = docs.withColumn("text", pii.redact(F.col("text"), pii.share_detector(spark)))
    return redacted.withColumn("n_chars", F.char_length("text").cast("long"))


@entry_point
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text, and whether they decode to the text again."""
    ranks = byte_bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    coded = byte_bpe.encoded_documents(docs, ranks)
    return coded.select("doc_id", "lang", "source", "n_chars", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        "token_ids", (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("intact"))


STAGES = [
    ("language identification", identify_language),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("byte-level BPE", encode_tokens),
]


@entry_point
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; what each one returns is kept in the shared folder."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Turn a folder of documents into token ids for training, in five stages.

Each stage takes all documents that the one before kept; run() writes its
result as Parquet in the shared checkpoint folder and reads it again, so that
a lost executor never costs more than the current stage. Toxic documents, all
but one of each group of near copies, and documents that hold benchmark
passages are removed; personal data is masked; the rest is encoded.

A null or empty text is a document like any other: texts without words are
copies of each other, and the one that stays has no token ids. Nulls in other
columns are kept, and an empty table gives an empty result at every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.llm import byte_bpe
from rentwatch.llm.benchmark_leaks import with_leaks
from rentwatch.llm.personal_data import mask_personal_data
from rentwatch.llm.simhash import one_of_each
from rentwatch.llm.toxicity import score_toxicity
from rentwatch.llm.words import tokenizer_file
from rentwatch.sources.tables import job_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return scored.where("predicted = 0").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest doc_id of each group of near copies."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = with_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked and n_chars set to the new length."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (packed, 4 bytes each), and in round_trip whether they decode to its text."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.encode_texts(docs, ranks).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))
    return byte_bpe.with_round_trip(tokens, docs, ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_private),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's table."""
    folder = job_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{number}-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

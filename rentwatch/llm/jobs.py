"""Named corpus jobs: (spark, data_folder) -> DataFrame over the folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.llm import byte_bpe, token_file
from rentwatch.llm.benchmark_leaks import with_leaks
from rentwatch.llm.corpus_score import score_against_target
from rentwatch.llm.main_text import extract_main_text
from rentwatch.llm.personal_data import find_personal_data
from rentwatch.llm.quality import score_quality
from rentwatch.llm.simhash import near_duplicates
from rentwatch.llm.spelling import spelling_variants, word_counts
from rentwatch.llm.toxicity import in_training_fold, score_toxicity
from rentwatch.llm.vector_codes import vector_codes
from rentwatch.llm.vector_groups import near_vectors
from rentwatch.llm.words import tokenizer_file
from rentwatch.sources.tables import job_dir, read_table


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page, with its length."""
    return extract_main_text(read_table(spark, base, "pages")).select("page_id", "url", "text", "n_chars")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(read_table(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def embedding_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate vectors and the one kept of each."""
    return near_vectors(read_table(spark, base, "embeddings"))


def document_token_file(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's token ids as byte planes; return place and check sum as read back."""
    path = job_dir(spark, "token-planes")
    token_file.write_token_file(read_table(spark, base, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_file.token_checksums(token_file.read_token_file(spark, path))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash of every document and the group of near copies it is in."""
    return near_duplicates(read_table(spark, base, "documents"))


def documents_with_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark passages: one row per document and passage."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    found = with_leaks(documents, read_table(spark, base, "benchmark"))
    return found.where(F.size("leaks") > 0).select("doc_id", F.inline("leaks"))


def document_byte_bpe(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.encode_texts(read_table(spark, base, "documents"), ranks)
    return byte_bpe.token_digests(tokens, ranks)


def document_quality_loss(spark: SparkSession, base: str) -> DataFrame:
    """How closely each document resembles those labelled as good, by language-model loss per token."""
    good = read_table(spark, base, "labels").where(in_training_fold(F.col("doc_id")) & (F.col("quality") == 1))
    return score_against_target(read_table(spark, base, "documents"), good, tokenizer_file("byte_bpe_50k.tiktoken"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of the training fold."""
    scored = score_toxicity(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from the labels of the training fold."""
    scored = score_quality(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def word_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Near words and common form of every word that the documents hold at least twice."""
    return spelling_variants(word_counts(read_table(spark, base, "documents")).where("n >= 2"))


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Code of every usable vector, with the error it makes."""
    return vector_codes(read_table(spark, base, "embeddings"))

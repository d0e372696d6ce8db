"""The package's operators as jobs over a folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.centroid_clustering import cluster_vectors
from fareway.llm.chat import format_conversations
from fareway.llm.code_search import nearest_vectors
from fareway.llm.html_text import extract_main_text
from fareway.llm.license_scan import scan_licenses
from fareway.llm.mixing import mix_documents, text_topic
from fareway.llm.near_duplicates import near_duplicates
from fareway.llm.packing import pack_documents
from fareway.llm.quality_classifier import in_held_out_fold, score_documents, train_quality_model
from fareway.llm.quality_rules import judge_documents
from fareway.llm.repeated_passages import remove_repeated_passages
from fareway.llm.vector_codes import compress_vectors, with_group_error
from fareway.llm.warc import read_records, write_archives


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The vocabulary that documents are packed with, from the folder in TOKENIZER_DIR."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), rank_file(), capacity=2048)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on, with the measures behind it."""
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = judge_documents(texts, keep_text=False).select("doc_id", "verdict.*")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is by a classifier learned from the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return score_documents(docs, model).select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share at least 0.8 of their word 5-grams, as classes with links."""
    return near_duplicates(read_table(spark, folder, "documents"), similarity=0.8, n=5)


def document_tokens(text_col: str = "text") -> Column:
    """Estimated tokens of a text: a quarter of its bytes."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)) / 4


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability in a mixture with tempered sources, languages and topics."""
    docs = read_table(spark, folder, "documents")
    mixed = mix_documents(docs.select("doc_id", "source", "lang", "text"), text_topic(F.col("text")), document_tokens())
    return mixed.select("doc_id", "source", "lang", "mix.*")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back from them by their index."""
    index = write_archives(read_table(spark, folder, "pages"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest others, by binary code, of every embedding whose id is a multiple of 20."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=10)


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that is no snapshot of a longer one, ready for training."""
    return format_conversations(read_table(spark, folder, "conversations"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document refers to."""
    return scan_licenses(read_table(spark, folder, "documents"))


def digest(numbers) -> str:
    """SHA-256 of integers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding among 16, after three rounds of exact k-means."""
    clusters, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    digests = F.array(*[F.lit(digest(c.tolist())) for c in centroids]).cast("array<string>")
    return clusters.withColumn("centroid_sha256", digests[F.col("cluster")])


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with the error that it costs."""
    coded, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    return with_group_error(coded).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", F.col("group_error").alias("label_error"),
        F.lit(digest(codebooks.ravel().tolist())).alias("codebooks_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    left = remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. All stages but the last return
the columns of the documents table, so any of them can be run again on its stored input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.mixing import mix_documents, text_topic
from fareway.llm.near_duplicates import near_duplicates
from fareway.llm.packing import pack_documents
from fareway.llm.quality_classifier import score_documents, train_quality_model
from fareway.llm.quality_rules import judge_documents
from fareway.llm.queries import document_tokens, rank_file, read_table
from fareway.llm.storage import stored


def whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc`` beside ``columns``, so that no column of its own can clash with results."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weakly supervised quality rules keep."""
    return judge_documents(whole_rows(docs, "text"), keep_text=False).where("verdict.kept").select("doc.*")


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier predicts to be good."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_documents(whole_rows(docs, "text"), model).where("predicted = 1").select("doc.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every class of near duplicates."""
    first = near_duplicates(docs).where("is_first").select("doc_id")
    # Merged at every size: the kept ids grow with the corpus, so they are never broadcast.
    return docs.join(first.hint("merge"), "doc_id", "left_semi").select(*docs.columns)


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that no source, language or topic dominates."""
    rows = whole_rows(docs, "doc_id", "source", "lang", "text")
    return mix_documents(rows, text_topic(F.col("text")), document_tokens()).where("mix.drawn").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's pieces in sequences of 2048 tokens."""
    return pack_documents(docs, rank_file(), capacity=2048)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near duplicates", keep_one_of_each_class),
    ("mixture", draw_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

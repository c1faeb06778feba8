"""Turns raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before
kept, and the folder with the labels and the benchmark.  ``run`` applies all of
them to the folder's documents and stores every stage's result in the shared
folder, so a later stage never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitledger.llm.decontaminate import find_benchmark_passages
from splitledger.llm.line_runs import drop_repeated_runs
from splitledger.llm.queries import piece_digests, quality_model, table
from splitledger.llm.shingle_join import similar_groups
from splitledger.llm.site_quality import add_evidence, classify, site_records
from splitledger.operators.joins import broadcast_if_small
from splitledger.session import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose ids are not among ``ids``; those without an id stay."""
    return docs.join(broadcast_if_small(materialize(ids.distinct(), "dropped-documents")), "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects for their text and site."""
    model = quality_model(docs, table(spark, folder, "labels"))
    records = materialize(site_records(add_evidence(docs.select("source", "lang", "text"), model).drop("text"), "source", "lang"), "sites")
    return classify(add_evidence(docs, model), records, "source", "lang").where("good").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of long line runs; a document that loses all its text goes."""
    rest = drop_repeated_runs(docs)
    return (rest.where("lines_removed = 0 OR length(trim(text)) > 0")
            .withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    groups = similar_groups(docs, SIMILAR_PERCENT, SHINGLE_WORDS)
    return _without(docs, groups.where("doc_id != component_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return _without(docs, find_benchmark_passages(docs, table(spark, folder, "benchmark")).where("doc_id IS NOT NULL").select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text that they decode to."""
    return piece_digests(docs.select("doc_id", "text"), keep=("ids",))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus")
    return docs

"""Queries that apply the operators to the tables of one folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitledger.llm import piece_bpe, token_files
from splitledger.llm.byte_model import score_documents
from splitledger.llm.decontaminate import find_benchmark_passages
from splitledger.llm.line_runs import drop_repeated_runs
from splitledger.llm.main_text import extract_main_text
from splitledger.llm.near_vectors import near_vector_groups
from splitledger.llm.pseudonyms import replace_personal_data
from splitledger.llm.shingle_join import similar_groups
from splitledger.llm.site_quality import add_evidence, classify, fit_classifier, site_records
from splitledger.llm.token_alignment import align_tokens, rate_links
from splitledger.llm.toxicity import find_toxic_passages, fit_toxicity
from splitledger.session import materialize, run_dir

END_OF_DOCUMENT = 2
LEAST_TOXIC = 0.7
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder.  As its texts may be long, tasks get a thousand rows at a time, unless the session says otherwise."""
    if spark.conf.get(BATCH_ROWS) == "10000":  # Spark's default
        spark.conf.set(BATCH_ROWS, "1000")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with its span and edits."""
    return find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced.

    The secret is PSEUDONYM_KEY.  Without it this run makes one of its own, so its pseudonyms match no other run's.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vector_groups(table(spark, folder, "embeddings"), least_cosine=0.95)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 percent alike."""
    return similar_groups(table(spark, folder, "documents"), percent=85, size=4)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without line runs that stand earlier in the corpus."""
    return drop_repeated_runs(table(spark, folder, "documents").select("doc_id", "text"))


def quality_model(docs: DataFrame, labels: DataFrame):
    """The classifier of documents labelled good and not toxic."""
    return fit_classifier(docs, labels, (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Log odds of every document being good, from its text and its site (source and language section)."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    model = quality_model(docs, table(spark, folder, "labels"))
    scored = materialize(add_evidence(docs, model).drop("text"), "text-scores")
    return classify(scored, site_records(scored, "source", "lang"), "source", "lang")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a PPM model of six sevenths of them, beside a word-count baseline."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_documents(table(spark, folder, "documents"), ~held_out)
    return scored.withColumn("held_out", ~F.col("trained")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as counts and SHA-256 digests."""
    return piece_digests(table(spark, folder, "documents").select("doc_id", "text"))


def piece_digests(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode and decode whole texts; one digest row per document, with ``keep`` of "ids" and "decoded"."""
    model = tokenizer_path("piece_bpe_32k.model")
    decoded = piece_bpe.encode_pieces(docs, model, decoded="decoded")
    return decoded.select("doc_id", *keep, F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def write_and_read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token files, read them back and return each one's place, length and checksum."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a model of two thirds of the labels, and its toxic passages."""
    docs, labels = (table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = find_toxic_passages(docs.select("doc_id", "text"), fit_toxicity(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= LEAST_TOXIC).cast("int").alias("predicted"), "passages")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    aligned = align_tokens(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path("byte_bpe_50k.json"),
                           tokenizer_path("piece_bpe_32k.model"), wanted=("n_a", "n_b", "n_groups", "groups_sha256", "links"))
    rated = rate_links(aligned.withColumn("n_links", F.size("links").cast("long")))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

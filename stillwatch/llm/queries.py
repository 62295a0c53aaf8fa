"""Jobs over the corpus tables: each applies one operator to a whole table.

Every job is a function ``(spark, tables_dir) -> DataFrame``. Vocabulary files of tokenizers are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.llm import backoff_lm, cap_filters, decontaminate, language_id, near_text, packing, piece_transducer, surrogates, token_alignment, toxicity, warc_records
from stillwatch.llm.storage import read, stored
from stillwatch.session import run_folder


def _held_out(folds: int):
    """Whether a document is kept out of training: one fold of its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False)).alias("held_out")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label that nearly coincide, with their links and components."""
    return cap_filters.near_vectors(read(spark, tables_dir, "embeddings"))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_text.near_duplicates(read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read(spark, tables_dir, "documents")
    model = language_id.train(docs.where(~_held_out(5)))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out(5), "lang_pred", F.col("lang_score").alias("score")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read(spark, tables_dir, "labels").where(~_held_out(5)))
    return toxicity.score(docs, model).select(
        "doc_id",
        _held_out(5),
        F.col("tox_score").alias("score"),
        (F.col("tox_score") >= 0.5).cast("int").alias("predicted"),
        "tox_matches",
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with the proof that they decode to its exact text."""
    vocabulary = piece_transducer.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", F.col("text").alias("original"))
    decoded = piece_transducer.decode(piece_transducer.encode(docs, vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").alias("n_pieces"),
        F.col("text").eqNullSafe(F.col("original")).alias("lossless"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, packed into sequences of 2,048."""
    encoder, end_id = packing.byte_bpe()
    return packing.pack(read(spark, tables_dir, "documents"), encoder, end_id)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and describe each record."""
    records = warc_records.with_record_types(read(spark, tables_dir, "pages"))
    archives = stored(warc_records.write(records, f"{run_folder(spark, 'warc')}/archives"), "warc")
    files = archives.repartition(spark.sparkContext.defaultParallelism * 4, "path")
    return warc_records.read(files).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, exactly or with few edits."""
    return decontaminate.find_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")).drop(
        "text_hash"
    )


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents that are not held out."""
    docs = read(spark, tables_dir, "documents")
    model, counts = backoff_lm.train(docs.where(~_held_out(10)))
    return backoff_lm.score(docs, model, counts).select(
        "doc_id",
        _held_out(10),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for the personal data in its text."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.pseudonymised(docs, surrogates.distinct_key(docs, surrogates.run_key()))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the piece tokens of every document correspond, with a digest of its groups."""

    def digest(groups: str) -> str:
        return hashlib.sha256(groups.encode()).hexdigest() if groups else ""

    docs = read(spark, tables_dir, "documents")
    return token_alignment.align(docs, token_alignment.load(), digest).withColumnRenamed("groups", "groups_sha256")

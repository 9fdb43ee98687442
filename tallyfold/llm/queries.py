"""Training-data queries over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm import (class_ngrams, contamination, language, licenses, near_duplicates, packing, site_quality,
                           token_alignment, token_ids, toxicity, vector_search)
from tallyfold.session import scratch_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> F.Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a class bigram model that learns from nine tenths of them."""
    docs = table(spark, folder, "documents")
    model = class_ngrams.fit(docs.where(fold(10) != 0))
    return class_ngrams.score(docs, model).select(
        "doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files and read them back: place, number and checksum of each document's ids."""
    path = scratch_folder(spark, "token-files")
    token_ids.write_token_files(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_ids.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens: where each piece lies, with its checksum."""
    packed = packing.pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    model = language.fit(docs.where(fold(4) != 2))
    return language.identify(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score",
                                                 "phrase_bytes")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labels."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels").where(fold(4) != 2))
    return toxicity.score(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=3, threshold=(85, 100))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact and edited copies of benchmark items in all documents."""
    return contamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents from their text, their source and its pages in their language."""
    docs = table(spark, folder, "documents").selectExpr("doc_id", "text", "source site", "lang section")
    scored = site_quality.score_quality(docs, table(spark, folder, "labels").where(fold(4) != 2))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.5).alias("kept"),
                         "evidence", "site_score", "section_score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents: labels, and the places of the counted phrases."""
    def labels(*columns: str) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{c}.label") for c in columns]))), ",")

    return licenses.scan(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"),
        F.coalesce(F.array_max("notices.sure"), F.when(F.size("phrases") > 0, 0.5), F.lit(0.0)).alias("score"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the ids of a byte-level and a sentence-piece tokenizer correspond in all documents."""
    return token_alignment.align(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                 tokenizer_file("piece_bpe_32k.model"))

"""Prepare a document corpus for training: filter, deduplicate, decontaminate and pack.

Each stage reads what the one before it kept, written as a Parquet table in the
shared checkpoint folder, so a lost executor never sends a run back to the start.
All stages but the last return the columns of ``documents``. A filter judges each pair of
doc_id and text by itself, also if an id is null or repeated; copies of a row share its fate.
Null texts count as empty, and so go with the texts without letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm import contamination, language, near_duplicates, packing, queries, toxicity
from tallyfold.session import scratch_folder

#: A text with fewer bytes per phrase looks like no known language.
LEAST_PHRASE_BYTES = 1.3


def _own_id() -> Column:
    """Stands for a document's id while it is judged."""
    return F.xxhash64("doc_id", "text")


def _judged(docs: DataFrame) -> DataFrame:
    return docs.select(_own_id().alias("doc_id"), "text")


def _only(docs: DataFrame, verdicts: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` that ``verdicts`` on :func:`_judged` rows name, or with ``left_anti`` the others."""
    return docs.join(verdicts.select(F.col("doc_id").alias("own_id")).distinct(), _own_id() == F.col("own_id"), how)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that labelled documents have; texts without letters go."""
    found = language.identify(_judged(docs), language.fit(docs))
    return _only(docs, found.where(F.col("lang_pred") != language.UNDETERMINED)
                 .where(F.col("phrase_bytes") >= LEAST_PHRASE_BYTES))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on ``labels``, takes for toxic."""
    scored = toxicity.score(_judged(docs), toxicity.fit(docs, queries.table(spark, sf_dir, "labels")))
    return _only(docs, scored.where(F.col("score") < toxicity.THRESHOLD))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of equal rows."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
            .withColumn("own_id", _own_id()).dropDuplicates(["own_id"]).drop("own_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of an item of ``benchmark``."""
    copies = contamination.find_items(_judged(docs), queries.table(spark, sf_dir, "benchmark"))
    return _only(docs, copies, "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the packed sequences."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = scratch_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a table, which is written
and read again as the next stage's documents. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm import exact_dedup, jobs, ngram_join, sequence_packing, substring_dedup, toxicity
from salesframe.llm.encoders import tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the nearest labelled examples show to be toxic."""
    model = toxicity.fit(docs, jobs.table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).where(F.col("score") < jobs.TOXIC_FROM).select(*docs.columns)


def keep_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is in ``kept``; rows without an id stay if one of them does."""
    return docs.join(kept.select(F.col("doc_id").alias("kept_id")), F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, leave the document with the largest id."""
    return keep_ids(docs, exact_dedup.mark_copies(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave the document with the least id of each class of near copies."""
    return keep_ids(docs, ngram_join.near_classes(docs).where("doc_id <=> class_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; documents of which nothing is left go."""
    cut = substring_dedup.remove_repeats(docs)
    whole = F.col("n_removed") == 0
    return (cut.where(whole | (F.col("n_removed") < F.col("n_words")))
            .withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text"))).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of at most 2048."""
    return sequence_packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_copies", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; the result of the last."""
    folder = jobs.new_folder(spark, "corpus")
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

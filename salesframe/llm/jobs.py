"""The corpus jobs over a folder of tables: each takes (spark, data_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm import (embedding_links, exact_dedup, fingerprints, ngram_join, ranked_search, sentencepiece_codec, sequence_packing, site_quality,
                            substring_dedup, token_shards, toxicity, warc_archive)
from salesframe.llm.encoders import tokenizer_path
from salesframe.session import checkpoint_dir

#: Scores from here on count as toxic.
TOXIC_FROM = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing uses yet, in the folder that all executors share."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4()}"


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few sequences of at most 2048 tokens as best fit finds."""
    return sequence_packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all that share its text."""
    return exact_dedup.mark_copies(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier ones have too, and a digest of the words that stay."""
    cut = substring_dedup.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D\x20]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and report each record."""
    path = new_folder(spark, "pages.warc")
    pages = table(spark, data_dir, "pages")
    warc_archive.write_archive(pages, path)
    kind = pages.schema["page_id"].dataType
    found = warc_archive.check_payloads(warc_archive.read_chunks(spark, path))
    return found.select(F.expr("nullif(record, '')").cast(kind).alias("page_id"), F.col("bytes").alias("payload_bytes"),
                        F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"),
                        F.col("refers_to").cast(kind).alias("refers_to"), "intact")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept from learning; about every third is."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """Learned from the labels that are not held out, with statistics over all documents."""
    return toxicity.fit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(~held_out()))


def toxic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity from 0 to 1, with its nearest labelled examples."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    found = fingerprints.compare_with_edits(table(spark, data_dir, "documents"))
    return found.withColumn("edited_sha256", F.sha2("edited_text", 256)).drop("edited_text")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and the number of its links."""
    return ngram_join.near_classes(table(spark, data_dir, "documents"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they spell its text again."""
    model = tokenizer_path("piece_bpe_32k.model")
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = sentencepiece_codec.decode_ids(sentencepiece_codec.encode_texts(docs, model), model)
    return found.select("doc_id", F.size("ids").alias("n_ids"), "ids", (F.col("decoded") == F.col("text")).alias("spells_text"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards in training order, read these back and digest each sequence."""
    path = new_folder(spark, "shards")
    token_shards.write_shards(table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.tiktoken"))
    return token_shards.read_shards(spark, path).select("slot", (F.octet_length("ids") / 2).cast("int").alias("length"), F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality from its own text and from its source and language there."""
    docs, labels = (table(spark, data_dir, name) for name in ("documents", "labels"))
    classifier = site_quality.fit(docs, labels.where(~held_out()))
    found = site_quality.with_sites(site_quality.classify(docs, classifier), ["source", "lang"])
    return found.select("doc_id", "source", "lang", held_out().alias("held_out"), "evidence", "site_quality", "quality",
                        (F.col("quality") >= 0.5).alias("kept"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links to near ones; the least id of each group is kept."""
    found = embedding_links.near_links(table(spark, data_dir, "embeddings"))
    return found.select("vec_id", F.col("links").alias("n_links"), "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most, by its words."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))

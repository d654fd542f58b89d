"""Named text-corpus jobs over a folder of tables.

Each function takes a session and a folder that holds ``documents.parquet``,
``benchmark.parquet``, ``pages.parquet`` and ``embeddings.parquet``, and applies
one operator to a whole table.  Vocabulary files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (clusters, decontamination, languages, page_text, pieces, quality_rules, repeats, secrets,
                            sharding, simhash, token_files, warc)
from ledgerline.llm.shared import stored, work_dir
from ledgerline.sources.tables import table_path

SHARDS = 8


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it they hold."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def find_secrets(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Secrets of ``docs`` by a forest fitted on the example findings."""
    words = secrets.read_words(vocabulary("word_bpe_49k.json"))
    model = secrets.train(secrets.example_findings(spark, words), words)
    return secrets.scan(docs, words, model, id_col)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in the documents, named by its checksum and not its value."""
    return find_secrets(spark, read(spark, folder, "documents")).select(
        "doc_id", "start", F.char_length("value").cast("long").alias("n_chars"),
        F.sha2("value", 256).alias("value_sha256"), "probability")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return sharding.assign(read(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it is kept."""
    return quality_rules.judge(read(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC archives without repeated payloads and read back."""
    path = f"{work_dir(spark, 'archives')}/warc"
    warc.write_archives(warc.resolve(read(spark, folder, "pages")), path)
    return warc.payload_index(stored(warc.read_archives(spark, path), "archive-records"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract(read(spark, folder, "pages"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the checksum of their decoding."""
    return pieces.round_trip(read(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that two documents share."""
    return repeats.repeated_passages(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as compressed token files and read back."""
    path = work_dir(spark, "tokens")
    token_files.write_files(read(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return token_files.index_files(spark, path)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them.

    The documents of the other third, chosen by the checksum of their id, are
    ``held_out``: their languages can judge the predictions.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    names, profiles = languages.learn(docs.where(~F.col("held_out")))
    return languages.predict(docs.drop("lang"), names, profiles)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the embeddings."""
    return clusters.cluster(read(spark, folder, "embeddings"))

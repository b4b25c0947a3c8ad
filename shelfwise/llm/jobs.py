"""The corpus operators applied to the tables of a folder.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. The folder
holds ``documents.parquet`` (doc_id, text, lang, source), ``embeddings.parquet``
(vec_id, embedding) and ``benchmark.parquet`` (item_id, text). Tokenizer files
are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm import (
    byte_pairs, decontamination, language, packing, passages, personal_data, resampling, sharding, simhash,
    source_audit, token_counts, token_files, vector_search,
)
from shelfwise.llm.tokens import tokenizer_json
from shelfwise.session import new_workspace


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its passages of 50 words or more that others share, slightly edited ones included."""
    return passages.by_document(passages.shared_passages(_documents(spark, tables_dir)))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of the spans that count by their form."""
    return personal_data.detect(_documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_inner_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, tables_dir), tokenizer_json())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify(_documents(spark, tables_dir))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token files and index what is read back from them."""
    path = new_workspace(spark, "token-files")
    token_files.write_token_files(_documents(spark, tables_dir), path, tokenizer_json())
    return token_files.read_token_files(spark, path)


def mixed_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; each shard holds the corpus's mixture of sources.

    The shards' row counts are what is kept equal, so no place is given for a
    larger number of shards.
    """
    placed = sharding.interleave_shards(_documents(spark, tables_dir))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.find_contamination(
        _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(_documents(spark, tables_dir), tokenizer_json())


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the ten terms that set each one most apart."""
    return source_audit.audit_sources(_documents(spark, tables_dir))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, with digests of their ids and of the text decoded from them."""
    ranks = byte_pairs.read_ranks()
    decoded = byte_pairs.decode(byte_pairs.encode(_documents(spark, tables_dir), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to be like the benchmark's texts; all are returned with their scores."""
    return resampling.resample(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

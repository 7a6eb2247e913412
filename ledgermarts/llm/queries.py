"""The corpus operators applied to staged tables; each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermarts.llm import likelihood, line_dedup, mixing, near_dedup, neighbours, packing, quality, sharding, simhash_dedup, vector_codes
from ledgermarts.session import new_run_dir

SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in shards of nearly equal bytes, each with its place in its shard."""
    text = F.coalesce("text", F.lit(""))
    records = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    key = ["doc_id", "text_crc32"]
    loads = sharding.slot_loads(records, key, "size")
    shard_of = sharding.assign_slots({s: size for s, (size, _) in loads.items()}, SHARDS)
    slot_map = sharding.store_map(spark, new_run_dir(spark, "slot-map"), 1, shard_of, loads)
    return sharding.shard_records(records, key, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as byte-level tokens, an end mark each, packed into sequences of permitted lengths."""
    docs = _table(spark, tables_dir, "documents")
    tokens = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return packing.pack(docs.select("doc_id", tokens.alias("tokens")), "tokens")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of all documents under a model of the whole corpus."""
    docs = _table(spark, tables_dir, "documents")
    return likelihood.score_likelihood(docs, likelihood.fit_characters(docs))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, each line only where it occurs first."""
    return line_dedup.dedup_lines(_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As much text as the corpus has, with every source holding the same share of it."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"), copy_column="copy")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels of four fifths of the ids."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.fit_quality(docs, _table(spark, tables_dir, "labels").filter(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2)


def vector_codes_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of four bytes for every embedding, with its exact error."""
    return vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"))


def simhash_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word runs differ in at most 4 of 64 bits."""
    return simhash_dedup.simhash_duplicates(_table(spark, tables_dir, "documents"))

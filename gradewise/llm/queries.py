"""Corpus queries over a folder of Parquet tables: each reads its whole table and applies one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.alignment import align_tokenizers
from gradewise.llm.decontamination import find_contamination
from gradewise.llm.encoders import byte_encoder, piece_encoder
from gradewise.llm.language_id import identify_languages
from gradewise.llm.license_scan import scan_licenses
from gradewise.llm.near_duplicates import near_duplicates
from gradewise.llm.packing import pack, token_pieces
from gradewise.llm.phrases import mine_phrases
from gradewise.llm.quality_rules import judge_quality
from gradewise.llm.sharding import shard_documents
from gradewise.llm.url_rules import judge_urls, rule_table
from gradewise.llm.web_archive import archived_pages
from gradewise.session import work_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, by 4-word shingles and a similarity of 0.8."""
    return near_duplicates(_read(spark, folder, "documents"), shingle_words=4)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(_read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, and whether it is clear enough to keep the document."""
    return identify_languages(_read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by the host and path rules."""
    return judge_urls(_read(spark, folder, "pages"), rule_table(spark))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as 24 shards of equal row counts, and report each as read back from there."""
    shards = shard_documents(_read(spark, folder, "documents"), work_dir(spark, "document-shards"), shards=24)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shards.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and verdict."""
    return judge_quality(_read(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report the records as read back."""
    return archived_pages(_read(spark, folder, "pages"), work_dir(spark, "page-archive"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the place."""
    return find_contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens, and a checksum of its ids."""
    parts = token_pieces(_read(spark, folder, "documents"), byte_encoder(specials=True), capacity=2048)
    placed = pack(parts.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                         "sequence_id", "offset")


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best, among those found 30 times or more."""
    return mine_phrases(_read(spark, folder, "documents"), min_count=30, top=2000)


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How well two public tokenizers' ids match in every document, with a digest of the alignment."""
    aligned = align_tokenizers(_read(spark, folder, "documents"), byte_encoder(), piece_encoder())
    digest = F.when(F.col("alignment") == "", "").otherwise(F.sha2("alignment", 256))
    return aligned.withColumn("groups_sha256", digest).drop("alignment")

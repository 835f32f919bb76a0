"""Turn raw documents into encoded training texts, one written table per stage.

Languages, quality, near copies and benchmark passages each decide which
documents go on; the last stage encodes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.decontamination import find_contamination
from gradewise.llm.language_id import identify_languages
from gradewise.llm.near_duplicates import near_duplicates
from gradewise.llm.quality_rules import judge_quality
from gradewise.llm.segmentation import read_vocabulary, sample_segmentations
from gradewise.session import work_dir, written


#: Marks the column that numbers the rows, as document ids can be missing or shared.
ROW_KEY = "corpus.row_key"


def _keyed(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a unique key per row, and the key's name.

    The first stage adds the key and writes it once, so that every later read
    sees the same keys. It is known by a mark that Parquet files keep, not by
    its name, which the documents may use themselves.
    """
    for field in docs.schema:
        if (field.metadata or {}).get(ROW_KEY):
            return docs, field.name
    name = "row_key"
    while name in map(str.lower, docs.columns):
        name += "_"
    key = F.monotonically_increasing_id().alias(name, metadata={ROW_KEY: True})
    return written(docs.select("*", key), work_dir(spark, "corpus-rows")), name


def _without(docs: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not among the rejected ones."""
    return docs.join(rejected.select(key).distinct(), key, "left_anti").select(*docs.columns)


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters (NULL and empty texts too) or without a clear language."""
    docs, key = _keyed(spark, docs)
    return _without(docs, identify_languages(docs, id_column=key).filter("not kept"), key)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules (NULL and empty texts too) or stand out from their group."""
    docs, key = _keyed(spark, docs)
    return _without(docs, judge_quality(docs, id_column=key).filter("not kept"), key)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest document id, if any has one.

    NULL and empty texts are copies of nothing and stay.
    """
    docs, key = _keyed(spark, docs)
    groups = near_duplicates(docs, id_column=key, shingle_words=5).select(key, "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key"))).alias("first")
    kept = groups.join(docs.select(key, "doc_id"), key).groupBy("component_id").agg(first)
    return docs.join(kept.select(F.col("first.key").alias(key)), key, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; NULL and empty texts hold none."""
    docs, key = _keyed(spark, docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, find_contamination(docs, benchmark, id_column=key), key)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document as one sampled segmentation into vocabulary pieces; NULL and empty texts have none."""
    encoded = sample_segmentations(docs, read_vocabulary(), samples=1)
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "log_probability")


STAGES = [
    ("language", keep_clear_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each one's result before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Take in rating workbooks as they arrive, each file once, with a log of what every file delivered.

Each micro-batch writes its ratings to a fresh folder and then commits one log
row per file, which names that folder. The rating table is what committed rows
name, so a stopped attempt leaves nothing behind in it, and a replayed batch or
a file that arrives again finds itself in the log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.config import DEFAULT_CONFIG
from gradewise.plans.workbooks import decode_workbooks, keyed_ratings
from gradewise.session import written
from gradewise.streaming.versioned import VersionedTable

FILES = "file_id long, kind string, path string, content binary"
LOG_COLUMNS = ["file_id", "kind", "path", "status", "ratings", "scored", "units", "misfits", "first_entry", "last_entry"]


def intake_log(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/log", keys=["file_id"])


def run_intake(files: DataFrame, root: str) -> None:
    """Take in a stream of files (file_id, kind, path, content) under `root`, until no more are waiting."""
    spark = files.sparkSession
    log = intake_log(spark, root)

    def take(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id + 1):
            return
        known = log.read()
        batch = batch.filter(F.col("kind").isin("main", "cohort"))
        new = batch if known is None else batch.join(known.select("file_id"), "file_id", "left_anti")
        folder = f"{root}/batches/{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        decoded = written(decode_workbooks(new.dropDuplicates(["file_id"])), f"{folder}/decoded")
        written(keyed_ratings(decoded.filter("failure is null")), f"{folder}/ratings")
        entries = delivered(new.drop("content").dropDuplicates(["file_id"]), decoded).withColumn("folder", F.lit(folder))
        log.merge(entries, batch_id + 1, lambda current, added: added if current is None else current.unionByName(added))

    (files.writeStream.foreachBatch(take).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def delivered(files: DataFrame, decoded: DataFrame) -> DataFrame:
    """One log row per file: whether it could be read, and what its rows hold."""
    scored = (F.col("result") == DEFAULT_CONFIG.scored_result) & F.col("points_scored").isNotNull()
    rows = keyed_ratings(decoded.filter("failure is null")).join(
        decoded.select("file_id", "sheet_row", F.size("misfits").alias("_misfits")), ["file_id", "sheet_row"])
    counts = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_if(scored).alias("scored"),
        F.countDistinct(F.struct("event", "participant", "trial")).alias("units"),
        F.sum("_misfits").cast("long").alias("misfits"), F.min("entered_at").alias("first_entry"),
        F.max("entered_at").alias("last_entry"))
    failed = decoded.filter("failure is not null").select("file_id", F.lit(True).alias("_failed"))
    status = F.when(F.col("_failed"), "unreadable").when(F.col("ratings").isNull(), "empty").otherwise("loaded")
    return (files.join(counts, "file_id", "left").join(failed, "file_id", "left")
            .withColumn("status", status).na.fill(0, ["ratings", "scored", "units", "misfits"]).select(*LOG_COLUMNS))


def read_intake_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The ratings of all files taken in."""
    folders = [r[0] for r in intake_log(spark, root).read().select("folder").distinct().collect()]  # one per batch
    return spark.read.parquet(*[f"{folder}/ratings" for folder in folders])

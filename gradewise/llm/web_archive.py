"""Write pages as WARC archives and read them back by verified record boundaries.

Spark's text writer puts a record on each "line" and the blank lines that close
a record between them, so archives go to any store that Spark can write. The
reader splits files at the version mark that opens a record. A payload may hold
that mark too; so each piece only proposes a record and, by its declared
length, where the next one must begin. Following these links from the start of
the file keeps the true records.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.session import materialize, work_dir

#: Opens every record, followed by the rest of the version line.
MARK = "WARC/1."
#: The rest of the version lines that can be read; the last one is written.
VERSIONS = ("0\r\n", "1\r\n")
RECORD_END = "\r\n\r\n"
#: Payloads of fewer bytes are always stored in full.
MIN_SHARED_BYTES = 100


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row into a new folder of archive files.

    Of rows with equal payloads of at least 100 bytes, those with the smallest
    id become `response` records and the others `revisit` records without a
    payload that refer to it. A NULL payload is empty, a NULL id or URL an
    empty field. Line breaks in a URL are left out, as a header line cannot
    hold them. Other columns are ignored.
    """
    payload = F.coalesce(payload_column, F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.coalesce(url_column, F.lit("")).alias("url"),
                        payload.alias("payload"), F.octet_length(payload).alias("bytes"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"))
    shared = work_dir(pages.sparkSession, "shared-payloads")
    (rows.filter(F.col("bytes") >= MIN_SHARED_BYTES).groupBy("digest")
     .agg(F.min("id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
     .write.parquet(shared))
    joined = rows.join(pages.sparkSession.read.parquet(shared), "digest", "left")
    repeats = F.coalesce(F.col("original") != F.col("id"), F.col("original").isNotNull())
    fields = [
        ("WARC-Type", F.when(repeats, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("X-Payload-Length", F.col("bytes").cast("string")),
        ("WARC-Refers-To", F.when(repeats, F.concat(F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(">")))),
        ("Content-Type", F.lit("text/html")),
        ("Content-Length", F.when(repeats, "0").otherwise(F.col("bytes").cast("string"))),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields]
    record = F.concat(F.lit(MARK + VERSIONS[-1]), F.concat_ws("", *lines), F.lit("\r\n"),
                      F.when(repeats, "").otherwise(F.col("payload")))
    joined.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of WARC 1.0 and 1.1 files in a folder, plain or compressed with gzip (`.gz`).

    Returns one row per record reached from the start of its file: file, start
    (its byte offset), type, record_id, uri, refers_to, payload_bytes and
    payload_digest (SHA-256 in hex). Both are taken from the stored bytes, or
    for a revisit from its header. What follows a broken record in a file is
    not reached. A file that does not open with a record of these versions is
    an error. An empty folder has no records.
    """
    value = F.col("value")
    header = F.substring_index(value, RECORD_END, 1)
    source = spark.read.option("lineSep", MARK).text(path).select(
        value, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"))
    known = F.substring(value, 1, len(VERSIONS[0])).isin(*VERSIONS)
    body = F.octet_length("header") + len(RECORD_END)
    found = materialize(
        source.withColumn("header", header)
        .withColumn("length", F.try_to_number(_field("Content-Length"), F.lit("999999999999")).cast("long"))
        .select("file", "block", "row", F.octet_length("value").cast("long").alias("size"), "length",
                F.sha2(value.cast("binary"), 256).alias("content"), known.alias("known"),
                F.when(known & F.col("length").isNotNull(), body + F.col("length") + len(RECORD_END)).alias("declared"),
                _field("WARC-Type").alias("type"), _field("WARC-Record-ID").alias("record_id"),
                _field("WARC-Target-URI").alias("uri"), _field("WARC-Refers-To").alias("refers_to"),
                _field("X-Payload-Length").cast("long").alias("full_bytes"),
                _field("WARC-Payload-Digest").alias("full_digest"),
                F.sha2(F.substring(F.col("value").cast("binary"), body + 1, F.col("length").cast("int")), 256)
                .alias("digest")))
    links = (found.select("file", "block", "row", "size", "known", "declared").groupBy("file")
             .applyInPandas(_reachable, "file string, row long, start long, record_row long"))
    placed = materialize(found.join(links, ["file", "row"]))
    records = placed.filter("row = record_row")
    split = records.filter("declared > size").select("file", "record_row", "length")
    digests = _joined_payloads(source, placed, split)
    stored = F.coalesce("joined_digest", "digest")
    revisit = F.col("type") == "revisit"
    return records.join(digests, ["file", "record_row"], "left").select(
        "file", "start", "type", "record_id", "uri", "refers_to",
        F.when(revisit, F.col("full_bytes")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("full_digest", "^sha256:", "")).otherwise(stored).alias("payload_digest"))


def _field(name: str) -> Column:
    text = F.regexp_extract("header", rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1)
    return F.when(text != "", text)


def _reachable(pieces: pd.DataFrame) -> pd.DataFrame:
    """Follow one file's records from its start, by pointer jumping over the proposed links.

    Each round doubles how far every pointer reaches and marks what the marked
    records point to. Pieces between two records belong to the earlier one.
    """
    pieces = pieces.sort_values(["block", "row"])
    mark = len(MARK)
    start = np.cumsum(pieces["size"].to_numpy() + mark) - pieces["size"].to_numpy() - 2 * mark
    n = len(start)
    if not pieces["known"].to_numpy()[start == 0].any():
        raise ValueError(f"{pieces['file'].iloc[0]} does not open with a WARC 1.0 or 1.1 record")
    follows = start + mark + pieces["declared"].fillna(-1).to_numpy(dtype=np.int64)
    place = np.minimum(np.searchsorted(start, follows), n - 1)
    linked = pieces["declared"].notna().to_numpy() & (start[place] == follows)
    pointer = np.append(np.where(linked, place, n), n)
    reached = np.zeros(n + 1, dtype=bool)
    reached[np.flatnonzero(start == 0)[:1]] = True
    while True:
        reached[pointer[reached]] = True
        further = pointer[pointer]
        if np.array_equal(further, pointer):
            break
        pointer = further
    reached = reached[:n] & pieces["declared"].notna().to_numpy()
    owner = np.maximum.accumulate(np.where(reached, np.arange(n), -1))
    row = pieces["row"].to_numpy()
    kept = owner >= 0
    return pd.DataFrame({"file": pieces["file"].to_numpy()[kept], "row": row[kept], "start": start[kept],
                         "record_row": row[owner[kept]]})


def _joined_payloads(source: DataFrame, placed: DataFrame, split: DataFrame) -> DataFrame:
    """Digests of those payloads that hold the version mark and so were read in several pieces.

    The pieces' texts are read again and found by their own digest, so it does
    not matter how that second read numbers or splits them.
    """
    parts = placed.select("file", "row", "record_row", "content").join(split, ["file", "record_row"])
    if parts.isEmpty():
        return split.select("file", "record_row", F.lit(None).cast("string").alias("joined_digest"))
    texts = (source.select(F.sha2(F.col("value").cast("binary"), 256).alias("content"), "value")
             .join(parts.select("content").distinct(), "content", "left_semi").dropDuplicates(["content"]))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", "value"))), lambda p: p["value"]), MARK)
    return (parts.join(texts, "content").groupBy("file", "record_row")
            .agg(whole.alias("value"), F.first("length").alias("length"))
            .select("file", "record_row", F.sha2(F.substring(
                F.col("value").cast("binary"),
                F.octet_length(F.substring_index("value", RECORD_END, 1)) + len(RECORD_END) + 1,
                F.col("length").cast("int")), 256).alias("joined_digest")))


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write pages to an archive at `path` and report each as read back from there.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    write_archive(pages, path)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(.*)>$", 1).try_cast("long")
    return read_archive(pages.sparkSession, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))

"""Identify each document's language from its text, its declared language and where it comes from.

The text's likelihood under every language comes from counts of letter triples.
Three more sources of evidence are learned from all documents by grouped
aggregation: how often each language declares each tag, which languages an
address suffix holds, and which its hosts hold. A host with few documents leans
on its suffix, and a suffix on the whole. A document does not vote for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.llm.words import pieces
from gradewise.session import materialize

#: Labelled documents per language that the letter model is fitted on, at most.
FIT_DOCUMENTS = 2000
CODES = 1 << 15
#: Triples of one text overlap and repeat, so a longer text counts no more than so many of them.
FULL_WEIGHT = 200
#: Documents' worth of trust in the wider group.
SMOOTHING = 20.0
#: A document has no vote for a language that its text fits with a lower probability.
LEAST_VOTE = 1e-6
#: Tags that declare no language: undetermined, several, and none.
NO_LANGUAGE = ("und", "mul", "zxx")


def _letter_table() -> np.ndarray:
    """Bytes as small codes: 0 for all but letters, A-Z as a-z, every non-ASCII byte its own."""
    table = np.zeros(256, dtype=np.uint32)
    for byte in range(256):
        if byte >= 0x80:
            table[byte] = byte
        elif chr(byte).isalpha():
            table[byte] = byte | 0x20
    return table


_LETTERS = _letter_table()


def web_evidence(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Add `lang`, declared by the markup of a page, and `source`, the host of its address."""
    return pages.withColumns({
        "lang": F.lower(F.nullif(F.regexp_extract(html_column, r"(?i)<html[^>]*\blang=[\"']?([a-z]{2,3})", 1), F.lit(""))),
        "source": F.lower(F.nullif(F.regexp_extract(url_column, r"://([^/?#:]*)", 1), F.lit("")))})


def declared_language(tag: Column) -> Column:
    """The language of a declared tag: `en` for en, EN and en-US; NULL if it names none."""
    name = F.regexp_extract(F.lower(F.trim(tag.cast("string"))), r"^([a-z]{2,8})(?:[-_].*)?$", 1)
    return F.when((name != "") & ~name.isin(*NO_LANGUAGE), name)


def identify_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       declared_column: str = "lang", host_column: str = "source",
                       min_probability: float = 0.5, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Name each document's most probable language.

    Every declared language can be a result; spellings and regions of a tag
    count as one. Returns one row per input row: the id, language,
    probability, declared (the language of its tag) and kept. A document is rejected if its text has no letters (NULL and empty
    texts too; their language is NULL) or no language reaches
    `min_probability`. A NULL declared language is no evidence; documents with
    a NULL host share one. Without any declared language every document is
    rejected, as there is nothing to learn from. Ties go to the language
    declared more often. Repeated rows repeat their result; other columns are
    ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         declared_language(F.col(declared_column)).alias("declared"),
                         F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"))
    declared = (source.filter("declared is not null").groupBy("declared").count()
                .orderBy(F.desc("count"), "declared").collect())
    languages = [r["declared"] for r in declared]
    if not languages:
        return source.select(F.col("id").alias(id_column), F.lit(None).cast("string").alias("language"),
                             F.lit(0.0).alias("probability"), "declared", F.lit(False).alias("kept"))
    shares = {r["declared"]: min(1.0, fit_documents / r["count"]) for r in declared}
    model = _fit(source.sampleBy("declared", shares, seed=11), languages)
    scored = materialize(source.mapInArrow(
        lambda batches: _score(batches, model),
        f"id {dict(source.dtypes)['id']}, declared string, host string, letters long, text_score array<double>")
        .withColumn("vote", F.transform(_softmax(F.col("text_score")), lambda v: F.when(v < LEAST_VOTE, 0.0).otherwise(v)))
        .withColumn("suffix", F.regexp_extract("host", r"\.([^.]*)$", 1)))
    return _fuse(scored, languages, min_probability).withColumnRenamed("id", id_column)


def _triples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all letter triples that lie in one text, and where each text's begin."""
    letters = _LETTERS[data]
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    used = (b > 0) & ((a > 0) | (c > 0))
    for back in (1, 2):
        cut = offsets[1:-1] - back
        used[cut[(cut >= 0) & (cut < len(used))]] = False
    place = np.flatnonzero(used)
    code = ((a[place] << np.uint32(16)) | (b[place] << np.uint32(8)) | c[place]) * np.uint32(2654435761)
    return (code >> np.uint32(17)).astype(np.int64), np.searchsorted(place, offsets)


def _fit(sample: DataFrame, languages: list[str]) -> np.ndarray:
    """Log-probabilities of triple codes, one row per language."""
    def count(batches):
        index = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            names = batch.column("declared").to_pylist()
            for first, end, data, offsets in pieces(batch.column("text")):
                codes, at = _triples(data, offsets)
                owner = np.repeat([index[n] for n in names[first:end]], np.diff(at)).astype(np.int64)
                found, n = np.unique(owner * CODES + codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found // CODES), pa.array(found % CODES), pa.array(n)],
                                                 names=["language", "code", "n"])

    totals = np.full((len(languages), CODES), 0.5)
    counts = sample.mapInArrow(count, "language long, code long, n long").groupBy("language", "code").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    totals[table["language"], table["code"]] += table["n"]
    return np.log(totals / totals.sum(axis=1, keepdims=True)).astype(np.float32)


def _score(batches: Iterator[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in pieces(batch.column("text")):
            codes, at = _triples(data, offsets)
            letters = np.diff(at)
            filled = np.flatnonzero(letters)
            scores = np.zeros((end - first, len(model)))
            for i, row in enumerate(model):
                if len(filled):
                    scores[filled, i] = np.add.reduceat(row[codes], at[:-1][filled], dtype=np.float64)
            scores *= np.minimum(1, FULL_WEIGHT / np.maximum(letters, 1))[:, None]
            part = batch.slice(first, end - first)
            ends = pa.array(np.arange(end - first + 1, dtype=np.int32) * len(model))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("declared"), part.column("host"), pa.array(letters),
                 pa.ListArray.from_arrays(ends, pa.array(scores.ravel()))],
                names=["id", "declared", "host", "letters", "text_score"])


def _softmax(scores: Column) -> Column:
    weights = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    return F.transform(weights, lambda w: w / total)


def _votes(voters: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and language with any votes, their sum; the place behind the last language counts the documents."""
    votes = voters.select(*keys, F.posexplode(F.array_append("vote", F.lit(1.0))).alias("language", "votes"))
    return votes.filter("votes > 0").groupBy(*keys, "language").agg(F.sum("votes").alias("votes"))


def _as_array(votes: DataFrame, keys: list[str], languages: int, name: str) -> DataFrame:
    """One row per group with its votes for all languages in order, and then its number of documents."""
    found = votes.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("language", "votes"))).alias("found"))
    return found.select(*keys, F.transform(F.sequence(F.lit(0), F.lit(languages)), lambda i: F.coalesce(
        F.element_at("found", i), F.lit(0.0))).alias(name))


def _fuse(scored: DataFrame, languages: list[str], min_probability: float) -> DataFrame:
    n = len(languages)
    by_host = materialize(_votes(scored.filter("letters > 0"), ["suffix", "host", "declared"]))
    total = lambda *keys: by_host.groupBy(*keys, "language").agg(F.sum("votes").alias("votes"))
    overall = {r["language"]: r["votes"] for r in total().collect()}
    overall = [overall.get(i, 0.0) for i in range(n + 1)]
    everywhere = F.array(*[F.lit((v + 1 / n) / (overall[n] + 1)) for v in overall[:n]])
    first = lambda votes: F.slice(votes, 1, n)
    smoothed = lambda votes, count, wider: F.zip_with(
        votes, wider, lambda v, p: (v + SMOOTHING * p) / (count + SMOOTHING))
    suffixes = _as_array(total("suffix"), ["suffix"], n, "votes").select(
        "suffix", smoothed(first("votes"), F.element_at("votes", -1), everywhere).alias("suffix_prior"))
    hosts = _as_array(total("suffix", "host"), ["suffix", "host"], n, "host_votes").join(suffixes, "suffix")
    # How probable each language makes this tag; one more vote is spread over all tags.
    tag_given = F.zip_with(first("votes"), F.array(*[F.lit(v + 1.0) for v in overall[:n]]), lambda v, all_: (v + 0.01) / all_)
    tags = _as_array(total("declared").filter("declared is not null"), ["declared"], n, "votes").select(
        "declared", tag_given.alias("tag_given"))
    own = F.zip_with(first("host_votes"), "vote", lambda h, v: F.greatest(h - v, F.lit(0.0)))
    host_prior = smoothed(own, F.element_at("host_votes", -1) - 1, F.col("suffix_prior"))
    even = F.array_repeat(F.lit(1.0), n)
    evidence = F.zip_with(host_prior, F.coalesce("tag_given", even), lambda a, b: F.log(a) + F.log(b))
    known = F.col("letters") > 0
    return (scored.join(hosts, ["suffix", "host"], "left").join(tags, "declared", "left")
            .withColumn("score", F.when(known, F.zip_with("text_score", evidence, lambda a, b: a + b)))
            .withColumn("chance", _softmax(F.col("score")))
            .withColumn("probability", F.coalesce(F.array_max("chance"), F.lit(0.0)))
            .select("id", F.get(F.array(*map(F.lit, languages)),
                                (F.array_position("chance", F.col("probability")) - 1).cast("int")).alias("language"),
                    "probability", "declared", (known & (F.col("probability") >= min_probability)).alias("kept")))

"""Find phrases whose words keep company: collocations of two to four words in each language.

Every place in the texts starts a suffix, of which the first four words matter.
Counting all prefixes of all suffixes means building a tree of them, which is
split by prefixes so that each part fits a task's memory:

1. Count words and word pairs. A pair that is too rare starts no phrase.
2. Gather the other suffixes by their first two words. A pair with more
   suffixes than a task should hold is split further, by all four words.
3. Build each part of the tree by sorting its suffixes, cut off at four words,
   and read the counts of its phrases from the totals of the leaves below them.

Words are 64-bit hashes on the way, and get their text back at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.llm.tallies import added_up
from gradewise.llm.words import byte_table, mix, pieces, span_hashes, text_buffer, word_spans
from gradewise.session import work_dir, written

DEPTH = 4
WORDS = [f"w{i + 1}" for i in range(DEPTH)]
#: No phrase crosses these; words are what stands between them, spaces and tabs.
BREAKS = byte_table((0x0A, 0x0D), *[(ord(c), ord(c)) for c in ".,;:!?"])
SEPARATORS = BREAKS | byte_table((0x20, 0x20), (0x09, 0x09))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
#: Text bytes handled at a time.
READ_BYTES = 1 << 20
#: Suffixes that one task should hold: about 50 bytes each.
SUFFIXES_A_TASK = 2_000_000
#: Size of the maps of frequent pairs, which go to all tasks: 2 ** 26 bits are 8 MB. A fuller map lets more rare pairs pass.
MAP_BITS = 26


class Text:
    """Words of a run of texts: hashes that differ by language, where they stand, and whether the next word continues the piece."""

    def __init__(self, languages: pa.Array, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.starts, self.ends, self.firsts = word_spans(data, offsets, SEPARATORS)
        names, at = text_buffer(languages)
        self.languages = mix(span_hashes(names, at[:-1], at[1:], fold_case=False) + np.uint64(1))
        self.document = np.repeat(np.arange(len(offsets) - 1), np.diff(self.firsts))
        self.words = np.maximum(mix(span_hashes(data, self.starts, self.ends) ^ self.languages[self.document]), np.uint64(1))
        breaks = np.concatenate([[0], np.cumsum(BREAKS[data])])
        self.goes_on = np.zeros(len(self.words), dtype=bool)
        self.goes_on[:-1] = ((self.document[1:] == self.document[:-1])
                             & (breaks[self.starts[1:]] == breaks[self.ends[:-1]]))

    def following(self, places: np.ndarray, step: int) -> np.ndarray:
        return self.words[np.minimum(places + step, len(self.words) - 1)]

    def pairs(self, places: np.ndarray) -> np.ndarray:
        """A hash of the word at each place and the next one."""
        return mix(self.words[places] * np.uint64(3) + self.following(places, 1))

    def spelled(self, places: np.ndarray) -> pa.Array:
        """The words at these places in lower case."""
        size = self.ends[places] - self.starts[places]
        offsets = np.concatenate([[0], np.cumsum(size)])
        letters = np.arange(offsets[-1]) + np.repeat(self.starts[places] - offsets[:-1], size)
        return pa.Array.from_buffers(pa.string(), len(places), [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(LOWER[self.data[letters]])])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Text, pa.Array]]:
    for batch in batches:
        for first, end, data, offsets in pieces(batch.column(1), READ_BYTES):
            languages = batch.column(0).slice(first, end - first)
            yield Text(languages, data, offsets), languages


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


# ---------------------------------------------------------------- counting words and pairs

COUNTED = "key long, n long, text string, lang string"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (with text and language), of pairs (with neither) and of all words of a language (without text)."""
    def found() -> Iterator[pa.RecordBatch]:
        for text, languages in _texts(batches):
            words, first, n = np.unique(text.words, return_index=True, return_counts=True)
            yield rows(words, n, text.spelled(first), languages.take(pa.array(text.document[first])))
            pairs, n = np.unique(text.pairs(np.flatnonzero(text.goes_on)), return_counts=True)
            yield rows(pairs, n, pa.nulls(len(n), pa.string()), pa.nulls(len(n), pa.string()))
            yield rows(text.languages, np.diff(text.firsts), pa.nulls(len(languages), pa.string()), languages)

    def rows(keys: np.ndarray, n: np.ndarray, texts: pa.Array, languages: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([_signed(keys), pa.array(n.astype(np.int64)), texts, languages],
                                          ["key", "n", "text", "lang"])

    return added_up(found())


def pair_map(pairs: DataFrame) -> np.ndarray:
    """Marks at the places of the pairs' hashes, in a map of a fixed size; another pair seldom has the same place."""
    place = F.shiftrightunsigned("key", 64 - MAP_BITS)
    marks = pairs.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - MAP_BITS}) & 63 as int))")).alias("bits"))
    found = marks.toArrow()  # at most one row for 64 places
    out = np.zeros(1 << (MAP_BITS - 6), dtype=np.uint64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def _marked(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - MAP_BITS)
    return (marks[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0


# ---------------------------------------------------------------- the tree of suffixes

def _suffixes(docs: DataFrame, frequent: np.ndarray, crowded: np.ndarray) -> DataFrame:
    """Distinct suffixes that start with a frequent pair, with their count in the task and the prefix that places them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[pa.RecordBatch]:
            for text, _ in _texts(batches):
                places = np.flatnonzero(text.goes_on)
                pairs = text.pairs(places)
                known = _marked(pairs, frequent)
                starts = np.zeros(len(text.words) + DEPTH, dtype=bool)
                starts[places[known]] = True
                places, pairs = places[known], pairs[known]
                words = [text.words[places], text.following(places, 1)]
                goes_on = np.ones(len(places), dtype=bool)
                for step in range(1, DEPTH - 1):
                    goes_on &= starts[places + step]
                    words.append(np.where(goes_on, text.following(places, step + 1), np.uint64(0)))
                key = pairs
                for word in words[2:]:
                    key = mix(key * np.uint64(5) + word)
                prefix = np.where(_marked(pairs, crowded), key, pairs)
                yield pa.RecordBatch.from_arrays(
                    [_signed(key), pa.array(np.ones(len(key), dtype=np.int64)), _signed(prefix), *map(_signed, words)],
                    ["key", "n", "prefix", *WORDS])

        for batch in added_up(found()):
            yield batch.select(["prefix", *WORDS, "n"])

    return docs.mapInArrow(cut, f"prefix long, {', '.join(f'{w} long' for w in WORDS)}, n long")


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases in sorted suffixes: each is the total of the leaves below its node."""
    for batch in batches:
        if not batch.num_rows:
            continue
        words = [batch.column(w).to_numpy() for w in WORDS]
        n = batch.column("n").to_numpy()
        differs = words[0][1:] != words[0][:-1]
        for depth in range(2, DEPTH + 1):
            differs = differs | (words[depth - 1][1:] != words[depth - 1][:-1])
            nodes = np.concatenate([[0], np.flatnonzero(differs) + 1])
            totals = np.add.reduceat(n, nodes)
            there = words[depth - 1][nodes] != 0
            path = [w[nodes[there]] if i < depth else np.zeros(there.sum(), np.int64) for i, w in enumerate(words)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, path), pa.array(totals[there])], [*WORDS, "n"])


def count_phrases(docs: DataFrame, min_count: int, suffixes_a_task: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frequent phrases (path, a), frequent words (key, n, text, lang) and languages (lang, n), from (lang, text) rows."""
    spark = docs.sparkSession
    # Tasks have added up their counts; shuffling these first spares them a second table of all keys.
    counted = docs.mapInArrow(_count_words, COUNTED).repartition("key").groupBy("key", "text", "lang").agg(F.sum("n").alias("n"))
    all_words = F.col("text").isNull() & F.col("lang").isNotNull()
    counted = written(counted.filter((F.col("n") >= min_count) | all_words), work_dir(spark, "phrase-words"))
    pairs = counted.filter("text is null and lang is null")
    suffixes = pairs.agg(F.sum("n")).first()[0] or 0
    kept = _suffixes(docs, pair_map(pairs), pair_map(pairs.filter(F.col("n") > suffixes_a_task)))
    tasks = max(1, -(-suffixes // suffixes_a_task), int(spark.conf.get("spark.sql.shuffle.partitions")))
    nodes = (kept.repartition(tasks, "prefix").sortWithinPartitions(*WORDS)
             .mapInArrow(_subtrees, f"{', '.join(f'{w} long' for w in WORDS)}, n long"))
    # A node's suffixes may lie in several batches or, below a crowded pair, in several tasks.
    phrases = nodes.groupBy(*WORDS).agg(F.sum("n").alias("a")).filter(F.col("a") >= min_count).select(
        F.filter(F.array(*WORDS), lambda w: w != 0).alias("path"), "a")
    return (written(phrases, work_dir(spark, "phrases")), counted.filter("text is not null"),
            counted.filter(all_words).select("lang", "n"))


# ---------------------------------------------------------------- scores

def mine_phrases(docs: DataFrame, min_count: int = 30, top: int = 2000, held_by_longer: float = 0.8,
                 text_column: str = "text", language_column: str = "lang",
                 suffixes_a_task: int = SUFFIXES_A_TASK) -> DataFrame:
    """The phrases of two to four words that hold together best in each language.

    A phrase that occurs a times and is cut in two parts, which occur l and r
    times, scores floor(2000000 * a / (l + r)) at its weakest cut. Phrases that mostly
    (`held_by_longer`, to the hundredth) occur within a longer one are left out.
    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.

    Rows with a NULL or empty text hold no words; a NULL language is `und`.
    Repeated rows count each time. Equal scores rank by a, then by the phrase's
    bytes. Other columns are not read, and an empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col(language_column).cast("string"), F.lit("und")).alias("lang"),
                       F.col(text_column).cast("string").alias("text"))
    phrases, words, languages = count_phrases(docs, min_count, suffixes_a_task)
    scored = _scores(phrases, words)
    kept = scored.join(_held(phrases, round(100 * held_by_longer)), "path", "left_anti")
    named = _spelled(kept, words).join(languages, "lang")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    # Ranking parts of a language first leaves few rows for the task that ranks all of it.
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(256))).orderBy(*order)
    best = named.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _scores(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase with the counts of its parts and the score at its weakest cut."""
    size = F.size("path")
    cuts = phrases.select("path", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "path", "a", "k", F.slice("path", F.lit(1), F.col("k")).alias("first"),
        F.slice("path", F.col("k") + 1, F.size("path")).alias("rest"))
    parts = phrases.unionByName(words.select(F.array("key").alias("path"), F.col("n").alias("a")))
    both = (cuts.join(parts.select(F.col("path").alias("first"), F.col("a").alias("l")), "first")
            .join(parts.select(F.col("path").alias("rest"), F.col("a").alias("r")), "rest"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div cast(l + r as decimal(20, 0))")
    weakest = both.groupBy("path", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("path", "a", "cut.l", "cut.r", "cut.score")


def _held(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that a longer one contains in at least `percent` of their places."""
    inner = [(start, size) for size in range(2, DEPTH) for start in range(1, DEPTH - size + 2)]
    within = F.array(*[F.when((F.size("path") > size) & (F.size("path") >= start + size - 1),
                              F.slice("path", start, size)) for start, size in inner])
    longer = phrases.select(F.explode(F.array_compact(within)).alias("path"), F.col("a").alias("longer"))
    return longer.groupBy("path").agg(F.max("longer").alias("longer")).join(phrases, "path").filter(
        F.col("longer") * 100 >= F.col("a") * percent).select("path")


def _spelled(scored: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases' language and text in place of their hashes."""
    each = scored.select("path", F.posexplode("path").alias("at", "key")).join(words.drop("n"), "key")
    texts = each.groupBy("path").agg(F.min("lang").alias("lang"), F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("at", "text"))), lambda w: w["text"]), " ").alias("phrase"))
    return scored.join(texts, "path").drop("path")

"""Rule-based text quality with thresholds learned per language and source.

Fixed rules catch texts that are too short or mostly repeat themselves. Other
measures are judged against their own group: quantile sketches per language
and source give each measure an upper fence. The sketches merge, so a
language's fences, and those of all texts, come from the same sketches. They
stand in where a group has too few texts, and bound the fences of the others:
a source that is mostly junk is not its own yardstick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.session import materialize

#: Symbols that are rare in prose.
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
SEPARATORS = r"[\x20\x09-\x0D]+"
#: Measures with an upper fence, and by how much a single occurrence raises each in a text of this length.
FENCED = {
    "symbol_share": "1 / greatest(n_words, 1)",
    "dup_line_share": "1 / greatest(n_lines, 1)",
    "repeat_share": "6 / greatest(n_words, 1)",
    "capital_share": "1 / greatest(word_chars, 1)",
}
#: How many capitals are usual depends on the language, so all texts together are no bound for them.
BY_LANGUAGE = {"capital_share"}
#: Groups of fewer texts use the fences of their language, or else those of all texts.
MIN_GROUP = 100
MIDDLE, UPPER, TAIL = 0.5, 0.75, 0.9
#: How many spreads, and how many single occurrences, a text may lie above its group's upper quantile.
REACH = 4.0
#: What the tail may add to a fence at most; a tail further out may well be junk.
TAIL_CREDIT = 0.1


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang", source_column: str = "source",
                  min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Measure every text and judge it by fixed rules and by its group's fences.

    Returns one row per input row: the id, n_words, word_chars (characters in
    words), n_symbols, n_dup_lines (lines with a word that equal an earlier
    line), n_repeat_words (words inside 3-word windows that occur twice or more
    in the text), base_failed and kept. A text fails the fixed rules with fewer
    than `min_words` words or more than `max_repeat_percent` percent of them
    repeated. It is also not kept if a measure lies beyond the group's fence by
    more than a few single occurrences, which say little in a short text. Words are split at white space. A NULL text has no words. A NULL
    language or source is a group of its own. Repeated rows repeat their
    result; other columns are ignored.
    """
    measured = materialize(
        docs.select(F.col(id_column).alias("id"), F.col(language_column).cast("string").alias("language"),
                    F.col(source_column).cast("string").alias("source"),
                    F.coalesce(text_column, F.lit("")).alias("text"))
        .withColumn("words", _words(F.col("text"))).withColumn("windows", _windows(F.col("words")))
        .select("id", "language", "source", *_counts())
        .select("*", *_shares()))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    judged = measured.withColumn("base_failed", failed)
    fences = _fences(judged.filter("n_words > 0 and not base_failed"))
    outside = F.lit(False)
    for name, once in FENCED.items():
        outside = outside | F.coalesce(F.col(name) > F.col(f"{name}_fence") + REACH * F.expr(once), F.lit(False))
    same = F.col("language").eqNullSafe(F.col("fence_language")) & F.col("source").eqNullSafe(F.col("fence_source"))
    return judged.join(fences, same, "left").select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~outside).alias("kept"))


def _words(text: Column) -> Column:
    """The words of a text; an empty array for none."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SEPARATORS))


def _counts() -> list[Column]:
    text, words = F.col("text"), F.col("words")
    bare = F.regexp_replace(text, SEPARATORS, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return [
        F.size(words).cast("long").alias("n_words"),
        F.length(bare).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _covered(_repeated(F.col("windows"))).cast("long").alias("n_repeat_words"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
    ]


def _windows(words: Column) -> Column:
    """Every 3-word window as (64-bit hash, place), sorted by hash."""
    windows = F.transform(words, lambda word, i: F.struct(
        F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("code"), i.alias("place")))
    return F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))


def _repeated(windows: Column) -> Column:
    """Those of the sorted windows whose hash equals a neighbour's."""
    return F.filter(windows, lambda x, i: (
        F.coalesce(x["code"] == F.get(windows, i - 1)["code"], F.lit(False))
        | F.coalesce(x["code"] == F.get(windows, i + 1)["code"], F.lit(False))))


def _covered(windows: Column) -> Column:
    """How many words the given windows cover: three each, less what the next one covers too."""
    return F.aggregate(
        F.sort_array(F.transform(windows, lambda x: x["place"])),
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda state, place: F.struct(
            (state["words"] + F.least(F.lit(3), place - state["last"])).alias("words"), place.alias("last")),
        lambda state: state["words"])


def _shares() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [(F.col("n_symbols") / words).alias("symbol_share"),
            (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_share"),
            (F.col("n_repeat_words") / words).alias("repeat_share"),
            (F.col("n_capitals") / F.greatest("word_chars", F.lit(1))).alias("capital_share")]


def _fences(judged: DataFrame) -> DataFrame:
    """An upper fence per measure for every language and source.

    A fence lies REACH spreads above the upper quantile. The spread is the
    distance from the middle to the upper quantile, or half of that to the tail
    if more: most texts have no repeats at all, and only the tail shows how
    many are usual. As the tail can be junk, it adds TAIL_CREDIT at most. No fence lies above that of its language, nor above that
    of all texts for measures that do not depend on the language.
    """
    sketches = materialize(judged.groupBy("language", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in FENCED]))
    merged = [F.kll_merge_agg_double(name).alias(name) for name in FENCED]
    by_language = sketches.groupBy("language").agg(F.sum("n").alias("n"), *merged)
    overall = sketches.agg(F.lit(True).alias("any"), *merged)

    def fence(name: str) -> Column:
        middle, upper, tail = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (MIDDLE, UPPER, TAIL))
        return upper + F.greatest(REACH * (upper - middle), F.least(REACH * (tail - middle) / 2, F.lit(TAIL_CREDIT)))

    def fences(table: DataFrame, prefix: str, *keys: Column) -> DataFrame:
        return table.select(*keys, *[fence(name).alias(f"{prefix}_{name}") for name in FENCED])

    own = fences(sketches, "own", F.col("language").alias("fence_language"), F.col("source").alias("fence_source"),
                 F.col("n"))
    wider = fences(by_language, "language", F.col("language").alias("wider"), F.col("n").alias("wider_n"))
    joined = own.join(wider, F.col("fence_language").eqNullSafe(F.col("wider")), "left").crossJoin(
        F.broadcast(fences(overall, "all")))

    def lowest(name: str) -> Column:
        of_group = F.when(F.col("n") >= MIN_GROUP, F.col(f"own_{name}"))
        of_language = F.when(F.col("wider_n") >= MIN_GROUP, F.col(f"language_{name}"))
        of_all = F.col(f"all_{name}")
        if name in BY_LANGUAGE:
            return F.coalesce(F.least(of_group, of_language), of_all)
        return F.least(of_group, of_language, of_all)

    return joined.select("fence_language", "fence_source", *[lowest(name).alias(f"{name}_fence") for name in FENCED])

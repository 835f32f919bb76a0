"""Find licence notices: exact phrases, and passages that contain most words of a notice.

The second search is an exact set-similarity join between the passages of all
documents and a table of notice templates. Line breaks do not matter, as notices
are often wrapped. Template words are ordered by how many documents hold them,
rarest first. A passage can only hold enough of a template if it has one of the
template's first few words, so only the surroundings of these are compared; and
only if not too many of the words before that one are missing there.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence label by the phrase that names it outright.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Wording of common licence notices, by label; words only, in lower case.
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3"),
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal"),
)

#: What separates words: every ASCII character but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A passage may be so many times as long as the template, for words put in between.
STRETCH = 2


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: Mapping[str, str] = PHRASES, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  min_percent: int = 90) -> DataFrame:
    """Report licence notices per document.

    Returns one row per input row: the id, n_words, n_base (places where a
    phrase stands), first_word and last_word (the smallest and largest word
    index at which one starts, from 0; NULL without any), base_labels and
    labels (distinct, sorted, comma-joined; `labels` adds those of templates
    of which a passage holds at least `min_percent` percent of the distinct
    words, unless the same passage fits another template better) and score (1 for a phrase, else the largest share of a template found, else 0).
    A passage is at most twice as long as the template. A NULL or empty text has no words and no labels. Repeated
    rows repeat their result; other columns are ignored.
    """
    order = _token_order(docs.select(_spaced_words(F.col(text_column)).alias("words")), templates)
    table, rare = _template_rows(docs.sparkSession, templates, order, min_percent)
    reach = STRETCH * max(len(text.split()) for _, text in templates)
    words = F.col("words")
    spots = F.when(F.arrays_overlap(_word_list(words), F.array(*map(F.lit, rare))), _surroundings(_word_list(words), rare, reach))
    # One pass over the texts keeps a row's spots under its number, whatever feeds the table.
    texts = (docs.select(F.col(id_column).alias("id"), _spaced_words(F.col(text_column)).alias("words"))
             .withColumn("row", F.monotonically_increasing_id())
             .withColumn("n_words", F.when(F.length("words") > 2, (_spaces(words) / 2).cast("long"))
                         .otherwise(F.lit(0).cast("long")))
             .select("row", "id", "n_words", *_phrase_columns(phrases), F.explode_outer(spots).alias("spot")))
    base = ["row", "id", "n_words", "n_base", "first_word", "last_word", "base"]
    own = texts.select(*base, "spot.*").join(F.broadcast(table), "token", "left")
    names = sorted({label for label, _ in templates})
    found = _passages(own).groupBy(*base).agg(F.max("share").alias("share"), F.array_compact(F.array(*[
        F.when(F.max(F.col("found") == name), name) for name in names])).alias("found"))
    return found.select(
        F.col("id").alias(id_column), "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", "found")), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def _needed(template: str, min_percent: int) -> int:
    return math.ceil(len(set(template.split())) * min_percent / 100)


def _spaced_words(text: Column) -> Column:
    """The words of a text in lower case, each with a space on either side."""
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, "  ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def _word_list(words: Column) -> Column:
    return F.split(F.trim(words), "  ")


def _surroundings(words: Column, rare: Sequence[str], reach: int) -> Column:
    """For each of the rare words in a text: the word, the words around it, and its place among them."""
    places = F.filter(F.transform(words, lambda word, i: F.struct(word.alias("token"), i.alias("place"))),
                      lambda x: x["token"].isin(list(rare)))
    start = lambda x: F.greatest(x["place"] - (reach - 1), F.lit(0))
    return F.transform(places, lambda x: F.struct(
        x["token"].alias("token"), F.slice(words, start(x) + 1, F.lit(2 * reach - 1)).alias("near"),
        (x["place"] - start(x)).alias("at")))


def _passages(pairs: DataFrame) -> DataFrame:
    """Add `found` and `share`: the template's label and how much of it a passage around the rare word holds.

    Both are NULL where no passage holds enough.
    """
    common = lambda start, size: F.size(F.array_intersect(F.slice("near", start + 1, size), "template"))
    starts = F.filter(F.sequence(F.greatest(F.col("at") - F.col("width") + 1, F.lit(0)), F.col("at")),
                      lambda start: F.array_contains("template", F.get("near", start)))
    counted = F.transform(starts, lambda start: F.struct(common(start, F.col("width")).alias("common"), start.alias("start")))
    size_from = lambda start: F.get(F.filter(
        F.sequence(F.col("most"), F.col("width")), lambda size: common(start, size) == F.col("most")), F.lit(0))
    shortest = F.array_min(F.transform(F.filter("counted", lambda x: x["common"] == F.col("most")), lambda x: F.struct(
        size_from(x["start"]).alias("size"), x["start"].alias("start"))))
    # Of two templates with as many words in the passage, the shorter one is the fuller.
    rank = lambda template: F.struct(F.size(F.array_intersect("passage", template)), -F.size(template))
    fuller = F.exists("templates", lambda other: rank(other) > rank(F.col("template")))
    missing = F.size("before") - F.size(F.array_intersect("near", "before"))
    near_enough = ((F.size("template") - missing >= F.col("needed"))
                   & (F.size(F.array_intersect("near", "template")) >= F.col("needed")))
    holds = F.col("most") >= F.col("needed")
    return (pairs.withColumn("counted", F.when(near_enough, counted)).withColumn("most", F.array_max("counted")["common"])
            .withColumn("best", F.when(holds, shortest))
            .withColumn("passage", F.slice("near", F.col("best.start") + 1, F.col("best.size")))
            .withColumn("fits", F.col("passage").isNotNull() & ~fuller)
            .withColumns({"found": F.when(F.col("fits"), F.col("label")),
                          "share": F.when(F.col("fits"), F.col("most") / F.size("template"))}))


def _token_order(texts: DataFrame, templates) -> list[str]:
    """The templates' words by the number of texts that hold them, rarest first.

    One small row per template word comes back; the counts cover all texts.
    """
    words = sorted({w for _, text in templates for w in text.split()})
    held = F.array_intersect(F.array(*map(F.lit, words)), _word_list(F.col("words")))
    counts = texts.select(F.explode(held).alias("token")).groupBy("token").count()
    held_by = {r["token"]: r["count"] for r in counts.collect()}
    return sorted(words, key=lambda w: (held_by.get(w, 0), w))


def _template_rows(spark, templates, order, min_percent) -> tuple[DataFrame, list[str]]:
    """One row for each of a template's rarest words, one of which any match must hold; and these words."""
    rank = {w: i for i, w in enumerate(order)}
    sets = [sorted(set(text.split()), key=rank.__getitem__) for _, text in templates]
    rows = []
    for (label, text), words in zip(templates, sets):
        needed = _needed(text, min_percent)
        rivals = [other for other in sets if len(set(other) & set(words)) >= needed]
        rows += [(word, label, needed, STRETCH * len(text.split()), words[:place], words, rivals)
                 for place, word in enumerate(words[:len(words) - needed + 1])]
    names = ("token", "label", "needed", "width", "before", "template", "templates")
    literal = lambda row: F.struct(*[F.lit(value).alias(name) for name, value in zip(names, row)])
    return spark.range(1).select(F.inline(F.array(*map(literal, rows)))), sorted({row[0] for row in rows})


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase_columns(phrases: Mapping[str, str]) -> list[Column]:
    """Counts, places and labels of the phrases in `words`, where each word has a space on either side."""
    words = F.col("words")
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        spaced = f" {phrase.replace(' ', '  ')} "
        n = (F.length(words) - F.length(F.replace(words, F.lit(spaced), F.lit("")))) / len(spaced)
        before = F.substring(words, F.lit(1), F.instr(words, spaced) - 1)
        after = F.substring(F.reverse(words), F.lit(1), F.instr(F.reverse(words), spaced[::-1]) - 1)
        found = F.contains(words, F.lit(spaced))
        counts.append(F.when(found, n.cast("long")).otherwise(F.lit(0).cast("long")))
        firsts.append(F.when(found, (_spaces(before) / 2).cast("long")))
        lasts.append(F.when(found, F.col("n_words") - (_spaces(after) / 2).cast("long") - len(phrase.split())))
        labels.append(F.when(found, F.lit(label)))
    return [reduce(operator.add, counts).alias("n_base"), F.array_min(F.array(*firsts)).alias("first_word"),
            F.array_max(F.array(*lasts)).alias("last_word"),
            F.array_distinct(F.array_compact(F.array(*labels))).alias("base")]

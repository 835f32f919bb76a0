"""Phrase mining against a plain version, on texts made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np

from gradewise.llm import phrases
from gradewise.llm.phrases import mine_phrases

DOCS = "text string, lang string, path string, key long, n long"


def plain_phrases(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        held = {p[i:i + size] for p, a in found.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                if 100 * a >= 80 * f[p[i:i + size]]}
        scored = []
        for p, a in found.items():
            if p not in held:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def texts():
    rng = np.random.default_rng(8)
    words = ["The", "of", "é", "漢字", "new", "york", "city", "hall", "#1", "can't", "und"]
    chance = np.array([9, 8, 2, 1, 3, 3, 2, 2, 1, 1, 1]) / 33
    rows = [("".join(w + rng.choice([" ", "  ", "\t", ", ", "\n", ". "], p=[.8, .05, .05, .04, .03, .03])
                     for w in rng.choice(words, size, p=chance)), lang, "x", 1, 2)
            for size, lang in zip(rng.integers(1, 60, 300), ["en", "de", None, "und"] * 75)]
    rows += [("New York City hall! " * 50, "en", "x", 1, 2), ("a a a a a a " * 900, "fr", None, None, None)]
    return rows + [(None, "en", "x", 1, 2), ("", None, "x", 1, 2), (" .,\n", "xx", "x", 1, 2)] + rows[:9]


def test_phrases_equal_the_plain_version(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, DOCS)
    for top, crowded in ((2000, phrases.SUFFIXES_A_TASK), (7, 40)):
        got = mine_phrases(docs.repartition(5), min_count=5, top=top, suffixes_a_task=crowded)
        assert sorted(tuple(r) for r in got.collect()) == plain_phrases(rows, 5, top)


def test_no_phrases_in_an_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], DOCS)).count() == 0
    assert mine_phrases(spark.createDataFrame([("a b", "en", "", 0, 0)], DOCS)).count() == 0

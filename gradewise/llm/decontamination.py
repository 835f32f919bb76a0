"""Find benchmark passages in training texts, also where single words were changed.

A spaced seed is a window of words of which a fixed mask ignores some. Its hash
stays the same when an ignored word is replaced, so with several masks a
changed passage still meets its benchmark item somewhere. Every meeting fixes
how the two texts line up; along that whole line their words are compared one
by one, and the best stretch is kept. Items shorter than a seed are found as
exact copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.words import PUNCTUATION, mix, pieces, span_hashes, text_buffer, word_spans

#: Which of eight words in a row each seed reads; each of the eight is ignored by one of them.
MASKS = ("11101101", "11011011", "10110111", "11110110", "01111011")
#: Benchmark words sent to the tasks at a time; a larger benchmark takes several passes.
BLOCK_WORDS = 1_000_000
_STEP = np.uint64(0xA24BAED4963EE407)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text",
                       min_words: int = 13, min_percent: int = 80) -> DataFrame:
    """Find stretches that documents share with benchmark items.

    A stretch counts if it is the whole item or has at least `min_words` words
    from one equal word to another, and at least `min_percent` percent of its
    words equal the item's at the same places. Of an item with fewer than eight
    words, all must be equal. Words are digits, ASCII letters (A-Z read as a-z) and
    non-ASCII characters. Returns one row per document row and item found:
    the id, item, first_word and last_word (the outermost equal words of the
    stretch with most of them, in the document, from 0), matched_words and
    item_words. Documents without a find, NULL and empty texts have no row.
    Repeated rows repeat their finds; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kinds = dict(docs.dtypes)[id_column], dict(benchmark.dtypes)[item_column]
    schema = (f"{id_column} {kinds[0]}, {item_column} {kinds[1]}, first_word long, last_word long, "
              "matched_words long, item_words long")
    found = None
    for block in _benchmark_blocks(benchmark, item_column, item_text_column):
        part = texts.mapInArrow(
            lambda batches, block=block: _search(batches, block, [id_column, item_column], min_words, min_percent), schema)
        found = part if found is None else found.union(part)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def _benchmark_blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[dict]:
    """Seed tables of the benchmark, each over at most about BLOCK_WORDS words."""
    rows = (benchmark.select(F.col(item_column).alias("item"), F.coalesce(text_column, F.lit("")).alias("text"))
            .orderBy("item", "text").toLocalIterator())
    items, texts, size = [], [], 0
    for row in rows:
        items.append(row["item"])
        texts.append(row["text"])
        size += row["text"].count(" ") + 1
        if size >= BLOCK_WORDS:
            yield _seed_table(items, texts)
            items, texts, size = [], [], 0
    if items:
        yield _seed_table(items, texts)


def _seed_table(items: list, texts: list[str]) -> dict:
    data, offsets = text_buffer(pa.array(texts, pa.string()))
    starts, ends, at = word_spans(data, offsets, PUNCTUATION)
    words = span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(items)), np.diff(at))
    codes, places = [], []
    for mask in MASKS:
        code, place = seeds(words, at, mask)
        codes.append(code)
        places.append(place)
    codes, places = np.concatenate(codes), np.concatenate(places)
    table = {"items": items, "words": words, "at": at, "owner": owner, **_sorted_seeds(codes, places)}
    sizes = np.diff(at)
    table["short"] = {}
    for size in range(1, len(MASKS[0])):
        if (sizes == size).any():
            code, place = seeds(words, at, "1" * size)
            whole = sizes[owner[place]] == size
            table["short"][size] = table | _sorted_seeds(code[whole], place[whole])
    return table


def _sorted_seeds(codes: np.ndarray, places: np.ndarray) -> dict:
    order = np.argsort(codes, kind="stable")
    return {"codes": codes[order], "places": places[order]}


def seeds(words: np.ndarray, at: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every masked window that lies within one text, and where it begins."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    code = np.full(n, int(mask, 2), dtype=np.uint64)
    for j, read in enumerate(mask):
        if read == "1":
            code *= _STEP
            code += words[j:j + n]
    whole = np.ones(n, dtype=bool)
    for back in range(1, len(mask)):
        cut = at[1:-1] - back
        whole[cut[(cut >= 0) & (cut < n)]] = False
    place = np.flatnonzero(whole)
    return mix(code[place]), place


def _search(batches, block: dict, names: list[str], min_words: int, min_percent: int) -> Iterator[pa.RecordBatch]:
    known = np.zeros(1 << 22, dtype=bool)
    known[(block["codes"] >> np.uint64(42)).astype(np.int64)] = True
    for batch in batches:
        for first, _, data, offsets in pieces(batch.column("text")):
            starts, ends, at = word_spans(data, offsets, PUNCTUATION)
            words = span_hashes(data, starts, ends)
            lines = []
            for mask in MASKS:
                code, place = seeds(words, at, mask)
                maybe = known[(code >> np.uint64(42)).astype(np.int64)]
                lines.append(_meetings(code[maybe], place[maybe], block))
            lines = np.concatenate(lines)
            finds = _stretches(lines, words, at, block, min_words, min_percent) if len(lines) else []
            for size, table in block["short"].items():
                finds += _copies(*seeds(words, at, "1" * size), at, size, table)
            if finds:
                text, item, low, high, matched, size = (np.array(x) for x in zip(*finds))
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(first + text)),
                    pa.array([block["items"][i] for i in item]),
                    pa.array(low - at[text]), pa.array(high - at[text]), pa.array(matched), pa.array(size),
                ], names=[*names, "first_word", "last_word", "matched_words", "item_words"])


def _copies(code: np.ndarray, place: np.ndarray, at: np.ndarray, size: int, table: dict) -> list[tuple]:
    """The first exact copy per text of every item of `size` words."""
    lines = _meetings(code, place, table)
    text = np.searchsorted(at, lines[:, 0], side="right") - 1
    item = table["owner"][lines[:, 1]]
    order = np.lexsort((lines[:, 0], item, text))
    text, item, low = text[order], item[order], lines[order, 0]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0)
    return [(int(t), int(i), int(a), int(a) + size - 1, size, size) for t, i, a in zip(text[new], item[new], low[new])]


def _meetings(code: np.ndarray, place: np.ndarray, block: dict) -> np.ndarray:
    """Every (document word, benchmark word) at which equal seeds begin."""
    low = np.searchsorted(block["codes"], code, side="left")
    count = np.searchsorted(block["codes"], code, side="right") - low
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.stack([np.repeat(place, count), block["places"][np.repeat(low, count) + within]], axis=1)


def _stretches(lines, words, at, block, min_words, min_percent) -> list[tuple]:
    """The best stretch per text and item, over all ways that their seeds line them up."""
    text = np.searchsorted(at, lines[:, 0], side="right") - 1
    shift = lines[:, 0] - lines[:, 1]
    item = block["owner"][lines[:, 1]]
    order = np.lexsort((shift, item, text))
    text, item, shift = text[order], item[order], shift[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0)
    best: dict[tuple, tuple] = {}
    for t, i, by in zip(text[new].tolist(), item[new].tolist(), shift[new].tolist()):
        start, end = int(block["at"][i]), int(block["at"][i + 1])
        low, high = max(int(at[t]), start + by), min(int(at[t + 1]), end + by)
        found = best_stretch(words[low:high] == block["words"][low - by:high - by], end - start, min_words, min_percent)
        if found and found[2] > best.get((t, i), (0,) * 6)[4]:
            best[t, i] = (t, i, low + found[0], low + found[1], found[2], end - start)
    return list(best.values())


def best_stretch(same: np.ndarray, item_words: int, min_words: int, min_percent: int) -> tuple[int, int, int] | None:
    """The first and last equal word, and their number, of the stretch with most equal words that counts.

    `same` tells which words are equal where a text and an item of
    `item_words` words overlap.
    """
    equal = np.flatnonzero(same)
    if not len(equal):
        return None
    if len(same) == item_words and 100 * len(equal) >= min_percent * item_words:
        return int(equal[0]), int(equal[-1]), len(equal)
    # A stretch has enough equal words if this sum is no lower behind it than before it.
    total = np.concatenate([[0], np.cumsum(np.where(same, 100 - min_percent, -min_percent))])
    # For every last word, the earliest first word is best, as it leaves out no equal word.
    first = np.searchsorted(-np.minimum.accumulate(total), -total[equal + 1], side="left")
    first = np.searchsorted(equal, first)
    matched = np.arange(len(equal)) - first + 1
    matched[equal - equal[first] + 1 < min_words] = 0
    last = int(matched.argmax())
    return (int(equal[first[last]]), int(equal[last]), int(matched[last])) if matched[last] else None

"""Align the tokens of two tokenizers and learn which tokens stand for each other.

Where tokens of both end at the same byte, a text is cut; the tokens between two
cuts are a group, and those of one tokenizer are linked with those of the other.
How many documents of the whole corpus link two ids tells how well they match.

Linked pairs are few beside the texts, as ids repeat. A minimal perfect hash
numbers them without gaps, so their counts fit a plain vector: tasks fill one
each, the vectors are added up as a tree, and a second pass aligns the documents
again and looks the counts up. Pairs are handled in blocks of a fixed size, so
what is sent to the tasks is bounded, whatever the vocabularies.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.encoders import ByteEncoder, PieceEncoder
from gradewise.llm.tallies import added_up
from gradewise.llm.words import mix, pieces
from gradewise.session import materialize, work_dir, written

#: White space other than the space itself, as byte-level encoders know it.
OTHER_SPACES = "\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Texts without these are single words between spaces.
IRREGULAR = re.compile(f"[ {OTHER_SPACES}] | \\Z")
#: A space and what follows, up to the next space that comes after something else. No token crosses such units.
#: A last single space stays with its unit, as piece encoders read nothing in a text of one added space.
UNIT = re.compile(f" [ {OTHER_SPACES}]*(?:[^ {OTHER_SPACES}]+(?:[{OTHER_SPACES}][ {OTHER_SPACES}]*)?)*(?: \\Z)?")
#: Text bytes handled at a time.
READ_BYTES = 4 << 20
#: Distinct units that a task remembers before it starts anew.
UNITS_HELD = 400_000
#: Pairs whose counts go to the tasks at a time, at 17 bytes each.
PAIRS_A_BLOCK = 4_000_000


# ---------------------------------------------------------------- minimal perfect hashing

class PairIndex(NamedTuple):
    """Numbers a fixed set of keys from 0 without gaps, and knows them again.

    Keys that are alone at their place of a bit table are marked there; the
    others go on to the next, smaller table. A key's number is how many marks
    precede its own. That takes about three bits a key, besides the keys.
    """

    sizes: list[int]
    bits: np.ndarray
    before: np.ndarray
    keys: np.ndarray

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key of the set; any number or -1 for other keys."""
        out = np.full(len(keys), -1, dtype=np.int64)
        rows, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = _place(keys[rows], level, size)
            word, bit = self.bits[base + (place >> 6)], np.uint64(1) << (place & 63).astype(np.uint64)
            hit = (word & bit) != 0
            out[rows[hit]] = (self.before[base + (place >> 6)] + np.bitwise_count(word & (bit - np.uint64(1))))[hit]
            rows, base = rows[~hit], base + size // 64
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 if it is not in the set."""
        out = self.numbers(keys)
        known = np.flatnonzero(out >= 0)
        out[known[self.keys[out[known]] != keys[known]]] = -1
        return out


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def index_pairs(keys: np.ndarray) -> PairIndex:
    """Build the index of distinct 64-bit keys."""
    keys = keys.astype(np.uint64)
    left, sizes, tables = keys, [], [np.zeros(0, np.uint64)]
    while len(left):
        sizes.append(64 * (len(left) * 3 // 128 + 1))
        place = _place(left, len(sizes) - 1, sizes[-1])
        alone = np.bincount(place, minlength=sizes[-1]) == 1
        tables.append(np.packbits(alone, bitorder="little").view(np.uint64))
        left = left[~alone[place]]
    bits = np.concatenate(tables)
    before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
    index = PairIndex(sizes, bits, before, np.zeros(len(keys), np.uint64))
    index.keys[index.numbers(keys)] = keys
    return index


# ---------------------------------------------------------------- alignment

class Links(NamedTuple):
    """Aligned units: numbers of tokens and groups, the alignment as text, and the links from first[i] to first[i + 1].

    A link joins ids a and b as often as `times` says. Units that a tokenizer does not restore have ok false.
    """

    ok: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    text: list[str]
    first: np.ndarray
    a: np.ndarray
    b: np.ndarray
    times: np.ndarray


class Units:
    """Numbers the distinct units of texts as they come, so that a task works on each once.

    Units are kept without the space that starts them all.
    """

    def __init__(self, whole: bool = False):
        self.whole = whole
        self.seen: dict[str, int] = {}

    def _split(self, text: str | None) -> list[str]:
        if not text:
            return []
        if self.whole:
            return [text]
        if IRREGULAR.search(" " + text):
            return [unit[1:] for unit in UNIT.findall(" " + text)]
        return text.split(" ")

    def read(self, texts: list[str | None]) -> tuple[int, list[str], np.ndarray, np.ndarray]:
        """How many numbered units still count, the new ones, and the units of each text as numbers with n + 1 offsets."""
        if not self.seen or len(self.seen) > UNITS_HELD:
            self.seen = defaultdict(count().__next__)
        known = len(self.seen)
        parts = [self._split(text) for text in texts]
        offsets = np.cumsum([0, *map(len, parts)], dtype=np.int64)
        numbers = np.fromiter(map(self.seen.__getitem__, chain.from_iterable(parts)), dtype=np.int64, count=offsets[-1])
        return known, list(islice(self.seen, known, None)), numbers, offsets


class Aligner:
    """Aligns units, each of which both encoders read behind a space."""

    def __init__(self, left: ByteEncoder, right: PieceEncoder):
        self.left, self.right = left, right
        self.left_bytes, self.right_bytes = left.token_bytes(), right.token_bytes()
        self.left_sizes, self.right_sizes = (np.array([len(t) for t in names]) for names in (self.left_bytes, self.right_bytes))
        #: Whether any piece holds a space after something else, so that units can't be cut apart.
        self.whole = any(b" " in piece.lstrip(b" ") for piece in self.right_bytes)
        self.names = [f"{i}{end}" for end in ",|;" for i in range(max(len(self.left_bytes), len(self.right_bytes)))]

    def align(self, units: list[str], written: bool = True) -> Links:
        """Align distinct units; without texts unless `written`."""
        left, right = self.left.encode([" " + unit for unit in units]), self.right.encode(units)
        ok = self._restored(units, left, right)
        if not ok.all():
            left, right = ([ids if fine else [] for ids, fine in zip(side, ok)] for side in (left, right))
        n_a, n_b = (np.fromiter(map(len, side), dtype=np.int64, count=len(side)) for side in (left, right))
        a, b = (np.fromiter(chain.from_iterable(side), dtype=np.int64, count=n.sum()) for side, n in ((left, n_a), (right, n_b)))
        # Units stand one after the other, so ends are bytes of one long text, in which each unit ends for both.
        end_a, end_b = np.cumsum(self.left_sizes[a]), np.cumsum(self.right_sizes[b])
        ends = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), dtype=bool)
        ends[0, end_a] = ends[1, end_b] = True
        last_a, last_b = ends[1, end_a], ends[0, end_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        n_groups = np.diff(np.concatenate([[0], np.cumsum(last_a)])[np.concatenate([[0], np.cumsum(n_a)])])
        texts = self._written(a, b, group_a, group_b, last_a, last_b, n_a + n_b) if written else []
        return Links(ok, n_a, n_b, n_groups, texts,
                     *_linked(a, b, group_a, group_b, np.concatenate([[0], np.cumsum(n_groups)])))

    def _restored(self, units: list[str], left: list[list[int]], right: list[list[int]]) -> np.ndarray:
        """Which units both encoders restore byte for byte."""
        expected = [b" " + unit.encode() for unit in units]
        ok = np.ones(len(units), dtype=bool)
        for side, names in ((left, self.left_bytes), (right, self.right_bytes)):
            ok &= np.fromiter((b"".join([names[i] for i in ids]) == unit for ids, unit in zip(side, expected)),
                              dtype=bool, count=len(units))
        return ok

    def _written(self, a, b, group_a, group_b, last_a, last_b, sizes) -> list[str]:
        """Each unit's groups as `a1,a2|b1;a3|b2,b3;`."""
        names = len(self.names) // 3
        parts = np.empty(len(a) + len(b), dtype=np.int64)
        parts[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + names * last_a
        parts[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = b + 2 * names * last_b
        texts = [self.names[i] for i in parts.tolist()]
        ends = np.cumsum(sizes).tolist()
        return ["".join(texts[end - size:end]) for end, size in zip(ends, sizes.tolist())]


def _merged(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group, with their counts: a long run of text without a common cut repeats few ids."""
    keys, times = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def _linked(a, b, group_a, group_b, unit_groups) -> tuple[np.ndarray, ...]:
    group_a, a, times_a = _merged(group_a, a)
    group_b, b, times_b = _merged(group_b, b)
    first_b = np.searchsorted(group_b, group_a)
    partners = np.searchsorted(group_b, group_a, side="right") - first_b
    at_a = np.repeat(np.arange(len(a)), partners)
    at_b = np.arange(len(at_a)) + np.repeat(first_b - (np.cumsum(partners) - partners), partners)
    return np.searchsorted(group_a[at_a], unit_groups), a[at_a], b[at_b], times_a[at_a] * times_b[at_b]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]]


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


# ---------------------------------------------------------------- counts over the corpus

def linked_pairs(docs: DataFrame, left: ByteEncoder, right: PieceEncoder, text_column: str = "text") -> DataFrame:
    """Pairs of ids (key: a * 2**32 + b) with the number of documents that link them, added up within each task."""
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(left, right)
        units = Units(aligner.whole)

        def found() -> Iterator[pa.RecordBatch]:
            ok, sizes, pairs = np.zeros(0, bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
            for texts in _texts(batches):
                known, new, numbers, offsets = units.read(texts)
                links = aligner.align(new, written=False)
                pairs = np.concatenate([pairs[:sizes[:known].sum()], links.a << 32 | links.b])
                ok, sizes = np.concatenate([ok[:known], links.ok]), np.concatenate([sizes[:known], np.diff(links.first)])
                keep = _sums(~ok[numbers], offsets) == 0
                document = np.repeat(np.arange(len(keep)), np.diff(offsets))
                distinct = _distinct((document << 32 | numbers)[keep[document]])
                yield _document_counts(distinct >> 32, distinct & 0xFFFFFFFF, np.concatenate([[0], np.cumsum(sizes)]), pairs)

        return added_up(found())

    return docs.select(F.col(text_column).cast("string")).mapInArrow(count_pairs, "key long, n long")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str | None]]:
    for batch in batches:
        for first, end, _, _ in pieces(batch.column(0), READ_BYTES):
            yield batch.column(0).slice(first, end - first).to_pylist()


def _document_counts(document: np.ndarray, unit: np.ndarray, first: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
    """How many documents hold each pair, given their distinct units and the pairs of unit i from first[i] on."""
    size = np.diff(first)[unit]
    rows = np.arange(size.sum()) + np.repeat(first[unit] - (np.cumsum(size) - size), size)
    keys, number = np.unique(pairs, return_inverse=True)
    linked = _distinct(np.repeat(document, size) * len(keys) + number[rows])
    n = np.bincount(linked % max(1, len(keys)), minlength=len(keys))
    return pa.RecordBatch.from_arrays([pa.array(keys[n > 0]), pa.array(n[n > 0].astype(np.int64))], ["key", "n"])


class Counts(NamedTuple):
    """The corpus counts of a block of pairs, and which of them are the highest of their left id."""

    index: PairIndex
    documents: np.ndarray
    best: np.ndarray


def added_vectors(pairs: DataFrame, index: PairIndex) -> np.ndarray:
    """Total count of each indexed pair: every task fills one vector, and these are added up as a tree."""
    size = len(index.keys)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(size, dtype=np.int64)
        for batch in batches:
            number = index.find(batch.column(0).to_numpy().view(np.uint64))
            np.add.at(vector, number[number >= 0], batch.column(1).to_numpy()[number >= 0])
        yield pa.RecordBatch.from_arrays([pa.array([vector.tobytes()], pa.binary())], ["vector"])

    vectors = pairs.mapInArrow(fill, "vector binary").rdd.map(lambda row: np.frombuffer(row[0], dtype=np.int64))
    return vectors.treeAggregate(np.zeros(size, dtype=np.int64), np.add, np.add)


def count_blocks(pairs: DataFrame, pairs_a_block: int = PAIRS_A_BLOCK) -> Iterator[Counts]:
    """The counts of all pairs, in blocks that hold all pairs of a range of left ids."""
    left = F.shiftright("key", 32)
    sizes = pairs.select("key").distinct().groupBy(left.alias("a")).count().orderBy("a").collect()  # one row per id
    bounds, held = [], pairs_a_block
    for a, size in sizes:
        if held + size > pairs_a_block:
            bounds.append(a)
            held = 0
        held += size
    rows = pairs.count()
    for low, high in zip(bounds, [*bounds[1:], 1 << 31]):
        block = pairs.filter((left >= low) & (left < high))
        index = index_pairs(block.select("key").distinct().toArrow()["key"].to_numpy())
        # So few tasks that a vector is no longer than the rows it sums up.
        documents = added_vectors(block.coalesce(max(1, rows // len(index.keys))), index)
        ids = (index.keys >> np.uint64(32)).astype(np.int64) - low
        highest = np.zeros(int(ids.max()) + 1, dtype=np.int64)
        np.maximum.at(highest, ids, documents)
        yield Counts(index, documents, documents == highest[ids])


def align_tokenizers(docs: DataFrame, left: ByteEncoder, right: PieceEncoder, id_column: str = "doc_id",
                     text_column: str = "text", pairs_a_block: int = PAIRS_A_BLOCK) -> DataFrame:
    """Align every document's tokens, and rate its links by how common they are in all documents.

    Both tokenizers read a space before the text. Returns the id column; alignment,
    the ids of all groups as `a1,a2|b1;a3|b2,b3`; n_a, n_b and n_groups, the numbers of
    tokens and groups; n_links; n_best, the links to an id that no other
    surpasses for their left id; and count_sum, the sum over links of the
    number of documents that hold them.

    A text that is NULL or empty, or that a tokenizer does not restore, has no tokens:
    zeros and an empty alignment. Repeated rows and NULL ids count as documents of
    their own. Other columns are not read; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pairs = written(linked_pairs(docs, left, right, text_column), work_dir(spark, "linked-pairs"))
    blocks = list(count_blocks(pairs, pairs_a_block)) or [None]
    kind = docs.schema[id_column].dataType.simpleString()
    measures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = f"`{id_column}` {kind}, alignment string, {', '.join(f'{m} long' for m in measures)}"
    source = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))
    if len(blocks) == 1:
        return source.mapInArrow(_rated(left, right, blocks[0], False), schema)
    # Each further block adds its links in a pass of its own; a written row number joins the passes.
    source = materialize(source.withColumn("_row", F.monotonically_increasing_id()))
    parts = [source.select(F.col(id_column), "_text", "_row").mapInArrow(
        _rated(left, right, block, True), schema + ", _row long") for block in blocks]
    total = parts[0]
    for part in parts[1:]:
        more = part.select("_row", *[F.col(m).alias(f"_{m}") for m in measures[3:]])
        total = total.join(more, "_row").withColumns({m: F.col(m) + F.col(f"_{m}") for m in measures[3:]}).drop(
            *[f"_{m}" for m in measures[3:]])
    return total.drop("_row")


def _rated(left: ByteEncoder, right: PieceEncoder, counts: Counts | None, numbered: bool):
    """A function over (id, text, and a row number if `numbered`) that aligns texts and looks up the counts of their links."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(left, right)
        units = Units(aligner.whole)
        values, written = np.zeros((7, 0), dtype=np.int64), []
        for batch in batches:
            for first, end, _, _ in pieces(batch.column(1), READ_BYTES):
                part = batch.slice(first, end - first)
                known, new, numbers, offsets = units.read(part.column(1).to_pylist())
                links = aligner.align(new)
                values = np.concatenate([values[:, :known], _measures(links, counts)], axis=1)
                written[known:] = links.text
                lost, *sums = (_sums(row[numbers], offsets) for row in values)
                ids, bounds = numbers.tolist(), offsets.tolist()
                texts = ["" if bad else "".join([written[i] for i in ids[start:stop]])[:-1]
                         for start, stop, bad in zip(bounds, bounds[1:], lost.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), *[pa.array(np.where(lost > 0, 0, row)) for row in sums],
                     *part.columns[2:]], [str(i) for i in range(8 + numbered)])

    return rate


def _measures(links: Links, counts: Counts | None) -> np.ndarray:
    """Per unit: whether it can't be restored, tokens of both sides, groups, links, best links and the links' counts."""
    rated = [np.zeros(len(links.a), dtype=np.int64)] * 3
    if counts:
        found = counts.index.find((links.a << 32 | links.b).view(np.uint64))
        times = np.where(found >= 0, links.times, 0)
        rated = [times, times * counts.best[found], times * counts.documents[found]]
    return np.stack([~links.ok, links.n_a, links.n_b, links.n_groups, *[_sums(row, links.first) for row in rated]]).astype(np.int64)

"""Pack token sequences of many lengths into as few training sequences as possible.

Only the histogram of lengths is needed to plan, and it has at most as many
entries as a training sequence has tokens, however large the corpus:

1. Enumerate patterns of up to four lengths that fill a sequence, on a coarse grid.
2. Fit how often to use each pattern by non-negative least squares, so that the
   patterns use up the histogram, and round down.
3. Fill each pattern with exact lengths that add up to a full sequence.
4. Pack what is left from the longest down, each where it leaves the least room.

The plan says for the n-th piece of each length where it goes, so placing the
pieces takes a running number per length and no further search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.encoders import ByteEncoder
from gradewise.llm.words import pieces
from gradewise.operators.ordering import running_total
from gradewise.session import work_dir, written

#: Steps of the grid on which patterns are enumerated, and the most lengths in one pattern.
GRID = 128
PATTERN_SIZE = 4


class Run(NamedTuple):
    """`count` sequences that are filled alike: from the start, `copies` pieces of each length in turn."""

    count: int
    parts: tuple[tuple[int, int], ...]


# ---------------------------------------------------------------- planning

def plan_runs(lengths: np.ndarray, capacity: int) -> list[Run]:
    """Runs that hold every piece, given how many pieces there are of each length from 0 to `capacity`."""
    left = lengths.astype(np.int64).tolist()
    runs = [Run(left[capacity], ((capacity, 1),))] if left[capacity] else []
    left[capacity] = 0
    width = -(-capacity // GRID)
    patterns = _patterns(capacity, width)
    grid = np.zeros(GRID + 1)
    np.add.at(grid, (np.arange(1, capacity + 1) - 1) // width, left[1:])
    # Tokens that stay unplaced matter, not pieces: short ones find room later.
    repeats = fit_counts(patterns, grid, (np.arange(GRID + 1) + 0.5) * (np.arange(GRID + 1) < GRID))
    for p in np.flatnonzero(repeats >= 1):
        runs += _exact_runs([int(b) for b in patterns[p] if b < GRID], int(repeats[p]), left, width, capacity)
    return runs + best_fit(left, capacity)


def _patterns(capacity: int, width: int) -> np.ndarray:
    """Grid steps whose lengths can add up to the capacity, as rows filled up with GRID."""
    found = []
    for size in range(2, PATTERN_SIZE + 1):
        for carry in {max(1, size // 2), -(-size // 2)}:
            total = capacity // width - carry
            for head in combinations_with_replacement(range(total // size + 1 if size == 2 else total // 2 + 1), size - 1):
                last = total - sum(head)
                if last >= head[-1] and last < GRID:
                    found.append([*head, last] + [GRID] * (PATTERN_SIZE - size))
    return np.array(found or [[GRID] * PATTERN_SIZE])


def fit_counts(patterns: np.ndarray, wanted: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often to use each pattern so that its members come nearest to the wanted counts, never negative.

    Active-set least squares: patterns join one by one while they lower the
    error, and leave when their count would fall below zero.
    """
    counts = np.zeros(len(patterns))
    used: list[int] = []

    def columns(chosen: list[int]) -> np.ndarray:
        matrix = np.zeros((len(wanted), len(chosen)))
        for member in patterns[chosen].T:
            np.add.at(matrix, (member, np.arange(len(chosen))), 1.0)
        return matrix * weights[:, None]

    target = wanted * weights
    small = 1e-9 * max(1.0, float(np.abs(target).max()))
    for _ in range(4 * len(wanted)):
        error = target - columns(used) @ counts[used] if used else target
        gain = (error * weights)[patterns].sum(axis=1)
        gain[used] = 0
        best = int(gain.argmax())
        if gain[best] <= small:
            break
        used.append(best)
        while used:
            fitted = np.linalg.lstsq(columns(used), target, rcond=None)[0]
            if (fitted > 0).all():
                counts[used] = fitted
                break
            now = counts[used]
            falling = fitted <= 0
            step = (now[falling] / np.maximum(now[falling] - fitted[falling], 1e-300)).min()
            counts[used] = now = np.maximum(now + step * (fitted - now), 0)
            gone = falling & (now <= 1e-12 * max(1.0, float(now.max())))
            counts[np.array(used)[gone]] = 0
            used = [p for p, out in zip(used, gone) if not out]
            if not gone.any():
                break
    return counts


def _exact_runs(steps: list[int], repeats: int, left: list[int], width: int, capacity: int) -> Iterator[Run]:
    """Up to `repeats` full sequences with one length from each grid step, taken out of `left`."""
    ranges = [[n for n in range(s * width + 1, min(s * width + width, capacity) + 1) if left[n]] for s in steps]
    last = range(steps[-1] * width + 1, steps[-1] * width + width + 1)
    for head in product(*ranges[:-1]):
        end = capacity - sum(head)
        if end not in last or not left[end]:
            continue
        lengths = (*head, end)
        count = min(repeats, *(left[n] // lengths.count(n) for n in lengths))
        if count:
            for n in lengths:
                left[n] -= count
            repeats -= count
            yield Run(count, tuple((n, 1) for n in lengths))
        if not repeats:
            return


def best_fit(left: list[int], capacity: int) -> list[Run]:
    """Pack counted lengths from the longest down, each into the fullest sequences that have room for it."""
    by_room: list[list[Run]] = [[] for _ in range(capacity + 1)]
    filled = np.zeros(capacity + 1, dtype=bool)
    for length in range(capacity, 0, -1):
        count = left[length]
        while count:
            ahead = filled[length:]
            room = length + int(ahead.argmax()) if ahead.any() else capacity
            if filled[room]:
                run = by_room[room].pop()
            else:
                run = Run(-(-count // (capacity // length)), ())
            copies = min(room // length, count)
            taken = min(run.count, count // copies)
            by_room[room - copies * length].append(Run(taken, (*run.parts, (length, copies))))
            filled[room - copies * length] = True
            count -= taken * copies
            if run.parts and run.count > taken:
                by_room[room].append(Run(run.count - taken, run.parts))
            filled[room] = bool(by_room[room])
    return [run for runs in by_room for run in runs]


class Places(NamedTuple):
    """Where pieces go: entry i holds for the pieces of one length from number `first` on."""

    length: np.ndarray
    first: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and offset of the pieces with these lengths and numbers within their length."""
        at = np.empty(len(length), dtype=np.int64)
        starts = np.searchsorted(self.length, length)
        ends = np.searchsorted(self.length, length, side="right")
        for n in np.unique(length):
            rows = np.flatnonzero(length == n)
            low, high = starts[rows[0]], ends[rows[0]]
            at[rows] = low + np.searchsorted(self.first[low:high], number[rows], side="right") - 1
        nth = number - self.first[at]
        return self.sequence[at] + nth // self.copies[at], self.offset[at] + nth % self.copies[at] * length


def places(runs: list[Run]) -> Places:
    rows, used, sequence = [], {}, 0
    for run in runs:
        offset = 0
        for length, copies in run.parts:
            rows.append((length, used.get(length, 0), copies, sequence, offset))
            used[length] = used.get(length, 0) + run.count * copies
            offset += length * copies
        sequence += run.count
    return Places(*np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T)


# ---------------------------------------------------------------- DataFrames

def token_pieces(docs: DataFrame, encoder: ByteEncoder, capacity: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode documents and cut those that are too long for one sequence.

    Each document is its ids followed by `end_id`; a NULL or empty text is the
    end id alone. One of more than `capacity` ids is cut so that all pieces but
    the first are full. Returns the id column, piece (from 0), start (ids of the
    document before it), length and ids, as little-endian 32-bit numbers.
    Repeated rows and NULL document ids stay rows of their own; other columns are not read.
    """
    columns = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _ in pieces(batch.column(1), 4 << 20):
                texts = [text or "" for text in batch.column(1).slice(first, end - first).to_pylist()]
                ids = [np.array([*found, end_id], dtype=np.uint32) for found in encoder.encode(texts)]
                yield _cut(batch.column(0).slice(first, end - first), ids, capacity)

    kind = docs.schema[id_column].dataType.simpleString()
    return columns.mapInArrow(encode, f"`{id_column}` {kind}, piece int, start long, length int, ids binary")


def _cut(names: pa.Array, ids: list[np.ndarray], capacity: int) -> pa.RecordBatch:
    total = np.array([len(i) for i in ids], dtype=np.int64)
    made = -(-total // capacity)
    text = np.repeat(np.arange(len(ids)), made)
    piece = np.arange(len(text)) - np.repeat(np.cumsum(made) - made, made)
    short = total - (made - 1) * capacity
    start = np.where(piece == 0, 0, short[text] + (piece - 1) * capacity)
    length = np.where(piece == 0, short[text], capacity)
    data = np.concatenate(ids).astype("<u4")
    content = pa.Array.from_buffers(pa.binary(), len(text), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays(
        [names.take(pa.array(text)), pa.array(piece.astype(np.int32)), pa.array(start),
         pa.array(length.astype(np.int32)), content], ["id", "piece", "start", "length", "ids"])


def pack(parts: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to a table of pieces, so that few sequences of `capacity` tokens hold them all.

    `parts` needs a column `length` from 1 to `capacity`; all its columns are
    kept, and repeated rows get places of their own. Columns named sequence_id
    or offset are replaced. Sequences fill from offset 0 without gaps. An empty table stays empty.
    """
    parts = parts.drop("sequence_id", "offset")
    row = "packed_row"
    while row in parts.columns:
        row += "_"
    stored = written(parts.withColumn(row, F.monotonically_increasing_id()), work_dir(parts.sparkSession, "pieces"))
    lengths = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in stored.groupBy("length").count().collect():  # one row per length
        if length is None or not 1 <= length <= capacity:
            raise ValueError(f"pieces must have 1 to {capacity} tokens, not {length}")
        lengths[length] = count
    where = places(plan_runs(lengths, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(i).to_numpy().astype(np.int64) for i in (1, 2))
            sequence, offset = where.find(length, number)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sequence), pa.array(offset)],
                                             [row, "sequence_id", "offset"])

    slim = stored.select(F.col(row).alias("row"), "length", F.lit(1).cast("long").alias("one"))
    numbered = running_total(slim, ["length"], ["row"], "one", "number").select("row", "length", "number")
    return stored.join(numbered.mapInArrow(place, f"{row} long, sequence_id long, offset long"), row).drop(row)


def assemble(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, length and the ids of all its pieces in order."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))

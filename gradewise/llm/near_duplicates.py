"""Near-duplicate documents: MinHash bands, odd sketches and an exact check on full shingle sets.

1. Each text becomes its set of word shingles, a MinHash signature cut into
   bands, and an odd sketch: a bitmap in which every MinHash sample flips one
   bit. The number of differing bits of two sketches estimates how many
   samples differ, most precisely where texts are nearly alike.
2. Texts with equal shingle sets count as one from here on.
3. Texts that share a band are compared by sketch. Those that may reach the
   threshold (it is lowered by eight standard errors) form a family. A band of
   many texts is compared by pairs of blocks, as in step 4.
4. Within a family all links are decided on the full shingle sets. A large
   family is cut into blocks and every pair of blocks is compared, so no task
   holds more than two blocks and no pair of texts is left out.

With the default 25 bands of 4 samples, two texts of similarity 0.8 share no
band with a probability of 2 in a million, and less if they are closer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.components import connected_components
from gradewise.llm.runs import key_runs
from gradewise.llm.words import WHITE_SPACE, mix, pieces, shingles, span_hashes, text_buffer, word_spans
from gradewise.session import materialize

SAMPLES = 128
SKETCH_BITS = 512
BANDS, ROWS = 25, 4
#: A band of more texts is cut into blocks.
BAND_TEXTS = 1024
#: A family beyond either size is cut into blocks.
BLOCK_TEXTS, BLOCK_SHINGLES = 1500, 3_000_000

_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `min_percent` / 100.

    Returns one row per input row: the id, n_shingles, component_id (the
    smallest id reachable over such links, itself included) and kept (true for
    the document with that id). Words are split at white space, with A-Z read
    as a-z. A text of fewer than `shingle_words` words has its whole sequence
    as its only shingle. A NULL text, or one without words, has an empty set
    and is linked with nothing. A row without an id is linked with nothing
    and kept. Repeated rows repeat their result. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signatures = materialize(source.mapInArrow(
        lambda batches: _signatures(batches, shingle_words),
        "id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"))
    sets = materialize(
        signatures.filter("id is not null and n_shingles > 0").groupBy("set_a", "set_b")
        .agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
             F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))
    families = connected_components(_family_links(sets, min_percent))
    links = _exact_links(sets, families, source, shingle_words, min_percent)
    components = connected_components(links).select(
        F.col("node").alias("first_id"), F.col("component"))
    labelled = sets.select("set_a", "set_b", "first_id").join(components, "first_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return (signatures.select("id", "n_shingles", "set_a", "set_b").join(labelled, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))


def _signatures(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in pieces(batch.column("text")):
            starts, ends, word_offsets = word_spans(data, offsets, WHITE_SPACE)
            values, at = shingles(span_hashes(data, starts, ends), word_offsets, shingle_words)
            n = end - first
            sizes, sums = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            second = mix(values + np.uint64(1))
            for i in range(n):
                own, where = np.unique(values[at[i]:at[i + 1]], return_index=True)
                sizes[i] = len(own)
                sums[i] = own.sum(dtype=np.uint64), second[at[i]:at[i + 1]][where].sum(dtype=np.uint64)
            samples = np.zeros((n, SAMPLES), np.uint64)
            filled = np.flatnonzero(np.diff(at))
            if len(filled):
                scaled = np.empty_like(values)
                for k in range(SAMPLES):
                    np.multiply(values, _FACTORS[k], out=scaled)
                    samples[filled, k] = np.minimum.reduceat(scaled, at[filled])
            bands = np.zeros((n, BANDS), np.uint64)
            for j in range(ROWS):
                bands = mix(bands + samples[:, j:BANDS * ROWS:ROWS])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").slice(first, n), pa.array(sizes),
                pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS),
                                         pa.array(bands.ravel().view(np.int64))),
                _binary(odd_sketches(samples)),
            ], names=["id", "n_shingles", "set_a", "set_b", "bands", "sketch"])


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a two-dimensional byte array."""
    size = rows.shape[1]
    offsets = pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * np.int32(size))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(np.ascontiguousarray(rows))])


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold MinHash samples into parity bitmaps: each (position, sample) flips one bit."""
    places = mix(samples + np.arange(samples.shape[1], dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    flips = np.arange(len(samples))[:, None] * SKETCH_BITS + places.astype(np.int64)
    parity = np.bincount(flips.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8).reshape(len(samples), SKETCH_BITS), axis=1)


def differing_bits_limit(min_percent: int) -> int:
    """The most differing sketch bits at which two texts may still reach the threshold.

    Of k samples, k * (1 - J) differ on average; each difference flips two
    bits of the exclusive-or. Eight standard errors are allowed for.
    """
    share = min_percent / 100
    lowest = max(0.05, share - 8 * np.sqrt(share * (1 - share) / SAMPLES))
    flips = 2 * SAMPLES * (1 - lowest)
    return int(np.ceil(SKETCH_BITS / 2 * (1 - np.exp(-2 * flips / SKETCH_BITS))))


def _family_links(sets: DataFrame, min_percent: int) -> DataFrame:
    """Links between texts that share a band and may reach the threshold by their sketches.

    A band of many texts is cut into blocks, and every pair of blocks is compared.
    """
    limit = differing_bits_limit(min_percent)
    members = sets.select(F.explode("bands").alias("band"), F.col("first_id").alias("id"), "sketch")
    large = materialize(members.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BAND_TEXTS).cast("int").alias("blocks"))
                        .filter("blocks > 1"))
    schema = "left long, right long"
    if large.isEmpty():
        ordered = members.repartition("band").sortWithinPartitions("band", "id")
        return ordered.mapInArrow(lambda batches: _sketch_links(batches, limit), schema)
    small = members.join(large, "band", "left_anti").repartition("band").sortWithinPartitions("band", "id")
    keys = ["band", "low", "high"]
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (members.join(large, "band")
              .select("band", "id", "sketch", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("own"),
                      other.alias("other"))
              .select("band", "id", "sketch", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .repartition(*keys).sortWithinPartitions(*keys, "id"))
    return small.mapInArrow(lambda batches: _sketch_links(batches, limit), schema).union(
        placed.mapInArrow(lambda batches: _block_pair_links(batches, keys, limit), schema))


def _sketch_links(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Per band, one link from each text to the first of its sketch-connected group.

    Bands met by one text alone are dropped at once. The last band of a batch
    waits for the next batch, which may continue it.
    """
    band, ids, sketches = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, SKETCH_BITS // 64), np.uint64)
    last = False
    batches = iter(batches)
    while not last:
        batch = next(batches, None)
        last = batch is None
        if not last:
            if not batch.num_rows:
                continue
            band = np.concatenate([band, batch.column("band").to_numpy()])
            ids = np.concatenate([ids, batch.column("id").to_numpy()])
            sketches = np.concatenate([sketches, _sketches_of(batch.column("sketch"))])
        if not len(band):
            break
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(band)) + 1, [len(band)]])
        whole = len(cuts) - 1 if last else len(cuts) - 2
        sizes = np.diff(cuts)[:whole]
        a = cuts[np.flatnonzero(sizes == 2)]
        near = np.bitwise_count(sketches[a] ^ sketches[a + 1]).sum(axis=1) <= limit
        found = [(ids[a[near]], ids[a[near] + 1])]
        for r in np.flatnonzero(sizes > 2):
            block = slice(cuts[r], cuts[r + 1])
            found.append(_block_links(ids[block], sketches[block], limit))
        band, ids, sketches = band[cuts[whole]:], ids[cuts[whole]:], sketches[cuts[whole]:]
        left, right = (np.concatenate(x) for x in zip(*found))
        if len(left):
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], names=["left", "right"])


def _block_pair_links(batches: Iterator[pa.RecordBatch], keys: list[str], limit: int) -> Iterator[pa.RecordBatch]:
    """The same for the texts of two blocks of a band at a time."""
    for run in key_runs(batches, keys):
        run = run.combine_chunks()
        sketches = _sketches_of(run.column("sketch").combine_chunks())
        left, right = _block_links(run.column("id").to_numpy(), sketches, limit)
        if len(left):
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], names=["left", "right"])


def _sketches_of(column: pa.Array) -> np.ndarray:
    """One row of 64-bit words per sketch."""
    data, _ = _bytes_of(column)
    return data.reshape(len(column), -1).view(np.uint64)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a binary column without NULLs, and its offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]].copy(), offsets - offsets[0]


def _block_links(ids, sketches, limit) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is near within a block."""
    differing = np.zeros((len(ids), len(ids)), dtype=np.uint16)
    for word in sketches.T:
        differing += np.bitwise_count(word[:, None] ^ word[None, :])
    labels = group_labels(differing <= limit)
    moved = labels != np.arange(len(ids))
    return ids[labels[moved]], ids[moved]


def group_labels(near: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the smallest index that each row is connected with."""
    n = len(near)
    near = near | np.eye(n, dtype=bool)
    labels = near.argmax(axis=1)
    while True:
        lowest = np.where(near, labels[None, :], n).min(axis=1)
        lowest = np.minimum(lowest, lowest[lowest])
        np.minimum.at(lowest, labels, lowest.copy())
        if np.array_equal(lowest, labels):
            return labels
        labels = lowest


def _exact_links(sets: DataFrame, families: DataFrame, source: DataFrame,
                 shingle_words: int, min_percent: int) -> DataFrame:
    """Links confirmed on full shingle sets, between all texts of a family."""
    members = families.select(F.col("node").alias("first_id"), F.col("component").alias("family")).join(
        sets.select("first_id", "n_shingles"), "first_id")
    sizes = members.groupBy("family").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES),
                   F.lit(1)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (members.join(sizes, "family")
              .select("family", F.col("first_id").alias("id"), block.alias("own"), other.alias("other"))
              .select("id", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    keys = ["family", "low", "high"]
    grouped = placed.join(source, "id").repartition(*keys).sortWithinPartitions(*keys, "id")
    return grouped.mapInArrow(
        lambda batches: _confirmed(batches, keys, shingle_words, min_percent), "left long, right long")


def _confirmed(batches, keys, shingle_words, min_percent) -> Iterator[pa.RecordBatch]:
    for run in key_runs(batches, keys):
        ids = run.column("id").to_numpy()
        data, offsets = text_buffer(run.column("text"))
        starts, ends, word_offsets = word_spans(data, offsets, WHITE_SPACE)
        values, at = shingles(span_hashes(data, starts, ends), word_offsets, shingle_words)
        own = [np.unique(values[a:b]) for a, b in zip(at, at[1:])]
        labels = group_labels(similar_sets(own, min_percent))
        moved = ids[labels] != ids
        if moved.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[labels[moved]]), pa.array(ids[moved])], names=["left", "right"])


def similar_sets(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Which pairs of sets have 100 * intersection >= min_percent * union, as a boolean matrix.

    Intersections are sums over the elements held by two sets or more, taken
    as matrix products over a slice of these elements at a time.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(n), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    element = np.cumsum(new) - 1
    shared = np.bincount(element)[element] > 1
    element = np.cumsum(new & shared)[shared] - 1
    owner = owner[shared]
    common = np.zeros((n, n), dtype=np.float64)
    width = max(256, 4_000_000 // n)
    for first in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        a, b = np.searchsorted(element, [first, first + width])
        held = np.zeros((n, min(width, int(element[-1]) + 1 - first)), dtype=np.float32)
        held[owner[a:b], element[a:b] - first] = 1
        common += held @ held.T
    union = sizes[:, None] + sizes[None, :] - common
    return 100 * common >= min_percent * union

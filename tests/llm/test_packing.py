"""Packing on small rows made up for the tests, and its planner on made-up lengths."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradewise.llm.encoders import byte_encoder
from gradewise.llm.packing import assemble, fit_counts, pack, places, plan_runs, token_pieces

DOCS = "doc_id long, text string, packed_row long, offset string, length string"
TEXTS = [None, "", "a b", "a b", "word " * 700, " " * 3000, "x<|endoftext|>y", "é漢 \n\t", "tail " * 64]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i if i else None, t, 5, "x", "y") for i, t in enumerate(TEXTS)], DOCS)


def test_every_piece_has_a_place_and_texts_come_back(docs):
    import tokenizers

    encoder = byte_encoder(specials=True)
    packed = pack(token_pieces(docs, encoder, capacity=64), capacity=64)
    rows = sorted(packed.collect(), key=lambda r: (r["doc_id"] or 0, r["piece"]))
    plain = tokenizers.Tokenizer.from_str(encoder.content.decode())
    for i, text in enumerate(TEXTS):
        own = [r for r in rows if (r["doc_id"] or 0) == i]
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert all(r["length"] == 64 for r in own[1:]) and [r["start"] for r in own] == [
            sum(q["length"] for q in own[:k]) for k in range(len(own))]
    sequences = {r["sequence_id"]: r for r in assemble(packed).collect()}
    assert sum(s["length"] for s in sequences.values()) == sum(r["length"] for r in rows)
    for r in rows:
        whole = sequences[r["sequence_id"]]
        assert whole["length"] <= 64 and len(whole["ids"]) == 4 * whole["length"]
        assert whole["ids"][4 * r["offset"]:4 * (r["offset"] + r["length"])] == r["ids"]


def test_extra_columns_stay_and_an_empty_table_stays_empty(spark, docs):
    parts = docs.select("doc_id", "packed_row", "offset", F.lit(3).alias("length"))
    packed = pack(parts, capacity=8)
    assert packed.columns == ["doc_id", "packed_row", "length", "sequence_id", "offset"]
    assert packed.count() == len(TEXTS) and packed.agg(F.countDistinct("sequence_id")).first()[0] == 5
    assert pack(parts.filter("false"), capacity=8).count() == 0
    assert token_pieces(docs.filter("false"), byte_encoder()).count() == 0
    with pytest.raises(ValueError, match="1 to 2 tokens"):
        pack(parts, capacity=2)


def pairs_needed(lengths, capacity):
    low, high, used = 0, len(lengths) - 1, 0
    while low <= high:
        low += lengths[low] + lengths[high] <= capacity
        high, used = high - 1, used + 1
    return used


@pytest.mark.parametrize("shape", ["short", "middle", "long", "one length"])
def test_plans_place_all_lengths_in_few_sequences(shape):
    rng = np.random.default_rng(3)
    made = {"short": rng.integers(1, 300, 4000), "middle": rng.lognormal(6.2, 0.8, 4000).astype(int) + 1,
            "long": rng.integers(900, 2049, 4000), "one length": np.full(4000, 700)}[shape]
    counts = np.bincount(np.minimum(made, 2048), minlength=2049)
    runs = plan_runs(counts, 2048)
    placed = np.zeros(2049, dtype=int)
    for run in runs:
        assert run.count > 0 and sum(n * copies for n, copies in run.parts) <= 2048
        for n, copies in run.parts:
            placed[n] += run.count * copies
    assert (placed == counts).all()
    total = sum(run.count for run in runs)
    bound = -(-int((counts * np.arange(2049)).sum()) // 2048)
    if shape in ("long", "one length"):  # two pieces fit at most: pairing the longest with the shortest is best
        bound = pairs_needed(sorted(np.minimum(made, 2048).tolist()), 2048)
    assert total <= 1.005 * bound + 1
    where = places(runs)
    length = np.repeat(np.arange(2049), counts)
    number = np.concatenate([np.arange(c) for c in counts])
    sequence, offset = where.find(length, number)
    order = np.lexsort((offset, sequence))
    ends = (offset + length)[order]
    follows = sequence[order][1:] == sequence[order][:-1]
    assert (offset[order][1:] == np.where(follows, ends[:-1], 0)).all() and offset[order][0] == 0


def test_fitted_counts_are_the_nonnegative_optimum():
    rng = np.random.default_rng(4)
    patterns = np.array([[i, j] for i in range(6) for j in range(i, 6)])
    wanted, weights = rng.random(7) * 9, np.array([1.0, 2, 3, 4, 5, 6, 0])
    counts = fit_counts(patterns, wanted, weights)
    matrix = np.zeros((7, len(patterns)))
    for k, pattern in enumerate(patterns):
        np.add.at(matrix[:, k], pattern, weights[pattern])
    slope = matrix.T @ (matrix @ counts - wanted * weights)
    assert (counts >= 0).all() and (slope > -1e-6).all() and abs(slope @ counts) < 1e-6


def test_checksums_read_ids_as_little_endian(docs):
    row = token_pieces(docs.filter("doc_id = 2"), byte_encoder()).select(F.crc32("ids").alias("crc")).first()
    assert row["crc"] == zlib.crc32(np.array([64, 275, 0], "<u4").tobytes())

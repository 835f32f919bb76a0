"""Tokenizer alignment against a plain version, on texts made up for the tests."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from gradewise.llm import alignment
from gradewise.llm.alignment import Aligner, Units, align_tokenizers, index_pairs
from gradewise.llm.encoders import byte_encoder, piece_encoder

TEXTS = [None, "", " ", "the  cat\n  sat\ton the mat ", "The cat <|endoftext|> </s>", "unrelated ▁ mark", "漢字 と かな",
         "x\x1c y   z   q", "tokenization untokenized " * 300, "a" * 5000, "\n\n \n x", "don't \x00 stop",
         "the cat sat", "the cat sat", "0123456789" * 50 + " " * 200 + "end", "ﬁ é é 🙂🙂"]


def plain_alignment(texts, left, right):
    names = left.token_bytes(), right.token_bytes()
    parts, held = [], Counter()
    for text in texts:
        a, b = (encoder.encode([t])[0] for encoder, t in ((left, " " + (text or "")), (right, text or "")))
        if not text or any(b"".join(name[i] for i in ids) != (" " + text).encode() for ids, name in zip((a, b), names)):
            parts.append([])
            continue
        ends = [np.cumsum([len(name[i]) for i in ids]).tolist() for ids, name in zip((a, b), names)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [tuple([i for i, end in zip(ids, e) if low < end <= high] for ids, e in zip((a, b), ends))
                  for low, high in zip([0, *cuts], cuts)]
        parts.append(groups)
        held.update({(i, j) for x, y in groups for i in x for j in y})
    best = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    out = []
    for groups in parts:
        links = [(i, j) for x, y in groups for i in x for j in y]
        out.append((";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups),
                    sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                    sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links)))
    return out


@pytest.mark.parametrize("pairs_a_block", [4_000_000, 40])
def test_alignment_equals_the_plain_version(spark, pairs_a_block):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, n_a int, alignment string").repartition(3)
    texts = TEXTS if pairs_a_block > 40 else TEXTS[:5] + TEXTS[12:14]
    docs = docs.filter(docs.doc_id.isin([i for i, t in enumerate(TEXTS) if t in texts or t is None]))
    got = sorted(tuple(r) for r in align_tokenizers(docs, byte_encoder(), piece_encoder(), pairs_a_block=pairs_a_block).collect())
    chosen = [i for i, t in enumerate(TEXTS) if t in texts or t is None]
    assert got == [(i, *row) for i, row in zip(chosen, plain_alignment([TEXTS[i] for i in chosen], byte_encoder(), piece_encoder()))]


def test_an_empty_table_and_texts_without_tokens(spark):
    docs = spark.createDataFrame([(None, None), (None, "")], "doc_id long, text string")
    rows = align_tokenizers(docs, byte_encoder(), piece_encoder()).collect()
    assert [tuple(r) for r in rows] == [(None, "", 0, 0, 0, 0, 0, 0)] * 2
    assert align_tokenizers(docs.filter("false"), byte_encoder(), piece_encoder()).count() == 0


def test_units_restore_the_text():
    assert not Aligner(byte_encoder(), piece_encoder()).whole
    for text in filter(None, TEXTS):
        known, units, numbers, offsets = Units().read([None, text])
        assert known == 0 and "".join(" " + units[i] for i in numbers) == " " + text and offsets.tolist() == [0, 0, len(numbers)]


def test_a_task_forgets_units_without_losing_counts(monkeypatch):
    monkeypatch.setattr(alignment, "UNITS_HELD", 2)
    units = Units()
    assert [units.read([text])[:2] for text in ("a b c", "a d", "d e")] == [(0, ["a", "b", "c"]), (0, ["a", "d"]), (2, ["e"])]


def test_an_index_numbers_its_keys_without_gaps():
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(0, 2**63, 50_000, dtype=np.uint64))
    index = index_pairs(keys)
    assert sorted(index.find(keys).tolist()) == list(range(len(keys)))
    assert (index.find(keys + np.uint64(2**63)) == -1).all()
    assert index_pairs(keys[:0]).find(keys[:3]).tolist() == [-1, -1, -1]

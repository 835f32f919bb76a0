"""Corpus operators against plain versions, on small rows made up for the tests.

The rows include NULLs, empty and long texts, ties, repeated rows and extra columns whose names clash with internal ones.
"""

import gzip
import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

import corpus_pipeline
from gradewise.llm.chat_format import format_conversations, masked_text, read_turns
from gradewise.llm.components import connected_components
from gradewise.llm.decontamination import best_stretch, find_contamination
from gradewise.llm.language_id import identify_languages, web_evidence
from gradewise.llm.license_scan import scan_licenses
from gradewise.llm.near_duplicates import (SAMPLES, SKETCH_BITS, _family_links, differing_bits_limit,
                                           near_duplicates, odd_sketches)
from gradewise.llm.quality_rules import judge_quality
from gradewise.llm.sharding import hilbert_index, shard_documents
from gradewise.llm.url_rules import judge_urls, rule_table
from gradewise.llm.web_archive import archived_pages, read_archive

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, lang string, source string, id long, words string, row long"


def documents(spark, texts, lang="en"):
    """Documents with clashing extra columns."""
    return spark.createDataFrame([(i, t, lang, "host", 0, "x", 1) for i, t in enumerate(texts)], DOCS)


def edited(words, places):
    return [f"new{i}" if i in places else w for i, w in enumerate(words)]


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [WORDS[i] for i in rng.integers(0, 400, 120)]
    texts = [" ".join(edited(base, set(rng.choice(120, k, replace=False)))) for k in (0, 0, 1, 2, 3, 4, 5, 6, 8, 20)]
    texts += [None, "", " \n", "one two", "One  two", "one", " ".join(WORDS * 30), " ".join(WORDS * 30) + " end"]
    sets = [shingle_set(t, 5) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["component_id"] == r["doc_id"]) for r in got.values())


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "left long, right long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_license_phrases_and_templates(spark):
    texts = ["Under the MIT license, under-the mit  license!", "x cc by\nnc cc by nc", "mit license", None, "",
             "This work is licensed under the GNU General Public License, version 3.", "Apache License, Version 2"]
    got = [tuple(r)[1:] for r in scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got[0] == (8, 2, 0, 4, "mit", "mit", 1.0)
    assert got[1] == (7, 2, 1, 4, "cc-by-nc", "cc-by-nc", 1.0)
    assert got[2] == (2, 0, None, None, "", "", 0.0)
    assert got[3] == got[4] == (0, 0, None, None, "", "", 0.0)
    assert got[5][4:] == ("", "gpl-3", 1.0) and got[6][:5] == (4, 1, 0, 0, "apache-2")


def test_wrapped_and_neighbouring_license_notices(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files")
    bsd = (" * Redistribution and use in source and binary forms, with or without\n"
           " * modification, are permitted provided that")
    gpl, lesser = (f"licensed under the GNU {kind}General Public License version 3" for kind in ("", "Lesser "))
    texts = [mit, bsd, f"{mit} {bsd} {gpl}".replace("\n", " "), lesser, f"{lesser}. {gpl}", f"{gpl}, {lesser}",
             "licensed under a Creative Commons Attribution\nNonCommercial 4.0 International License",
             "permission is hereby granted " + "x " * 40 + "free of charge to any person obtaining a copy of this software"]
    got = [r["labels"] for r in scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == ["mit", "bsd", "bsd,gpl-3,mit", "lgpl-3", "gpl-3,lgpl-3", "gpl-3,lgpl-3", "cc-by-nc", ""]


def test_license_labels_do_not_depend_on_how_rows_are_dealt(spark):
    notices = ["licensed under the GNU General Public License version 3", "mit license", "no notice",
               "Apache License, Version 2", "dedicated to the public domain under CC0 1.0 universal"]
    docs = documents(spark, [f"{notices[i % 5]} {i}" for i in range(400)])
    expected = ["gpl-3", "", "", "apache-2", "cc0"]
    for dealt in (docs, docs.repartition(8), docs.repartition(5, F.rand())):
        assert {r["doc_id"]: r["labels"] for r in scan_licenses(dealt).collect()} == {i: expected[i % 5] for i in range(400)}


def test_license_templates_equal_brute_force(spark):
    template = "a b c d e f g h i j".split()
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(template + ["x", "y"], rng.integers(5, 40))) for _ in range(200)]

    def best(text):
        words = text.split()
        return max(len(set(words[i:i + 20]) & set(template)) for i in range(len(words)))

    got = scan_licenses(documents(spark, texts), templates=[("t", " ".join(template))], min_percent=80).collect()
    for r in got:
        share = best(texts[r["doc_id"]]) / 10
        assert (r["labels"], r["score"]) == (("t", share) if share >= 0.8 else ("", 0.0))


def test_quality_measures(spark):
    text = "a b c a b c\nline one\n\nline one\n# $x " + " ".join(WORDS[:60])
    got = judge_quality(documents(spark, [text, None, "", "ab " * 80])).orderBy("doc_id").collect()
    words = text.split()
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    assert tuple(got[0])[1:7] == (len(words), sum(map(len, words)), 2, 1, len(covered), False) and got[0]["kept"]
    assert tuple(got[1])[1:] == tuple(got[2])[1:] == (0, 0, 0, 0, 0, True, False)
    assert got[3]["n_repeat_words"] == 80 and not got[3]["kept"]


def noisy(i, symbols):
    """A made-up text of 100 different words, of which the first ones carry a symbol."""
    return " ".join(f"#{i}x{j}" if j < symbols else f"{i}x{j}" for j in range(100))


def judged_texts(spark, rows):
    table = spark.createDataFrame([(i, noisy(i, symbols), lang, source) for i, (symbols, lang, source) in enumerate(rows)],
                                  "doc_id long, text string, lang string, source string")
    return {r["doc_id"]: r["kept"] for r in judge_quality(table).collect()}


def test_quality_fences_follow_what_a_group_is_used_to(spark):
    clean = judged_texts(spark, [(0, "en", "a")] * 150 + [(15, "en", "a"), (2, "en", "a")])
    assert not clean[150] and clean[151] and all(clean[i] for i in range(150))
    used = judged_texts(spark, [(i % 20, "en", "a") for i in range(150)])
    assert all(used.values())


def test_quality_fences_are_not_lifted_by_a_source_or_language_of_junk(spark):
    rows = [(0, "en", "good")] * 700 + [(60, "en", "bad")] * 90 + [(0, "en", "bad")] * 30 + [(60, "xx", "bad")] * 110
    kept = judged_texts(spark, rows)
    assert all(kept[i] == (symbols == 0) for i, (symbols, _, _) in enumerate(rows))


def test_languages_with_held_out_and_missing_labels(spark):
    rng = np.random.default_rng(1)
    syllables = {"en": ["the", "ing", "tion", "wh"], "de": ["sch", "ung", "ein", "ü"]}
    make = lambda lang, n: " ".join("".join(rng.choice(syllables[lang], 2)) for _ in range(n))
    rows = [(i, make(lang, 30), lang, "a.example.com") for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, make("de", 30), None, None), (101, None, "en", "h"), (102, "12 34", "en", "h"), (103, "", None, None)]
    got = {r["doc_id"]: r for r in identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i]["language"] == lang and got[i]["kept"] for i, lang in enumerate(["en", "de"] * 40))
    assert got[100]["language"] == "de" and not any(got[i]["kept"] for i in (101, 102, 103))


def test_every_declared_language_is_found_whatever_its_spelling(spark):
    rng = np.random.default_rng(4)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    names = [a + b for a in "abcdefg" for b in "klmnopqrst"]
    syllables = {name: ["".join(rng.choice(letters, 3)) for _ in range(6)] for name in names}
    make = lambda name: " ".join("".join(rng.choice(syllables[name], 2)) for _ in range(40))
    spell = (str, str.upper, lambda name: f"{name}-US", lambda name: f" {name}_x")
    rows = [(i, make(name), spell[i // 70](name), f"{i % 7}.example") for i, name in enumerate(names * 4)]
    rows += [(1000, make("ak"), "und", None), (1001, make("gt"), "?", None)]
    got = {r["doc_id"]: r for r in identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i]["language"] == got[i]["declared"] == name and got[i]["kept"] for i, name in enumerate(names * 4))
    assert (got[1000]["language"], got[1000]["declared"], got[1001]["language"]) == ("ak", None, "gt")


def test_web_evidence(spark):
    page = spark.createDataFrame([("http://A.example.org:80/x", '<html class="c" lang="FR">'), (None, None)], "url string, html string")
    assert [(r["lang"], r["source"]) for r in web_evidence(page).collect()] == [("fr", "a.example.org"), (None, None)]


def test_url_rules(spark):
    urls = ["http://a.net/x", "http://A.Example.NET/en/1?q", "http://example.com/de/", "http://b.example.com/den",
            "http://net", "http://x.org/fr/#a", "nothing", None, "http://internet/x", "http://a.net/x"]
    pages = spark.createDataFrame([(i, u, "k") for i, u in enumerate(urls)], "page_id long, url string, key string")
    got = [(r["rule"], r["verdict"]) for r in judge_urls(pages, rule_table(spark)).orderBy("page_id").collect()]
    none = (None, "allow")
    assert got == [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), none, none,
                   ("org/fr/", "allow"), none, none, none, ("net/", "block")]


def test_shards_have_equal_counts_and_gapless_slots(spark, tmp_path):
    texts = [None, "", "é"] + ["same"] * 50
    docs = documents(spark, texts).withColumn("slot", F.lit("own"))
    rows = shard_documents(docs, str(tmp_path / "shards"), shards=24).collect()
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, i) for s in range(24) for i in range(counts[s])]
    assert {r["doc_id"]: r["size"] for r in rows if r["doc_id"] < 4} == {0: 8, 1: 8, 2: 10, 3: 12}
    assert {r["doc_id"]: r["text"] for r in rows} == dict(enumerate(texts)) and {r["slot_"] for r in rows} == {"own"}


def test_filters_on_language_source_or_size_skip_half_of_the_shard_files(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(i, "x" * int(rng.integers(1, 4000)), f"l{rng.integers(4)}", f"host{rng.integers(12)}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shard_documents(docs, str(tmp_path / "shards"), shards=24)
    bounds = {"lang": [], "source": [], "size": []}
    for file in (tmp_path / "shards").rglob("*.parquet"):
        table = pq.read_table(file, columns=list(bounds), partitioning=None).to_pydict()
        for column, values in table.items():
            bounds[column].append((min(values), max(values)))
    skipped = lambda column, low, high: np.mean([b < low or a > high for a, b in bounds[column]])
    assert np.mean([skipped("lang", f"l{i}", f"l{i}") for i in range(4)]) >= 0.5
    assert np.mean([skipped("source", f"host{i}", f"host{i}") for i in range(12)]) >= 0.5
    tenths = np.quantile([len(r[1]) + 8 for r in rows], np.linspace(0, 1, 11))
    assert np.mean([skipped("size", low, high - 1) for low, high in zip(tenths, tenths[1:])]) >= 0.5


def test_hilbert_curve_steps_to_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1)
    place = hilbert_index(grid, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[:, np.argsort(place)], axis=1)).sum(axis=0) == 1).all()


def test_conversations_are_restored(spark):
    texts = ["</s>[INST] ok [/INST]", r"<\|im_end|> <\\s>", "<|im_end|>\n<|im_start|>user\nx", "", None, "é" * 5]
    rows = [(c, t, "assistant" if t % 2 else "us\ner", text, "x") for c in (1, None) for t, text in enumerate(texts)]
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, id string"))
    found = got.collect()
    assert len(found) == 2
    for r in found:
        assert read_turns(r["formatted"]) == [("assistant" if i % 2 else "us\ner", t or "") for i, t in enumerate(texts)]
        assert masked_text(r["formatted"], r["loss_starts"], r["loss_ends"]) == "".join(t or "" for t in texts[1::2])


def test_archive_round_trip_with_records_inside_payloads(spark, tmp_path):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    htmls = ["a" * 100, "a" * 100, "a" * 99, "a" * 99, inner * 3, inner * 3, None, "", "WARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, "http://x/\r\n", h, "d") for i, h in enumerate(htmls)],
                                  "page_id long, url string, html string, digest string")
    got = {r["page_id"]: r for r in archived_pages(pages, str(tmp_path / "warc")).collect()}
    assert len(got) == len(htmls)
    for i, html in enumerate(htmls):
        data = (html or "").encode()
        assert got[i]["payload_bytes"] == len(data) and got[i]["payload_digest"] == hashlib.sha256(data).hexdigest()
        assert got[i]["refers_to"] == {1: 0, 5: 4}.get(i)
        assert got[i]["record_type"] == ("revisit" if i in (1, 5) else "response")


def warc_record(version, uri, payload):
    """A record made up for the tests, as other tools write it."""
    return (f"WARC/{version}\r\nWARC-Type: resource\r\nwarc-target-uri: {uri}\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"


def test_archives_of_other_tools(spark, tmp_path):
    payloads = [b"one", warc_record("1.0", "inner", b"x") * 2, b"", b"WARC/1.", bytes(range(256))]
    records = [warc_record(("1.0", "1.1")[i % 2], f"u{i}", p) for i, p in enumerate(payloads)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "in" / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    got = sorted((r["uri"], r["payload_bytes"], r["payload_digest"]) for r in read_archive(spark, str(tmp_path / "in")).collect())
    assert got == sorted((f"u{i}", len(p), hashlib.sha256(p).hexdigest()) for i, p in enumerate(payloads) for _ in range(2))


@pytest.mark.parametrize("content", [warc_record("0.18", "u", b"x"), warc_record("1.7", "u", b"x"), b"no archive"])
def test_unknown_archive_versions_are_an_error(spark, tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(PythonException, match="does not open with a WARC"):
        read_archive(spark, str(tmp_path)).collect()


def test_benchmark_passages_with_changed_words(spark):
    item = WORDS[:30]
    changed = edited(item, {9, 19})
    texts = [" ".join(WORDS[200:260] + item + WORDS[300:320]), " ".join(WORDS[200:260] + changed), " ".join(WORDS[100:200]),
             None, "", " ".join(WORDS[:7])]
    benchmark = spark.createDataFrame([(5, " ".join(item).upper()), (6, None), (7, "short")], "item_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in find_contamination(documents(spark, texts), benchmark).collect()}
    assert got == {0: (5, 60, 89, 30, 30), 1: (5, 60, 89, 28, 30)}


def test_benchmark_copies_in_part_with_changed_ends_and_short(spark):
    long, twelve, eight, short = WORDS[:60], WORDS[100:112], WORDS[120:128], WORDS[130:133]
    texts = [edited(long, set(range(20, 52))), edited(twelve, {0}), edited(eight, {0}), ["x", *short, "y", *short],
             edited(short, {1}), long[:12], ["x", *edited(twelve, {11}), "y"]]
    benchmark = spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate([long, twelve, eight, short])], "item_id long, text string")
    found = find_contamination(documents(spark, [" ".join(t) for t in texts]), benchmark)
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == {
        0: (0, 0, 19, 20, 60), 1: (1, 1, 11, 11, 12), 2: (2, 1, 7, 7, 8), 3: (3, 1, 3, 3, 3), 6: (1, 1, 11, 11, 12)}


def test_best_stretch_equals_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(300):
        same = rng.random(rng.integers(1, 40)) < rng.choice([0.5, 0.8, 0.9])
        counts = [int(same[a:b].sum()) for a in range(len(same)) for b in range(a + 5, len(same) + 1)
                  if same[a] and same[b - 1] and 100 * same[a:b].sum() >= 80 * (b - a)]
        found = best_stretch(same, 100, 5, 80)
        assert (found[2] if found else 0) == max(counts, default=0)


def test_pipeline_decides_by_row_where_ids_are_missing_or_shared(spark, tmp_path):
    good, other, leak = (" ".join(WORDS[i:i + 80]) for i in (0, 100, 200))
    rows = [(None, "too short"), (None, good), (3, "too short"), (3, other), (3, other), (2, other), (None, leak)]
    docs = spark.createDataFrame([(i, t, "en", "host") for i, t in rows], "doc_id long, text string, lang string, source string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.keep_one_of_near_copies,
                  corpus_pipeline.drop_benchmark_leaks):
        docs = stage(spark, docs, str(tmp_path))
    assert {(r["doc_id"], r["text"]) for r in docs.collect()} == {(None, good), (2, other)} and docs.count() == 2


@pytest.mark.parametrize("operator", [near_duplicates, scan_licenses, judge_quality, identify_languages])
def test_empty_tables(spark, operator):
    assert operator(documents(spark, []).limit(0)).count() == 0


def test_an_empty_table_has_no_shards(spark, tmp_path):
    assert shard_documents(documents(spark, []).limit(0), str(tmp_path / "shards")).count() == 0


def test_near_texts_of_one_band_are_linked_however_many_share_it(spark):
    # Made-up sketches: all far apart, but for two pairs of texts.
    sketches = np.random.default_rng(3).integers(0, 256, (3500, SKETCH_BITS // 8), dtype=np.uint8)
    sketches[2800], sketches[3400] = sketches[1500], sketches[20]
    sets = spark.createDataFrame([(i, [5, 10 + i // 2], bytearray(s.tobytes())) for i, s in enumerate(sketches)],
                                 "first_id long, bands array<long>, sketch binary")
    links = _family_links(sets, 80).distinct().collect()
    assert sorted(tuple(r) for r in links) == [(20, 3400), (1500, 2800)]


def test_sketches_keep_pairs_whose_samples_differ_by_chance():
    # Random numbers stand for MinHash samples. Texts of similarity 0.8 differ in 26 of 128 on average, rarely in 48.
    random = np.random.default_rng(3)
    one = random.integers(0, 2**64, (200, SAMPLES), dtype=np.uint64)
    other = one.copy()
    other[:, :48] += np.uint64(1)
    differing = np.bitwise_count(odd_sketches(one) ^ odd_sketches(other)).sum(axis=1)
    assert (differing <= differing_bits_limit(80)).all()

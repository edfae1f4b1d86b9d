"""Corpus operators against brute force and the tokenizer libraries, on small rows with odd ones.

All texts, addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from erp_marts.llm import (
    boilerplate, bpe, decontamination, jaccard, licenses, private_data, quality, repeats, revisits, unigram)

WORDS = [f"w{i % 97}x{i % 13}" for i in range(400)]
LONG = " ".join(WORDS[:120])
TEXTS = [
    (1, LONG), (2, LONG), (3, LONG.replace("w5x5", "other")), (4, " ".join(WORDS[200:330])),
    (5, None), (6, ""), (7, "short text"), (7, "short text"), (None, "no id at all"), (8, "é日本 " * 40),
    (9, "=" * 3000), (10, f"{LONG[:260]} and then more"), (11, "Under the MIT License. cc by\nsame\nsame"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "site", len(text or "")) for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_bpe_equals_the_library_and_round_trips(docs):
    import tiktoken

    ranks = bpe.read_ranks(bpe.default_ranks_path())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs)
    ids, content, digests = by_id(encoded), by_id(bpe.decode(encoded)), by_id(bpe.round_trip(docs))
    for i, text in TEXTS:
        want = library.encode_ordinary(text or "")
        assert ids[i].ids == want and content[i].content == (text or "").encode()
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, want)).encode()).hexdigest()


def test_unigram_counts_equal_the_library(docs):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = unigram.read_pieces(unigram.default_model_path())
    least = min(score for _, score in pieces)
    vocabulary = [("<unk>", least), *pieces, *((f"<0x{b:02X}>", least) for b in range(256))]
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    counts = by_id(unigram.count_tokens(docs))
    assert all(counts[i].n_tokens == len(library.encode(text or "").ids) for i, text in TEXTS)


def test_similar_texts_equal_brute_force(docs):
    grams = [({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set())
             for _, t in TEXTS]
    alike = lambda a, b: bool(a and b) and len(a & b) / len(a | b) >= 0.8
    got = Counter((r.doc_id, r.n_links) for r in jaccard.similar_texts(docs).collect())
    assert got == Counter((i, sum(alike(g, h) for k, h in enumerate(grams) if k != n))
                          for n, ((i, _), g) in enumerate(zip(TEXTS, grams, strict=True)))
    kept = sorted(str(r.doc_id) for r in jaccard.keep_one_of_each(docs).collect())
    assert "2" not in kept and "3" not in kept and kept.count("7") == 1 and "None" in kept


def test_large_buckets_and_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SMALL_BUCKET", 4)
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    rows = [(i, " ".join([*WORDS[:i], f"new{i}", *WORDS[i + 1:90]])) for i in range(40)]
    got = jaccard.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(86)} for i, t in rows}
    for row in got:
        mine = sets[row.doc_id]
        assert row.n_links == sum(len(mine & s) / len(mine | s) >= 0.8 for s in sets.values()) - 1
        assert row.class_id == 0


def test_every_near_copy_that_goes_is_similar_to_one_that_stays(spark):
    """A chain: the first and last text are similar to the middle one, but not to each other."""
    text = lambda changed: " ".join("other" if i in changed else w for i, w in enumerate(WORDS[:100]))
    rows = [(1, text({20, 21}), 0), (2, text({80, 81}), 0), (3, text({20, 21, 80}), 0), (3, "another text here", 1),
            (None, text({20, 21}), 0), (None, "no copy of anything", 0), (4, None, 0)]
    kept = jaccard.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, key int")).collect()
    grams = lambda t: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)}
    for _, t, _ in rows[:3]:
        assert max(len(grams(t) & grams(r.text or "")) / len(grams(t) | grams(r.text or "")) for r in kept) >= 0.8
    assert sum((r.text or "").startswith(WORDS[0]) for r in kept) < 3
    assert {(r.doc_id, r.text) for r in kept} >= {(3, rows[3][1]), (None, rows[5][1]), (4, None)}


def test_license_phrases_and_edited_notices(docs, spark):
    got = by_id(licenses.scan_licenses(docs))
    assert (got[11].n_base, got[11].first_word, got[11].last_word, got[11].base_labels) == (2, 2, 4, "cc-by,mit")
    assert got[5].n_words == 0 and got[5].labels == ""
    notice = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"
    row = licenses.scan_licenses(spark.createDataFrame([(1, notice)], "doc_id long, text string")).first()
    assert (row.n_base, row.base_labels, row.labels) == (0, "", "mit") and 0.6 <= row.score <= 1


@pytest.mark.parametrize(("notice", "labels"), [
    ("Released under CC BY 4.0.", "cc-by"),
    ("Released under CC BY-SA 4.0.", "cc-by,cc-by-sa"),
    ("Creative Commons Attribution-NonCommercial 4.0 International", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation", "lgpl"),
    ("you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
     "the Free Software Foundation", "agpl"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation", "gpl"),
    ("Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
     "the License.", "apache"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met:", "bsd"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the Software)", "mit"),
    ("The general public may use this software under the terms of its license.", ""),
])
def test_related_licenses_are_told_apart(spark, notice, labels):
    docs = spark.createDataFrame([(1, f"Some words before. {notice} And after.")], "doc_id long, text string")
    assert licenses.scan_licenses(docs).first().labels == labels


def test_quality_measures_equal_brute_force(docs):
    got = by_id(quality.judged(docs))
    for i, text in TEXTS:
        words = (text or "").split()
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered))
    assert got[11].n_dup_lines == 1 and got[1].kept and not got[6].kept
    assert {r.doc_id for r in quality.keep_good_texts(docs).collect()} == {i for i, r in got.items() if r.kept}


def test_benchmark_passages_are_found_copied_and_reworded(spark):
    item = "Quick silver rivers carry amber lanterns past nine quiet harbours. The keeper counts violet stones"
    changed = item.replace("quiet ", "").replace("amber", "golden").upper()
    rows = [(1, f"{LONG} {item} {LONG}"), (2, f"{LONG} {changed}"), (3, LONG), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaked_passages(docs, benchmark).collect()} == {(1, 7), (2, 7)}
    assert decontamination.leaked_passages(docs, benchmark.where("false")).isEmpty()


def test_leaks_in_tiny_corpora_and_without_ids(spark):
    item = "Quick silver rivers carry amber lanterns past nine quiet harbours. The keeper counts violet stones"
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    docs = spark.createDataFrame([(None, item, 0), (None, LONG, 1), (1, f"{item} x", 2), (1, LONG, 3)],
                                 "doc_id long, text string, key int")
    assert [r.key for r in decontamination.drop_leaked(docs, benchmark).orderBy("key").collect()] == [1, 3]
    assert decontamination.leaked_passages(docs.where("key = 0"), benchmark).count() == 1
    assert decontamination.leaked_passages(docs.where("key > 9"), benchmark).isEmpty()


def test_line_dedup_with_a_column_of_its_own_name(spark):
    rows = [(i, f"Menu\nown {i}", "a", -1) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_dropped_lines int")
    assert {tuple(r) for r in boilerplate.clean_texts(docs).collect()} == {(i, f"own {i}", "a", -1) for i in range(8)}
    assert {r.n_dropped_lines for r in boilerplate.drop_site_lines(docs).collect()} == {1}


def test_short_passages_are_found_among_many_long_ones(spark):
    items = [(i, " ".join(f"long{i}x{k}" for k in range(40))) for i in range(300)]
    items += [(i, " ".join(f"short{i}x{k}" for k in range(8))) for i in range(300, 312)]
    around = lambda i, k: " ".join(f"long{n}x{k}" for n in range(i % 10, 300, 10))
    docs = [(i, f"{around(i, 1)} {text} {around(i, 2)}") for i, text in items[300:]]
    found = decontamination.leaked_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(300, 312)]


def test_long_texts_are_searched_in_little_memory(monkeypatch):
    # 200 passages of 40 words each, every one with a dimension of its own, in a text of 300,000 words.
    words = np.arange(8_000, dtype=np.uint64)
    basis = np.append(np.repeat(np.eye(200, dtype=np.float32), 40, 0), np.zeros((1, 200), np.float32), 0)
    passages = np.split(words, 200)
    index = decontamination.Index(words, np.ones(8_001, np.float32), basis, list(range(200)), passages,
                                  [x[-5:] for x in passages], np.eye(200, dtype=np.float32), np.full(200, 8.0))
    text = np.arange(10_000, 310_000, dtype=np.uint64)
    for i, passage in enumerate(passages):
        text[1_497 * i:1_497 * i + 40] = passage
    before = np.array([0, 100_000, 300_000])
    tracemalloc.start()
    found = sorted(decontamination._search(index, text, before))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [i for _, i, _, _ in sorted(found, key=lambda x: x[1])] == list(range(200))
    assert peak < 64e6
    monkeypatch.setattr(decontamination, "BLOCK_STEPS", 50)
    assert sorted(decontamination._search(index, text, before)) == found


@pytest.mark.parametrize(("crowd", "at_once"), [(256, 200_000), (2, 300)])
def test_repeated_passages_equal_brute_force(docs, monkeypatch, crowd, at_once):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "SORT_BYTES", at_once)
    texts = [(i, (text or "").encode()) for i, text in TEXTS]
    seen = Counter(t[p:p + 200] for _, t in texts for p in range(len(t) - 199))
    got = by_id(repeats.drop_repeats(docs))
    for i, text in texts:
        gone = {p + k for p in range(len(text) - 199) if seen[text[p:p + 200]] > 1 for k in range(200)}
        assert got[i].kept == bytes(b for p, b in enumerate(text) if p not in gone), i
        assert got[i].n_removed == len(gone) and got[i].n_spans == sum(p - 1 not in gone for p in gone)


def test_private_data_spans(spark):
    rows = [(1, "é a@b.c_d@e.f 1.2.3.4 999.1.1.1"), (2, "4111 1111 1111 1111 and +49 (0)30 123456-7"), (3, None),
            (4, 'x token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"'), (5, "1" * 30000), (6, "a" * 30000)]
    got = by_id(private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[1].spans == "email:2:7,email:7:13,ip:14:21"
    assert got[2].spans == "card:0:19,phone:24:42" and got[3].spans == ""
    assert got[4].spans == "secret:11:51" and got[4].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_votes_that_agree_are_believed():
    votes = {(1, 1, 1): 50, (0, 0, 0): 100, (1, 1, 0): 5, (0, 0, 1): 10}
    belief = private_data.reliabilities(votes)
    assert belief[1, 1, 1] > 0.9 and belief[0, 0, 0] < 0.1
    *weights, constant = private_data.classifier(votes, belief)
    assert sum(weights) + constant > 0 > constant


@pytest.mark.parametrize("limit", [500_000, -1])
def test_lines_go_only_where_their_site_repeats_them(spark, monkeypatch, limit):
    monkeypatch.setattr(boilerplate, "BROADCAST_LINES", limit)
    rows = [(i, f"Menu\nown {i}", "a" if i < 8 else None) for i in range(16)] + [(99, "Menu\nrest", "b"), (100, None, "a")]
    got = by_id(boilerplate.drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert got[3].text == "own 3" and got[12].text == "own 12" and got[3].n_dropped_lines == 1
    assert got[99].text == "Menu\nrest" and got[100].text is None


def test_lines_of_one_section_go_and_copied_pages_keep_their_prose(spark):
    rows = [(i, f"Section menu\nown {i}" if i < 9 else f"own {i}", "a") for i in range(300)]
    rows += [(i, "copied prose\nits second line", "a") for i in range(300, 330)]
    got = by_id(boilerplate.drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert {i: row.text for i, row in got.items()} == {i: text.replace("Section menu\n", "") for i, text, _ in rows}
    assert sum(row.n_dropped_lines for row in got.values()) == 9


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    rows = [(1, "http://www.A.org/x/#f", at(1), False, 200, {"etag": "1", "type": "html"}, "old"),
            (2, "https://a.org/x", at(3), False, 200, {"etag": "2", "type": "html"}, "new"),
            (3, "http://a.org/x", at(2), True, 304, {"etag": "W/1", "date": "d", "type": "none"}, None),
            (4, "http://a.org:80/x", at(5), True, 304, {"etag": "1"}, None), (5, None, at(5), True, 304, {}, None),
            (6, "http://a.org/x", at(1), True, 304, {"etag": "1"}, None), (7, "http://a.org/x", None, True, 304, None, None)]
    schema = ("capture_id long, url string, captured_at timestamp, is_revisit boolean, status int, "
              "headers map<string,string>, payload string")
    got = {r.capture_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: r.outcome for i, r in got.items()} == {3: "resolved", 4: "changed", 5: "missing", 6: "missing", 7: "missing"}
    assert got[3].payload == "old" and got[3].headers == {"etag": "W/1", "date": "d", "type": "html"}


def test_empty_tables_give_empty_results(empty):
    for result in (bpe.round_trip(empty), unigram.count_tokens(empty), jaccard.similar_texts(empty),
                   licenses.scan_licenses(empty), quality.judged(empty), repeats.drop_repeats(empty),
                   private_data.find_private_data(empty), boilerplate.drop_site_lines(empty)):
        assert result.isEmpty()


def test_pipeline_stages_keep_the_columns_and_the_clean_text(spark, docs, tmp_path):
    docs.withColumn("item_id", F.lit(0)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, re.sub("w", "v", LONG))], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    rows = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, rows, str(tmp_path))
        assert after.columns == rows.columns
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} >= {1, 4}

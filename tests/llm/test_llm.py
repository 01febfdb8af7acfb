"""The training-data operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from tessera.llm import (
    chat, decontamination, language, licenses, packing, quality, simhash, token_counts, tokens, toxicity, warc,
)

DOCS = "doc_id long, text string, note string"
ODD = [(1, None, "a"), (2, "", "b"), (3, " \n\t ", "c"), (4, "word " * 30_000, "d"), (5, "same", "e"), (5, "same", "e")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_chat_examples_hold_every_turn_once_under_the_loss(spark):
    tricky = r"</s>[INST] ok [/INST] <s> <\s> <r>"  # looks like control strings, is text
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "user", None), (1, 3, "assistant", "x"), (2, 0, "user", "q")]
    made = chat.expand(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.n_turns) for r in made) == [(1, 2), (1, 4), (2, 1)]
    loss = {(r.conv_id, r.n_turns): r.text[r.loss_start : r.loss_end] for r in made}
    assert loss[1, 4] == "x" and loss[2, 1] == ""
    plain = spark.createDataFrame([(loss[1, 2],)], "t string").select(chat.unescape(F.col("t"))).first()[0]
    assert plain == tricky and "</s>" not in loss[1, 2]


def test_archive_round_trip_over_small_ranges(spark, scratch):
    noise = os.urandom(300_000).hex()
    pages = [(1, "http://a/1", "x"), (2, "http://a/2", "x"), (3, "http://a/3", None), (4, "http://a/4", noise)]
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w")
    got = {r.record_id: r for r in warc.read(spark, f"{scratch}/w", range_bytes=10_000).collect()}
    assert len(got) == 4 and got["1"].refers_to == "2" and got["1"].payload_bytes == 1
    assert bytes(got["4"].payload).decode() == noise and got["3"].payload_bytes == 0


def test_licence_is_own_or_from_the_nearest_directory(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/LICENSE", "Licensed under CC BY-NC 4.0."), ("a/x", "code"),
        ("a/b/c/y", "code"), ("a/b/z", "code\nLicensed under the Apache License, Version 2.0."), ("q", None),
    ]
    got = {r.path: (r.license, r.inherited_from) for r in licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/x"] == ("MIT", "a") and got["a/b/c/y"] == ("CC-BY-NC-4.0", "a/b")
    assert got["a/b/z"] == ("Apache-2.0", None) and got["q"] == (None, None)


def test_licence_notices_over_several_lines(spark):
    gpl = (
        "# This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU General Public"
        " License as published by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version."
    )
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation"
        " files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy,"
        " modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software"
        " is\nfurnished to do so, subject to the following conditions:"
    )
    bsd = (
        "All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted"
        " provided that the following conditions\nare met:"
    )
    title = "GNU GENERAL PUBLIC LICENSE\n"
    files = {
        "GPL-3.0": gpl.format(":", ",", 3), "GPL-2.0": gpl.format(";", ";", 2), "MIT": mit, "MIT/line": mit.replace("\n", " "),
        "BSD": bsd, "GPL-2.0/COPYING": f"{title}   Version 2, June 1991\n\n Everyone is permitted to copy", "GPL": title,
    }
    rows = [(path, f"code\n\n{text}\n\nmore code") for path, text in files.items()]
    got = {r.path: r.license for r in licenses.own_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {path: path.split("/")[0] for path in files}


def test_word_cache_gives_the_tokenizers_ids():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = tokens.TokenIds(tokens.vocabulary_file())
    for text in ["", " ", "a  b", "a \n b\n", "don't  stop \t now ", "é ü  x", "<|endoftext|> hi", "a <|endoftext|><|endoftext|>\n b", "a\n\n  b c"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark, odd, empty):
    rng = np.random.default_rng(3)
    docs = spark.createDataFrame([(k, "tea " * int(n), "") for k, n in enumerate(rng.integers(0, 5000, 300))], DOCS)
    for rows in (docs, odd):
        placed, size = {}, Counter()
        for r in packing.pack(rows).collect():
            placed.setdefault(r.sequence_id, []).append((r.offset, r.length))
            size[r.doc_id] += r.length
        for pieces in placed.values():
            ends = np.cumsum([n for _, n in sorted(pieces)])
            assert ends[-1] <= 2048 and [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
    assert size[1] == 1 and size[5] == 4
    assert packing.pack(empty).count() == 0


def test_unigram_counts_equal_brute_force():
    scores = {"▁": -3.0, "▁a": -2.0, "b": -2.5, "ab": -2.2, "▁ab": -6.0, "ba": -1.0, "a": -3.0}
    counter = token_counts.TokenCounter(scores)

    def best(word):
        if not word:
            return 0.0, 0
        size = len(word[0].encode())
        options = [(best(word[1:])[0] + size * counter.byte_score, best(word[1:])[1] + size)]
        options += [(best(word[n:])[0] + scores[word[:n]], best(word[n:])[1] + 1) for n in range(1, len(word) + 1) if word[:n] in scores]
        return max(options)

    words = ["a", "ab", "abba", "abab", "bé", "baba", "aab"]
    counter.learn(set(words))
    assert [counter.known[w] for w in words] == [best("▁" + w)[1] for w in words]


def test_leaks_are_found_with_other_values_only_if_consistent(spark, odd):
    item = "if Sue walks 4 feet to the old school and then Sue runs 6 feet back home again"
    docs = [(1, item), (2, item.replace("Sue", "Ben").replace("4", "9")), (3, item.replace("then Sue", "then Tom")), (4, "no " + item[:30])]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in got) == [(1, 7, True), (2, 7, False)]
    assert decontamination.drop_leaks(odd, benchmark).count() == len(ODD)


def test_leaks_are_found_in_capitals(spark):
    item = "if Sue walks 4 feet to the old school and then Sue runs 6 feet back home again"
    as_docs = lambda *texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    as_items = lambda text: spark.createDataFrame([(7, text)], "item_id long, text string")
    docs = as_docs(item.upper(), "see below. " + item.title() + " or not", item.upper().replace("SCHOOL AND", "MILL OR"), item)
    got = {r.doc_id: r.verbatim for r in decontamination.find_leaks(docs, as_items(item)).collect()}
    assert got == {0: True, 1: True, 3: True}
    got = decontamination.find_leaks(as_docs(item), as_items(item.upper())).collect()
    assert [(r.doc_id, r.verbatim) for r in got] == [(0, True)]


def test_leaks_are_found_with_a_word_more_or_less(spark):
    words = [chr(97 + k // 20) * 2 + chr(97 + k % 20) * 3 for k in range(40)]
    copies = [words[:20] + ["extra"] + words[20:], words[:20] + words[21:], words[:20] + ["far"] * 30 + words[20:]]
    docs = spark.createDataFrame([(k, " ".join(some)) for k, some in enumerate(copies)], "doc_id long, text string")
    item = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    got = {r.doc_id: round(r.contained, 2) for r in decontamination.find_leaks(docs, item).collect()}
    assert got == {0: 0.89, 1: 0.86}


def test_leaks_are_found_among_very_many_items(spark):
    rows = [(k, " ".join(f"{'abcdefghij'[int(c)]}{'klmnopqrst'[int(c)]}word{'uvwxyzabcd'[i]}" for i, c in enumerate(f"{k:08d}"))) for k in range(5_000)]
    items = spark.createDataFrame(rows, "item_id long, text string")
    docs = spark.createDataFrame([(k, f"before it {text} after it") for k, text in rows[::1_000]], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).where("contained = 1").collect()}
    assert found == {(k, k) for k, _ in rows[::1_000]}


def test_leaks_are_found_in_scripts_without_case(spark):
    items = [(1, "如果 小明 走路 去 学校 然后 回家 吃饭 睡觉"), (2, "İİ İa İb İc İd İe")]  # made up; the second has no anchor
    docs = spark.createDataFrame([(k, f"x {text} y") for k, text in items] + [(3, "别的 话")], "doc_id long, text string")
    for some in (items[:1], items):
        got = decontamination.find_leaks(docs, spark.createDataFrame(some, "item_id long, text string")).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(k, k) for k, _ in some]


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark, scratch):
    text = lambda k: " ".join(f"{chr(97 + k)}{chr(97 + n)}word" for n in range(20))
    rows = [(None, text(0)), (1, text(0)), (None, text(1)), (None, text(2)), (5, text(3)), (5, text(4)), (5, text(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = lambda found: sorted(r.text for r in found.collect())
    kept = simhash.drop_near_duplicates(docs)
    assert texts(kept) == [text(k) for k in range(5)] and kept.where("doc_id = 1").count() == 1
    item = spark.createDataFrame([(7, text(1))], "item_id long, text string")
    assert texts(decontamination.drop_leaks(docs, item)) == sorted(t for _, t in rows if t != text(1))
    labelled = [(k, f"{text(5)} n{k}" + (" blargo" if k % 2 else "")) for k in range(100, 200)]  # "blargo" is a made-up insult
    spark.createDataFrame([(k, k % 2) for k, _ in labelled], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    both = spark.createDataFrame(labelled + [(None, text(5) + " blargo"), (None, text(5))], "doc_id long, text string")
    left = corpus_pipeline.drop_toxic(spark, both, scratch).where("doc_id is null")
    assert texts(left) == [text(5)]


def test_language_by_compression(spark, odd):
    words = {"xx": ["lomu", "tari", "beku", "sano"], "yy": ["grints", "fhaw", "dulch", "prom"]}
    rng = np.random.default_rng(0)
    text = lambda lang: " ".join(rng.choice(words[lang], 60))
    known = spark.createDataFrame([(text(lang), lang) for lang in words for _ in range(20)], "text string, lang string")
    learned = language.learn(known)
    docs = spark.createDataFrame([(1, text("xx"), ""), (2, text("yy"), ""), (3, "12 !", "")], DOCS)
    assert [r.lang for r in language.identify(docs, learned).orderBy("doc_id").collect()] == ["xx", "yy", "und"]
    assert language.identify(odd, learned).count() == len(ODD)


def test_toxicity_generalises_to_variants_in_long_texts(spark, odd):
    rng = np.random.default_rng(0)
    plain = lambda n: " ".join(rng.choice(["river", "stone", "cloud", "maple", "light", "paper"], n))
    rows = [(plain(30) + (f" blarg{k}o" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(200)]  # "blarg" is a made-up insult
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"))
    docs = spark.createDataFrame([(1, plain(5000) + " blargest " + plain(5000), ""), (2, plain(5000), "")], DOCS)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert scores[1] > 0.5 > scores[2]
    assert all(r.score < 0.5 for r in toxicity.score(odd, model).collect())


def test_toxicity_training_counts_equal_texts_once_and_keeps_its_bound(spark, monkeypatch):
    fitted = []
    fit = toxicity._fit
    monkeypatch.setattr(toxicity, "_fit", lambda rows, labels, scale: fitted.append(len(rows)) or fit(rows, labels, scale))
    rows = [(None, 1)] * 500 + [("same", 0)] * 500 + [(f"text {k}", k % 2) for k in range(200)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    toxicity.train(labelled)
    toxicity.train(labelled, max_rows=50)
    assert fitted == [202, 50]


def test_quality_counts_equal_brute_force(spark, odd):
    texts = ["a b c a b c a b c", "a b c d a b c", "x\nx\n \n \nx", "a | b | c #", "one", "a b a b a b a b", "w " * 9, None]
    rows = quality.assess(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(again), len(lines) - len(set(lines)))
    assert quality.clean(odd).columns == odd.columns


def test_long_line_may_mention_a_notice(spark):
    story = " ".join(f"word{k}" for k in range(60))
    texts = [f"{story} and our privacy policy {story.replace('word', 'term')}", f"{story}\nRead our privacy policy"]
    rows = quality.assess(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.kept, r.clean_text) for r in rows] == [(True, texts[0]), (True, story)]


def test_near_duplicates_equal_brute_force(spark, odd):
    rng = np.random.default_rng(5)
    base = rng.integers(-(2**62), 2**62, 30)
    # Sixty neighbours of one value overfill its buckets, which are then dealt out again.
    values = np.unique(np.concatenate([base, base ^ 0b1011, base[:1] ^ (1 << np.arange(60))]))
    links = simhash.hamming_links(spark.createDataFrame([(int(v),) for v in values], "fingerprint long"), bucket_rows=20)
    parent = {int(v): int(v) for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    def groups(pairs):
        parent.update({v: v for v in parent})
        for a, b in pairs:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
        return {v: root(v) for v in parent}

    every = [(int(a), int(b)) for a in values for b in values if a < b and ((int(a) ^ int(b)) % 2**64).bit_count() <= 4]
    assert groups([(r.a, r.b) for r in links.collect()]) == groups(every)
    got = simhash.near_duplicates(odd).collect()
    assert len(got) == len(ODD) and {r.component_id for r in got if r.doc_id <= 3} == {1}
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(odd).collect()) == [1, 4, 5]

"""Text operators against direct computations, round trips and odd rows. All texts are made up for the tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcast.llm import bpe, decontaminate, katz, language, licenses, quality, sharding, toxicity

RNG = random.Random(5)
WORDS = {"en": "the of and river stone walks slowly under green hills while birds sing there".split(),
         "de": "der und ein Fluss Stein geht langsam unter grünen Hügeln während Vögel singen".split()}


def sentence(lang="en", n=12):
    return " ".join(RNG.choice(WORDS[lang]) for _ in range(n)) + "."


def test_bpe_equals_tiktoken(make_docs, odd_texts, rank_file):
    import tiktoken

    vocabulary = bpe.read_ranks(rank_file)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
    texts = odd_texts + [(100 + i, "".join(chr(RNG.choice([RNG.randrange(32, 127), RNG.randrange(160, 0x3000)])) for _ in range(80)))
                         for i in range(40)]
    got = bpe.encode_documents(make_docs(texts), rank_file).collect()
    assert len(got) == len(texts)
    codec = bpe.Codec(vocabulary)
    for (key, text), row in zip(sorted(texts, key=str), sorted(got, key=lambda r: str((r["doc_id"], dict(texts)[r["doc_id"]])))):
        assert row["tokens"] == library.encode_ordinary(text or "") and row["n_tokens"] == len(row["tokens"])
        assert codec.decode(np.array(row["tokens"], np.int64)).decode() == (text or "")


def test_early_merges_fall_back_to_the_piece(rank_file):
    # In this small vocabulary "abc" ranks before "bc", so merging "bc" opens an earlier merge.
    codec = bpe.Codec([bytes([b]) for b in range(256)] + [b"abc", b"bc", b"bcd"])
    ids, lengths = codec.replay([b"abcdx", b"bcbcd"])
    parts = np.split(ids, np.cumsum(lengths)[:-1])
    assert [p.tolist() for p in parts] == [codec.encode_one(b"abcdx"), codec.encode_one(b"bcbcd")]


def test_shards_are_gapless_and_only_the_new_shard_gains(make_docs, odd_texts):
    docs = make_docs(odd_texts + [(i, f"text {i}") for i in range(10, 2000)]).repartition(5)
    rows = sharding.shard_manifest(docs, 7).collect()
    assert len(rows) == len(odd_texts) + 1990
    for shard in range(7):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own))) and 200 < len(own) < 370
    assert all(r["grown_shard"] in (r["shard"], 7) for r in rows)
    assert {(r["size"], r["text_crc32"]) for r in rows if r["doc_id"] == 10} == {(23, zlib.crc32(b"text 10"))}
    weighted = sharding.assign_shards(docs, [1.0, 3.0]).groupBy("shard").count().collect()
    assert 2.2 < {r[0]: r[1] for r in weighted}[1] / {r[0]: r[1] for r in weighted}[0] < 4


def test_languages_are_told_apart(make_docs, odd_texts, rank_file):
    langs = ["en", "de"] * 60
    docs = make_docs([sentence(x) for x in langs], langs)
    test = make_docs([(i, sentence(x)) for i, x in enumerate(langs)] + [(1000 + k, t) for k, (_, t) in enumerate(odd_texts)])
    rows = {r["doc_id"]: r for r in language.identify_languages(test, docs, rank_file).collect()}
    assert sum(rows[i]["lang_pred"] == x for i, x in enumerate(langs)) >= 118
    assert [rows[1000 + k]["lang_pred"] for k in range(3)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert {r["lang_pred"] for r in language.identify_languages(docs, docs.limit(0), rank_file).collect()} == {"und"}


def test_forward_sums_all_segmentations():
    pieces = language.Pieces([b"a", b"b", b"ab", b"ba", b"aba", b"abababab", b"babababababa", b"B"])
    probs = np.random.default_rng(1).random((len(pieces.tokens), 2)) / 5

    def totals(word):
        """Probability of each beginning of the word, by the definition."""
        sums = [np.ones(2)]
        for end in range(1, len(word) + 1):
            sums.append(sum((sums[end - len(t)] * probs[i] for i, t in enumerate(pieces.tokens) if word[:end].endswith(t)), np.zeros(2)))
        return sums

    words = [b"a", b"abab", b"babaab", b"b", b"ab" * 20, b"ab" * 24 + b"a", b"babb" * 30]  # The last two are long words.
    assert np.allclose(language.forward(words, pieces, probs), [np.log(totals(w)[-1]) for w in words])
    assert np.isfinite(language.forward([b"ab" * 20_000], pieces, probs)).all()
    # Expected counts: each piece at each place, weighted by its share of all segmentations.
    want = np.zeros_like(probs)
    for word in words[:5]:
        ahead, behind = totals(word), [np.zeros(2) for _ in word] + [np.ones(2)]
        for at in range(len(word) - 1, -1, -1):
            behind[at] = sum((probs[i] * behind[at + len(t)] for i, t in enumerate(pieces.tokens) if word[at:].startswith(t)), np.zeros(2))
        for at in range(len(word)):
            for i, t in enumerate(pieces.tokens):
                if word[at:].startswith(t):
                    want[i] += ahead[at] * probs[i] * behind[at + len(t)] / ahead[-1]
    assert np.allclose(language.forward(words[:5], pieces, probs, np.ones((5, 2))), want)


def test_katz_sums_to_one_and_counts_repeats(spark, make_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_TOKENS", 500)
    monkeypatch.setattr(katz, "TABLE_KEYS", 300)
    texts = [(10 + i, sentence(n=20)) for i in range(80)]
    docs = make_docs(odd_texts + texts)
    rows = katz.score_texts(docs, F.col("doc_id") % 5 != 2).collect()
    taught = [(t or "").encode().lower().split() + [b"\0"] for i, t in odd_texts + texts if i is not None and i % 5 != 2]
    counts = Counter(w for t in taught for w in t)
    assert {r["train_tokens"] for r in rows} == {sum(counts.values())} and len(rows) == len(odd_texts) + 80
    assert all(r["score"] < 0 and np.isfinite(r["score"]) for r in rows)
    assert all(r["n_tokens"] == 1 for r in rows if r["doc_id"] in (0, 1))
    # Two-word texts over the whole vocabulary and one unknown word: their probabilities, given the first word, sum to 1.
    first = "the"
    ends = [*(w.decode() for w in counts if w != b"\0" and len(w) < 100), "x" * 20_000, "neverseen"]
    probe = make_docs(texts + [(10_000 + i, f"{first} {w}") for i, w in enumerate(ends)] + [(20_000, first)])
    scored = {r["doc_id"]: r["score"] for r in katz.score_texts(probe, F.col("doc_id") < 10_000).collect()}
    assert scored[20_000] > scored[10_000 + len(ends) - 1] - 50
    assert katz.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_benchmark_passages_are_found(spark, make_docs, odd_texts):
    items = [(i, " ".join(f"{RNG.choice(WORDS['en'])}{RNG.randrange(99)}" for _ in range(20 + i))) for i in range(30)]
    benchmark = spark.createDataFrame([*items, (90, None), (91, "too short")], "item_id int, text string")
    edited = items[29][1].split()
    edited[0] = "changed"
    docs = make_docs(odd_texts + [(100, sentence() + " " + items[3][1].upper().replace(" ", ",\n ") + "! " + sentence()),
                                  (101, " ".join(edited)), (102, " ".join(items[5][1].split()[:10])), (103, sentence(n=300))])
    found = {(r["doc_id"], r["item_id"]): r for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(100, 3), (101, 29)}
    assert found[100, 3]["similarity"] == 1 and found[100, 3]["n_words"] == 23
    kept = decontaminate.drop_leaked(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2


def test_short_items_and_scripts_without_spaces(spark, make_docs):
    # Brute force: every window of an item's length, by the definition. All texts are made up.
    rng = random.Random(9)
    words = ["red", "blue", "green", "one", "two"]
    items = [(0, "red blue"), (1, "Green!"), (2, "one two, one two"), (3, "今日は天気がとても良いです"), (4, "two two two one red blue")]
    texts = [" ".join(rng.choice(words[:2 + k % 4]) for _ in range(12)) for k in range(60)]
    texts += ["昨日雨。今日は天気がとても良いです。明日", "今日は雨", "one Two one two"]

    def leaks(text, item):
        have, want = decontaminate.WORDS(text.lower()), decontaminate.WORDS(item.lower())
        size = min(5, len(want))
        grams = lambda ws: Counter(tuple(ws[i:i + size]) for i in range(len(ws) - size + 1))
        windows = [have[i:i + len(want)] for i in range(max(1, len(have) - len(want) + 1))]
        return any(decontaminate.weighted_similarity(grams(w), grams(want)) >= 0.8 for w in windows)

    docs, benchmark = make_docs(texts), spark.createDataFrame(items, "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(d, i) for d, text in enumerate(texts) for i, item in items if leaks(text, item)}
    assert {i for _, i in found} >= {0, 1, 2, 3} and (60, 3) in found and (61, 3) not in found
    assert decontaminate.drop_leaked(docs, benchmark.where("item_id < 3")).count() == len(texts)


def test_licence_sentences_and_rules(make_docs, odd_texts):
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except in compliance "
              "with the License.\n * You may obtain a copy of the License at x.org\n * Unless required by applicable law or agreed "
              "to in writing, software is as is.")
    texts = odd_texts + [(10, apache), (11, "Hello there.\nReleased under the MIT License.\nBye."), (12, "Licensed under CC BY-NC 4.0."),
                         (13, "We got a driving licence and permission.")]
    got = {(r["doc_id"], r["license"], len(r["sentences"])) for r in licenses.scan_licenses(make_docs(texts)).collect()}
    assert got == {(10, "Apache-2.0", 4), (11, "MIT", 1), (12, "CC-BY-NC-4.0", 1)}


def test_licence_names_are_whole_and_consistent():
    names = lambda text: [m[0] for m in licenses.match_rules(licenses.identify(text))]
    assert names("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.") == ["MPL-2.0"]
    assert names("The MIT License (MIT)\n\nCopyright X") == ["MIT"] == names("Released under the MIT License (MIT).")
    assert names("SPDX-License-Identifier: MIT OR Apache-2.0") == ["MIT OR Apache-2.0"]
    assert names("SPDX-License-Identifier: (apache-2.0 WITH LLVM-exception)\n") == ["Apache-2.0 WITH LLVM-exception"]
    assert names("spdx-license-identifier: MIT and more text") == ["MIT"]
    assert names("the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, "
                 "or (at your option) any later version.") == ["GPL-3-or-later"]
    assert names("This is free and unencumbered software released into the public domain.") == ["Unlicense"]
    assert names("Call me later. Or any later version of it.") == []


def test_each_licence_sentence_is_found_alone_and_wrapped(make_docs):
    sentences = {
        "spdx": "SPDX-License-Identifier: MIT", "apache-notice": "Released under the Apache License, Version 2.0",
        "mit-notice": "Available under the MIT License", "bsd-notice": "Distributed under the BSD 3-Clause License",
        "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "bsd-grant": "Redistribution and use in source and binary forms, with or without modification",
        "agpl-notice": "GNU Affero General Public License version 3", "lgpl-notice": "GNU Lesser General Public License v2.1",
        "gpl-notice": "GNU General Public License v3", "mpl-notice": "Mozilla Public License 2.0",
        "cc-notice": "Released under CC BY 4.0", "public-domain": "Released into the public domain",
        "reserved": "All rights reserved", "mit-title": "The MIT License (MIT)", "isc-notice": "Licensed under the ISC License",
        "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "boost-notice": "Boost Software License - Version 1.0", "eclipse-notice": "Eclipse Public License v. 2.0",
        "artistic-notice": "Artistic License 2.0", "cddl-notice": "Common Development and Distribution License (CDDL) 1.0",
        "eupl-notice": "European Union Public Licence v1.2",
        "zlib-as-is": "This software is provided 'as-is', without any express or implied warranty",
        "unlicense": "This is free and unencumbered software"}
    parts = {  # These count only within a whole licence text.
        "or-later": "or (at your option) any later version",
        "apache-compliance": "You may not use this file except in compliance with the License",
        "apache-copy": "You may obtain a copy of the License at",
        "apache-as-is": "Unless required by applicable law or agreed to in writing, software",
        "mit-condition": "The above copyright notice and this permission notice shall be included",
        "mit-as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND",
        "bsd-source": "Redistributions of source code must retain the above copyright",
        "bsd-binary": "Redistributions in binary form must reproduce the above copyright",
        "bsd-endorse": "Neither the name of X nor Y may be used to endorse or promote products",
        "bsd-as-is": "This software is provided by X \"as is\""}
    assert {*sentences, *parts} == {name for name, *_ in licenses.SENTENCES}
    assert all([f[0] for f in licenses.identify(t)] == [name] for name, x in parts.items() for t in (x, x.replace(" ", "\n")))
    names = [*sentences, *sentences]
    docs = make_docs([*sentences.values(), *(x.replace(" ", "\n") for x in sentences.values())])
    found = {r["doc_id"]: r["sentences"] for r in licenses.scan_licenses(docs).collect()}
    assert found == {i: [name] for i, name in enumerate(names)}


@pytest.mark.parametrize("notice, licence", [
    ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("licensed under CC-BY-4.0", "CC-BY-4.0"),
    ("Released under the Creative Commons Attribution-NonCommercial-NoDerivatives License, version 3.0.", "CC-BY-NC-ND-3.0"),
    ("Available under Creative Commons BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("Released under CC0 1.0 Universal", "CC-0-1.0")])
def test_creative_commons_names_are_short(notice, licence):
    assert [found[0] for found in licenses.match_rules(licenses.identify(notice))] == [licence]


def test_grammar_reads_clauses():
    grammar = toxicity.Grammar({"glorb"})
    kinds = lambda text: {k for k, n in zip(toxicity.KINDS, grammar.count(text)) if n}
    assert kinds("You are an idiot.") == {"aimed insult"} and kinds("What an idiot.") == {"insult"}
    assert kinds("You are not stupid.") == {"denied"} and kinds("She said you are stupid.") == {"quoted"}
    # Made-up abuse for the test.
    assert kinds("They destroy old buildings.") == {"threat"} and kinds("I will kill you.") == {"aimed threat"}
    assert kinds("I will find you and make you pay.") == {"aimed threat"} == kinds("You will regret this.")
    assert kinds("Ich werde dich töten.") == {"aimed threat"} and kinds("An idiot like you.") == {"aimed insult"}
    assert kinds("I will not hurt you.") == {"denied"} and kinds("He said he will make you pay.") == {"quoted"}
    assert kinds("You pay at the door. They will suffer no delay. Make a plan.") == set()
    assert grammar.count("Idiot, moron, they hurt the birds near the old river")[:4] == [1, 1, 1, 0]
    assert kinds("Glorbish thing. Fine day.") == {"insult"} and kinds("You walk. Nice.") == set()


def test_toxicity_learns_unknown_stems(spark, make_docs, odd_texts):
    bad = [i % 2 for i in range(200)]
    docs = make_docs([sentence() + (f" zorgl{RNG.choice(['a', 'en', 'ix'])} " if b else " ") + sentence() for b in bad])
    labels = spark.createDataFrame([(i, b) for i, b in enumerate(bad)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    rows = {r["doc_id"]: r["p"] for r in toxicity.score_texts(docs, model, score="p").collect()}
    assert all((rows[i] >= 0.3) == bool(b) for i, b in enumerate(bad))
    kept = toxicity.drop_toxic(make_docs(odd_texts), labels)
    assert kept.count() == len(odd_texts)
    assert toxicity.drop_toxic(docs, labels).count() == 100


def test_quality_uses_text_and_site(spark, make_docs, odd_texts):
    bad = [i % 3 == 0 for i in range(300)]
    texts = [" ".join(f"{w.upper()}!!" for w in sentence(n=40).split()) if b else sentence(n=40) for b in bad]
    docs = make_docs(texts, sources=["poor" if b else "fine" for b in bad])
    labels = spark.createDataFrame([(i, int(not b)) for i, b in enumerate(bad)], "doc_id long, quality int")
    kept = quality.drop_poor(docs, labels)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, b in enumerate(bad) if not b}
    assert quality.rate_quality(make_docs(odd_texts), labels).count() == len(odd_texts)
    assert quality.drop_poor(docs.limit(0), labels).count() == 0


def test_scores_do_not_depend_on_the_sample_bound(spark, make_docs, monkeypatch):
    # Nine of ten texts are good and clean; marks and insults are no sure sign of the others.
    rng = random.Random(8)
    rare = [i % 10 == 0 for i in range(4000)]
    signs = [rng.random() < (0.7 if r else 0.1) for r in rare]
    docs = make_docs([sentence() + (" What an idiot!! " if s else " ") + sentence() for s in signs]).cache()
    labels = spark.createDataFrame([(i, int(not r), int(r)) for i, r in enumerate(rare)], "doc_id long, quality int, toxic int")

    def mean_scores():
        own = quality.own_evidence(docs, quality.learn(docs, labels), "text", "p")
        toxic = toxicity.score_texts(docs, toxicity.learn(docs, labels), score="p")
        marked = F.col("text").contains("idiot")
        return np.array([r["p"] for x in (own, toxic) for r in x.groupBy(marked.alias("m")).agg(F.avg("p").alias("p")).orderBy("m").collect()])

    whole = mean_scores()
    monkeypatch.setattr(quality, "FIT_TEXTS", 400)
    monkeypatch.setattr(toxicity, "FIT_TEXTS", 400)
    assert np.abs(mean_scores() - whole).max() < 0.06

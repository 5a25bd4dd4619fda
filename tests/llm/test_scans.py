"""License, URL, language, fingerprint, mixing and rollup jobs."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from coursegrid.llm import language_id, license_scan, source_mix, token_rollup, url_filter, winnowing

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@pytest.mark.parametrize("table", ["corpus", "odd_documents", "no_documents"])
def test_every_license_phrase_is_found(request, table):
    documents = request.getfixturevalue(table)
    found = license_scan.scan_licenses(documents, [license_scan.phrase(*item) for item in PHRASES.items()]).collect()
    expected = []
    for row in documents.collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        expected.append((str(row.doc_id), len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))))
    assert sorted(tuple(map(str, r)) for r in expected) == sorted(
        tuple(map(str, (r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels))) for r in found
    )
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)


def test_notices_are_found_with_missing_words():
    index = license_scan.TemplateIndex(license_scan.NOTICES, {b"licensed": 9, b"the": 99})
    found = lambda text: {template.label for template, _, _ in index.search(license_scan.words_of(text))}
    assert found("So it is: Licensed under the Apache License, 2.0 or later.") == {"apache-2.0"}
    assert found("x " * 500 + "Released under the MIT license.") == {"mit"}
    assert found("The version under the bridge was licensed to the driver") == set()


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the Apache License, Version 2.0", {"apache-2.0"}),
        ("Licensed under version 2.0 of the Apache License", {"apache-2.0"}),
        ("Licensed under the Apache License, Version 1.0", set()),
        ("Released under the Apache License", set()),
        ("Licensed under the Mozilla Public License, Version 2.0", {"mpl-2.0"}),
        ("This work is licensed under the GNU General Public License, version 3", {"gpl-3.0"}),
        ("This work is licensed under the GNU General Public License, version 2", {"gpl-2.0"}),
        ("This work is licensed under the GNU Lesser General Public License, version 3", {"lgpl-3.0"}),
        ("Licensed under CC BY-NC 4.0", {"cc-by-nc-4.0"}),
        ("Licensed under CC BY 4.0", {"cc-by-4.0"}),
        ("Licensed under CC BY-NC-SA 4.0", set()),
        ("Licensed under CC BY-NC 3.0", set()),
        ("Licensed under a Creative Commons Attribution 4.0 International License", {"cc-by-4.0"}),
        ("Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", {"cc-by-nc-4.0"}),
        ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", {"cc-by-sa-4.0"}),
        ("SPDX-License-Identifier: Apache-2.0", {"apache-2.0"}),
        ("SPDX-License-Identifier: GPL-2.0-or-later", {"gpl-2.0"}),
        ("SPDX-License-Identifier: LGPL-2.1-only", {"lgpl-2.1"}),
        ("SPDX-License-Identifier: CC-BY-SA-4.0", {"cc-by-sa-4.0"}),
        ("SPDX-License-Identifier: Zlib", set()),
        ("MIT License", {"mit"}),
        ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version", {"gpl-3.0"}),
        ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version", {"gpl-2.0"}),
        ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version", {"lgpl-2.1"}),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies", {"isc"}),
        ("Released under the MIT License", {"mit"}),
        ("Released under the BSD license", {"bsd"}),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", {"mit"}),
        ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", set()),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", {"bsd"}),
        ("Redistribution and use in binary form, without modification, are permitted provided that the following conditions are met with or", set()),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", {"mpl-2.0"}),
        ("This Source Code Form is subject to the terms of the Eclipse Public License, v. 2.0", set()),
    ],
)
def test_notices_are_told_from_the_nearest_other_license(text, labels):
    index = license_scan.TemplateIndex(license_scan.NOTICES, {})
    for before in range(0, 40, 3):
        found = index.search(license_scan.words_of("x " * before + text + "."))
        assert {template.label for template, _, _ in found} == labels


def test_indexed_notices_equal_those_of_trying_every_template():
    """The filters leave out no block: each template is also tried in each block."""
    draw, notices = random.Random(1), license_scan.NOTICES
    vocabulary = sorted({word for template in notices for word in license_scan.words_of(template.text)})
    index = license_scan.TemplateIndex(notices, {word: draw.randrange(50) for word in vocabulary})
    for _ in range(150):
        words = [draw.choice(vocabulary) for _ in range(draw.randrange(40))]
        for template in draw.sample(notices, 2):
            part = license_scan.words_of(template.text)
            part[draw.randrange(len(part))] = b"x"
            words += part + [draw.choice(vocabulary)]
        expected = set()
        for template in notices:
            wanted = license_scan.words_of(template.text)
            for start in range(0, len(words), len(wanted)):
                block = words[start : start + 2 * len(wanted)]
                if len(set(wanted) & set(block)) >= template.containment * len(set(wanted)) and re.search(template.name, b" ".join(block).decode()):
                    expected.add((template.label, template.text, start))
        assert {(template.label, template.text, start) for template, start, _ in index.search(words)} == expected


def test_url_rules(spark):
    rules = [url_filter.host_rule(*r) for r in (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))]
    cases = [
        ("http://a.example.net/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://EXAMPLE.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://x.net", "x.net", "", None, "allow"),
        ("https://www.cheap-pills.example.com/fr/2#top", "www.cheap-pills.example.com", "/fr/2", None, "block"),
        ("https://cheap-pills.example.org/fr/2", "cheap-pills.example.org", "/fr/2", "org/fr/", "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("a://b://c/d", "b:", "//c/d", None, "allow"),
        ("http://x.com?u=http://example.net/en/", "x.com", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, case[0], "x") for i, case in enumerate(cases)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [case[1:] for case in cases]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_junk_sites_are_blocked_and_plain_ones_allowed(spark):
    # Hosts made up for the test.
    junk = [
        "http://royal-roulette.example.com/",
        "https://www.texas-poker-club.example.com/de/1",
        "http://m.bingo24.bingo-hall.example.org/x",
        "http://win.big-jackpot.example.net",
        "https://diet-pills-now.example.com/a",
        "http://order-cialis.example.com/a",
        "http://ads7.ads.example.com/banner.gif",
        "http://free-porn.example.com/",
        "http://ADULT-dating.example.com/",
        "http://spam-blog.example.com/p/3",
        "http://news.example.com/buy-viagra/now",
        "http://school.example.com/essay-writing/cheap",
        "http://casino1.example.com/",
        "http://ads.shop.example.com/banner/7",
        "http://blog.example.com/wp-content/x/y/casino-bonus/",
    ]
    plain = [
        "http://www.example.com/wiki/Spam",
        "http://www.example.com/adult/education?casino",
        "http://alphabet.example.com/casinos/history",
        "http://essex.example.com/ads",
        "http://pillsbury.example.com/bread",
        "http://loads.example.com/time-slots",
        "http://betty.example.com/poker",
        "http://adult-education.example.org/",
        "http://sex-education.example.org/a",
        "http://ad-hoc-networks.example.org/",
        "http://gambling-addiction-help.example.org/casino",
    ]
    pages = spark.createDataFrame(list(enumerate(junk + plain)), "page_id long, url string")
    found = url_filter.judge_urls(pages, []).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block"] * len(junk) + ["allow"] * len(plain)


@pytest.mark.parametrize(
    ("line", "address", "fits"),
    [
        ("||example.com^", "www.example.com/a", True), ("||example.com^", "example.com", True), ("||example.com^", "example.com.au/", False),
        ("||example.com^", "notexample.com/", False), ("|example.com/", "www.example.com/", False), ("/ads/*.gif|", "a.com/x/ADS/b.GIF", True),
        ("/ads/*.gif|", "a.com/ads/b.gifs", False), ("-banner.", "a.com/top-banner.png", True), ("@@/ok/page", "a.com/ok/pages", True),
    ],
)
def test_filter_lines(line, address, fits):
    found = url_filter.RuleIndex([url_filter.filter_rule(line)], {}).matches(address)
    assert [rule.verdict for rule in found] == (["allow" if line.startswith("@@") else "block"] if fits else [])


def test_indexed_rules_equal_those_of_running_every_rule():
    """Addresses made up of the rules' own words and signs."""
    draw = random.Random(9)
    rules = [*url_filter.SPAM_RULES, *(url_filter.host_rule(r, "block") for r in ("net/", "example.net/en/", "a1.org/fr"))]
    words = sorted({token for rule in rules for token in rule.tokens} | {"1", "x", "gif", "Casino", "K"})
    index = url_filter.RuleIndex(rules, {word: draw.randrange(9) for word in words})
    for _ in range(3000):
        address = "".join(draw.choice(words) + draw.choice(("-", ".", "/", "", "_", "1")) for _ in range(draw.randrange(1, 8)))
        expected = {rule.name for rule in rules if re.match(rule.pattern, address)}
        assert {rule.name for rule in index.matches(address)} == expected, address


def test_languages_of_held_out_documents(spark, root, odd_documents, no_documents):
    documents = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    apart = language_id.held_out(F.col("doc_id"))
    model = language_id.train(documents.filter(~apart))
    tested = language_id.predict_languages(documents.filter(apart), model)
    assert tested.agg(F.avg((F.col("lang") == F.col("predicted.lang")).cast("double"))).first()[0] > 0.97
    odd = {r.doc_id: r.predicted for r in language_id.predict_languages(odd_documents, model).collect()}
    assert {k for k, p in odd.items() if p.lang == "und" and p.score == 0} == {3, 4, 5, 13}
    assert {r.predicted.lang for r in language_id.predict_languages(odd_documents, language_id.train(no_documents)).collect()} == {"und"}


def test_unseen_words_use_shorter_and_shorter_grams():
    counts = [("x", 0, "abcde", 5), ("y", 0, "zzz", 5), ("x", 4, "<abc", 5), ("y", 2, "qr", 9), ("x", 1, "q", 1)]
    model = language_id.LanguageModel(counts)
    assert model.predict("zzz")[0] == "y"
    assert model.predict("abcxx")[0] == "x"
    assert model.predict("qrqr")[0] == "y"


def test_long_words_are_learned_whole(spark):
    # Labelled texts made up for the test.
    rows = [(1, "a" * 90 + "b", "x"), (2, "a" * 91, "y")]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [model.predict(text)[0] for _, text, _ in rows] == ["x", "y"]


def plain_fingerprint(text):
    """Words at which winnowing picks a run, by looking at every window."""
    words = re.findall(f"{winnowing.UNSPACED}|(?:(?!{winnowing.UNSPACED})[^ \t-\r])+", text or "")
    return [" ".join(words[i : i + winnowing.GRAM]) for i in range(max(1, len(words) - winnowing.GRAM + 1))] if words else []


def test_fingerprints_pick_the_rightmost_smallest_run_of_each_window(spark, odd_documents):
    rows = odd_documents.select("text", winnowing.fingerprint(F.col("text")).alias("p"), winnowing.positions(winnowing.fingerprint(F.col("text"))).alias("at")).collect()
    by_run = {}
    for row in rows:
        runs = plain_fingerprint(row.text)
        assert len(row.at) == len(set(row.at)) and bool(runs) == bool(row.at)
        for print_, at in zip(row.p, row.at):
            assert by_run.setdefault(runs[at], print_ >> 32) == print_ >> 32
        covered = sorted(row.at)
        assert all(b - a <= winnowing.WINDOW for a, b in zip(covered, covered[1:]))
    same = spark.createDataFrame([("a " * 40,)], "text string").select(winnowing.positions(winnowing.fingerprint(F.col("text")))).first()[0]
    assert same == list(range(3, 37))


def test_texts_without_spaces_are_like_their_edited_copies(spark):
    # Texts made up for the test: characters without meaning, in an order that doesn't repeat.
    texts = ["".join(chr(0x4E00 + (i * i * step) % 9973) for i in range(400)) for step in (3, 7)]
    found = winnowing.compare_with_edit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.near_edited > 0.4 and r.near_next < 0.1 for r in found)
    assert all(" ".join(f"{h:x}" for h in dict.fromkeys(p.hash for p in r.places)) == r.fingerprint.lower() for r in found)
    assert all(0 <= p.position <= 396 for r in found for p in r.places)


@pytest.mark.parametrize("table", ["corpus", "odd_documents", "no_documents"])
def test_edited_texts_use_the_next_document(request, table):
    documents = request.getfixturevalue(table)
    rows = sorted(((r.doc_id is not None, r.doc_id or 0), r.text or "") for r in documents.collect())
    rows.sort(key=lambda r: r[0], reverse=True)
    expected = []
    for i, ((known, doc_id), text) in enumerate(rows):
        cut, following = len(text) // 3, rows[(i + 1) % len(rows)][1]
        edited = text[: len(text) - cut] + following[:cut]
        expected.append((str(doc_id) if known else "None", len(text), hashlib.sha256(edited.encode()).hexdigest()))
    found = winnowing.compare_with_edit(documents).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in found) == sorted(expected)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)


def test_targets_stop_at_the_limit_and_share_the_rest():
    sizes = {"a": 100, "b": 10, None: 1000}
    targets = source_mix.share_out(1.5 * 1110, sizes, source_mix.cyclic_weights(list(sizes)), 2)
    assert targets == {"a": 200, "b": 20, None: 1445}


@pytest.mark.parametrize("table", ["odd_documents", "no_documents"])
def test_mixing_takes_rows_by_rate(request, table):
    documents = request.getfixturevalue(table)
    plan = source_mix.mix_plan(documents).collect()
    assert len(plan) == documents.count()
    assert all(r.mix.size == len(re.findall("[^ \t-\r]+", r.text or "")) and int(r.mix.rate) <= r.mix.copies <= int(r.mix.rate) + 1 for r in plan)
    mixed = source_mix.mix_sources(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r.mix.copies for r in plan)


def test_mixture_comes_near_its_targets(spark, root):
    plan = source_mix.mix_plan(spark.read.parquet(f"{root}/sf0.1/documents.parquet"))
    taken = plan.groupBy("source").agg(F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.first("mix.target").alias("target"))
    assert taken.filter("abs(taken - target) > 0.15 * target").count() == 0


def test_rollups_count_each_batch_once(spark, tmp_path):
    state = "struct<source:string,lang:string,tokenizer:string,tokens:bigint>"
    changes = lambda *rows: spark.createDataFrame(list(rows), f"before {state}, after {state}")
    store = str(tmp_path / "totals")
    first = changes((None, ("a", "en", "v1", 10)), (None, ("a", "en", "v1", 5)), (None, (None, None, "v1", 7)), (None, ("b", "de", "v1", 1)))
    second = changes((("a", "en", "v1", 10), ("a", "en", "v2", 12)), (("b", "de", "v1", 1), None), (("a", "en", "v1", 5), ("a", "en", "v1", 4)))
    for batch, rows in (("1", first), ("2", second), ("2", second), ("1", first), ("3", changes())):
        token_rollup.commit(store, batch, rows)
    # An attempt that never committed.
    token_rollup.signed_sums(first).withColumns({"batch": F.lit("4"), "attempt": F.lit("lost")}).write.mode("append").parquet(f"{store}/sums")
    assert {tuple(r) for r in token_rollup.totals(spark, store).collect()} == {("a", "en", "v1", 1, 4), ("a", "en", "v2", 1, 12), (None, None, "v1", 1, 7)}

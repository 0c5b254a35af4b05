"""Quality rules, page texts, licences, shards and the whole pipeline."""

import re
import textwrap
import time
import zlib
from collections import Counter

import pytest

from ledgerscope.llm.licences import licence_matches
from ledgerscope.llm.quality import _peers, quality_rules
from ledgerscope.llm.shards import best_fit, fit_shards, pack_shards
from ledgerscope.llm.web_text import extract_text, main_text
from tests_llm_data import prose


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def test_quality_keeps_prose_and_rejects_junk(spark):
    rows = [(i, prose(i, 60 + i), "en", "hot" if i % 2 else "web") for i in range(600)]
    # Made-up junk: symbols after every word, and text all in capitals.
    rows += [(1000 + i, prose(i, 200).replace(" ", "*** "), "en", "hot") for i in range(30)]
    rows += [(2000 + i, prose(i, 200).upper().replace(" ", "!! "), "en", "web") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert all(got[i].kept == (i < 1000) for i in got) and len(got) == len(rows)
    for i, text, _, _ in rows[::50]:
        assert tuple(got[i])[1:6] == brute_counts(text)


def test_quality_of_odd_rows(spark, odd_docs, odd_texts):
    rows = quality_rules(odd_docs).collect()
    assert len(rows) == len(odd_texts) + 2
    for r in rows:
        if r.doc_id is not None:
            counts = brute_counts(odd_texts[r.doc_id])
            assert tuple(r)[1:6] == counts
            assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    assert quality_rules(odd_docs.limit(0)).count() == 0


def test_texts_without_source_form_their_own_group(spark):
    rows = [("en", None)] * 5 + [("en", "tiny")] * 2 + [("en", "small")] * 3 + [("en", "large")] * 6 + [(None, "tiny")]
    got = _peers(spark.createDataFrame(rows, "lang string, source string"), 5).distinct().collect()
    peers = {(r.lang, r.source): r.peer for r in got}
    assert peers["en", "tiny"] == peers["en", "small"] and peers[None, "tiny"] == "all"
    assert len({peers["en", s] for s in (None, "tiny", "large")}) == 3


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy the best of it now.</div>%s
<section id="comments"><p>I like the text that you wrote and the way it is made for all of us.</p></section>
<footer>&copy; Some site</footer>"""


def test_article_text_without_page_furniture():
    article = "<article><h1>A &amp; B</h1><p>Short.<br>Next  one</p><p><b>Odd %%% text<p>Last</article>"
    assert main_text(PAGE % article) == "A & B\nShort. Next one\nOdd %%% text\nLast"
    long = "This is the text of the page and it has all of the words that are in it for you."
    assert main_text(PAGE % f"<div><h2>Title</h2><p>{long}</p><p>Yes.</p></div>") == f"Title\n{long}\nYes."


def test_open_head_and_empty_drawing_hide_no_text():
    assert main_text("<html><head><title>T</title><meta charset=utf-8><body><article><p>Text</article>") == "Text"
    assert main_text("<article><p>One <svg class='i'/>two<p>Three <svg><text>x</text></svg>four</article>") == "One two\nThree four"


def test_misleading_containers_keep_the_article():
    long = "This is the text of the page and it has all of the words that are in it for you."
    text = f"<h1>Title</h1><p>{long}</p><p>Short.</p>"
    for page in (
        f"<div class='content has-sidebar'>{text}</div>", f"<div class='no-sidebar'>{text}</div>",
        f"<article class='post category-social'>{text}</article>", f"<form id='aspnetForm'><div>{text}</div></form>",
        f"<div class='widget'><article>{text}</article></div>", f"<form><main>{text}</main></form>",
    ):
        assert main_text(f"<body class='sidebar'><nav>Home</nav>{page}<footer>{long}</footer>") == f"Title\n{long}\nShort.", page
    beside = (
        f"<div class='related-posts'><article><p>{long[:60]}</p></article></div><form><p>{long[:60]}</p></form>"
        f"<ol class='comment-list'><li><article class='comment-body'><p>{long}</p></article></ol><div class='main-sidebar'>{long}</div>"
    )
    assert main_text(f"<article>{text}</article>{beside}") == f"Title\n{long}\nShort."


def test_readers_comments_and_advert_labels_are_left_out():
    long = prose(1, 130)
    comment = f"<div id='comments'><article><p>{prose(2, 130)}</p></article></div>"
    page = f"<article><h1>Title</h1><p>{long}</p><div>Advertisement</div><p>Short.</p>{comment}</article>{comment}"
    assert main_text(page) == f"Title\n{long}\nShort."


@pytest.mark.parametrize("piece", ["<div ", "a<b ", "<svg ", '<a "', "<script ", "<!"])
def test_broken_markup_is_read_in_one_pass(piece):
    began = time.monotonic()
    main_text(piece * (500_000 // len(piece)))
    assert time.monotonic() - began < 20


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain &lt;text"), (4, "u", "<p>a<!-- x"), (4, "u", "<p>a<!-- x"), (None, "u", "<div" * 3)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got][:5] == ["", "", "plain <text", "a", "a"]
    assert all(r.n_chars == len(r.text) for r in got)


def test_licence_rules(spark, odd_docs):
    header = (
        "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance"
        " with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n"
    )
    texts = [
        "Released under the MIT License.\nOther text.", "Words. Licensed under CC BY-NC 4.0.", header, None, "",
        "Licensed under the Apache License, Version 2.0.", "A licence is a permission.", "MIT License\nmit license",
    ]
    got = licence_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.times) for r in got} >= {(0, "MIT", 1), (1, "CC-BY-NC-4.0", 1), (5, "Apache-2.0", 1), (7, "MIT", 2)}
    assert {r.doc_id for r in got} == {0, 1, 2, 5, 7}
    assert licence_matches(odd_docs).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU General Public License for details."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software is distributed on an "AS IS" BASIS."""


def test_licence_texts_wrapped_at_any_width(spark):
    rules = ["mit-text", "bsd-3-text", "gpl-3.0-file-header", "apache-2-file-header"]
    texts, want = [], set()
    for rule, text in zip(rules, (MIT, BSD, GPL, APACHE)):
        for width, sign in ((40, ""), (75, ""), (75, " * "), (10_000, "")):
            lines = [line for part in text.split("\n\n") for line in [*textwrap.wrap(part, width, break_long_words=False, break_on_hyphens=False), ""]]
            want.add((len(texts), rule, 1))
            texts.append("int x;\n" + "\n".join(sign + line for line in lines) + "\nint y;")
    got = licence_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.rule, r.times) for r in got} == want


def test_short_notices_and_identifier_lines(spark):
    texts = [
        ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
        ("Released under the MIT License, see LICENSE.", "MIT"),
        ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        ("/* SPDX-License-Identifier: LGPL-2.1-or-later */", "LGPL-2.1"),
        ("Use it under the terms of the\n * GNU Affero General Public License version 3.", "AGPL-3.0"),
        ("License: CC0 1.0", "CC0-1.0"),
        ("We went home, mit a friend, and the license of the car stayed.", None),
    ]
    got = licence_matches(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in got} == {(i, x) for i, (_, x) in enumerate(texts) if x}


def test_own_catalogue_of_sentences(spark):
    docs = spark.createDataFrame([(1, "This file is in the public domain.")], "doc_id long, text string")
    got = licence_matches(docs, {"free": ["this file is in the public domain"]}, [("free", "Public domain", ["free"])]).collect()
    assert [tuple(r) for r in got] == [(1, "Public domain", "free", 1)]


def test_best_fit_takes_the_tightest_shard():
    assert best_fit([7, 6, 3, 3, 2], 10) == [0, 1, 0, 1, 2]
    sizes = sorted((i * 7919 % 1000 + 1 for i in range(3000)), reverse=True)
    packed = best_fit(sizes, 1500)
    loads = Counter()
    for s, b in zip(sizes, packed):
        loads[b] += s
    assert max(loads.values()) <= 1500 and len(loads) <= 1.02 * sum(sizes) / 1500 + 1
    loads = Counter()
    for s, b in zip([900_000, *sizes], fit_shards([900_000, *sizes], 8)):
        loads[b] += s
    rest = [v for b, v in loads.items() if b]
    assert len(loads) == 8 and max(rest) - min(rest) < 1000


def test_shards_hold_every_row_once(spark, odd_docs, odd_texts):
    rows = pack_shards(odd_docs, 3).collect()
    assert len(rows) == len(odd_texts) + 2
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    by_text = {}
    for r in rows:
        if r.doc_id is not None:
            text = (odd_texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
            assert by_text.setdefault(text, r.shard) == r.shard
    assert pack_shards(odd_docs.limit(0)).count() == 0


def test_no_shard_of_many_exceeds_the_capacity(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat(id, repeat('x', 990)) AS text")
    loads = [r.bytes for r in pack_shards(docs, capacity=3100).groupBy("shard").agg({"size": "sum"}).toDF("shard", "bytes").collect()]
    assert max(loads) <= 3100 and len(loads) == 6667


def test_pipeline_stages_on_odd_rows(spark, root_tiny, odd_docs):
    import corpus_pipeline

    docs = odd_docs.unionByName(spark.createDataFrame(
        [(50 + i, prose(i // 2, 300), "en", "web", 1, "s") for i in range(6)], odd_docs.schema))
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, root_tiny)
        if name != "pieces":
            assert docs.columns == before.columns
    assert {50, 52, 54} <= {r.doc_id for r in docs.collect()} and docs.where("doc_id in (51, 53, 55)").count() == 0


def test_pipeline_keeps_one_of_texts_that_share_four_fifths(spark, root_tiny):
    import corpus_pipeline

    words = [f"w{i}" for i in range(200)]
    changed = [f"x{i}" if i in (30, 70, 110, 150) else w for i, w in enumerate(words)]  # 176 of 216 shingles shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, root_tiny).collect()] == [1]


def test_pipeline_keeps_different_texts_of_one_id(spark, root_tiny):
    import corpus_pipeline

    rows = [(1, prose(1, 80)), (1, prose(2, 80)), (1, prose(1, 80)), (2, prose(3, 80))]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), root_tiny)
    assert sorted(tuple(r) for r in kept.collect()) == sorted(set(rows))

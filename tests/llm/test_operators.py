"""Training-data operators against brute force, round trips and libraries, on small made-up texts."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import chat_trees, contamination, licenses, line_rules, near_duplicates
from basketry.llm import quality_classifier, sentence_pieces, token_counts, warc
from basketry.llm.components import connected_components

DOCS = "doc_id long, text string, source string, hits int, size int, label string"


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "host", 1, 2, "x") for i, t in texts], DOCS)


BASE = words(1, 200)
EDITED = BASE[:100] + ["new"] + BASE[101:]
FAR = BASE[:60] + words(2, 140)
ODD = [(None, None), (20, None), (21, ""), (22, " \n\t "), (23, "one two"), (24, "One TWO")]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(5, " ".join(EDITED)), (3, " ".join(BASE)), (9, " ".join(BASE)), (9, " ".join(BASE)), (11, " ".join(FAR))]
    return documents(spark, texts + ODD)


def test_near_duplicates(docs):
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    found = {r.doc_id: (r.component_id, r.kept) for r in rows if r.doc_id is not None}
    assert found == {3: (3, True), 5: (3, False), 9: (3, False), 11: (11, True), 20: (20, True),
                     21: (21, True), 22: (22, True), 23: (23, True), 24: (23, False)}
    assert {r.doc_id: r.n_shingles for r in rows}[3] == 196


def test_near_duplicates_link_members_unlike_their_center(spark):
    base = words(7, 300)
    texts = []
    for i in range(12):  # each replaces another stretch, so most resemble only their neighbors
        copy = list(base)
        copy[i * 20:i * 20 + 30] = words(100 + i, 30)
        texts.append((i, " ".join(copy)))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(296)} for i, t in texts}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == component


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(3, 2), (2, 2)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {3: 2}


def test_contamination(spark):
    item = words(3, 12)
    benchmark = spark.createDataFrame(
        [(1, " ".join(item)), (1, " ".join(item)), (2, "Short item!"), (3, None), (None, "")], "item_id long, text string"
    )
    texts = [(1, " ".join(["a", *item[1:], "b"]).upper()), (2, "a short, ITEM here"), (3, " ".join(item[:9]))]
    rows = contamination.contaminated_words(documents(spark, texts + ODD), benchmark).collect()
    found = {r.doc_id: (r.n_words, r.hit_words, r.item_ids) for r in rows}
    assert found[1] == (13, list(range(1, 12)), [1])
    assert found[2] == (4, [1, 2], [2])
    assert found[3] == (9, [], []) and found[20] == (0, [], []) and len(rows) == 9


def test_short_items_remove_no_document(spark):
    item = words(3, 12)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "the"), (3, None)], "item_id long, text string")
    docs = documents(spark, [(1, f"see {' '.join(item)}"), (2, "the end")])
    assert [r.doc_id for r in contamination.without_contaminated(docs, benchmark).collect()] == [2]


def test_contamination_in_several_blocks(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(i, " ".join(BASE[i:i + 15])) for i in range(0, 90, 9)], "item_id long, text string")
    whole = contamination.contaminated_words(docs, benchmark).collect()
    monkeypatch.setattr(contamination, "BLOCK_WINDOWS", 7)
    assert sorted(map(str, contamination.contaminated_words(docs, benchmark).collect())) == sorted(map(str, whole))


TEXTS = ["", " ", "  a <|endoftext|>b<|endoftext|>", "I'll 123 don't\r\n\t ½ 日本語  x", "a" * 3000,
         "\U0001f44d\U0001f3fd ok▁x ▁", "The tokenizer's rules."]


def test_token_counts_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = token_counts.token_counts(documents(spark, [*enumerate(TEXTS), (99, None)]), path).collect()
    expected = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.n_tokens for r in rows} == expected | {99: 0}


def test_sentence_pieces_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode_texts(documents(spark, [*enumerate(TEXTS), (99, None)]), path)
    rows = sentence_pieces.decode_texts(encoded, path).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(TEXTS)) | {99: ""}


def test_decoded_text_replaces_a_column_of_that_name(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode_texts(documents(spark, [(1, "a b")]), path).withColumn("text", F.lit(5))
    assert [r.text for r in sentence_pieces.decode_texts(encoded, path).select("text").collect()] == ["a b"]


def test_sentence_pieces_have_the_best_score():
    codec = sentence_pieces.load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scores = {"".join(k): v for k, v in codec.automaton.items()}
    for part in ("▁tokenizer", "▁antidisestablishment", "▁xqzt"):
        best = [0.0]
        for end in range(1, len(part) + 1):
            best.append(max(best[i] + scores[part[i:end]][1] for i in range(end) if part[i:end] in scores))
        value = {piece: score for _, score, piece in scores.values()}
        assert sum(value[i] for i in np.frombuffer(codec.best(part), np.int32)) == pytest.approx(best[-1])


def test_line_rules(spark):
    loop = "a b c " * 30
    common = " ".join(words(4, 60))
    texts = [(i, f"{common}\n{words(i, 1)[0]}") for i in range(101)] + [(200, " ".join(BASE)), (201, loop)]
    rows = {r.doc_id: r for r in line_rules.quality_rules(documents(spark, texts + ODD)).collect()}
    assert not rows[0].kept and not rows[0].base_failed and rows[200].kept
    assert rows[201].n_repeat_words == 90 and rows[201].base_failed
    assert rows[23].n_words == 2 and rows[20].n_words == 0


def test_repeated_rows_lose_common_lines_once(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    common = " ".join(words(4, 40))
    own = {i: " ".join(words(i, 60)).translate(letters) for i in range(101)}
    rows = [(i, f"{common}\n{text}") for i, text in own.items()]
    found = line_rules.quality_rules(documents(spark, rows + rows[:1])).collect()
    assert len(found) == 102 and all(r.kept for r in found)


def test_kept_documents_lose_common_lines(spark):
    letters = str.maketrans("0123456789", "abcdefghij")  # lines that differ only in digits count as equal
    own = {i: " ".join(words(i, 60)).translate(letters) for i in range(500, 601)}
    docs = documents(spark, [(i, f"Menu {i} | Home\n{text}\n\nend {text[:9]}") for i, text in own.items()] + ODD)
    left = line_rules.without_common_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {i: f"{text}\n\nend {text[:9]}" for i, text in own.items()}


def test_licenses(spark):
    texts = [(1, "Some text\nReleased under the MIT License. And more."), (2, "All about fishing"),
             (3, "// Redistribution and use in source and binary\n// forms is fine. Licensed under CC BY-NC 4.0.")]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts + ODD)).collect()}
    assert rows[1].licenses == ["MIT"] and rows[2].licenses == [] and rows[20].sentence_ids == []
    assert rows[3].licenses == ["CC-BY-NC-4.0"] and rows[3].n_unmatched == 1


LICENSE_SENTENCES = {
    "mit-named": "Released under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies.",
    "as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.',
    "apache-2-named": "Licensed under the Apache License, Version 2.0.",
    "apache-2-compliance": "You may not use this file except in compliance with the License.",
    "apache-2-copy": "You may obtain a copy of the License at",
    "apache-2-address": "http://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-basis": 'Software distributed under the License is distributed on an "AS IS" BASIS.',
    "gpl-3-named": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2-named": "This work is licensed under the GNU General Public License, version 2.",
    "or-later": "Use this license or (at your option) any later version.",
    "lgpl-3-named": "Use it under the terms of the GNU Lesser General Public License, version 3.",
    "lgpl-2.1-named": "Use it under the terms of the GNU Lesser General Public License, version 2.1.",
    "agpl-3-named": "Use it under the GNU Affero General Public License, version 3.",
    "mpl-2-named": "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee.",
    "cc0": "Dedicated under CC0 1.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "bsd-grant": "Redistribution and use in source and binary forms are permitted.",
    "bsd-source": "Redistributions of source code must retain the above copyright notice.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice.",
    "bsd-endorse": "Names may not be used to endorse or promote products derived from this software.",
    "cc-by-nc-nd-4": "Shared as CC BY-NC-ND 4.0.",
    "cc-by-nc-sa-4": "Shared as CC BY-NC-SA 4.0.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-4": "Shared as Creative Commons BY-SA 4.0.",
    "cc-by-4": "Shared as CC BY 4.0.",
    "all-rights": "All rights reserved.",
}


def test_each_license_sentence_is_found(spark):
    rows = licenses.scan_licenses(documents(spark, list(enumerate(LICENSE_SENTENCES.values())))).collect()
    assert [r.sentence_ids for r in sorted(rows)] == [[name] for name in LICENSE_SENTENCES]


SPDX_TAGS = {
    "// SPDX-License-Identifier: MIT": ["MIT"],
    "# SPDX-License-Identifier: Apache-2.0\nimport os": ["Apache-2.0"],
    "# SPDX-License-Identifier: GPL-3.0-only": ["GPL-3.0"],
    "/* SPDX-License-Identifier: GPL-2.0 */": ["GPL-2.0"],
    "# SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0-or-later"],
    "# SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
    "# SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "# SPDX-License-Identifier: MIT-0": ["MIT-0"],
    "-- spdx-license-identifier: (BSD-3-Clause and MPL-2.0)": ["BSD-3-Clause", "MPL-2.0"],
    "/* SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 */\nAll rights reserved.": ["GPL-2.0", "All-Rights-Reserved"],
    "SPDX-License-Identifier: ": [],
}


def test_spdx_tags(spark):
    rows = sorted(licenses.scan_licenses(documents(spark, list(enumerate(SPDX_TAGS)))).collect())
    assert [r.licenses for r in rows] == list(SPDX_TAGS.values())


GPL_NOTICE = """
 * This program is free software{} you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation{} either version {} of the License, or
 * (at your option) any later version.
"""
APACHE_NOTICE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
BSD_NOTICE = """Copyright (c) 2001, The Owner. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that:
 * Redistributions of source code must retain the above copyright notice;
 * Redistributions in binary form must reproduce the above copyright notice.

THIS SOFTWARE IS PROVIDED BY THE OWNER "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
"""


def test_whole_license_notices(spark):
    mit = "Copyright 2001. All rights reserved.\n\n" + " ".join(LICENSE_SENTENCES[x] for x in ("mit-grant", "mit-notice", "as-is"))
    texts = [GPL_NOTICE.format(":", ",", 3), GPL_NOTICE.format(";", ";", 2), APACHE_NOTICE, BSD_NOTICE, mit]
    rows = sorted(licenses.scan_licenses(documents(spark, list(enumerate(texts)))).collect())
    assert [r.licenses for r in rows] == [["GPL-3.0-or-later"], ["GPL-2.0-or-later"], ["Apache-2.0"], ["BSD-2-Clause"], ["MIT"]]
    assert rows[2].n_unmatched == 0


def test_quality_on_held_out_labels(spark, sf001):
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    scores = quality_classifier.quality_scores(read("documents"), read("labels")).filter("held_out")
    right = scores.join(read("labels"), "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.95


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_quality_without_labels_of_both_classes(spark, docs, labels):
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    assert {r.score for r in quality_classifier.quality_scores(docs, labels).collect()} == {0.5}
    assert quality_classifier.without_low_quality(docs, labels).count() == docs.count()
    assert quality_classifier.quality_scores(docs.limit(0), labels).collect() == []


def test_archives(spark, tmp_path):
    html = "é" * 60
    pages = [(1, "http://a/ b\n", html), (0, None, html), (2, "u", "short"), (3, "u", "short"), (4, "u", None),
             (5, "u", "x" * (1 << 24))]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    rows = {r.record_id[9:]: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert [rows[str(i)].record_type for i in range(6)] == ["response", "revisit"] + ["response"] * 4
    assert rows["1"].refers_to == "urn:page:0" and rows["1"].payload_bytes == 120
    assert bytes(rows["0"].payload).decode() == html and rows["5"].verified
    damaged = warc.record_bytes({"WARC-Type": "resource"}, b"", b"text")[:-9]
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(memoryview(damaged)))


def test_chat_trees(spark):
    # Made up: chat turns, some with the template's control strings.
    tricky = "\\### Assistant: </turn> ok"
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 1, "assistant", "other"), (2, 0, "user", tricky),
             (3, 0, None, None), (None, 0, "a:b\\", "x")]
    packs = chat_trees.pack_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1)
    )
    rows = {r.conv_id: r for r in chat_trees.conversation_digests(packs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[1].turns_sha256 == digest(f"user\n{tricky}\nassistant\n{tricky}\n")
    assert rows[1].loss_sha256 == digest(tricky) and rows[2].loss_chars == 5
    assert rows[3].n_turns == 1 and rows[None].turns_sha256 == digest("a:b\\\nx\n")

"""Text operators against the tokenizer library, plain searches and held-out accuracy."""

import base64
import json
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinspark.llm import decontamination, licenses, packing, queries, secrets, token_counts, toxicity
from clinspark.sources.tables import read_table

TEXTS = [
    "", None, " ", "a" * 5000, "Don't we'll I'VE 's", "<|endoftext|>a<|startoftext|>b <|endoftext|", "ΣΑΣ İstanbul ǅ ſ", "日本語 한국어 😀😀",
    "é x y \x1cq\x00", "1234 12a 3.14 _a_ !!!???", "ababab aaa aa aaaa", "Straße, ÑANDÚ! été." * 300, "word " * 9000, "word " * 9000,
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", 0)], "doc_id long, text string, offset int").repartition(3)


def library_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(texts):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(texts, queries.tokenizer_path()).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library_ids(text))
        assert got[i] == (len((text or "").encode()), n, n > 2048), i


def test_packed_pieces_are_each_document_once(texts):
    pieces = packing.pack_documents(texts, queries.tokenizer_path(), with_ids=True).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == p.length and zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in enumerate(TEXTS):
        whole = [t for p in sorted(documents[i], key=lambda p: p.start) for t in p.ids]
        assert whole == [*library_ids(text), 1] and documents[i][0].doc_tokens == len(whole)
    for sequence in sequences.values():
        sequence.sort(key=lambda p: p.offset)
        size = 0
        for p in sequence:
            assert p.offset == size
            size += p.length
        assert size <= 2048 and size & (size - 1) == 0


def test_closest_fill_equals_trying_all_combinations():
    rng = np.random.default_rng(4)
    for _ in range(200):
        lengths, capacity = rng.integers(1, 30, 9).tolist(), int(rng.integers(1, 80))
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums if s + n <= capacity}
        counts = Counter(lengths)
        taken = packing.closest_fill(counts, capacity)
        assert all(k <= counts[n] for n, k in taken.items())
        assert sum(n * k for n, k in taken.items()) == max(sums)


def der(tag, body):
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + length + body


def test_key_in_a_long_attachment():
    """Four megabytes of random base64 lines, made up for the test, around one key."""
    rng = np.random.default_rng(4)
    key = bytes([0x30, 0x81, 0xC8, 0x02, 0x01, 0x00, 0x04, 0x81, 0xC2]) + rng.bytes(194)
    lines = [base64.b64encode(rng.bytes(57)).decode() for _ in range(52_000)]
    packed = base64.b64encode(key).decode()
    lines[30_000:30_000] = [packed[k : k + 76] for k in range(0, len(packed), 76)]
    start = 30_000 * 77
    assert secrets.confirmed_spans("\n".join(lines)) == [(start, start + len(packed) + 3, "der")]


def test_secrets_are_confirmed_by_structure(spark):
    # Made-up credentials for this test.
    key = base64.b64encode(der(0x30, der(0x02, b"\0") + der(0x04, bytes(range(200))))).decode()
    token = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=") + ".e30.c2ln"
    fake = base64.urlsafe_b64encode(b'{"no": "header"}').decode().rstrip("=") + ".e30.c2ln"
    texts = [
        f"é {key}", token, fake, key[:-8] + "AAAAAAAA" + "AAAA", "Token = 'abcdefgh1' password=short AKIA" + "A1" * 8, "f" * 31 + " " + "0f" * 20, None,
        "token=secret=abcdefgh",
    ]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert rows[0].spans == f"der:2:{2 + len(key)}" and rows[1].spans == f"jwt:0:{len(token)}"
    assert rows[2].spans == rows[3].spans == rows[6].spans == ""
    assert rows[4].spans == "assign:0:18,access:35:55" and (rows[4].n_assign, rows[4].n_access, rows[5].n_hex) == (1, 1, 1)
    assert rows[7].spans == "assign:0:21"


def test_keys_are_found_whatever_surrounds_their_lines():
    # Made-up keys for this test.
    short = base64.b64encode(der(0x30, der(0x02, b"\0") + der(0x30, der(0x06, b"+ep")) + der(0x04, bytes(range(34))))).decode()
    long = base64.b64encode(der(0x30, der(0x02, b"\0") + der(0x04, bytes(range(200))))).decode()
    lines = [long[k : k + 64] for k in range(0, len(long), 64)]
    assert len(short) == 64 and "=" not in short
    assert secrets.confirmed_spans(f"{short}\nhost = x") == [(0, 64, "der")]
    assert secrets.confirmed_spans(f"{'0a' * 20}\n{short}\n{short}\nhost") == [(41, 105, "der"), (106, 170, "der")]
    for line_break in ("\n    ", "\r\n", "\\n", "\\r\\n"):
        text = "KEY-----" + line_break + line_break.join(lines) + line_break + "-----END"
        start = 8 + len(line_break)
        assert secrets.confirmed_spans(text) == [(start, start + len(line_break.join(lines)), "der")], line_break


QUESTION = "Anna buys 12 apples and then gives 5 km of them to Anna before lunch is over in the old town hall"


def test_reparameterised_questions_are_found(spark):
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None), (3, "two words")], "item_id long, text string")
    swapped = QUESTION.replace("Anna", "Bob").replace("12", "1,300").replace("5 km", "7 miles")
    texts = [f"before it {QUESTION} after it", f"x {swapped}", swapped.replace("to Bob", "to Carol"), QUESTION[:40], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item_id", F.lit(9))
    found = {r.doc_id: (r.item_id, r.same_slots) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert found == {0: (1, True), 1: (1, False)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [2, 3, 4, 5]


def items_found(spark, item, texts):
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.same_slots for r in decontamination.find_benchmark_items(docs, benchmark).collect()}


def test_neighbouring_names_and_equal_numbers_do_not_hide_an_item(spark):
    renamed = QUESTION.replace("Anna", "Bob").replace("12", "40").replace("5 km", "7 miles")
    assert items_found(spark, QUESTION, [f"Question: {QUESTION}", f"Question: {renamed}"]) == {0: True, 1: False}
    fruit = "Anna has 5 apples and 5 pears in her basket and wants to know how many pieces of fruit there are"
    assert items_found(spark, fruit, [fruit.replace("5 apples", "7 apples").replace("5 pears", "9 pears").replace("Anna", "Bob")]) == {0: False}


def test_items_with_edited_words_or_other_capitals_are_found(spark):
    short = "the farmer sells 12 eggs and keeps the rest of them for baking bread"
    texts = [
        QUESTION.replace("gives", "gladly gives"), QUESTION.replace("before lunch", "lunch"), QUESTION.lower(), QUESTION.upper(),
        QUESTION.replace("old town", "new town").replace("buys", "gets"), " ".join(reversed(QUESTION.split())),
    ]
    assert items_found(spark, QUESTION, texts) == dict.fromkeys(range(5), True)
    assert items_found(spark, short, [short.replace("sells", "buys"), short.replace("baking", "making")]) == {0: True, 1: True}


def test_license_notices_are_aligned(spark):
    texts = [
        "text " * 500 + "Licensed under the\nApache License, Version 2.0. " + "more " * 50,
        "This work (2020) is licensed under the GNU General Public License version 3",
        "the license of the version is under review", None,
    ]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "Apache-2.0"), (1, "GPL-3.0")}
    assert next(r.first_word for r in found if r.doc_id == 0) == 500


def licenses_found(spark, texts):
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [sorted(r.license for r in found if r.doc_id == i) for i in range(len(texts))]


def test_the_words_that_name_a_license_decide(spark):
    texts = {
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"], "Licensed under the Mozilla Public License, Version 2.0": ["MPL-2.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"], "Released under the BSD License.": ["BSD"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Licensed under the Unheard Public License, Version 2.0": [],
    }
    assert licenses_found(spark, texts) == list(texts.values())


def test_common_licenses_are_known(spark):
    texts = {
        "Licensed under the Eclipse Public License 2.0": ["EPL-2.0"], "released under the GNU Affero General Public License v3.0": ["AGPL-3.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1"],
    }
    assert licenses_found(spark, texts) == list(texts.values())


def test_license_tags_and_openings(spark):
    texts = {
        "# SPDX-License-Identifier: MIT": ["MIT"], "/* SPDX-License-Identifier: GPL-2.0-or-later */ int x;": ["GPL-2.0"],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)": ["Apache-2.0", "MIT"], "SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
        "SPDX-License-Identifier: LicenseRef-Own": [], "The identifier MIT stands alone here": [],
        "The MIT License (MIT) Copyright (c) 2020 Some Holder": ["MIT"],
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007": ["GPL-3.0"],
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        'documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the '
        "Software, and to prepare derivative works of the Software": ["BSL-1.0"],
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions": ["Zlib"],
    }
    assert licenses_found(spark, texts) == list(texts.values())


def test_every_notice_is_found_where_it_stands(spark):
    filler = [f"filler{k}" for k in range(300)]
    wanted, rows = {}, []
    for name, notices in licenses.NOTICES.items():
        for notice in notices:
            at, words = 37 * len(rows) % 290, re.sub("[{}]", "", notice).split()
            wanted[len(rows), name] = (1.0, at, at + len(words) - 1)
            rows.append((len(rows), " ".join(filler[:at] + words + filler[at:])))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert wanted.items() <= {(r.doc_id, r.license): (r.coverage, r.first_word, r.last_word) for r in found}.items()


def test_toxicity_of_unseen_misspellings():
    # Made-up insults: a few stems with varying endings among plain words.
    rng = np.random.default_rng(2)
    plain = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(300)]

    def text(toxic):
        words = rng.choice(plain, 60).tolist()
        return " ".join([*words, "zzyxw" + "".join(rng.choice(list("abcdefghij"), 2))] if toxic else words)

    label = np.arange(3_000) % 2
    model = toxicity.train([text(k) for k in label], label)
    test = toxicity.split_words(toxicity.pa.array([text(k) for k in label]))
    spans = toxicity.span_words(test)
    logits = toxicity.span_logits(test, spans, toxicity.word_evidence(test.distinct, model), model.bias)
    best = np.full(len(label), -np.inf)
    np.maximum.at(best, spans.text, logits)
    assert np.mean((best >= np.log(toxicity.THRESHOLD / (1 - toxicity.THRESHOLD))) == label) > 0.95

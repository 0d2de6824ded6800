"""Embeddings, archives, conversations and licences on small tables that hold odd rows. All contents are made up."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from ballotlake.llm import chat, licences, warc
from ballotlake.llm.tables import shared_path


def test_archives_give_back_long_repeated_and_empty_pages(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 20_000
    rows = [(1, "http://a.example/ b", long), (2, None, "short"), (3, "u", "short"), (4, "v", None), (5, "w", long), (5, "w", long), (None, "x", "y" * 1000)]
    path = shared_path(spark, "test-archives")
    warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = [r for r in warc.read_archives(spark, path).collect()]
    assert all(r.intact for r in found)
    by_page = {r.record_id.split(":")[2]: r for r in found}
    assert by_page["1"].record_type == "revisit" and by_page["1"].refers_to == by_page["5"].record_id
    assert by_page["1"].payload_bytes == len(long.encode()) and by_page["1"].payload_digest == hashlib.sha1(long.encode()).hexdigest()
    assert {k: bytes(r.payload).decode() for k, r in by_page.items() if k != "1"} == {"2": "short", "3": "short", "4": "", "5": long, "none": "y" * 1000}


def test_broken_chunks_and_missing_segments_are_not_intact():
    assert warc.unchunked(warc.chunked(b"a" * 20_000)) == b"a" * 20_000
    assert warc.unchunked(b"5\r\nab") is None and warc.unchunked(b"zz\r\n") is None
    assert not warc.capture({"warc-type": "response"}, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nab")[6]


def test_conversations_are_restored_and_only_replies_are_learnt(spark):
    texts = ["</s>[INST] ok [/INST]", "a\\<|end|>\\", None, "<|turn|>user<|text|>", "last\n", "<<SYS>> \\["]
    roles = ["user", "assistant", None, "assistant", "user", "assistant"]
    rows = [(1, i, r, t, "x") for i, (r, t) in enumerate(zip(roles, texts, strict=True))] + [(2, None, "user", "alone", "x")]
    conversations = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string")).cache()
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in conversations.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert turns == {1: [(r or "", t or "") for r, t in zip(roles, texts, strict=True)], 2: [("user", "alone")]}
    examples = chat.with_context(chat.expand_replies(conversations), conversations).orderBy("place").collect()
    formatted = conversations.filter("conv_id = 1").first().formatted
    assert [(e.place, e.reply) for e in examples] == [(i, texts[i]) for i in (1, 3, 5)]
    assert all(formatted.startswith(e.prompt) and e.prompt.endswith("<|turn|>assistant<|text|>") for e in examples)


def test_every_reply_is_written_with_all_turns_before_it(spark):
    rows = [(conv, i, "assistant" if i % 2 else "user", f"turn {i}") for conv, size in ((1, 6), (None, 3), (2, 1)) for i in range(size)]  # made up
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    conversations = chat.format_conversations(turns)
    formatted = {r.conv_id: r.formatted for r in conversations.collect()}
    prompts = {}
    for conv, i, role, _ in rows:
        if role == "assistant":
            before = "<|end|>".join(formatted[conv].split("<|end|>")[:i])
            prompts[conv, i] = before + "<|end|><|turn|>assistant<|text|>"
    assert {(r.conv_id, r.place): r.prompt for r in chat.training_examples(conversations).collect()} == prompts
    found = {r.conv_id: (r.n_examples, r.context_chars) for r in chat.conversation_digests(turns).collect()}
    assert found == {c: (sum(k[0] == c for k in prompts), sum(len(p) for k, p in prompts.items() if k[0] == c)) for c in (1, None, 2)}


def test_notices_are_found_inside_longer_passages(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    bsd = "Copyright (c) 2020, Some Body. All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    texts = {
        gnu.format("General", 3): "GPL-3.0", gnu.format("General", 2).replace(" ", "\n * "): "GPL-2.0", gnu.format("Lesser General", "2.1"): "LGPL-2.1",
        gnu.format("Affero General", 3): "AGPL-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.": "MPL-2.0",
        'Copyright 2020 Some Body. Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0': "Apache-2.0",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge': "MIT",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0", "SPDX-License-Identifier: CC-BY-SA-4.0": "CC-BY-SA-4.0",
        "This tool sorts long lists of names. Released under the MIT License.": "MIT",
        bsd: "BSD-2-Clause",
        bsd + " Neither the name of Some Body nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.": "BSD-3-Clause",
        "Copyright (c) 2020 Some Body. All rights reserved.": "Proprietary",
        "The driver needs a licence, and copyright is a right with permission of its owner.": None, "Licensed under the Sample License, Version 2.0.": None, "": None,
    }
    found = licences.detect_licences(spark.createDataFrame([(f"{i}/x", t) for i, t in enumerate(texts)], "path string, text string")).collect()
    assert {int(r.path[:-2]): r.licence for r in found} == dict(enumerate(texts.values()))


def test_licences_come_from_notices_or_the_nearest_directory_above(spark):
    prose = "words about other things\n"
    files = {
        "LICENSE": "The MIT License (MIT)\n" + prose, "a/x.py": prose, "a/b/COPYING": "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
        "a/b/c/y.py": prose * 500, "a/b/z.py": f"{prose}Licensed under the Apache License, Version 2.0.\n{prose}", "a/e.txt": "", "a/n.txt": None,
    }
    found = licences.detect_licences(spark.createDataFrame([(p, t, 1) for p, t in files.items()] + [(None, prose, 1)], "path string, text string, file int"))
    assert {r.path: (r.licence, r.licence_directory) for r in found.collect()} == {
        "LICENSE": ("MIT", None), "a/x.py": ("MIT", ""), "a/b/COPYING": ("GPL-3.0", None), "a/b/c/y.py": ("GPL-3.0", "a/b"),
        "a/b/z.py": ("Apache-2.0", None), "a/e.txt": ("MIT", ""), "a/n.txt": ("MIT", ""), None: (None, None),
    }

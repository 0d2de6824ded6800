"""Licences of files: TF-IDF cosine with notices of known licences, then inheritance from the nearest directory above.

Wherever a file speaks of licences, copyright, permission, redistribution, the public domain or reserved rights, as many
of its words as a notice has, laid so that this word falls on the notice's own, are compared with the notice. A notice is
thus found inside any line or paragraph. A licence file (LICENSE, COPYING and the like) sets the licence of its
directory; files without a notice of their own take that of the nearest directory above.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILAR = 0.6

#: Names and versions of the GNU licences, and the dates in their titles.
GNU = [
    ("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"), ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"), ("LGPL-3.0", "Lesser General", "3", "29 June 2007"), ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Notices as authors put them into files, and passages of the licences' texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("BSL-1.0", "Boost Software License - Version 1.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal. Copyright and Related Rights"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Proprietary", "Copyright. All rights reserved."),
]
for _id, _name, _version, _date in GNU:
    NOTICES += [
        (_id, f"This work is licensed under the GNU {_name} Public License, version {_version}."),
        (_id, f"GNU {_name} Public License Version {_version}, {_date}"),
        (_id, f"GNU {_name} Public License version {_version}"),
        (_id, f"Licensed under the {_id.replace('-', ' v')}"),
        (_id, f"Licensed under the {_id.split('-')[0]}v{_version}"),
        (_id, f"free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."),
    ]
for _id, _name in CREATIVE_COMMONS.items():
    for _version in ("3.0", "4.0"):
        NOTICES += [
            (f"CC-{_id}-{_version}", f"Licensed under CC {_id} {_version}."),
            (f"CC-{_id}-{_version}", f"licensed under a Creative Commons {_name} {_version} International License"),
        ]
NOTICES += [(_id, f"SPDX-License-Identifier: {_id}") for _id in [*dict(NOTICES), "MIT-0", "Apache-1.1", "MPL-1.1", "EPL-1.0", "Zlib", "BSD-4-Clause"] if _id != "Proprietary"]
#: Licences whose notices also stand in the texts of others; they count in files without any other notice.
SHARED = ("BSD-2-Clause", "Proprietary")
#: What a file must hold to be compared, and the words on which notices are laid; all notices have one.
SUBJECT = r"(?i)licen[cs]|copyright|permission|redistribution|public\s+domain|rights\s+reserved"
ANCHORS = ("license", "copyright", "permission", "redistribution", "domain", "rights")
#: Without these words of a notice, and those of its licence's short name, a passage speaks of another licence.
NAMES = set("gnu lesser library affero mozilla eclipse boost attribution sharealike noncommercial noderivatives unencumbered reserved endorse".split())
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying|copyright)s?([.-].*)?$"
#: Words that say nothing about a licence and don't count.
COMMON = "a an and any are as at be by for from in into is it not of on or that the this to under use v was with without work".split()
WORD = r"[a-z]+|[0-9]+(\.[0-9]+)*"
#: Spellings that mean the same: licence, licensed and license; version 2.0 and 2.
SPELLINGS = [(r"\blicen[cs][a-z]*", "license"), (r"(?<=[0-9])\.0(?!\.?[0-9])", "")]


def _words(text: str) -> list[str]:
    text = text.lower()
    for pattern, plain in SPELLINGS:
        text = re.sub(pattern, plain, text)
    return [m[0] for m in re.finditer(WORD, text) if m[0] not in COMMON]


def _words_of(text: Column) -> Column:
    text = F.lower(text)
    for pattern, plain in SPELLINGS:
        text = F.regexp_replace(text, pattern, plain)
    return F.filter(F.regexp_extract_all(text, F.lit(f"({WORD})"), 1), lambda w: ~w.isin(COMMON))


def notice_weights() -> tuple[dict[str, float], float, list[dict[str, float]]]:
    """Inverse document frequencies of the notices' words, that of all other words, and the notices as unit vectors."""
    documents = [Counter(_words(text)) for _, text in NOTICES]
    found = Counter(word for d in documents for word in d)
    rarity = {word: math.log((1 + len(documents)) / (1 + n)) + 1 for word, n in found.items()}
    vectors = []
    for d in documents:
        length = math.sqrt(sum((n * rarity[w]) ** 2 for w, n in d.items()))
        vectors.append({w: n * rarity[w] / length for w, n in d.items()})
    return rarity, math.log(1 + len(documents)) + 1, vectors


def _notice_places() -> list[tuple[str, int, int, int, list[str]]]:
    """(anchor, notice, words before the anchor, words in all, words that must be there) for every anchor of every notice."""
    places = []
    for notice, (licence, text) in enumerate(NOTICES):
        words = _words(text)
        needed = sorted(set(words) & (NAMES | set(_words(licence))))
        places += [(word, notice, before, len(words), needed) for before, word in enumerate(words) if word in ANCHORS]
    return places


def _own_licences(files: DataFrame) -> DataFrame:
    """(file, best) for files (file, text) with a notice of their own."""
    rarity, other, vectors = notice_weights()
    places = _notice_places()
    before, after = max(p[2] for p in places), max(p[3] - p[2] for p in places)
    spark = files.sparkSession
    notices = spark.createDataFrame(places, "anchor string, notice int, before int, size int, needed array<string>")
    known = spark.createDataFrame([(w, r, [v.get(w, 0.0) for v in vectors]) for w, r in rarity.items()], "word string, rarity double, parts array<double>")
    names = spark.createDataFrame(
        [(i, name, name not in SHARED, len(_words(text))) for i, (name, text) in enumerate(NOTICES)], "notice int, licence string, own boolean, size int"
    )

    def surroundings(words: Column) -> Column:
        anchors = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("place"), w.alias("anchor"))), lambda x: x["anchor"].isin(*ANCHORS))
        return F.transform(anchors, lambda x: F.struct(x["place"], x["anchor"], F.slice(words, x["place"] - before + 1, before + after).alias("near")))

    # Empty words in front let every passage start before its anchor. As an element of an array, the words are made once.
    padded = F.concat(F.array_repeat(F.lit(""), before), _words_of(F.col("text")))
    found = files.filter(F.col("text").rlike(SUBJECT)).select("file", F.inline(F.flatten(F.transform(F.array(padded), surroundings))))
    passages = (
        found.join(F.broadcast(notices), "anchor")
        .select("file", "notice", "needed", (F.col("place") - F.col("before")).alias("start"), F.slice("near", before + 1 - F.col("before"), F.col("size")).alias("words"))
        .filter(F.size(F.array_except("needed", "words")) == 0)
    )
    counts = passages.select("file", "notice", "start", F.explode("words").alias("word")).filter("word != ''").groupBy("file", "notice", "start", "word").count()
    weight = F.col("count") * F.coalesce("rarity", F.lit(other))
    part = F.coalesce(F.get("parts", F.col("notice")), F.lit(0.0))
    similarity = F.round(F.sum(weight * part) / F.sqrt(F.sum(weight * weight)), 6).alias("similarity")
    similar = counts.join(F.broadcast(known), "word", "left").groupBy("file", "notice", "start").agg(similarity).filter(F.col("similarity") >= SIMILAR)
    best = F.struct("own", "similarity", "size", (-F.col("notice")).alias("order"), "licence")
    return similar.join(F.broadcast(names), "notice").groupBy("file").agg(F.max(best).alias("best"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def detect_licences(files: DataFrame) -> DataFrame:
    """(path, licence, similarity, licence_directory) for each row of files (path, text).

    A file with a notice of its own has its similarity and no directory; the most similar notice counts, then the longest.
    An inherited licence comes with the directory that sets it ("" is the root). If there is neither, all three are null.
    In a directory with several licence files, the most similar notice counts. A null path inherits nothing.
    """
    files = files.select("path", "text", F.xxhash64("path", "text").alias("file"))
    own = _own_licences(files.select("file", "text"))

    named = files.drop("text").join(own, "file", "left")
    is_licence = F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)
    setting = named.filter(is_licence & F.col("best").isNotNull()).groupBy(_directory(F.col("path")).alias("directory")).agg(F.max("best").alias("set"))
    parts = F.split(_directory(F.col("path")), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        named.filter(F.col("best").isNull() & F.col("path").isNotNull()).select("file", F.explode(F.array_distinct(above)).alias("directory"))
        .join(setting, "directory").groupBy("file").agg(F.max(F.struct(F.length("directory").alias("depth"), "directory", "set")).alias("nearest"))
    )
    return named.join(inherited, "file", "left").select(
        "path",
        F.coalesce("best.licence", "nearest.set.licence").alias("licence"),
        F.coalesce("best.similarity", "nearest.set.similarity").alias("similarity"),
        F.col("nearest.directory").alias("licence_directory"),
    )

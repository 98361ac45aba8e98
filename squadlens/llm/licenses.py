"""Licence notices in documents, found by likeness to known notices.

Texts are normalised to lower-case words, and line ends do not matter. Windows of about
the length of a notice are compared with it by the Dice coefficient of their sets of word
pairs. Only windows that hold enough of the notice's pairs to reach the least coefficient
are looked at.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.llm.tables import bound, load

MIN_DICE = 0.8

#: The usual file header of the GNU licences.
GNU_HEADER = ("This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
              "{name} as published by the Free Software Foundation, either version {version} of the License, or "
              "(at your option) any later version.")
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.")

#: Notices by SPDX licence identifier: short forms, and the wording of the licences.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"),
    ("GPL-3.0", GNU_HEADER.format(work="program", name="General Public License", version="3")),
    ("GPL-2.0", GNU_HEADER.format(work="program", name="General Public License", version="2")),
    ("LGPL-3.0", GNU_HEADER.format(work="library", name="Lesser General Public License", version="3")),
    ("LGPL-2.1", GNU_HEADER.format(work="library", name="Lesser General Public License", version="2.1")),
    ("AGPL-3.0", GNU_HEADER.format(work="program", name="Affero General Public License", version="3")),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may "
                     "be used to endorse or promote products derived from this software without specific prior written "
                     "permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def normalized(text: Column) -> Column:
    """Lower-case words parted by single spaces; line ends stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def words_of(text: Column) -> Column:
    """The normalised words of a text, across line ends."""
    return F.array_remove(F.split(normalized(text), r"[ \n]+"), "")


def word_pairs(words: Column) -> Column:
    """The hash of each pair of neighbouring words."""
    return F.transform(F.slice(words, 2, F.size(words)), lambda word, i: F.xxhash64(F.get(words, i), word))


def _alike(pairs: Column, hits: Column, license: str, known: list[int], min_dice: float) -> Column:
    """For each place where a window like the notice can start, the best such window.

    ``hits`` are the places of pairs that any notice has. A window that reaches the
    coefficient starts and ends with a pair of the notice, or is better without its ends.
    """
    distinct = sorted(set(known))
    least = max(1, math.ceil(len(distinct) * min_dice / (2 - min_dice) - 1e-9))
    most = max(least, int(len(known) * (2 - min_dice) / min_dice + 1e-9))

    def scored(first: Column, last: Column) -> Column:
        window = F.slice(pairs, first["at"] + 1, last["at"] - first["at"] + 1)
        shared = F.size(F.array_intersect(window, F.array(*map(F.lit, distinct))))
        return F.struct((2 * shared / (F.size(F.array_distinct(window)) + len(distinct))).alias("dice"),
                        shared.alias("shared"), first["at"].alias("first"), last["at"].alias("last"),
                        F.lit(license).alias("license"))

    def windows(own: Column) -> Column:
        return F.transform(own, lambda first, i: F.array_max(F.transform(
            F.filter(F.slice(own, i + least, most - least + 1), lambda last: last["at"] - first["at"] < most),
            lambda last: scored(first, last))))

    own = F.filter(hits, lambda hit: hit["pair"].isin(distinct))
    return F.filter(bound(own, windows), lambda window: window["dice"] >= min_dice)


def _without_overlaps(windows: Column) -> Column:
    """The windows that overlap no better one: more shared pairs and a higher coefficient count."""
    ranked = F.array_sort(F.transform(windows, lambda w: F.struct(
        (-w["dice"] * w["shared"]).alias("rank"), w["license"].alias("license"), w["first"].alias("first"),
        w["last"].alias("last"), w["dice"].alias("dice"))))
    return bound(ranked, lambda r: F.reduce(r, F.slice(r, 1, 0), lambda kept, w: F.when(
        F.exists(kept, lambda k: (k["first"] <= w["last"]) & (w["first"] <= k["last"])), kept)
        .otherwise(F.concat(kept, F.array(w)))))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  min_dice: float = MIN_DICE) -> DataFrame:
    """Find the passages of ``docs`` that are like a licence notice.

    Returns one row for each such passage: ``doc_id``, ``line`` where it starts (from 0),
    ``license`` of the most alike template (the first by name among equals), ``dice`` and
    ``notice`` (its normalised words). Documents without a notice, and missing or empty texts, give no
    row; repeated documents give repeated rows. Other columns of ``docs`` are not used.
    """
    known = docs.sparkSession.createDataFrame(templates, "license string, wording string") \
        .select("license", bound(words_of(F.col("wording")), word_pairs).alias("known")).collect()
    every = sorted({p for k in known for p in k["known"]})

    def notices(pairs: Column) -> Column:
        hits = F.filter(F.transform(pairs, lambda pair, at: F.struct(at.alias("at"), pair.alias("pair"))),
                        lambda hit: hit["pair"].isin(every))
        return bound(hits, lambda h: _without_overlaps(F.flatten(F.array(
            *[_alike(pairs, h, k["license"], k["known"], min_dice) for k in known]))))

    # Exploding a one-entry array keeps Spark from searching again for each later use.
    found = docs.select("doc_id", "text", F.explode(F.array(
        bound(bound(words_of(F.col("text")), word_pairs), notices))).alias("found")).where(F.size("found") > 0)
    lines = F.flatten(F.transform(F.split(normalized(F.col("text")), "\n", -1), lambda line, i: F.transform(
        F.array_remove(F.split(line, " "), ""), lambda word: F.struct(i.alias("line"), word.alias("word")))))
    return found.select("doc_id", F.explode(bound(lines, lambda words: F.transform("found", lambda w: F.struct(
        F.get(words, w["first"])["line"].alias("line"), w["license"].alias("license"), w["dice"].alias("dice"),
        F.array_join(F.slice(words, w["first"] + 1, w["last"] - w["first"] + 2)["word"], " ").alias("notice"))))
    ).alias("notice")).select("doc_id", "notice.*")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licenses(load(spark, folder, "documents"))

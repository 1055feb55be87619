"""Find license notices by conditional compression.

A sentence that repeats a license's wording gets much smaller when zstandard may
copy from that license's text.  The size reductions rank the templates; the
winner is confirmed by the exact words in which it differs from the stretch of the
sentence that fits it best.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Wordings of common licenses by SPDX name: short notices, file headers and the clauses of the license texts.
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
)
GNU = "is free software: you can redistribute it and/or modify it under the terms of the GNU"
FSF = "as published by the Free Software Foundation, either version"
TEMPLATES = {
    "MIT": "Released under the MIT License. Licensed under the MIT License. This project is licensed under the terms of the MIT License. "
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions:",
    "ISC": "Licensed under the ISC License. Released under the ISC License. Permission to use, copy, modify, and/or distribute this software for any purpose "
    "with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0. Released under the Apache License, Version 2.0. "
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2. Released under the GNU General Public License, version 2. "
    f"This program {GNU} General Public License {FSF} 2 of the License, or (at your option) any later version.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3. Released under the GNU General Public License, version 3. "
    f"This program {GNU} General Public License {FSF} 3 of the License, or (at your option) any later version.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1. "
    f"This library {GNU} Lesser General Public License {FSF} 2.1 of the License, or (at your option) any later version.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3. "
    f"This library {GNU} Lesser General Public License {FSF} 3 of the License, or (at your option) any later version.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3. "
    f"This program {GNU} Affero General Public License {FSF} 3 of the License, or (at your option) any later version.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License. Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": f"Released under the BSD 3-Clause License. Licensed under the BSD 3-Clause License. {BSD}",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC0-1.0": "Released under CC0 1.0. Licensed under CC0 1.0. This work is dedicated to the public domain.",
    "CC-BY-4.0": "Licensed under CC BY 4.0. This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0. This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0. This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0. This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "all-rights-reserved": "All rights reserved. All rights reserved worldwide.",
}

CUE = r"(?i)licen[cs]e|copyright|rights reserved|permission (?:is|to)|redistribution|public domain|free software|released under"
# Sentences end at a mark and white space, or with the line unless the next one goes on in lower case or within a license's name.
SENTENCE_END = r"\n(?![\x20\t/*#;-]*(?:[a-z(]|(?:General|Lesser|Affero|Public|License|Version|Software|Foundation)\b))|(?<=[.!?])\s+"
# Words that tell one license from another: a difference in any of them means another license.
TELLING = set(
    "mit isc apache gnu lesser affero general bsd clause mozilla cc0 cc by-sa by-nc by-nd attribution attribution-sharealike "
    "attribution-noncommercial attribution-noderivatives sharealike noncommercial noderivatives all reserved".split()
)
DENIALS = {"not", "no", "never", "isn't", "cannot"}
LEAST_FOUND = 0.7  # share of a template's sentence that must stand in the text


def plain_words(text: str) -> list[str]:
    """Words in lower case without marks around them, those of comment signs left out; "GPL-3.0-or-later" is read as "gpl-3.0"."""
    words = (word.strip(".,;:()[]\"'*/#").lower() for word in text.split())
    return [w.removesuffix("-only").removesuffix("-or-later") for w in words if w]


def template_sentences(name: str, text: str) -> list[list[str]]:
    """The sentences of a template as words, and its SPDX tag."""
    parts = [plain_words(part) for part in text.split(". ")]
    return [p for p in parts if len(p) > 1] + [["spdx-license-identifier", name.lower()]]


def differences(words: list[str], sentences: list[list[str]], most_changed: float) -> list[str] | None:
    """Words that differ between the best matching of ``sentences`` and the stretch of ``words`` that it fits; None if none fits.

    A sentence fits if ``LEAST_FOUND`` of it stands in the stretch, at most the share ``most_changed``
    of the stretch differs, no telling word differs on either side, and no denial stands right before it.
    """
    best = None
    for other in sentences:
        match = SequenceMatcher(None, words, other, autojunk=False)
        core = match.find_longest_match()
        if not core.size:
            continue
        slack = len(other) // 4
        begin = max(core.a - core.b - slack, 0)
        match.set_seq1(words[begin : core.a - core.b + len(other) + slack])
        blocks = match.get_matching_blocks()[:-1]
        first, last = blocks[0].a, blocks[-1].a + blocks[-1].size
        if sum(b.size for b in blocks) < LEAST_FOUND * len(other) or DENIALS.intersection(words[max(begin + first - 2, 0) : begin + first]):
            continue
        kept_a = {b.a + i for b in blocks for i in range(b.size)}
        kept_b = {b.b + i for b in blocks for i in range(b.size)}
        added = [words[begin + i] for i in range(first, last) if i not in kept_a]
        lacking = [w for i, w in enumerate(other) if i not in kept_b and telling(w)]
        if lacking or any(map(telling, added)) or len(added) > most_changed * (last - first):
            continue
        best = added if best is None or len(added) < len(best) else best
    return best


def telling(word: str) -> bool:
    return word in TELLING or any(c.isdigit() for c in word)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", templates: dict[str, str] | None = None, most_changed: float = 0.3) -> DataFrame:
    """License notices in every whole text: one row for each sentence that repeats a license's wording.

    Returns the id column, ``license``, the ``sentence``, ``reduction`` (the share of its compressed size
    that the template saves) and ``changed`` (the words that differ).  The notice may be a part of its
    sentence; at most the share ``most_changed`` of its words differ, and none that tells licenses apart, such as a version.

    Null and empty texts give no rows; repeated rows and sentences each give their own.
    """
    known = TEMPLATES if templates is None else templates
    spelled = {name: f"SPDX-License-Identifier: {name}. {text}" for name, text in known.items()}
    sentences_of = {name: template_sentences(name, text) for name, text in known.items()}

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone = zstandard.ZstdCompressor(level=3)
        primed = {
            name: zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for name, text in spelled.items()
        }
        for batch in batches:
            rows = []
            for row, sentence in enumerate(batch["sentence"].to_pylist()):
                data = sentence.encode()
                size = len(alone.compress(data))
                ranked = sorted(((1 - len(c.compress(data)) / size, name) for name, c in primed.items()), key=lambda x: (-x[0], x[1]))
                words = plain_words(sentence)
                for reduction, name in ranked:
                    if reduction <= 0:
                        break
                    changed = differences(words, sentences_of[name], most_changed)
                    if changed is not None:
                        rows.append((row, name, reduction, changed))
                        break
            at = pa.array([r[0] for r in rows], pa.int64())
            columns = batch["id"].take(at), pa.array([r[1] for r in rows], pa.string()), batch["sentence"].take(at), pa.array([r[2] for r in rows], pa.float64()), pa.array([r[3] for r in rows], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(list(columns), names=["id", "license", "sentence", "reduction", "changed"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.col("text").rlike(CUE))
    sentences = texts.select("id", F.explode(F.filter(F.split("text", SENTENCE_END), lambda s: s.rlike(CUE))).alias("sentence"))
    return sentences.mapInArrow(match, f"id {texts.schema['id'].dataType.simpleString()}, license string, sentence string, reduction double, changed array<string>").withColumnRenamed("id", id_column)


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))

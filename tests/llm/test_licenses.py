"""License notices are found whatever surrounds them, and near misses are told apart."""

from aerolith.llm.licenses import TEMPLATES, run_license_scan, scan_licenses


def test_notices_and_near_misses(spark):
    """Made-up documents."""
    rows = [
        (1, "Some text.\nReleased under the MIT License."), (2, "x. This work is licensed under the GNU General Public License, version 2. y"),
        (3, "This work is licensed under the GNU General Public License, version 3."), (4, "Licensed under CC BY 4.0."), (5, "Licensed under CC BY-SA 4.0."),
        (6, "Copyright 1999 Somebody Else of Nowhere"), (7, "He lost his driving license last week."), (8, None), (9, ""),
        (10, "This project is licensed under the terms of the MIT License."), (11, "Licensed under the Apache License, Version 7.0."),
        (12, "Released under the MIT License. Released under the MIT License."), (None, "All rights reserved."),
    ]
    found = sorted((r.doc_id or 0, r.license) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(0, "all-rights-reserved"), (1, "MIT"), (2, "GPL-2.0"), (3, "GPL-3.0"), (4, "CC-BY-4.0"), (5, "CC-BY-SA-4.0"), (10, "MIT"), (12, "MIT"), (12, "MIT")]
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_notices_in_ordinary_wording(spark):
    """Made-up documents with notices inside sentences, wrapped headers, tags and denials; ids are texts."""
    gpl = (
        "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version."
    )
    isc = "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."
    rows = {
        "Copyright 2021 Jane Doe, released under the MIT License.": "MIT", "// SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0", gpl.format(2): "GPL-2.0", gpl.format(3): "GPL-3.0", isc: "ISC",
        "Our small parser, which began as a weekend toy in the spring of that year, is now licensed under the MIT License and lives on a public server": "MIT",
        "It is not released under the MIT License.": None, "Some rights reserved.": None, "SPDX-License-Identifier: Zlib": None,
        "The free software movement began long ago.": None, "License plates were made here, under the old roof.": None,
    }
    found = {r.url: r.license for r in scan_licenses(spark.createDataFrame([(t, t) for t in rows], "url string, text string"), "url").collect()}
    assert found == {t: name for t, name in rows.items() if name}


def test_every_template_finds_itself(spark):
    rows = [(i, text.split(". ")[0].rstrip(".") + ".") for i, text in enumerate(TEMPLATES.values())]
    found = {r.doc_id: r.license for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(enumerate(TEMPLATES))


def test_stored_documents(spark, sf001):
    """Every line that is a notice is found, and nothing else."""
    notices = {"Licensed under CC BY-NC 4.0.", "Released under the MIT License.", "All rights reserved.", "Licensed under the Apache License, Version 2.0.", "This work is licensed under the GNU General Public License, version 3."}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    expected = sorted((d.doc_id, line) for d in docs for line in (d.text or "").split("\n") if line in notices)
    assert sorted((r.doc_id, r.sentence) for r in run_license_scan(spark, sf001).collect()) == expected

"""Test license detection on full and partial notices. Copyright holders and years are fictional."""

from starledger.llm.licenses import scan_licenses
from tests.llm import corpus

BSD_GRANT = """\
 * Copyright (c) 2019 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above\n * copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """\
 * 3. Neither the name of the holder nor those of contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any\r\nperson obtaining a copy. "
)
MIT_NOTICE = (
    "The above notice and this permission notice shall be included in all copies. "
)
MIT_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU = """\
# This program is free software: you can redistribute it and/or modify it under the
# terms of the GNU {}General Public License as published by the Free Software
# Foundation, either version {} of the License, or (at your option) any later version.
"""

NOTICES = {
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ["all-rights-reserved"],
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + "A licence fee is due. "
    + BSD_BINARY_CLAUSE: ["all-rights-reserved"],
    MIT_GRANT + MIT_NOTICE + MIT_DISCLAIMER: ["MIT"],
    MIT_GRANT + MIT_DISCLAIMER: ["MIT-0"],
    MIT_GRANT: [],
    GNU.format("", 3): ["GPL-3.0"],
    GNU.format("", 2): ["GPL-2.0"],
    GNU.format("Lesser ", 2.1): ["LGPL-2.1"],
    GNU.format("Affero ", 3): ["AGPL-3.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "no full stop |\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "Released under the MIT Licence. Released under the MIT License.": ["MIT"],
    "Available under GPLv3.": ["GPL-3.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Shared under CC-BY-NC-SA 3.0": ["CC-BY-NC-SA-3.0"],
    "Licensed under a Creative Commons Attribution 4.0 International License.": [
        "CC-BY-4.0"
    ],
    "Available under the Creative Commons Attribution-ShareAlike License.": [
        "CC-BY-SA"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "© 2020 Example Ltd\nAll rights reserved.": ["all-rights-reserved"],
    "This is not licensed under the MIT License.": [],
    "These files are not subject to the MIT License.": [],
    "The MIT License is shorter than the GNU General Public License, version 3.": [],
    "Some words. " * 100_000 + "Licensed under CC0.": ["CC0-1.0"],
    "license " * 20_000: [],
} | dict.fromkeys(corpus.EDGE_CASE_TEXTS, [])


def test_detects_licenses_in_notices(spark):
    docs = corpus.create_documents_df(spark, [(None, text) for text in NOTICES] * 2)
    rows = scan_licenses(
        corpus.with_conflicting_columns(docs, "license", "licenses")
    ).collect()
    assert [row.licenses for row in rows] == [*NOTICES.values()] * 2
    corpus.assert_conflicting_columns_preserved(rows)
    assert scan_licenses(docs.limit(0)).collect() == []


def test_selects_most_restrictive_license_and_preserves_evidence_order(spark):
    mixed_text = "Code is under the MIT License. Ask for another license. Text is under CC BY-NC 4.0."
    docs = corpus.create_documents_df(spark, [(1, mixed_text), (2, None)])
    assert scan_licenses(docs).select(
        "license", "license_class", "sentence_ids"
    ).collect() == [
        (
            "CC-BY-NC-4.0",
            "non_commercial",
            ["grants_MIT", "unknown", "grants_CC-BY-NC-4.0"],
        ),
        (None, None, []),
    ]

"""Tests for licence detection on notices with known licences."""

import random

from brookmill.llm import queries
from brookmill.llm.licences import scan_licences
from brookmill.llm.sql import ONE_LINE_LICENCES
from tests.llm.support import random_text
from tests.support import assert_matches_sql, assert_rows, create_df, physical_plan

GRANT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
NAME = " * 3. Neither the name of Made-up Inc. nor others may be used to endorse or promote products.\n"
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GNU = """You can redistribute it under the terms of the GNU {}General Public License as published by the Free Software
Foundation; either version {} of the License, or (at your option) any later version."""

NOTICES = {
    None: ([], "none"),
    "": ([], "none"),
    "Er kam mit dem Apache. A simple example, version 2.": ([], "none"),
    f"Copyright (c) 2020. All rights reserved. {GRANT}{SOURCE}{BINARY}{NAME}": (
        ["BSD-3-Clause"],
        "permissive",
    ),
    GRANT + SOURCE + BINARY: (["BSD-2-Clause"], "permissive"),
    BINARY + SOURCE + GRANT: ([], "unknown"),
    MIT: (["MIT"], "permissive"),
    GNU.format("", 2)
    + " See the GNU General Public License for details.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    GNU.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "weak_copyleft"),
    GNU.format("Affero ", 3): (["AGPL-3.0-or-later"], "copyleft"),
    "Subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "RELEASED!! UNDER!! THE!! MIT!! LICENCE.!!": (["MIT"], "permissive"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "Code: MIT License. Text: CC BY-NC-SA 4.0.": (
        ["CC-BY-NC-SA-4.0", "MIT"],
        "restricted",
    ),
    "Creative Commons Attribution-ShareAlike 3.0 Unported": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0+)\nint x;": (
        ["Apache-2.0", "GPL-2.0+"],
        "copyleft",
    ),
    "SPDX-License-Identifier: Zlib": (["Zlib"], "unknown"),
    random_text(random.Random(1), 100_000)
    + "\nAll rights reserved.": (["All-Rights-Reserved"], "proprietary"),
}


def test_detects_known_licences_with_duplicate_rows_and_conflicting_column(spark):
    df = create_df(
        spark,
        [(i, text, 1) for i, text in enumerate(NOTICES)] * 2,
        "no int, text string, licences int",
    )
    expected = [
        (i, *classification) for i, classification in enumerate(NOTICES.values())
    ]
    assert_rows(
        scan_licences(df).select("no", "licences", "licence_category"), expected * 2
    )
    assert_rows(scan_licences(df.limit(0)), [])


def test_licence_sentences_preserve_document_order(spark):
    df = create_df(
        spark,
        [("Copyright 2020. Fine weather. Ask us for a license. All rights reserved.",)],
        "text string",
    )
    assert_rows(
        scan_licences(df).select("licence_sentences"),
        [(["Copyright", "Unknown", "AllRights"],)],
    )


def test_document_licences_query_on_sample_data(spark, sample_dir):
    result_df = queries.document_licences(spark, sample_dir)
    assert_matches_sql(
        result_df.selectExpr("doc_id", "explode(licences) AS licence"),
        ONE_LINE_LICENCES,
        sample_dir,
    )
    assert "Python" not in physical_plan(result_df) and "Exchange" not in physical_plan(
        result_df
    )

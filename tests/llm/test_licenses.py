import textwrap

import pytest

from tallyboard.llm.license_rules import SENTENCE_PATTERNS, LicenseRule
from tallyboard.llm.licenses import scan_licenses
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    get_executed_plan,
    collect_records,
    with_conflicting_columns,
)

# The copyright holders in these notices are fictional.
MIT = """Copyright (c) 2020 J. Doe. Permission is hereby granted, free of charge, to any person obtaining a copy of this
software, to deal in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD_GRANT = """Copyright 1999 Example, Inc. All rights reserved. Redistribution and use in source and binary forms,
with or without modification, are permitted provided that the following conditions are met:\n"""
SOURCE = "1. Redistributions of source code must retain the above copyright notice.\n"
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NON_ENDORSEMENT_CLAUSE = """3. Neither the name of Example, Inc. nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any
later version. You should have received a copy of the GNU General Public License along with this program."""

CASES = {
    MIT: (["MIT"], "permissive"),
    textwrap.indent(textwrap.fill(MIT.upper(), 30), " * "): (["MIT"], "permissive"),
    BSD_GRANT
    + SOURCE
    + BSD_BINARY_CLAUSE
    + BSD_NON_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT + SOURCE + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY_CLAUSE + SOURCE: (["LicenseRef-incomplete"], "unknown"),
    BSD_GRANT
    + SOURCE
    + "You must also pay us. "
    + BSD_BINARY_CLAUSE: (["LicenseRef-incomplete"], "unknown"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "Words\nThis work is licensed under the GNU General Public License, version 3.\nX": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Released under the GNU Lesser General Public Licence v2.1": (
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "Licensed under CC BY-NC 4.0. Text. Released under the MIT License.": (
        ["CC-BY-NC-4.0", "MIT"],
        "noncommercial",
    ),
    "A Creative Commons Attribution-ShareAlike 3.0 licence applies": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Photo: CC-BY-NC-ND": (["CC-BY-NC-ND"], "noncommercial"),
    "All rights reserved. All rights reserved.": (
        ["LicenseRef-all-rights-reserved"],
        "proprietary",
    ),
    "All rights reserved.\nReleased under the MIT License.": (
        ["LicenseRef-all-rights-reserved", "MIT"],
        "proprietary",
    ),
    "This work is in the public domain.": (
        ["LicenseRef-public-domain"],
        "public_domain",
    ),
    "Some words. " * 30_000
    + "Released under the MIT License.": (["MIT"], "permissive"),
    "Released under GPLv3.": (["GPL-3.0-only"], "copyleft"),
    "This program is distributed under the GNU GPL version 2.": (
        ["GPL-2.0-only"],
        "copyleft",
    ),
    "Published under AGPL-3.0.": (["AGPL-3.0-only"], "copyleft"),
    "Distributed under Apache 2.0.": (["Apache-2.0"], "permissive"),
    "Available under MPL 2.0.": (["MPL-2.0"], "copyleft"),
    "Released under MIT.": (["MIT"], "permissive"),
    "Released under BSD 3-Clause.": (["BSD-3-Clause"], "permissive"),
    "Copyright 2020 Doe. All rights reserved. Released\n * under GPLv2 or later.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Released under the GPL, version 2. Needs Python 3 or later.": (
        ["GPL-2.0-only"],
        "copyleft",
    ),
    "Released under GPLv2. Version 2 or later.": (["GPL-2.0-or-later"], "copyleft"),
    "SPDX-License-Identifier: LGPL-2.1-or-later": (["LGPL-2.1-or-later"], "copyleft"),
    "This is not licensed under the MIT License.": ([], None),
    "They lost their driving licence. Sie kam mit dem Bus vom MIT.": ([], None),
    "rights " * 30_000: ([], None),
    "": ([], None),
    None: ([], None),
}

GRANT_VERBS = (
    "licensed",
    "released",
    "distributed",
    "published",
    "available",
    "provided",
)
GRANT_PHRASES = (
    *(f"{verb} under" for verb in GRANT_VERBS),
    "governed by",
    "subject to",
    "licence",
)
SHORT_NAMES = (
    "mit",
    "apache 2",
    "bsd 3 clause",
    "bsd 2 clause",
    "isc license",
    "mpl 2",
    "cc0",
)
GNU_NAMES = ("agpl3", "lgpl3", "lgpl2 1", "gpl3", "gpl2")
MINIMAL_LICENSE_PHRASES = (
    "copyright 2020",
    "all rights reserved",
    "permission is hereby granted free of charge to any person obtaining a copy",
    "the above copyright notice and this permission notice shall be included in all copies",
    "permission to use copy modify and distribute this software for any purpose with or without",
    "redistribution and use in source and binary forms with or without modification are permitted",
    "redistributions of source code must retain",
    "redistributions in binary form must reproduce",
    "be used to endorse or promote products derived from this software",
    "provided as is",
    "distributed on an as is basis",
    "without any warranty",
    "in no event shall we be liable",
    "you may obtain a copy of",
    "you should have received a copy of",
    "see the license for",
    "free and unencumbered software released into the public domain",
    "is in the public domain",
    "mit license",
    "apache license version 2 0",
    "modify it under the terms of the gnu general public license 2",
    "cc0 1 0",
    "creative commons attribution",
    "at your option any later version",
    "2 or later",
    "gpl2 or later",
    *(
        f"{grant} {name}"
        for grant in GRANT_PHRASES
        for name in (*SHORT_NAMES, *GNU_NAMES)
    ),
    *(
        f"cc by{variant}{version}"
        for variant in ("", " sa", " nd", " nc", " nc sa", " nc nd")
        for version in ("", " 3 0", " 4 0")
    ),
)


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(CASES), (0, MIT)]), "terms"
    ).repartition(2)
    return collect_records(scan_licenses(docs_df))


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_from_sentence_sequences(scanned, number):
    row = next(row for row in scanned if row["doc_id"] == number)
    assert (row["licenses"], row["terms"]) == CASES[row["text"]], row["sentence_ids"]


def test_scan_preserves_columns_and_lists_matched_sentence_ids(scanned):
    assert_columns_preserved(scanned)
    sentence_ids = [row["sentence_ids"] for row in scanned if row["doc_id"] == 0]
    assert sentence_ids == [["copyright", "mit_grant", "mit_notice", "as_is"]] * 2


def test_supports_custom_sentence_patterns_and_rules(spark):
    docs_df = create_documents_df(
        spark, [(1, "Staff only. Tell NO one!"), (2, "Tell no one. Staff only.")]
    )
    sentence_patterns = {"audience": "staff only", "secrecy": "tell no one"}
    rules = [LicenseRule("House", "proprietary", "audience secrecy")]
    result_df = scan_licenses(
        docs_df, sentences=sentence_patterns, rules=rules, keywords=["staff", "tell"]
    )
    assert [row["licenses"] for row in collect_records(result_df)] == [["House"], []]


def test_keyword_prefilter_does_not_change_results_for_minimal_phrases(spark):
    phrase_variants = [
        text.replace(" ", separator)
        for text in MINIMAL_LICENSE_PHRASES
        for separator in (" ", "\r\n * ", "_", "\N{NO-BREAK SPACE}")
    ]
    docs_df = create_documents_df(
        spark, list(enumerate([*phrase_variants, *map(str.upper, phrase_variants)]))
    )
    unfiltered_rows = collect_records(scan_licenses(docs_df, keywords=["."]))
    assert {
        sentence_id for row in unfiltered_rows for sentence_id in row["sentence_ids"]
    } == set(SENTENCE_PATTERNS)
    assert collect_records(scan_licenses(docs_df)) == unfiltered_rows


def test_custom_sentence_patterns_do_not_require_keywords(spark):
    docs_df = create_documents_df(spark, [(1, "Hello. Staff only.")])
    rules = [LicenseRule("House", "proprietary", "audience")]
    (row,) = collect_records(
        scan_licenses(docs_df, sentences={"audience": "staff only"}, rules=rules)
    )
    assert (row["licenses"], row["sentence_ids"]) == (["House"], ["audience"])


def test_ignores_grant_phrases_in_non_legal_text(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "Prices are subject to change."), (2, "Use is subject to our licence.")],
    )
    assert [row["sentence_ids"] for row in collect_records(scan_licenses(docs_df))] == [
        [],
        ["unrecognised"],
    ]


def test_scan_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    result_df = scan_licenses(spark.range(0).selectExpr("string(id) AS text"))
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)
    assert result_df.count() == 0

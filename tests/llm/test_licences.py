import re

from aerogrid.llm import queries
from aerogrid.llm.licence_rules import RULES, SENTENCES
from aerogrid.llm.licences import scan_licences
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import generate_words, create_dataframe, with_conflicting_columns

# The copyright holders in these notices are fictitious.
BSD = """/* Copyright (c) 2020, Pollen Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither name may be used to endorse or promote products derived from
 *    this software without specific prior written permission.
"""
BSD_DISCLAIMER = (
    ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS", WITHOUT WARRANTY. '
)
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in copies. "
GPL = """# You can redistribute it and/or modify it under the terms of the GNU General Public
# License as published by the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

EXPECTED_LICENCES_BY_NOTICE = {
    BSD + BSD_ENDORSEMENT_CLAUSE + BSD_DISCLAIMER: ["BSD-3-Clause"],
    BSD + BSD_DISCLAIMER: ["BSD-2-Clause"],
    "Copyright 2024 A. Birch\n\n" + MIT_GRANT + MIT_NOTICE + BSD_DISCLAIMER: ["MIT"],
    MIT_GRANT + BSD_DISCLAIMER: ["MIT-0"],
    MIT_NOTICE + MIT_GRANT: [],
    GPL: ["GPL-2.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed under the GNU Lesser General Public Licence v2.1": ["LGPL-2.1-only"],
    "// SPDX-License-Identifier: AGPL-3.0-or-later\nint x;": ["AGPL-3.0-or-later"],
    "Copyright 2021 Alder. All rights reserved.\nLicensed under the Apache License, Version 2.0": [
        "Apache-2.0"
    ],
    "It is subject to the terms of the Mozilla Public License, v. 2.0. If not": [
        "MPL-2.0"
    ],
    "menu | home\nReleased under the MIT License.\nmore": ["MIT"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence": [
        "CC-BY-SA-3.0"
    ],
    "LICENSED UNDER CC-BY-NC-ND": ["CC-BY-NC-ND"],
    "All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
    "This is not licensed under the MIT License.": [],
    "MIT studied the Apache server. Versions 2.0 and 3.0 were released.": [],
}


def test_rules_use_known_sentences():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } == set(SENTENCES)


def test_classifies_notices_by_sentence_content_and_order(spark):
    result_df = scan_licences(
        create_dataframe(spark, list(enumerate(EXPECTED_LICENCES_BY_NOTICE)))
    )
    assert collect_sorted_rows(result_df, "doc_id", "licences") == list(
        enumerate(EXPECTED_LICENCES_BY_NOTICE.values())
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))


def test_handles_edge_case_rows(spark):
    mit = "Released under the MIT License. "
    isc = "Released under the ISC licence. "
    long_text = " ".join(generate_words(1, 200_000))
    expected_mit_isc = ("MIT", "permissive", ["ISC", "MIT"], ["mit_name", "isc_name"])
    cases = [
        (1, None, None, None, [], []),
        (2, "", None, None, [], []),
        (3, "You need a licence to fish here.", None, None, [], ["unknown"]),
        (None, mit + isc, *expected_mit_isc),
        (4, mit + isc, *expected_mit_isc),
        (4, mit + isc, *expected_mit_isc),
        (
            5,
            f"{mit * 500}{long_text}. Licensed under CC BY-ND.",
            "CC-BY-ND",
            "no_derivatives",
            ["CC-BY-ND", "MIT"],
            ["mit_name"] * 500 + ["cc_by", "cc_nd"],
        ),
    ]
    result_df = scan_licences(
        with_conflicting_columns(create_dataframe(spark, [case[:2] for case in cases]))
    )
    assert_same_rows(result_df, [(case[0], *case[2:]) for case in cases])
    assert scan_licences(create_dataframe(spark, [])).collect() == []


def test_sample_corpus_licences_match_documents_with_notices(spark, sample_dir):
    notice_pattern = re.compile("licensed under|released under|all rights reserved")
    rows = collect_sorted_rows(queries.read(spark, sample_dir), "doc_id", "text")
    expected_ids = [
        (doc_id,) for doc_id, text in rows if notice_pattern.search(text.lower())
    ]
    licensed_df = queries.document_licences(spark, sample_dir).filter(
        "licence IS NOT NULL"
    )
    assert collect_sorted_rows(licensed_df, "doc_id") == expected_ids != []

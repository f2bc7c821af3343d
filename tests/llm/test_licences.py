"""Tests for licence scanning, using synthetic file headers with key clauses of public licences."""

from random import Random

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    uses_python_worker,
)
from tillwatch.llm.licences import (
    NEUTRAL_SENTENCES,
    RULES,
    SENTENCE_PATTERNS,
    scan_licences,
)

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy.\n\n"
)
MIT_NOTICE = (
    "The above notice and this permission notice shall be included in all copies. "
)
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
COPYRIGHT_NOTICE = "Copyright (c) 2020 Nobody. All rights\nreserved.\n"

CASES = {
    COPYRIGHT_NOTICE
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ([], "unknown"),
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    COPYRIGHT_NOTICE: (["All-Rights-Reserved"], "proprietary"),
    "# SPDX-License-Identifier: LGPL-2.1-or-later": (["LGPL-2.1"], "copyleft"),
    "Subject to the terms of the Mozilla Public Licence, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "the GNU General Public License as published by\n// the Free Software Foundation; either "
    "version 2 of the License": (["GPL-2.0"], "copyleft"),
    "Released under GPLv3 or the GNU Affero General Public License v3.0": (
        ["AGPL-3.0", "GPL-3.0"],
        "copyleft",
    ),
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0. MIT License. MIT License.": (
        ["MIT", "CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "This is not licensed under the MIT License. It is CC0.": (
        ["CC0-1.0"],
        "public_domain",
    ),
    "All rights reserved. Do not copy. We do not use the MIT License.": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    "version 2 of the GNU General Public License. All rights reserved.": (
        ["GPL-2.0"],
        "copyleft",
    ),
    MIT_GRANT + COPYRIGHT_NOTICE + MIT_NOTICE: (["MIT"], "permissive"),
    "not licensed under the MIT License but under the GPL version 3": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "It isn't released under the MIT License or the GPLv2.": ([], "unknown"),
    "The MIT License is short. Many firms like the Apache License 2.0.": (
        [],
        "unknown",
    ),
    "SPDX-License-Identifier: Unlicense": (["Unlicense"], "public_domain"),
    "Er kam mit. She lost a driving licence.": ([], "unknown"),
    "Filler words. " * 50_000
    + "Licensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "license" + " -" * 100_000: ([], "unknown"),
}


def test_rules_identify_licences_by_sentence_order(spark):
    scanned_df = scan_licences(
        documents(spark, [*CASES, *EDGE_CASE_TEXTS], "licences", "record")
    )
    actual = collect_by_id(
        scanned_df, "licences", "licence_category", "licence_sentences", "record"
    )
    assert [row[:2] for row in actual] == [
        *CASES.values(),
        *[([], "none")] * len(EDGE_CASE_TEXTS),
    ]
    assert actual[3][2:] == (["mit_grant", "mit_notice", "as_is"], "kept")
    assert not uses_python_worker(scanned_df)


def test_scan_matches_reference_on_random_sentence_sequences(spark):
    sentence_texts = {
        **{
            "bsd_grant": BSD_GRANT,
            "bsd_source": BSD_SOURCE_CLAUSE,
            "bsd_binary": BSD_BINARY_CLAUSE,
            "as_is": WARRANTY_DISCLAIMER,
        },
        **{
            "bsd_endorsement": BSD_ENDORSEMENT_CLAUSE,
            "mit_grant": MIT_GRANT,
            "mit_notice": MIT_NOTICE,
        },
        **{"copyright": "Copyright 2020 Nobody.", "reserved": "All rights reserved."},
        **{
            "unknown": "Read the licence.",
            "names_GPL-3.0": "Licensed under the GPLv3.",
        },
    }
    rng = Random(3)

    def generate_sequence():
        rules = rng.choices(RULES[1:5], k=rng.randrange(3))
        names = [
            name for rule in rules for name in rule.sentences if rng.random() < 0.9
        ]
        for extra in rng.choices(
            [*sentence_texts, *["copyright"] * 9], k=rng.randrange(9)
        ):
            names.insert(rng.randint(0, len(names)), extra)
        return names

    def find_match_end(names, pos, rule_sentences):
        for i, name in enumerate(rule_sentences):
            for _ in range(3 if i else 0):
                pos += pos < len(names) and names[pos] in NEUTRAL_SENTENCES
            if names[pos : pos + 1] != [name]:
                return None
            pos += 1
        return pos

    def match_licences(names):
        matched = []
        for rule in RULES:
            for start in range(
                len(names) * (rule.category != "proprietary" or not matched)
            ):
                if end := find_match_end(names, start, rule.sentences):
                    names[start:end] = [None] * (end - start)
                    matched.append(rule.licence)
        return list(dict.fromkeys(matched))

    sequences = [generate_sequence() for _ in range(400)]
    scanned_df = scan_licences(
        documents(
            spark, ("\n\n".join(map(sentence_texts.get, seq)) for seq in sequences)
        )
    )
    assert collect_by_id(scanned_df, "licence_sentences", "licences") == [
        (seq, match_licences(seq[:])) for seq in sequences
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).collect() == []


def test_rules_use_only_known_sentences():
    assert {
        sentence for rule in RULES for sentence in rule.sentences
    } <= SENTENCE_PATTERNS.keys()

"""Tests for license detection, using real license wording with fictional copyright holders."""

import random
import re

import pytest

from sheetmill.llm import license_rules as known
from sheetmill.llm import licenses
from sheetmill.llm.corpus import read_corpus_table
from sheetmill.llm.licenses import scan_licenses
from tests.llm.support import make_corpus_df, random_text
from tests.support import collect_sorted_rows

MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software, to deal in the Software without restriction, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
    "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM.",
]
BSD = [
    "Copyright (c) 2020 Example Inc. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of Example Inc. nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".',
]
GPL_HEADER = """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.
# See the GNU General Public License for more details.
#
# You should have received a copy of the GNU General Public License
# along with this program. If not, see <https://www.gnu.org/licenses/>.
"""
APACHE_HEADER = """
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at

 *     http://www.apache.org/licenses/LICENSE-2.0
"""
CASES = {
    "full text": (" ".join(MIT), ["MIT"], "permissive", 0),
    "a clause less": (" ".join(MIT[:1] + MIT[2:]), ["MIT-0"], "permissive", 0),
    "a clause more": (
        " ".join([*MIT[:2], "The Software shall be used on Mondays.", *MIT[2:]]),
        [],
        "unknown",
        5,
    ),
    "clauses out of order": (" ".join(reversed(MIT)), [], "unknown", 4),
    "three clauses": ("\n// ".join(BSD), ["BSD-3-Clause"], "permissive", 0),
    "two clauses": ("\n".join(BSD[:4] + BSD[5:]), ["BSD-2-Clause"], "permissive", 0),
    "wrapped header": (GPL_HEADER, ["GPL-3.0-or-later"], "copyleft", 0),
    "header with a link": (APACHE_HEADER, ["Apache-2.0"], "permissive", 0),
    "abbreviated version": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
        0,
    ),
    "header that reserves rights": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1. You may "
        "obtain a copy of the License at example.org. Software distributed under the License is "
        'distributed on an "AS IS" basis. See the License for the specific language governing '
        "rights and limitations under the License. Copyright Example Inc. All Rights Reserved.",
        ["MPL-1.1"],
        "copyleft",
        0,
    ),
    "tag": (
        "// SPDX-License-Identifier: LGPL-2.1-or-later",
        ["LGPL-2.1-or-later"],
        "copyleft",
        0,
    ),
    "short name": ("Licenced under GPLv2.", ["GPL-2.0-only"], "copyleft", 0),
    "two licences": (
        "Released under the MIT License. Photos are licensed under CC BY-NC 4.0",
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
        0,
    ),
    "long name": (
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 licence.",
        ["CC-BY-SA-3.0"],
        "copyleft",
        0,
    ),
    "at the very end": (
        random_text(random.Random(12), 200_000) + "\nAll rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
        0,
    ),
    "said many times": (
        "Released under the ISC license. " * 3000,
        ["ISC"],
        "permissive",
        0,
    ),
    "denied": ("This is not licensed under the MIT License.", [], "unknown", 1),
    "denied in short": (
        "This work isn't licensed under the MIT License.",
        [],
        "unknown",
        1,
    ),
    "ninety holders": (
        "\n".join(BSD[:1] * 89 + BSD),
        ["BSD-3-Clause"],
        "permissive",
        0,
    ),
    "holders alone": (
        "\n".join(BSD[:1] * 5000),
        ["All-Rights-Reserved"],
        "proprietary",
        0,
    ),
    "both of two": (
        "# SPDX-License-Identifier: MIT AND GPL-3.0-only\nimport os",
        ["MIT", "GPL-3.0-only"],
        "copyleft",
        0,
    ),
    "either of two": (
        "Licensed under the GPL or the MIT license.",
        ["GPL", "MIT"],
        "permissive",
        0,
    ),
    "qualified": (
        "Licensed under the MIT License for non-commercial use only.",
        ["MIT"],
        "unknown",
        1,
    ),
    "words left over": (
        "Licensed under the MIT License to my friends.",
        ["MIT"],
        "unknown",
        1,
    ),
    "a clause behind": (
        " ".join([*MIT, "The Software may not be used commercially."]),
        ["MIT"],
        "unknown",
        1,
    ),
    "a title and a pointer": (
        "MIT License\n\nReleased under the MIT License (see COPYING).",
        ["MIT"],
        "permissive",
        1,
    ),
    "dedication": (
        "This work is dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
        0,
    ),
    "no notice": (
        "Under a tree at MIT. Hats are available under mittens.",
        [],
        "none",
        0,
    ),
    "empty": ("", [], "none", 0),
    "null": (None, [], "none", 0),
}


@pytest.fixture(scope="module")
def scanned(spark) -> dict:
    docs_df = make_corpus_df(spark, enumerate(text for text, *_ in CASES.values()))
    return dict(zip(CASES, sorted(scan_licenses(docs_df).collect())))


@pytest.mark.parametrize("case", CASES)
def test_detects_license_notices(scanned, case):
    row = scanned[case]
    assert (row.licenses, row.category, row.n_unexplained) == CASES[case][1:]


def test_returns_sentence_labels_as_evidence(scanned):
    expected = ["mit-permission", "mit-notice", "unknown", "as-is", "no-liability"]
    assert scanned["a clause more"].sentences == expected


def test_scans_each_row_independently(spark):
    docs_df = make_corpus_df(spark, [(None, "All rights reserved.")] * 2)
    assert (
        collect_sorted_rows(scan_licenses(docs_df), "doc_id", "category")
        == [(None, "proprietary")] * 2
    )
    assert scan_licenses(make_corpus_df(spark, [])).isEmpty()


def build_whole_word_regex(patterns) -> str:
    return f"(?<![^ ])(?:{'|'.join(patterns)})(?![^ ])"


def reference_identify_licenses(sentence: str) -> list[str]:
    normalized = " ".join(re.findall(r"(?:[a-z0-9+]|(?<=[0-9])\.(?=[0-9]))+", sentence))
    normalized = normalized.replace("licenc", "licens")
    if re.search(known.GRANT_PATTERN, normalized):
        for conjunction, operators in ((" and or| or", " | & "), (" and", " & ")):
            name = build_whole_word_regex(known.LICENSE_NAME_PATTERNS.values())
            normalized = re.sub(
                f"(?:{conjunction}) (?:under )?(?:the )?(?={name})",
                operators,
                normalized,
            )
    labels, unmatched, remaining = [], [], normalized
    while remaining:
        for name, pattern in [*known.SENTENCE_PATTERNS.items(), (None, "[^ ]+")]:
            if match := re.match(build_whole_word_regex([pattern]), remaining):
                labels += [name] if name else []
                unmatched.append("#" if name else match[0])
                remaining = remaining[match.end() + 1 :]
                break
    unmatched = re.sub(
        build_whole_word_regex(known.BOILERPLATE_PHRASES), "", " ".join(unmatched)
    )
    has_qualifier = re.search(build_whole_word_regex(known.QUALIFIERS), unmatched)
    if not labels:
        has_legal_terms = re.search(licenses.LEGAL_TERMS_PATTERN, normalized)
        return ["unknown" if has_qualifier else "mention"] if has_legal_terms else []
    tail = re.sub(
        build_whole_word_regex(known.NEUTRAL_WORDS), "", unmatched.rpartition("#")[2]
    ).strip()
    has_trailing_text = (
        labels[-1].startswith("under-")
        and tail
        and not re.match(build_whole_word_regex(known.REFERENCE_PHRASES), tail)
    )
    return [*labels, "unknown"] if has_qualifier or has_trailing_text else labels


def find_match_end(rule: known.Rule, labels: list, pos: int) -> int | None:
    while labels[pos] in known.OPENING_CLAUSES and not rule.sentences.startswith(
        labels[pos]
    ):
        pos += 1
    for step in rule.sentences.split():
        start = pos
        while labels[pos] == step.rstrip("?+") and (pos == start or step.endswith("+")):
            pos += 1
        if pos == start and not step.endswith("?"):
            return None
    while labels[pos] in known.CLOSING_CLAUSES:
        pos += 1
    return pos + (labels[pos] == "or")


def scanned_plainly(text: str | None) -> tuple:
    normalized = re.sub(licenses.SPDX_TAG_PATTERN, r"\g<0>\n", (text or "").lower())
    sentences = re.split(licenses.SENTENCE_END_PATTERN, normalized, flags=re.ASCII)
    candidates = [
        sentence
        for sentence in sentences
        if any(keyword in sentence for keyword in licenses.LICENSE_KEYWORDS)
    ]
    labels = [
        *(
            label
            for sentence in candidates
            for label in reference_identify_licenses(sentence)
        ),
        None,
    ]
    license_ids, or_groups, n_unexplained, has_qualifier, pos = [], [], 0, False, 0
    while labels[pos]:
        matches = (
            (rule, end)
            for rule in known.RULES
            if (end := find_match_end(rule, labels, pos))
        )
        rule, end = next(matches, (None, pos + 1))
        if rule:
            license_ids.append(rule.license)
            or_groups += [] if labels[pos - 1] == "or" else [[]]
            or_groups[-1].append(known.CATEGORIES.index(rule.category))
            has_qualifier |= "unknown" in (labels[pos - 1], labels[end])
        n_unexplained, pos = n_unexplained + (not rule), end
    category = known.CATEGORIES[max(map(min, or_groups))] if license_ids else "none"
    is_unrestricted = category not in ("restricted", "proprietary")
    if (has_qualifier and is_unrestricted) or (n_unexplained and not license_ids):
        category = "unknown"
    return list(dict.fromkeys(license_ids)), category, labels[:-1], n_unexplained


def test_scan_matches_reference_on_sample_documents_and_mixed_notices(
    spark, sample_dir
):
    rng = random.Random(16)
    notices = [
        *MIT,
        *BSD,
        *(text for text, *_ in CASES.values() if text and len(text) < 2000),
    ]
    texts = [
        text
        for (text,) in collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "text"
        )
    ]
    texts += [rng.choice(" \n").join(rng.choices(notices, k=3)) for _ in range(300)]
    actual = sorted(scan_licenses(make_corpus_df(spark, enumerate(texts))).collect())
    assert [row[1:] for row in actual] == list(map(scanned_plainly, texts))

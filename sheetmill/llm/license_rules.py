"""Sentence patterns for license detection, and rules that map sentence sequences to licenses.

Patterns are matched against normalized sentences: lowercased, with "licence" rewritten to "license"
and punctuation other than plus signs and decimal points collapsed to a single space. Their wording
comes from the official license texts and recommended notices. Licenses are named by their SPDX
identifiers where available.
"""

import re
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class Rule(NamedTuple):
    """A rule that maps a sequence of sentence identifiers to a license and its category.

    ``sentences`` is space-separated. Suffix an identifier with ``?`` (optional) or ``+`` (repeated).
    """

    license: str
    category: str
    sentences: str


# The distinctive phrase in each sentence of a full license text or standard header.
_CLAUSES = {
    "rights-reserved": "all rights reserved",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice.{0,40} shall be included",
    "isc-permission": "distribute this software for any purpose.{0,30} is hereby granted provided",
    "0bsd-permission": "distribute this software for any purpose.{0,30} is hereby granted$",
    "bsd-permission": "redistribution and use in source and binary forms.{0,40} are permitted",
    "bsd-source": "redistributions? of source code must retain the",
    "bsd-binary": "redistributions? in binary form must reproduce the",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-altered": "altered source versions must be plainly marked as such.{0,60} software",
    "unlicense-release": "free and unencumbered software released into the public domain",
    "dedication": "(?:dedicated to|(?:released|placed) in(?:to)?) the public domain",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "software distributed under the license is distributed on an as is basis",
    "apache-see": "see the license for the specific language governing (?:permissions|rights)",
    "gnu-no-warranty": "distributed in the hope that it will be useful but without any warranty",
    "gnu-see": "see the gnu.{0,10} general public license for more details",
    "gnu-copy": "you should have received a copy of the gnu.{0,10} general public license",
    "link": r"https? (?:\w+ ){1,4}licenses",
    "as-is": "software is provided.{0,80} as is",
    "no-liability": "in no event (?:shall|will).{0,80} liable",
}

_GNU_LICENSES = {
    "GPL": ("general public license", "2.0", "3.0"),
    "LGPL": ("(?:lesser|library) general public license", "2.0", "2.1", "3.0"),
    "AGPL": ("affero general public license", "3.0"),
}
_CC_TERM_PATTERNS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_CATEGORIES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# The grant phrase that precedes a license name, such as "licensed under". In a list of licenses,
# "&" is a placeholder for this phrase before each subsequent name, and "|" marks an "or".
GRANT_PATTERN = (
    "(?:(?:licensed|released|distributed|published|provided|available|modify it|to you) under"
    "|(?:is|are) subject to|governed by|spdx license identifier|&)"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)


def _build_version_pattern(version: str) -> str:
    version_regex = re.escape(version).replace(r"\.0", r"(?:\.0)?")
    return rf"(?: either)? ?(?:version |v ?)?{version_regex}(?![.0-9])"


def _list_named_licenses() -> list[tuple[str, str, str]]:
    """Return ``(license, category, name pattern)`` tuples, with more specific names first."""
    licenses = [
        ("MIT-0", "permissive", "mit (?:0|no attribution)"),
        ("MIT", "permissive", "mit"),
        ("ISC", "permissive", "isc"),
        ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
        ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
        ("BSD", "permissive", "bsd"),
        (
            "Apache-2.0",
            "permissive",
            f"apache(?: license)?{_build_version_pattern('2.0')}",
        ),
        (
            "BSL-1.0",
            "permissive",
            f"(?:boost software license|bsl){_build_version_pattern('1.0')}",
        ),
        (
            "MPL-1.1",
            "copyleft",
            f"(?:mozilla public license|mpl){_build_version_pattern('1.1')}",
        ),
        (
            "MPL-2.0",
            "copyleft",
            f"(?:mozilla public license|mpl){_build_version_pattern('2.0')}",
        ),
        (
            "EPL-2.0",
            "copyleft",
            f"(?:eclipse public license|epl){_build_version_pattern('2.0')}",
        ),
        ("CC0-1.0", "public_domain", "(?:creative commons )?cc0"),
        ("Unlicense", "public_domain", "unlicense"),
    ]
    publisher_pattern = "(?: as published by the free software foundation)?"
    or_later_pattern = (
        r"(?: of the license)?(?:\+| or(?: at your option)?(?: any)? later)"
    )
    for short_name, (full_name, *versions) in _GNU_LICENSES.items():
        name_pattern = (
            f"(?:gnu )?(?:{full_name}|{short_name.lower()}){publisher_pattern}"
        )
        for version in versions:
            versioned_pattern = name_pattern + _build_version_pattern(version)
            licenses.append(
                (
                    f"{short_name}-{version}-or-later",
                    "copyleft",
                    versioned_pattern + or_later_pattern,
                )
            )
            licenses.append(
                (
                    f"{short_name}-{version}-only",
                    "copyleft",
                    versioned_pattern + "(?: only)?",
                )
            )
        licenses.append((short_name, "copyleft", name_pattern))
    for variant, category in _CC_CATEGORIES.items():
        name_pattern = " ".join(
            ["(?:cc|creative commons)", *map(_CC_TERM_PATTERNS.get, variant.split("-"))]
        )
        licenses += [
            (
                f"CC-{variant}-{version}",
                category,
                name_pattern + _build_version_pattern(version),
            )
            for version in _CC_VERSIONS
        ]
        licenses.append((f"CC-{variant}", category, name_pattern))
    return licenses


LICENSE_NAME_PATTERNS = {name: pattern for name, _, pattern in _list_named_licenses()}

# If several patterns match at the same position, the first takes precedence.
SENTENCE_PATTERNS = {
    "denial": f"(?:not|never|no longer|(?:is|are|was|were)n t) {GRANT_PATTERN}",
    "or": r"\|",
    **_CLAUSES,
    **{
        f"under-{name}": f"{GRANT_PATTERN} {pattern}"
        for name, pattern in LICENSE_NAME_PATTERNS.items()
    },
}

# Words that restrict what a sentence grants.
QUALIFIERS = (
    "no",
    "not",
    "cannot",
    r"\w+n t",
    "never",
    "only",
    "solely",
    "exclusively",
    "except",
    "unless",
    "until",
    "but",
    "must",
    "shall",
    "provided that",
    "subject to",
    r"restrict\w*",
    r"prohibit\w*",
    r"forbid\w*",
    r"(?:non)?commercial\w*",
)
# Standard license wording that contains a qualifier but is not covered by the clause patterns.
BOILERPLATE_PHRASES = (
    "without restriction",
    "but not limited to",
    "subject to the following (?:conditions|restrictions)",
    "provided that the following conditions are met",
    "the name of the author may not",
    "must display the following acknowledge?ment",
    "including commercial applications",
    "you must not claim that you wrote",
    "unless required by applicable law",
    "you may not use this file except in compliance with the license",
    "if not (?:see|write)",
    "comes with absolutely no warranty",
    "if it is not possible or desirable",
)
# A license name may be followed by neutral words, then by a reference or attribution in free text.
NEUTRAL_WORDS = (
    "the",
    "licenses?",
    "version",
    "international",
    "unported",
    "universal",
    "[0-9.]+",
)
REFERENCE_PHRASES = (
    "see",
    "by",
    "copyright",
    "https?",
    "as published",
    "(?:that|which) can be found",
)

_BSD_CLAUSES = "bsd-permission bsd-source bsd-binary"
_APACHE_CLAUSES = "apache-copy apache-as-is apache-see"
# If several rules match at the same position, the first takes precedence.
RULES = (
    Rule(
        "BSD-4-Clause", "permissive", f"{_BSD_CLAUSES} bsd-advertising bsd-endorsement"
    ),
    Rule("BSD-3-Clause", "permissive", f"{_BSD_CLAUSES} bsd-endorsement as-is"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD_CLAUSES} as-is"),
    Rule("MIT", "permissive", "mit-permission mit-notice as-is"),
    Rule("MIT-0", "permissive", "mit-permission as-is"),
    Rule("ISC", "permissive", "isc-permission as-is?"),
    Rule("0BSD", "permissive", "0bsd-permission as-is?"),
    Rule(
        "Zlib",
        "permissive",
        "as-is? no-liability? zlib-permission zlib-origin zlib-altered",
    ),
    Rule("Unlicense", "public_domain", "unlicense-release"),
    Rule("Public-Domain", "public_domain", "dedication"),
    Rule("MPL-1.1", "copyleft", f"under-MPL-1.1 {_APACHE_CLAUSES} rights-reserved"),
    *(
        Rule(name, category, f"under-{name}")
        for name, category, _ in _list_named_licenses()
    ),
    Rule("All-Rights-Reserved", "proprietary", "rights-reserved+"),
)

# Optional clauses that any rule consumes: a leading "all rights reserved", which the grant
# overrides, and trailing disclaimers and references.
OPENING_CLAUSES = ("rights-reserved",)
CLOSING_CLAUSES = (
    "apache-copy",
    "apache-as-is",
    "apache-see",
    "gnu-no-warranty",
    "gnu-see",
    "gnu-copy",
    "link",
    "as-is",
    "no-liability",
)

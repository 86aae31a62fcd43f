"""License detection by sentence matching.

Based on German et al., "A Sentence-Matching Method for Automatic License Identification of Source
Code Files" (2010). Each text is split into sentences. Those with licensing keywords are normalized
and mapped to known sentence identifiers, and the identifier sequence is matched against ordered
rules. A known sentence with extra qualifying words also produces an ``unknown`` clause. A license
with an inserted or reordered clause matches no rule, and one adjacent to an unknown clause loses
its category. The scan uses only column expressions and requires no shuffle.
"""

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from sheetmill.execution import with_columns_no_inline
from sheetmill.llm.license_rules import (
    CATEGORIES,
    CLOSING_CLAUSES,
    GRANT_PATTERN,
    LICENSE_NAME_PATTERNS,
    NEUTRAL_WORDS,
    OPENING_CLAUSES,
    REFERENCE_PHRASES,
    QUALIFIERS,
    RULES,
    SENTENCE_PATTERNS,
    BOILERPLATE_PHRASES,
    Rule,
)

# Identifiers for unrecognized sentences: UNKNOWN imposes terms, MENTION does not.
UNKNOWN, MENTION = "unknown", "mention"
# Prefilter: every known sentence contains one of these, so texts and sentences with none are skipped.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "distribut",
    "software",
    "warrant",
    "liable",
    "under",
    "subject",
    "governed",
    "commercial",
    "domain",
)
LEGAL_TERMS_PATTERN = (
    r"\b(?:licens|redistribut|warrant[iy]|permission (?:is|to)|software (?:may|shall|must|cannot)"
    r"|(?:non)?commercial (?:use|purposes)|used? commercially)"
)
SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n\s*\n"
# An SPDX tag extends to the end of its line.
SPDX_TAG_PATTERN = r"spdx-license-identifier:[^\n]*"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, detected ``licenses``, their ``category`` and the evidence.

    ``sentences`` lists the sentence identifiers found, and ``n_unexplained`` counts those that no
    rule matched. ``category`` is that of the most restrictive license, where alternatives joined by
    "or" count as their least restrictive option. It is ``unknown`` if an unknown clause is adjacent
    to a license that would allow commercial use, or if there are unmatched sentences but no license.
    With no license and no unmatched sentences it is ``none``, as for null or empty text.

    Rows are scanned independently, without truncation or deduplication. Extra columns are ignored,
    and empty input gives an empty result.
    """
    classified_docs = with_columns_no_inline(
        docs.select("doc_id", "text"),
        sentences=_classify_sentences(sentence_patterns, keywords),
    )
    rule_patterns = [_build_rule_pattern(rule) for rule in rules]
    sequence = concat(lit(" "), array_join("sentences", " "))
    matched_docs = with_columns_no_inline(
        classified_docs, matches=_find_all(sequence, "|".join(rule_patterns))
    )
    rule_indices = transform(
        "matches",
        lambda match: _find_first_matching_key(match, enumerate(rule_patterns)),
    )

    def lookup_by_rule(values: list) -> Column:
        return transform("numbers", lambda rule_index: lit(values)[rule_index])

    rank = _get_strictest_rank(
        lookup_by_rule([CATEGORIES.index(rule.category) for rule in rules])
    )
    n_unexplained = size("sentences") - regexp_count(
        array_join("matches", ""), lit(" ")
    )
    masked_sequence = regexp_replace(sequence, "|".join(rule_patterns), " #")
    has_adjacent_unknown = masked_sequence.rlike(f"# {UNKNOWN}|{UNKNOWN} #")
    category = (
        when(size("matches") == 0, when(n_unexplained > 0, UNKNOWN).otherwise("none"))
        .when(has_adjacent_unknown & (rank < CATEGORIES.index("restricted")), UNKNOWN)
        .otherwise(get(lit(list(CATEGORIES)), rank))
    )
    return with_columns_no_inline(matched_docs, numbers=rule_indices).select(
        "doc_id",
        array_distinct(lookup_by_rule([rule.license for rule in rules])).alias(
            "licenses"
        ),
        category.alias("category"),
        "sentences",
        n_unexplained.alias("n_unexplained"),
    )


def _classify_sentences(
    sentence_patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """Return the identifiers of a text's legal sentences in order. A sentence may yield several."""

    def has_keyword(text: Column) -> Column:
        return reduce(operator.or_, map(text.contains, keywords))

    known_pattern = _build_whole_word_pattern(sentence_patterns.values())
    boilerplate_pattern = _build_whole_word_pattern(BOILERPLATE_PHRASES)
    neutral_suffix_pattern = f"#(?: |{_build_whole_word_pattern(NEUTRAL_WORDS)})*+(?:{_build_whole_word_pattern(REFERENCE_PHRASES)}[^#]*+)?$"

    def classify_sentence(normal: Column) -> Column:
        matches = _find_all(normal, known_pattern)
        identifiers = transform(
            matches,
            lambda match: _find_first_matching_key(match, sentence_patterns.items()),
        )
        unmatched_text = regexp_replace(
            regexp_replace(normal, known_pattern, "#"), boilerplate_pattern, ""
        )
        has_qualifier = unmatched_text.rlike(_build_whole_word_pattern(QUALIFIERS))
        has_trailing_terms = element_at(identifiers, -1).startswith(
            "under-"
        ) & ~unmatched_text.rlike(neutral_suffix_pattern)
        return (
            when(size(matches) == 0, _flag_unknown_sentence(normal, has_qualifier))
            .when(
                has_qualifier | has_trailing_terms, array_append(identifiers, UNKNOWN)
            )
            .otherwise(identifiers)
        )

    def classify_text(text: Column) -> Column:
        sentences = split(
            regexp_replace(text, SPDX_TAG_PATTERN, "$0\n"), SENTENCE_END_PATTERN
        )
        legal_sentences = transform(
            transform(F.filter(sentences, has_keyword), _normalize), _mark_license_lists
        )
        return flatten(transform(legal_sentences, classify_sentence))

    # Wrap the text in an array so that it is lowercased only once and null text yields no sentences.
    return flatten(
        transform(F.filter(array(lower("text")), has_keyword), classify_text)
    )


def _normalize(sentence: Column) -> Column:
    cleaned = regexp_replace(
        sentence, r"(?:[^a-z0-9+.]|(?<![0-9])\.|\.(?![0-9]))++", " "
    )
    return trim(replace(cleaned, lit("licenc"), lit("licens")))


def _mark_license_lists(normal: Column) -> Column:
    """Insert ``&`` and ``|`` markers before each additional license name in a multi-license grant."""
    name_lookahead = f" (?:under )?(?:the )?(?={_build_whole_word_pattern(LICENSE_NAME_PATTERNS.values())})"
    with_or_markers = regexp_replace(normal, f"(?: and)? or{name_lookahead}", " | & ")
    with_all_markers = regexp_replace(with_or_markers, f" and{name_lookahead}", " & ")
    return when(normal.rlike(GRANT_PATTERN), with_all_markers).otherwise(normal)


def _flag_unknown_sentence(normal: Column, has_qualifier: Column) -> Column:
    identifier = when(has_qualifier, UNKNOWN).otherwise(MENTION)
    return when(normal.rlike(LEGAL_TERMS_PATTERN), array(identifier)).otherwise(array())


def _get_strictest_rank(ranks: Column) -> Column:
    """Return the maximum rank in ``matches``, using the minimum within each group joined by "or"."""
    sentinel_rank = lit(len(CATEGORIES))

    def build_state(strictest: Column, group_min: Column) -> Column:
        return struct(strictest.alias("strictest"), group_min.alias("choice"))

    def merge_match(acc: Column, match: Column) -> Column:
        group_min = least(acc["choice"], match["rank"])
        open_group_state = build_state(acc["strictest"], group_min)
        closed_group_state = build_state(
            greatest(acc["strictest"], group_min), sentinel_rank
        )
        return when(match["matches"].endswith(" or"), open_group_state).otherwise(
            closed_group_state
        )

    matches = arrays_zip("matches", ranks.alias("rank"))
    return aggregate(matches, build_state(lit(0), sentinel_rank), merge_match)[
        "strictest"
    ]


def _build_rule_pattern(rule: Rule) -> str:
    """Build a regex that matches the rule in a sequence of space-prefixed sentence identifiers."""

    def any_of(*identifiers: str) -> str:
        return f"(?: (?:{'|'.join(map(re.escape, identifiers))})(?![^ ]))"

    tokens = [(token.rstrip("?+"), token[-1]) for token in rule.sentences.split()]
    body = "".join(
        any_of(name) + {"?": "?", "+": "++"}.get(quantifier, "")
        for name, quantifier in tokens
    )
    prefix = "" if tokens[0][0] in OPENING_CLAUSES else f"{any_of(*OPENING_CLAUSES)}*+"
    return f"{prefix}{body}{any_of(*CLOSING_CLAUSES)}*+{any_of('or')}?"


def _build_whole_word_pattern(patterns: Iterable[str]) -> str:
    return f"(?<![^ ])(?:{'|'.join(patterns)})(?![^ ])"


def _find_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(f"(?:{pattern})(?![^ ])"), 0)


def _find_first_matching_key(
    text: Column, patterns: Iterable[tuple[object, str]]
) -> Column:
    """Return the key of the first pattern that matches the entire text."""
    return coalesce(
        *(when(text.rlike(f"^(?:{pattern})$"), key) for key, pattern in patterns)
    )

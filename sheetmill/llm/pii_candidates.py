"""Candidate generation and feature extraction for PII spans.

The generators favour recall, so their spans may overlap. For example, each contiguous subsequence
of a run of digit groups is a candidate for every kind of number whose digit count it fits. A span
is ``strict`` if it is a valid, leftmost, non-overlapping match of its kind's standard pattern:

- email: ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``
- ip: four dot-separated numbers, each at most 255
- card: 12 to 19 digits that pass the Luhn check, optionally separated by single spaces or hyphens
- phone: a plus sign, then 9 to 15 digits, optionally separated by spaces, brackets, dots or hyphens

All patterns start at a digit or symbol and have bounded backtracking, so matching takes linear time.
"""

import ipaddress
import re
import string
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
# Allowed digit counts for each kind of number, and the most groups a number is usually split into.
DIGIT_COUNT_RANGES = {"card": range(12, 20), "phone": range(7, 16), "ssn": range(9, 10)}
MAX_DIGIT_GROUPS = 6
CONTEXT_CHARS = 40

# Context keywords for each PII kind in English, German, French and Spanish. The "other" keywords
# indicate numbers and addresses that are not PII.
CONTEXT_KEYWORDS = {
    "email": (
        "email",
        "mail",
        "mailto",
        "contact",
        "write",
        "kontakt",
        "courriel",
        "correo",
    ),
    "ip": (
        "ip",
        "ipv",
        "host",
        "client",
        "server",
        "login",
        "gateway",
        "rechner",
        "servidor",
    ),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "telephone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "tél",
        "portable",
        "teléfono",
        "móvil",
    ),
    "iban": ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "security", "taxpayer", "sin", "insurance"),
    "other": (
        "order",
        "invoice",
        "isbn",
        "version",
        "build",
        "release",
        "section",
        "serial",
        "tracking",
        "ref",
        "sku",
        "total",
        "price",
        "pages",
        "date",
        "id",
        "bestellung",
        "rechnung",
        "commande",
        "facture",
        "pedido",
        "factura",
        "eur",
        "usd",
        "bytes",
        "km",
        "install",
    ),
}

_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_STRICT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_STRICT_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_NUMBER_RUN = re.compile(r"[0-9][0-9 ()./\xa0-]*+")
_DIGIT_GROUP = re.compile(r"(\(?\+?)([0-9]++)")
_AT_SIGN = re.compile(r"[@\[({](?:(?<=@)|(?:at|AT)[\])}])")
_DOT = r"(?:\.| ?[\[({](?:dot|DOT|\.)[\])}] ?| dot )"
_LOOSE_LOCAL = re.compile(rf"(?<![\w%+-])[\w%+-]++(?:{_DOT}[\w%+-]++)*+ ?\Z")
_LOOSE_DOMAIN = re.compile(rf" ?[\w-]++(?:{_DOT}[\w-]++)++")
# Maximum length of an email's local part per RFC 5321. Strict matches have no such limit.
_MAX_LOCAL_CHARS = 64
_IPV6_TAIL = re.compile(r":[0-9A-Fa-f]{0,4}+:[0-9A-Fa-f:]*+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_WORD = re.compile(r"[^\W\d_]+")
_ALNUM_TOKEN = re.compile(r"[^\W_]+")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_LUHN_DOUBLE_TABLE = str.maketrans(string.digits, "0246813579")
_KIND_BY_CUE = {
    word: kind for kind, words in CONTEXT_KEYWORDS.items() for word in words
}


class Span(NamedTuple):
    """A text span. Offsets are in code points, and ``end`` is exclusive."""

    start: int
    end: int
    kind: str
    is_strict: bool = False


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate spans, unordered. A strict span may also be yielded as a loose one."""
    yield from _find_emails(text)
    for match in _IPV6_TAIL.finditer(text):
        prefix = text[max(match.start() - 4, 0) : match.start()]
        start = match.start() - len(prefix) + len(prefix.rstrip(string.hexdigits))
        if 7 <= match.end() - start <= 39:
            yield Span(start, match.end(), "ip")
    for run in _NUMBER_RUN.finditer(text):
        start, end = run.span()
        if iban := _IBAN.match(text, max(start - 2, 0)):
            ends = (token.end() for token in _ALNUM_TOKEN.finditer(text, *iban.span()))
            yield from (
                Span(iban.start(), end, "iban") for end in ends if end >= start + 13
            )
        if end - start >= 7:
            prefix = text[max(start - 2, 0) : start]
            start -= len(prefix) - len(prefix.rstrip("(+"))
            yield from _find_strict_numbers(text, start, end)
            yield from _stretches(text, start, end)


def extract_span_features(text: str, span: Span) -> list[int]:
    """Extract features describing a span's kind, format and surrounding context."""
    start, end, kind, _ = span
    value = text[start:end]
    tokens = _ALNUM_TOKEN.findall(value) or [""]
    token_lengths = list(map(len, tokens))
    digits = _extract_digits(value)
    separators = _ALNUM_TOKEN.split(value)[1:-1]
    before = text[max(start - CONTEXT_CHARS, 0) : start]
    after = text[end : end + CONTEXT_CHARS]
    cues_before = [
        _KIND_BY_CUE.get(word) for word in reversed(_WORD.findall(before.lower()))
    ]
    cues_after = [_KIND_BY_CUE.get(word) for word in _WORD.findall(after.lower())]
    return [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        is_valid(kind, value),
        len(digits),
        len(set(digits)),
        len(tokens),
        *(*token_lengths, 0, 0)[:3],
        token_lengths[-1],
        min(token_lengths),
        max(token_lengths),
        tokens[-1].isalpha(),
        len(set(separators)),
        *map(value.count, " -./("),
        value.count("(") == value.count(")"),
        _char_class(value[0]),
        int(digits[:1] or 0),
        _char_class(value.partition("@")[2][:1]),
        *map(_char_class, (before[-2:-1], before[-1:], after[:1], after[1:2])),
        *(
            _nearest_cue_distance(cues, target_kind)
            for cues in (cues_before, cues_after)
            for target_kind in (kind, "other")
        ),
    ]


def is_valid(kind: str, value: str) -> bool:
    """Return whether a value passes the checksum or range validation for its kind."""
    digits = _extract_digits(value)
    match kind:
        case "card":
            return (
                len(digits) in DIGIT_COUNT_RANGES["card"]
                and luhn_remainder(digits) == 0
            )
        case "phone":
            return 9 <= len(digits) <= 15
        case "ssn":
            return (
                "001" <= digits[:3] < "900"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            )
    return "@" in value


def canonicalize_value(kind: str, value: str) -> str:
    """Return a value's canonical form, normalizing case, separators and obfuscated symbols."""
    if kind == "email":
        return _AT_SIGN.sub("@", re.sub(_DOT, ".", value)).replace(" ", "").lower()
    if kind == "ip":
        return ipaddress.IPv6Address(value).compressed if _is_ipv6(value) else value
    return "".join(_ALNUM_TOKEN.findall(value))


def luhn_remainder(digits: str) -> int:
    return (
        sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLE_TABLE))) % 10
    )


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_emails(text: str) -> Iterator[Span]:
    cursor = 0
    for domain in _STRICT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_CHARS))
        cursor = domain.start()
        if start < cursor:
            cursor = domain.end()
            yield Span(start, cursor, "email", True)
    for at_sign in _AT_SIGN.finditer(text):
        if domain := _LOOSE_DOMAIN.match(text, at_sign.end()):
            search_start = max(at_sign.start() - _MAX_LOCAL_CHARS, 0)
            if local_part := _LOOSE_LOCAL.search(text, search_start, at_sign.start()):
                yield Span(local_part.start(), domain.end(), "email")


def _find_strict_numbers(text: str, start: int, end: int) -> Iterator[Span]:
    for kind, pattern in _STRICT_NUMBERS.items():
        for match in pattern.finditer(text, start, end):
            if is_valid(kind, match[0]):
                yield Span(*match.span(), kind, True)


def _stretches(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield candidates from a sliding window of digit groups, to separate adjacent numbers."""
    window = deque(maxlen=MAX_DIGIT_GROUPS)
    for last_group in _DIGIT_GROUP.finditer(text, start, end):
        window.appendleft(last_group)
        n_digits = 0
        for n_groups, first_group in enumerate(window, 1):
            n_digits += len(first_group[2])
            for kind, allowed_counts in DIGIT_COUNT_RANGES.items():
                if n_digits in allowed_counts:
                    yield Span(
                        _find_number_start(kind, first_group), last_group.end(), kind
                    )
            if n_groups == 4 and n_digits <= 12:
                if _STRICT_NUMBERS["ip"].fullmatch(
                    text, first_group.start(2), last_group.end()
                ):
                    yield Span(first_group.start(2), last_group.end(), "ip")


def _find_number_start(kind: str, group: re.Match) -> int:
    """Return a number's start offset. Phones include a plus and a bracket around the first group."""
    if kind != "phone":
        return group.start(2)
    is_bracketed = group.string.startswith(")", group.end())
    return group.start() + (group[1].startswith("(") and not is_bracketed)


def _extract_digits(value: str) -> str:
    return _NOT_DIGITS.sub("", value)


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _char_class(char: str) -> int:
    """Ordinal-encode a character, roughly from strongest token boundary (empty) to weakest (digit)."""
    if char.isalnum():
        return 10 + char.isdigit()
    classes = ("", "\n\r", " \t\xa0", "\"'<>[]()", ",;!?", ":", ".", "+", "-/_")
    return next((i for i, chars in enumerate(classes) if char in chars), len(classes))


def _nearest_cue_distance(cues: list[str | None], target_kind: str) -> int:
    """Return the word distance to the nearest cue for ``target_kind``, or 5 if farther or absent."""
    return [*cues[:5], target_kind].index(target_kind) if target_kind in cues else 5

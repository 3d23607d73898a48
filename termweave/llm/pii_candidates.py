"""Candidate PII span extraction, and the features used to classify the candidates.

Every pattern runs in linear time, even on very long runs of letters or digits.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A text span with code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")
# Every pattern below requires one of these, so texts without a match can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[(][Aa][Tt][\])]"

# Strict formats. An email's local part also matches on its own, so a run without an @ is scanned only once.
_BASE_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_LOOSE_PATTERNS = (
    (
        "email",
        re.compile(
            rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++", re.IGNORECASE
        ),
    ),
    (
        "ip",
        re.compile(
            r"(?<![\w:])(?=[A-Fa-f:]{0,38}[0-9])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
    ),
    ("iban", re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?")),
    (
        "secret",
        re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+"),
    ),
)
_NUMBER = re.compile(r"[+(]?[0-9]++(?:[ .()/-]{1,2}[0-9]++)*+")
_DIGIT_GROUP = re.compile(r"[+(]?([0-9]+)")
# Valid digit counts for each numeric kind, and the maximum number of digit groups in a candidate.
_NUMBER_KINDS = {
    "card": range(12, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}
_MAX_GROUPS = 6

CONTEXT_CHARS = 32
_WORD = re.compile(r"[^\W\d_]+")
# Keywords that typically precede each kind of PII, and keywords that precede non-PII look-alikes.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client", "login"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social", "taxpayer", "passport"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "bearer"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "tracking",
    "version",
    "commit",
    "sha",
    "checksum",
    "total",
)


def extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ip_address(value: str) -> bool:
    if ":" not in value:
        return all(
            len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
            for part in value.split(".")
        )
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def is_well_formed(kind: str, value: str) -> bool:
    """Return whether a match passes the validation that its regex does not cover."""
    match kind:
        case "email":
            return "@" in value
        case "ip":
            return _is_ip_address(value)
        case "card":
            return 12 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(
                digits
            )
        case "phone":
            return 9 <= len(extract_digits(value)) <= 15
        case "national_id":
            return bool(re.fullmatch(r"(?!000|666|9)[0-9]{3}-[0-9]{2}-[0-9]{4}", value))
        case "iban":
            return iban_remainder(value) == 1
    return False


def base_spans(text: str) -> list[Span]:
    """Return well-formed matches of the strict formats, leftmost and non-overlapping within each kind."""
    patterns = (
        (kind, pattern)
        for kind, pattern in _BASE_PATTERNS.items()
        if kind != "email" or "@" in text
    )
    matches = (
        (kind, match) for kind, pattern in patterns for match in pattern.finditer(text)
    )
    return [
        Span(kind, *match.span())
        for kind, match in matches
        if is_well_formed(kind, match[0])
    ]


def _number_spans(text: str) -> Iterator[Span]:
    """Yield every run of digit groups with a valid digit count, so adjacent numbers get separate candidates."""
    for number in _NUMBER.finditer(text):
        groups = list(_DIGIT_GROUP.finditer(text, *number.span()))
        for i, first in enumerate(groups):
            n_digits = 0
            for last in groups[i : i + _MAX_GROUPS]:
                n_digits += len(last[1])
                kinds = (
                    kind
                    for kind, lengths in _NUMBER_KINDS.items()
                    if n_digits in lengths
                )
                yield from (Span(kind, first.start(), last.end()) for kind in kinds)


def candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Candidates may overlap, and most are false positives."""
    yield from _number_spans(text)
    for kind, pattern in _LOOSE_PATTERNS:
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))


def _distance_to_keyword(words: list[str], keywords: tuple[str, ...]) -> int:
    return next(
        (distance for distance, word in enumerate(reversed(words)) if word in keywords),
        CONTEXT_CHARS,
    )


def span_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate's kind, value format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 3]
    words = _WORD.findall(before.lower())
    group_sizes = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    kind_one_hot = [span.kind == kind for kind in KINDS]
    digit_stats = [
        sum(group_sizes),
        len(group_sizes),
        group_sizes[0],
        group_sizes[-1],
        max(group_sizes),
        min(group_sizes),
    ]
    char_stats = [
        len(value),
        sum(map(str.isalpha, value)),
        sum(map(str.isupper, value)),
        len(set(value)),
    ]
    format_features = [
        *map(value.count, " .-/()+"),
        value[0] == "0",
        is_well_formed(span.kind, value),
    ]
    context_features = [
        before[-1:].isalnum() or after[:1].isalnum(),
        bool(re.search(r"[0-9][./-]\Z", before) or re.match(r"[./-][0-9]", after)),
        bool(re.search(r"[0-9]\)? \Z", before)),
        bool(re.match(r"\)? \(?[0-9]", after)),
        _distance_to_keyword(words, CONTEXT_KEYWORDS[span.kind]),
        _distance_to_keyword(words, NON_PII_KEYWORDS),
    ]
    return [
        float(feature)
        for feature in (
            *kind_one_hot,
            *digit_stats,
            *char_stats,
            *format_features,
            *context_features,
        )
    ]

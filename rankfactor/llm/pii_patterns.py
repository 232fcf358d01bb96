"""Rule-based PII detection using regex patterns and validators."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span of a given ``kind``, with code point offsets (``end`` is exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


# Maps each kind to (pattern, validator). Group 1 captures the candidate to validate. An alternative
# after the group consumes characters where no match can start, which keeps scans linear.
_PATTERNS = {
    "email": (
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": (r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]+)|[0-9]+", _is_ip_address),
    "card": (r"([0-9](?:[ -]?[0-9])++)", _is_card_number),
    "phone": (r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone_number),
}
PATTERN_KINDS = tuple(_PATTERNS)

# High-precision context patterns. Recall is low, but sufficient to label training data.
_SEED_PATTERNS = {
    "name": r"\b(?:(?:Mrs?|Ms|Dr|Prof)\.?|name is) ([A-Z][a-z]+(?: [A-Z][a-z]+)?)\b",
    "number": r"\b(?i:account|iban|passport|ssn)(?: number| no\.)?(?: is|:)? ([A-Z]*[0-9]{6,})\b",
    "secret": r"""(?i:key|password|secret|token)["']? ?[:=] ?["']?((?=\w*[0-9])[A-Za-z0-9]{8,})""",
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each kind that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if match[1] and is_valid(match[1])
    ]


def seed_spans(text: str) -> list[Span]:
    """Return the spans of names, numbers and secrets that directly follow a high-precision cue."""
    return [
        Span(kind, *match.span(1))
        for kind, pattern in _SEED_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]

"""Regex detection of email addresses, IPv4 addresses, card numbers and international phone numbers."""

import re
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = re.compile(
    rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A match that fails at the start of a character run also fails inside it. The lookbehinds skip those positions to
# keep the search linear.
_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    f"(?<!{_LOCAL_PART_CHAR}){_EMAIL_PATTERN.pattern}"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")

_DIGIT_PATTERN = re.compile("[0-9]")


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL_PATTERN.match(
        text, position
    ) or _EMAIL_AT_BOUNDARY_PATTERN.search(text, position):
        yield match
        position = match.end()


def _is_ipv4_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(match))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_card(match: str) -> bool:
    return 16 <= len(_DIGIT_PATTERN.findall(match)) <= 19 and _passes_luhn(match)


def _is_phone(match: str) -> bool:
    return 8 <= len(_DIGIT_PATTERN.findall(match)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP_PATTERN, _is_ipv4_address),
    ("card", _CARD_PATTERN, _is_card),
    ("phone", _PHONE_PATTERN, _is_phone),
)


def is_valid_candidate(kind: str, text: str) -> bool:
    """Return False for a card number or IPv4 address with invalid digits, which word shape alone cannot detect."""
    if kind == "card":
        return 12 <= len(_DIGIT_PATTERN.findall(text)) <= 19 and _passes_luhn(text)
    return kind != "ip" or not _IP_PATTERN.fullmatch(text) or _is_ipv4_address(text)


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each kind's leftmost, non-overlapping matches that pass validation."""
    spans = (
        [("email", *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    if _DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans

"""Linear-time PII detection using regular expressions and validation checks."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "name", "address")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
# Domains and card numbers use a lazy quantifier with a negative lookahead. A repeated group would
# match the same text, but store backtracking state for every repetition.
_AT_DOMAIN = re.compile(
    r"@[A-Za-z0-9-]+\.[A-Za-z0-9-][A-Za-z0-9.-]*?(?!\.?[A-Za-z0-9-])"
)
_CARD = re.compile(r"[0-9][ -]?[0-9][0-9 -]*?(?![ -]?[0-9])")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A PII span covering the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def is_card_number(written: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = _NOT_DIGIT.sub("", written)
    return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def is_octet(digits: str) -> bool:
    """Return whether an ASCII digit string of any length has a value of at most 255."""
    significant = digits.lstrip("0")
    return (len(significant), significant) <= (3, "255")


def _find_emails(text: str) -> Iterator[Span]:
    # Scan backwards from the @ to avoid attempting a match at every letter of the text.
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each base kind that pass validation."""
    rules = (
        ("ip", _IP, lambda written: all(map(is_octet, written.split(".")))),
        ("card", _CARD, is_card_number),
        ("phone", _PHONE, lambda written: 9 <= len(_NOT_DIGIT.sub("", written)) <= 15),
    )
    numeric_spans = [
        Span(kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return [*_find_emails(text), *numeric_spans]

"""Rule-based detection of PII identifiable by format alone. All searches run in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "iban",
    "national_id",
    "birth_date",
    "secret",
)

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return _NOT_DIGITS.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used for card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    # Scan backwards from each '@' to avoid restarting the search at every letter of a word.
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_octet(part: str) -> bool:
    significant_digits = part.lstrip("0") or "0"
    return len(significant_digits) <= 3 and int(significant_digits) <= 255


def find_rule_based_spans(text: str) -> Iterator[Span]:
    """Find email and IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. Those that fail validation are dropped.
    """
    yield from _find_emails(text)
    for match in _DOTTED_QUAD.finditer(text):
        if all(map(_is_octet, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _DIGIT_RUN.finditer(text):
        if 14 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _INTERNATIONAL_NUMBER.finditer(text):
        if 10 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())

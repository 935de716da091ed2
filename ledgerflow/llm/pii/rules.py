"""Rule-based detection of formats that always count as PII, regardless of model scores."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``stop`` (exclusive)."""

    kind: str
    start: int
    stop: int

    def shifted(self, offset: int) -> "Span":
        """Return a copy of the span shifted right by ``offset`` code points."""
        return Span(self.kind, self.start + offset, self.stop + offset)


def extract_digits(value: str) -> str:
    """Remove all characters except the digits 0 to 9."""
    return _NON_DIGIT_PATTERN.sub("", value)


def luhn_checksum(number: str) -> int:
    """Return the Luhn checksum (mod 10) of a digit string, which is 0 if the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10


def is_card_number(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    number = extract_digits(value)
    return 13 <= len(number) <= 19 and luhn_checksum(number) == 0


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_phone_number(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _find_email_spans(text: str) -> Iterator[Span]:
    # Scan backwards from the domain to keep the runtime linear on long runs of mailbox characters.
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        cursor = max(cursor, text.rfind("@", cursor, domain.start()) + 1)
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield Span("email", start, domain.end())
            cursor = domain.end()


def find_rule_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches, dropping those that fail validation."""
    yield from _find_email_spans(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip_address),
        ("card", _CARD_PATTERN, is_card_number),
        ("phone", _PHONE_PATTERN, _is_phone_number),
    ):
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span())

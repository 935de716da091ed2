"""Candidate span generation and feature extraction for the PII classifier.

The patterns are tuned for recall. Their matches overlap and include false positives that resemble
PII, such as dates, prices, checksums and order numbers.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

from ledgerflow.llm.pii.rules import Span, extract_digits, is_card_number

# In order: obfuscated email addresses; IPv6 or MAC addresses; IBANs, or card numbers adjacent to
# other digits; phone numbers adjacent to other digits or without a country code; social security
# numbers; and keys or passwords.
MODEL_KINDS = ("contact", "host", "account", "telephone", "identity", "secret")

# Documented prefixes of common access key formats.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "eyJ", "ghp_", "sk_", "xoxb-")
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "token",
    "secret",
    "key",
    "bearer",
    "passwort",
)

# Prefilter: a line must contain one of these to match any rule or candidate pattern.
_TRIGGER = re.compile(r"[0-9@=:(\[{]")
_TRIGGER_WORDS = (" dot ", " DOT ", *KEY_PREFIXES)

_OBFUSCATED_AT = r"(?: ?[(\[{](?:at|AT)[)\]}] ?| (?:at|AT|@) )"
_OBFUSCATED_DOT = r"(?: ?[(\[{](?:dot|DOT)[)\]}] ?| (?:dot|DOT) )"
_DOMAIN_LABEL = r"[A-Za-z0-9-]{1,63}+"
# Matches a full value up to its delimiter, excluding trailing periods.
_SECRET_VALUE = r"[^\s\"',;]{5}(?:\.*+[^\s\"',;.]++)++"
_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "contact",
            rf"(?<![\w.+-])([\w.+-]{{1,64}}+{_OBFUSCATED_AT}{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL}){{1,4}})",
        ),
        (
            "contact",
            rf"(?<![\w.+-])([\w.+-]{{1,64}}+(?! at | AT ){_OBFUSCATED_AT}{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{1,4}})",
        ),
        ("host", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
        (
            "account",
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        ),
        ("identity", r"(?<![\w-])([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![\w-])"),
        ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])([A-Za-z0-9_+/-]{16,}+={0,2})"),
        ("secret", rf"(?<![\w+/-])((?:{'|'.join(KEY_PREFIXES)})[A-Za-z0-9_-]{{16,}}+)"),
        ("secret", r"(?<![\w.-])(eyJ[\w-]{8,}+(?:\.[\w-]{8,}+){2})"),
        ("secret", rf"(?<=\w is )(?=[^\s0-9]*+[0-9])({_SECRET_VALUE})"),
        ("secret", rf"(?<=\w)[\"']? ?[=:] ?[\"']?({_SECRET_VALUE})"),
        # A named credential can also be embedded in another value, such as a long URL.
        (
            "secret",
            rf"(?i:{'|'.join(_SECRET_NAMES)})[\"']? ?[=:] ?[\"']?({_SECRET_VALUE})",
        ),
    )
]
_DIGIT_GROUPS = re.compile(r"(?<!\w)[(+]?[0-9]++\)?(?:[ ./-]?\(?[0-9]++\)?)*+")
_DIGIT_GROUP = re.compile(r"\([0-9]+\)|\+?[0-9]+")
_MAX_GROUPS = 6

# Context keywords that precede each kind of PII in English, German, French and Spanish, and
# keywords that precede non-PII numbers and codes.
PII_KEYWORDS = {
    "contact": ("mail", "email", "contact", "write", "kontakt", "courriel", "correo"),
    "host": ("ip", "host", "address", "client", "server", "adresse"),
    "account": (
        "iban",
        "account",
        "card",
        "visa",
        "konto",
        "karte",
        "compte",
        "cuenta",
        "tarjeta",
    ),
    "telephone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "identity": ("ssn", "social", "security", "taxpayer", "insurance"),
    "secret": _SECRET_NAMES,
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "commit",
    "checksum",
    "total",
    "price",
    "date",
    "time",
    "ticket",
    "part",
    "page",
    "color",
    "status",
    "title",
    "source",
)
_CONTEXT_CHARACTERS = 32
_CONTEXT_WORDS = 3
_LETTERS = re.compile(r"[^\W\d_]+")
_NUMBER_CHARACTERS = re.compile(r"[0-9 ()./-]*")
_DATE = re.compile(
    r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?\b|\b\d\d?[./-]\d\d?[./-](?:19|20)\d\d"
)


def find_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line that passes the prefilter. Spans never cross lines."""
    offset = 0
    trigger_words = [word for word in _TRIGGER_WORDS if word in text]
    for line in text.split("\n"):
        if _TRIGGER.search(line) or (
            trigger_words and any(word in line for word in trigger_words)
        ):
            yield offset, line
        offset += len(line) + 1


def _find_digit_spans(line: str) -> Iterator[Span]:
    """Yield spans of consecutive digit groups that could be a phone or card number."""
    for match in _DIGIT_GROUPS.finditer(line):
        groups = list(_DIGIT_GROUP.finditer(line, *match.span()))
        for index, first in enumerate(groups):
            digit_count = 0
            max_phone_digits = 15 if first[0].startswith("+") else 12
            for last in groups[index : index + _MAX_GROUPS]:
                digit_count += len(last[0].strip("()+"))
                if 9 <= digit_count <= max_phone_digits:
                    yield Span("telephone", first.start(), last.end())
                elif 13 <= digit_count <= 19 and is_card_number(
                    line[first.start() : last.end()]
                ):
                    yield Span("account", first.start(), last.end())


def generate_candidates(line: str) -> list[Span]:
    """Return the sorted, deduplicated candidate spans from all patterns."""
    spans = {
        Span(kind, *match.span(1))
        for kind, pattern in _PATTERNS
        for match in pattern.finditer(line)
    }
    return sorted(spans.union(_find_digit_spans(line)))


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    iban = value.replace(" ", "")
    if not re.fullmatch(r"[A-Z]{2}[0-9A-Z]{3,32}", iban):
        return 0
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _character_class(character: str) -> int:
    predicates = (str.isspace, str.isalpha, str.isdigit)
    return next(
        (i for i, predicate in enumerate(predicates) if predicate(character or " ")),
        len(predicates),
    )


def _extract_format_features(value: str) -> list[float]:
    length, digits = len(value), extract_digits(value)
    group_lengths = [len(group) for group in re.findall(r"[0-9]+", value)] or [0]
    return [
        length,
        len(digits),
        len(digits) / length,
        sum(map(str.isupper, value)) / length,
        sum(map(str.islower, value)) / length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        *(value.count(separator) for separator in (" ", "-", ".", ":", "/", "(", "::")),
        digits.startswith("0"),
        value.startswith("+"),
        is_card_number(value),
        iban_remainder(value) == 1,
        value.startswith(KEY_PREFIXES),
        _DATE.search(value) is not None,
    ]


def _count_adjacent_digits(context: str) -> tuple[int, int]:
    """Count digits outward from a span: in the nearest group, and in total up to the next word."""
    groups = re.findall(r"[0-9]+", _NUMBER_CHARACTERS.match(context)[0]) or [""]
    return len(groups[0]), sum(map(len, groups))


def _extract_context_features(line: str, span: Span) -> list[float]:
    before = line[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
    after = line[span.stop : span.stop + _CONTEXT_CHARACTERS]
    preceding_words = _LETTERS.findall(before.lower())[: -_CONTEXT_WORDS - 1 : -1]

    def distance_to(keywords: tuple[str, ...]) -> int:
        return next(
            (i for i, word in enumerate(preceding_words) if word in keywords),
            _CONTEXT_WORDS,
        )

    return [
        distance_to(PII_KEYWORDS[span.kind]),
        distance_to(NON_PII_KEYWORDS),
        before.rstrip(" \"'").endswith(("=", ":")),
        *map(_character_class, (before[-1:], before[-2:-1], after[:1], after[1:2])),
        *_count_adjacent_digits(before[::-1]),
        *_count_adjacent_digits(after),
    ]


def features(line: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its one-hot encoded kind, format and context."""
    kind_one_hot = [span.kind == kind for kind in MODEL_KINDS]
    return (
        kind_one_hot
        + _extract_format_features(line[span.start : span.stop])
        + _extract_context_features(line, span)
    )

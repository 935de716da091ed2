"""Synthetic labelled lines for training the PII detector when no annotated text is available.

Each line mixes filler words with random PII values or non-PII hard negatives. Only some values are
preceded by a context keyword, so the model has to learn both format and context. PII tends to
cluster, as in signatures and logs, so many lines contain several adjacent values.
"""

import random
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from ledgerflow.llm.pii.candidates import (
    PII_KEYWORDS,
    NON_PII_KEYWORDS,
    KEY_PREFIXES,
    iban_remainder,
)
from ledgerflow.llm.pii.rules import Span, luhn_checksum

Example = tuple[str, list[Span]]

# Maps each placeholder in the formats below to its character set.
_PLACEHOLDERS = {
    "#": digits,
    "%": "23456789",
    "?": ascii_lowercase,
    "^": ascii_uppercase + digits,
    "~": digits + "abcdef",
    "*": ascii_letters + digits,
}
_PII_FORMATS = {
    "contact": (
        "????? [at] ?????? [dot] com",
        "???.?????(at)???????.org",
        "??????## at ????? dot ???? dot net",
        "???? AT ?????? DOT de",
        "?????? @ ??????.fr",
    ),
    "host": (
        "2001:~~~:~~~~:~~~~:~~:~~~~:~~~:~~~~",
        "fe80::~~~~:~~~:~~~~:~~~~",
        "2a0#:~~~~::~~",
        "~~:~~:~~:~~:~~:~~",
    ),
    "telephone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0%# #### ####",
        "0%##/#######",
        "0% ## ## ## ##",
    ),
    "identity": ("%##-##-####",),
    "secret": (
        *(
            prefix + ("^" * 16 if prefix.isupper() else "*" * 32)
            for prefix in KEY_PREFIXES
        ),
        "*" * 40,
        f"eyJ{'*' * 33}.eyJ{'*' * 60}.{'*' * 43}",
    ),
}
# The fixed rules miss card numbers and these phone numbers when other digits are adjacent.
_INTERNATIONAL_PHONES = ("+1 (###) %##-####", "+% %##-%##-####", "+%# %# #### ####")
_TRAILING_DIGIT_FORMATS = (
    "#" * 20,
    "%#######",
    "20##-0%-1#",
    "1##.%#.1##.%#",
    "%##-####",
)
# The fixed rules match these. They are included so the model learns not to flag their fragments.
_RULE_MATCHED_FORMATS = ("????.##@?????#.??????.com", "1##.%#.1##.%#", "%#.1##.#.1##")
# These count as PII only when preceded by a keyword of the same kind.
_AMBIGUOUS_FORMATS = {
    "telephone": ("%#########", "%## ### ###"),
    "identity": ("%########",),
    "secret": (
        "~" * 12,
        "~" * 20,
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "*" * 10,
        "???????##!",
        "????????",
    ),
}
_NON_PII_FORMATS = (
    "20##-0%-1# 1#:4#",
    "1#.0%.20## ##",
    "1#:3#:0#",
    "978-#-###-#####-#",
    "%.###.###.###",
    "% ### ### ###",
    "%##.## %##.##",
    "%# %## # %### %# %## %#",
    "%### %### %### %### %### %###",
    "19##-20## ##",
    "~~~~~~~~-~~~~-4~~~-a~~~-~~~~~~~~~~~~",
    "??????-?????-???-20##",
    "https://???????.org/?????/####",
    "XK##^^^^^^^^^^^^",
    "???? at ??? dot ???????",
)
_KEYWORD_SEPARATORS = (" ", ": ", "=", " = ", " is ", ' = "', '": "')


def _fill_placeholders(template: str, rng: random.Random) -> str:
    return "".join(rng.choice(_PLACEHOLDERS.get(char, char)) for char in template)


def _generate_account_number(rng: random.Random) -> tuple[str, str]:
    """Return a random valid IBAN or card number and an optional suffix of trailing digits."""
    if rng.random() < 0.5:
        country = rng.choice(("DE", "FR", "ES", "GB"))
        number = _fill_placeholders("#" * rng.choice((18, 20, 23)), rng)
        value, suffix = (
            f"{country}{98 - iban_remainder(f'{country}00{number}'):02d}{number}",
            "",
        )
    else:
        number = _fill_placeholders("%" + "#" * 14, rng)
        value = f"{number}{-luhn_checksum(number + '0') % 10}"
        suffix = _fill_placeholders(
            rng.choice(("", "", "", " 0%/2#", " ###", " 0% 2# ###")), rng
        )
    separator = rng.choice(("", " "))
    return (
        separator.join(value[start : start + 4] for start in range(0, len(value), 4)),
        suffix,
    )


def _generate_phrase(rng: random.Random) -> Example:
    """Generate one labelled value, optionally preceded by a context keyword."""
    if rng.random() < 0.12:
        return _fill_placeholders(rng.choice(_RULE_MATCHED_FORMATS), rng), []
    kind = rng.choice(list(PII_KEYWORDS))
    prefix = ""
    suffix = ""
    is_pii = rng.random() < 0.55
    has_keyword = rng.random() < 0.5
    if kind in _AMBIGUOUS_FORMATS and rng.random() < 0.5:
        value = _fill_placeholders(rng.choice(_AMBIGUOUS_FORMATS[kind]), rng)
        has_keyword |= is_pii
    elif not is_pii:
        value = _fill_placeholders(rng.choice(_NON_PII_FORMATS), rng)
    elif kind == "account":
        value, suffix = _generate_account_number(rng)
        prefix = (
            ""
            if has_keyword or suffix
            else _fill_placeholders(rng.choice(_TRAILING_DIGIT_FORMATS), rng) + " "
        )
    elif kind == "telephone" and rng.random() < 0.4:
        value = _fill_placeholders(rng.choice(_INTERNATIONAL_PHONES), rng)
        suffix = " " + _fill_placeholders(rng.choice(_TRAILING_DIGIT_FORMATS), rng)
    else:
        value = _fill_placeholders(rng.choice(_PII_FORMATS[kind]), rng)

    separator = rng.choice(_KEYWORD_SEPARATORS)
    keyword = (
        rng.choice(PII_KEYWORDS[kind] if is_pii else NON_PII_KEYWORDS) + separator
        if has_keyword
        else ""
    )
    trailing_text = (
        suffix + '"' * keyword.endswith('"') + rng.choice(("", "", ",", "."))
    )
    spans = [Span(kind, 0, len(value)).shifted(len(keyword + prefix))] if is_pii else []
    return keyword + prefix + value + trailing_text, spans


def _generate_example(rng: random.Random) -> Example:
    def generate_filler_words() -> list[str]:
        num_words = rng.choice((0, 0, 1, 3, 5))
        return [
            _fill_placeholders("?" * rng.randint(2, 9), rng) for _ in range(num_words)
        ]

    parts, spans = generate_filler_words(), []
    for _ in range(rng.choice((1, 1, 2, 3))):
        phrase, phrase_spans = _generate_phrase(rng)
        offset = sum(len(part) + 1 for part in parts)
        spans += (span.shifted(offset) for span in phrase_spans)
        parts += [phrase, *generate_filler_words()]
    return " ".join(parts), spans


def generate_synthetic_examples(count: int = 6000, seed: int = 0) -> Iterator[Example]:
    """Generate lines with their ground-truth spans. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return (_generate_example(rng) for _ in range(count))

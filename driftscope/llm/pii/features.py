"""Feature extraction for candidate PII spans, based on their format and surrounding context."""

import re

from driftscope.llm.pii.spans import LEARNED_KINDS, Span, extract_digits, passes_luhn

CONTEXT_CHARS = 40
# Cue words that precede each kind of PII, and those that precede non-PII numbers and hashes.
CUES = {
    "mailbox": ("email", "mail", "contact", "write", "correo", "courriel"),
    "host": ("ip", "ipv6", "address", "host", "client", "mac"),
    "account": (
        "card",
        "visa",
        "mastercard",
        "iban",
        "account",
        "karte",
        "konto",
        "carte",
        "tarjeta",
    ),
    "telephone": (
        "phone",
        "tel",
        "telephone",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "security", "taxpayer"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
        "passwort",
    ),
}
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "isbn",
        "serial",
        "tracking",
        "ticket",
        "sku",
        "part",
        "page",
        "pages",
        "total",
        "price",
    ),
    *(
        "version",
        "build",
        "commit",
        "sha",
        "sha1",
        "sha256",
        "md5",
        "checksum",
        "uuid",
        "date",
        "time",
        "timestamp",
    ),
)
# API key prefixes of some widely used services.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk-", "sk_live_", "xoxb-")

_SEPARATORS = " .-/:(_@[+"
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d[./-]\d\d[./-]\d\d|\d\d[./-]\d\d[./-](?:19|20)\d\d|(?:1\d|20)\d\d[ /-](?:1\d|20)\d\d$"
)
_WORD_PATTERN = re.compile(r"[^\W_]+")


def features(line: str, span: Span) -> list[float]:
    before = line[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = line[span.end : span.end + CONTEXT_CHARS]
    return [
        LEARNED_KINDS.index(span.kind),
        *_format_features(line[span.start : span.end]),
        *_context_features(span.kind, before, after),
    ]


def passes_mod97(value: str) -> bool:
    """Check whether the value has IBAN format and a valid mod-97 checksum."""
    normalized = value.replace(" ", "")
    return (
        bool(re.fullmatch("[A-Z]{2}[A-Z0-9]{13,32}", normalized))
        and mod97(normalized) == 1
    )


def mod97(account: str) -> int:
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def _format_features(value: str) -> list[float]:
    digits = extract_digits(value)
    groups = _WORD_PATTERN.findall(value) or [""]
    return [
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        len(re.findall("[0-9]+|[a-z]+|[A-Z]+", value)) / len(value),
        bool(re.fullmatch("[0-9A-Fa-f:-]+", value)),
        len(groups),
        len(groups[0]),
        len(groups[len(groups) // 2]),
        len(groups[-1]),
        groups[-1].isalpha(),
        *map(value.count, _SEPARATORS),
        int(digits[0]) if digits else -1,
        len(digits) == 16 and passes_luhn(digits) or passes_mod97(value),
        bool(_DATE_PATTERN.match(value)),
        value.startswith(KEY_PREFIXES),
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    preceding_words = _WORD_PATTERN.findall(before.lower())[::-1]

    def distance_to_cue(cues: tuple[str, ...]) -> int:
        return next(
            (distance for distance, word in enumerate(preceding_words) if word in cues),
            CONTEXT_CHARS,
        )

    return [
        distance_to_cue(CUES[kind]),
        distance_to_cue(NON_PII_CUES),
        before.rstrip(" \"'").endswith(("=", ":")),
        _SEPARATORS.find(before[-1:] or " "),
        _SEPARATORS.find(after[:1] or " "),
        bool(extract_digits(before[-2:])),
        bool(extract_digits(after[:2])),
    ]

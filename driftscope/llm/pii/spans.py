"""Regex extraction of rule-based PII spans and possibly overlapping candidate spans from a line.

Every pattern runs in time linear in the line length, even on long runs of letters or digits.
"""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ipv4_address(value: str) -> bool:
    return all(
        len(octet := raw_octet.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw_octet in value.split(".")
    )


def _is_card_number(value: str) -> bool:
    return 13 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


# Rules for the kinds that are always redacted: (required character, pattern, validator).
# The email pattern also consumes runs without a domain, to avoid rescanning a run from each of its characters.
_DETECTION_RULES: dict[str, tuple[str, str, Callable[[str], bool]]] = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda value: "@" in value,
    ),
    "ip": (".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": ("", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

# High-recall, low-precision patterns for the kinds that the model classifies. The candidate is the first capture
# group, so candidates captured inside a lookahead may overlap.
_CANDIDATE_PATTERNS = {
    # Email addresses that are obfuscated or contain spaces or non-ASCII characters.
    "mailbox": [
        r"(?<![\w.%+-])([\w.%+-]{1,64}+ ?(?:@|[\[(]at[\])]) ?[\w-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}+){1,8})"
    ],
    # IPv6 and MAC addresses.
    "host": [r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4})(?!\w)"],
    # Card numbers that are mistyped, dot-separated or adjacent to other numbers, and IBANs.
    "account": [
        r"\b(?=([0-9]{4}([ .-]?)[0-9]{4}\2[0-9]{4}\2[0-9]{4})\b)",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
    ],
    # Phone numbers that have no country code or are adjacent to other numbers.
    "telephone": [
        r"(?<![\w(+])(?=((?:\+[0-9]{1,3} )?(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-]?[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3})\b)"
    ],
    # US Social Security numbers.
    "ssn": [r"\b([0-9]{3}([ -]?)[0-9]{2}\2[0-9]{4})\b"],
    # API keys, tokens, and the values of key-value assignments.
    "secret": [
        r"(?<![\w+/-])([A-Za-z0-9_+/-]{16,512}+={0,2})(?![\w+/-])",
        r"""[=:] ?["']?([^\s"']{6,64})(?<![.,;])""",
    ],
}

CERTAIN_KINDS = tuple(_DETECTION_RULES)
LEARNED_KINDS = tuple(_CANDIDATE_PATTERNS)
KINDS = CERTAIN_KINDS + LEARNED_KINDS
# Every span contains a match of this pattern and none crosses a line break, so non-matching lines can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"
_MIN_CANDIDATE_LENGTH = 6


def find_rule_based_spans(line: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass its validator. Different kinds may overlap."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _DETECTION_RULES.items()
        if required_char in line
        for match in re.finditer(pattern, line)
        if is_valid(match[0])
    ]


def find_candidate_spans(line: str) -> list[Span]:
    candidates = (
        Span(kind, *match.span(1))
        for kind, patterns in _CANDIDATE_PATTERNS.items()
        for pattern in patterns
        for match in re.finditer(pattern, line)
        if len(match[1]) >= _MIN_CANDIDATE_LENGTH
        and re.search(PREFILTER_PATTERN, match[1])
    )
    return list(dict.fromkeys(candidates))

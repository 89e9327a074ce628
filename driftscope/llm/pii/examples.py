"""Synthetic training examples, so that a detector can be fitted without real personal data.

Each line embeds one value in random filler words. Some values are always PII, some never are, and the rest are PII
only after a cue word, which forces the model to learn from context.
"""

import random
import re
import string
from collections.abc import Iterator

from driftscope.llm.pii.features import CUES, NON_PII_CUES, KEY_PREFIXES, mod97
from driftscope.llm.pii.spans import LEARNED_KINDS, Span, extract_digits, passes_luhn

Example = tuple[str, list[Span]]

# In a template, {d4} expands to four characters from alphabet d, and {w} to a random word.
_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "c": string.ascii_uppercase,
    "u": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
    "w": string.ascii_lowercase,
}
_CARD_TEMPLATES = (
    "4{d3} {d4} {d4} {d4}",
    "5{d3}-{d4}-{d4}-{d4}",
    "4{d3}.{d4}.{d4}.{d4}",
    "4{d15}",
    "5{d15}",
)
_PII_TEMPLATES = {
    "mailbox": (
        "{w} [at] {w} [dot] {w3}",
        "{w}.{w}(at){w}.{w2}",
        "{w}{d2} @ {w}.{w3}",
        "{w}é{w}@{w}.{w}.{w2}",
    ),
    "host": (
        "2001:{h3}::{h4}:{h3}",
        "fe80::{h4}:{h4}:{h4}:{h4}",
        ":".join(["{h4}"] * 8),
        ":".join(["{h2}"] * 6),
    ),
    "account": (
        *_CARD_TEMPLATES,
        "DE00 {d4} {d4} {d4} {d4} {d2}",
        "GB00{c4}{d14}",
        "FR00{d23}",
    ),
    "telephone": (
        *(
            "({d3}) {d3}-{d4}",
            "{d3}-{d3}-{d4}",
            "{d3}.{d3}.{d4}",
            "0{d1} {d2} {d2} {d2} {d2}",
            "0{d2} {d4} {d4}",
        ),
        *("+{d1} ({d3}) {d3}-{d4}", "+{d2} {d2} {d4} {d4}"),
    ),
    "ssn": ("{d3}-{d2}-{d4}",),
    "secret": tuple(
        prefix + body for prefix in KEY_PREFIXES for body in ("{u16}", "{m36}")
    ),
}
_CONTEXTUAL_PII_TEMPLATES = {
    "account": (*_CARD_TEMPLATES, "{d16}"),
    "telephone": ("{d10}", "{d3}-{d4}", "0{d3}/{d7}", "{d3} {d3} {d3}", "0{d3} {d7}"),
    "ssn": ("{d9}", "{d3} {d2} {d4}"),
    "secret": (
        "{h32}",
        "{h40}",
        "{h64}",
        "{m24}",
        "{m43}=",
        "{w}{d4}",
        "{c1}{w}!{d2}{w}",
        "{m10}{d1}",
    ),
}
_NON_PII_TEMPLATES = (
    *(
        "20{d2}-0{d1}-1{d1}",
        "1{d1}.0{d1}.19{d2}",
        "19{d2}-20{d2}",
        "1{d1}:{d2}:{d2}",
        "{d2}:{d2}:{d2}:{d3}",
    ),
    *(
        "{d3}.{d2}",
        "{d5}.{d2}",
        "{d2}.{d6}",
        "{d2} {d3} {d3}",
        "{d2} {d2} {d2}",
        "{d6}",
        "{d8}",
        "{d13}",
        "{d5}-{d4}",
    ),
    *(
        "978-{d1}-{d4}-{d4}-{d1}",
        "{h8}-{h4}-{h4}-{h4}-{h12}",
        "{c2}{d20}",
        "{d16}",
        "{d20}",
        "v{d1}.{d2}.{d4}",
    ),
    *(
        "{w}-{w}-{w}-20{d2}",
        "{w}_{w}_{w}_{d3}",
        "https://{w}.{w3}/{w}/{w}/{d5}",
        "{w} @ {d1}.{d2}",
        "{w}é@{d1}.{d2}",
    ),
)


def generate_synthetic_examples(count: int, seed: int) -> Iterator[Example]:
    """Yield synthetic lines with their ground-truth PII spans."""
    rng = random.Random(seed)
    for _ in range(count):
        value, kind, cues = _draw(rng)
        prefix = _generate_filler(rng)
        if cues:
            cue = rng.choice([str.lower, str.title, str.upper])(rng.choice(cues))
            prefix += cue + rng.choice(
                [" ", ": ", "=", ' = "', " is ", " number ", " us on ", " no. "]
            )
        elif rng.random() < 0.2:
            prefix += _fill_template(
                rng.choice(["{w}: ", "{w}=", '{w} = "', "| "]), rng
            )
        suffix = (
            '" ' if prefix.endswith('"') else rng.choice([" ", " ", ", ", ". ", ") "])
        )
        yield prefix + value + suffix + _generate_filler(rng), (
            [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        )


def _draw(rng: random.Random) -> tuple[str, str | None, tuple[str, ...]]:
    """Sample a value, its PII kind (``None`` for non-PII), and the cue words that may precede it."""
    roll = rng.random()
    non_pii_cues = rng.choice([NON_PII_CUES, ()])
    if roll < 0.25:
        kind = rng.choice(LEARNED_KINDS)
        value = _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
        return (
            _with_check_digits(value) if kind == "account" else value,
            kind,
            rng.choice([CUES[kind], (), ()]),
        )
    if roll < 0.6:
        return (
            _generate_non_pii_value(rng.choice(_NON_PII_TEMPLATES), rng),
            None,
            non_pii_cues,
        )
    kind = rng.choice(list(_CONTEXTUAL_PII_TEMPLATES))
    value = _generate_non_pii_value(rng.choice(_CONTEXTUAL_PII_TEMPLATES[kind]), rng)
    return (value, kind, CUES[kind]) if roll < 0.78 else (value, None, non_pii_cues)


def _generate_non_pii_value(template: str, rng: random.Random) -> str:
    """Fill the template, retrying if the result happens to be a valid card number."""
    value = _fill_template(template, rng)
    return (
        _generate_non_pii_value(template, rng)
        if len(digits := extract_digits(value)) == 16 and passes_luhn(digits)
        else value
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(_ALPHABETS[match[1]], k=int(match[2] or rng.randint(2, 9)))
        )

    return re.sub(r"\{(\w)(\d*)\}", expand_placeholder, template)


def _generate_filler(rng: random.Random) -> str:
    """Generate random words with an occasional long number, since values often appear next to each other."""
    templates = rng.choices(["{w} ", "{d16} "], [8, 1], k=rng.randint(0, 4))
    return "".join(_generate_non_pii_value(template, rng) for template in templates)


def _with_check_digits(account: str) -> str:
    if account[0].isalpha():
        return f"{account[:2]}{98 - mod97(account.replace(' ', '')):02d}{account[4:]}"
    return next(
        card
        for digit in string.digits
        if passes_luhn(extract_digits(card := account[:-1] + digit))
    )

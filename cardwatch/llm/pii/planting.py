"""Generate synthetic training examples for corpora without PII annotations.

Synthetic PII and similar-looking non-PII values are injected between words from the corpus. All
values are random; any match with real data is coincidental.
"""

import string
from random import Random

from pyspark.sql import DataFrame

from cardwatch.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    KEY_PREFIXES,
    iban_remainder,
)
from cardwatch.llm.pii.patterns import Span, extract_digits, passes_luhn
from cardwatch.llm.sampling import sample_texts
from cardwatch.session import create_small_df

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Template placeholders for a random digit, lowercase letter, hex digit, Base32 character and
# alphanumeric character, respectively.
_WILDCARDS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
_DATE_TEMPLATES = ("##.##.19##", "19##-0#-1#", "20##-1#-0#", "#/##/19##", "##/##/20##")
_HASH_TEMPLATES = tuple("%" * length for length in (16, 24, 32, 40, 64))

# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *("?????@????.??", "????.?????@??????.???", "?é???.##@????#.???????.???"),
        *("?????? [at] ????? [dot] ???", "????(at)??????.??", "???.???? @ ?????.???"),
    ),
    "ip": (
        ":".join(["%%%%"] * 8),
        "2%%%:%%%::%%%%:%%",
        "fe80::%%%%:%%%:%%%%:%%%%",
        "2%%%:%%::%",
    ),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        *("+# (###) ###-####", "+## ## #### ####", "+# ### ###-##-##", "+###########"),
        *(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0### #######",
        ),
    ),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB## ^^^^ #### #### #### ##",
        "FR" + "#" * 25,
    ),
    "national_id": ("###-##-####",),
    "secret": tuple(
        key + ("^" * 16 if key.isupper() else "*" * 32) for key in KEY_PREFIXES
    ),
}
# Formats that are PII only after a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("#" * 10, "###-####", "### ### ###", "#### ####"),
    "national_id": ("#" * 9, "#### ######"),
    "birth_date": _DATE_TEMPLATES,
    "secret": (
        *_HASH_TEMPLATES,
        "%" * 18,
        "*" * 10,
        "*" * 24,
        "??????##",
        "????#!??##",
    ),
}
# Formats for negative examples. Hard negatives are only non-PII after a non-PII keyword.
_NON_PII_TEMPLATES = (
    *(
        *_DATE_TEMPLATES,
        *_HASH_TEMPLATES,
        "-".join("%" * length for length in (8, 4, 4, 4, 12)),
    ),
    *(
        "##:##:##",
        "20##-0#-1# ##:##",
        "#.#.##",
        "#.##.#.####",
        "19##-20##",
        "???::??????",
    ),
    *("# ### ###", "##.###.###", "#.######", "###.#######", "978-#-###-#####-#"),
    *("## ## # ### ## #", "19## 19## 20##", *("#" * length for length in range(7, 15))),
)
_HARD_NEGATIVE_TEMPLATES = (
    "#" * 16,
    "#" * 18,
    "###-#######-#######",
    "####-####-####",
    "^" * 18,
)
_CONNECTOR_TEMPLATES = (
    " {}",
    ": {}",
    "={}",
    ' = "{}"',
    ': "{}"',
    " is {}",
    " no. {}",
    " number {}",
)
_ENDINGS = (*[""] * 10, ".", ",", ";", "!!", "***")
# Number of filler words between values. Adjacent values are the hardest to separate.
_GAPS = (0, 0, 0, 1, 2, 3, 5)


def _generate_value(kind: str | None, template: str, rng: Random) -> str:
    """Fill a template with random characters. Some checksums are left invalid to simulate typos."""
    value = "".join(rng.choice(_WILDCARDS.get(char, char)) for char in template)
    if kind == "card" and rng.random() < 0.7:
        variants = (value[:-1] + digit for digit in string.digits)
        return next(
            variant for variant in variants if passes_luhn(extract_digits(variant))
        )
    if kind == "iban" and rng.random() < 0.9:
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{value[4:]}'):02d}{value[4:]}"
    return value


def _generate_phrase(
    words: list[str], rng: Random
) -> tuple[str | None, str | None, str]:
    """Return a random PII kind (None for non-PII), an optional preceding keyword and a value."""
    draw, word = rng.random(), rng.choice(words)
    if draw < 0.4:
        kind = rng.choice(list(_UNAMBIGUOUS_TEMPLATES))
        template = rng.choice(_UNAMBIGUOUS_TEMPLATES[kind])
        keyword = rng.choice([None, rng.choice(CONTEXT_KEYWORDS[kind])])
    elif draw < 0.55:
        kind = rng.choice([*_AMBIGUOUS_TEMPLATES, "secret"])
        template = rng.choice(_AMBIGUOUS_TEMPLATES[kind])
        keyword = rng.choice(CONTEXT_KEYWORDS[kind])
    elif draw < 0.75:
        kind = None
        template = rng.choice(_NON_PII_TEMPLATES)
        keyword = rng.choice([None, None, word])
    elif draw < 0.88:
        templates = rng.choice([_NON_PII_TEMPLATES, _HARD_NEGATIVE_TEMPLATES])
        kind = None
        template = rng.choice(templates)
        keyword = rng.choice(NON_PII_KEYWORDS)
    else:
        letters = _generate_value(None, "?" * rng.randint(6, 30), rng)
        return None, rng.choice([None, word]), rng.choice([letters, letters.upper()])
    return kind, keyword, _generate_value(kind, template, rng)


def generate_synthetic_line(words: list[str], rng: Random) -> tuple[str, list[Span]]:
    """Return a line with two synthetic values among filler words, and the spans of any PII."""

    def generate_filler() -> str:
        return "".join(f"{word} " for word in rng.choices(words, k=rng.choice(_GAPS)))

    line, spans = generate_filler(), []
    for _ in range(2):
        kind, keyword, value = _generate_phrase(words, rng)
        prefix, suffix = (
            rng.choice(_CONNECTOR_TEMPLATES).split("{}") if keyword else ("", "")
        )
        line += (keyword or "") + prefix
        if kind:
            spans.append(Span(kind, len(line), len(line) + len(value)))
        line += f"{value}{suffix}{rng.choice(_ENDINGS)} {generate_filler()}"
    return line.rstrip(), spans


def generate_synthetic_examples(
    documents: DataFrame, lines: int = 5_000, max_texts: int = 200, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ``spans`` rows with filler words from up to ``max_texts`` documents."""
    sample = sample_texts(
        documents.select("text"), max_texts, max_bytes=1 << 20
    ).distinct()
    texts = sorted(sample.toArrow()["text"].to_pylist())
    words = [
        word for text in texts for word in text.split() if word.rstrip(".,!?").isalpha()
    ]
    rng = Random(seed)
    examples = (generate_synthetic_line(words or ["word"], rng) for _ in range(lines))
    return create_small_df(
        documents.sparkSession, examples, f"text string, spans {SPANS_TYPE}"
    )

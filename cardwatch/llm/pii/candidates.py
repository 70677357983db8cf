"""Generate high-recall, overlapping PII candidates within a line and extract their features."""

import re
from collections import deque
from collections.abc import Iterator

from cardwatch.llm.boosting import MAX_FEATURE_VALUE
from cardwatch.llm.pii.patterns import PII_KINDS, Span, extract_digits, passes_luhn

# Prefilter: every line with a rule-based span or a candidate matches, so others can be skipped.
CANDIDATE_LINE_PATTERN = r"[0-9@=:]|[\[({](?i:at)[\])}]|[A-Z]{16}"

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": ("mail", "email", "contact", "write", "kontakt", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "host", "client", "adresse", "dirección"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "national_id": (
        "ssn",
        "passport",
        "taxpayer",
        "reisepass",
        "passeport",
        "pasaporte",
    ),
    "birth_date": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "passwort",
        "contraseña",
    ),
}
# Keywords that typically precede values that resemble PII but are not.
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "sku",
        "ticket",
        "total",
        "timestamp",
    ),
    *(
        "version",
        "commit",
        "checksum",
        "sha1",
        "sha256",
        "md5",
        "uuid",
        "published",
        "updated",
    ),
    *("bestellung", "rechnung", "commande", "facture", "pedido", "factura"),
)
# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "eyJ",
)

_AT = r"(?: ?[\[({](?i:at)[\])}] ?| @ |@)"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?|\.)"
_CANDIDATE_PATTERNS = (
    ("email", rf"(?<![\w.+-])([\w.+-]{{1,64}}+{_AT}[\w-]++(?:{_DOT}[\w-]++){{1,5}})"),
    ("ip", r"(?<![\w:])([0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7})(?![\w:])"),
    ("iban", r"(?<!\w)([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)(?!\w)"),
    ("birth_date", r"(?<![0-9])([0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4})(?![0-9])"),
    ("secret", r"""[=:] ?["']?([^\s"',;]{5,}[^\s"',;.])"""),
    (
        "secret",
        r"(?<![\w/+-])(?=[A-Za-z_/+-]*+[0-9]|[A-Z]{16})([A-Za-z0-9_/+-]{16,}+={0,2})(?!\w)",
    ),
)
_COMPILED_PATTERNS = [
    (kind, re.compile(pattern)) for kind, pattern in _CANDIDATE_PATTERNS
]

# Up to _MAX_GROUPS consecutive digit groups form a candidate of each kind whose digit count fits.
_MAX_GROUPS = 6
_DIGIT_COUNTS = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": range(9, 11),
}
_DIGIT_GROUP = re.compile(r"[+(]?([0-9]+)")
_GROUP_SEPARATORS = frozenset(["", " ", ".", "-", "/", ")", ") ", ")-"])

_CONTEXT_CHARS = 40
_WORD = re.compile(r"[^\W_]+")
_DIGITS = re.compile(r"[0-9]+")
_NEXT_GROUP = re.compile(r"[ ().+/-]{0,2}([0-9]*)")
_HEXADECIMAL = re.compile(r"[0-9A-Fa-f]+")
_PUNCTUATION = " .,-/:=\"'()+"


def _digit_runs(line: str) -> Iterator[Span]:
    window: deque[re.Match] = deque(maxlen=_MAX_GROUPS)
    for group in _DIGIT_GROUP.finditer(line):
        separator = line[window[-1].end() : group.start()] if window else ""
        if separator not in _GROUP_SEPARATORS or group[0].startswith("+"):
            window.clear()
        window.append(group)
        num_digits = 0
        for start_group in reversed(window):
            num_digits += len(start_group[1])
            kinds = (
                kind for kind, counts in _DIGIT_COUNTS.items() if num_digits in counts
            )
            yield from (Span(kind, start_group.start(), group.end()) for kind in kinds)


def generate_candidates(line: str) -> Iterator[Span]:
    """Yield all candidate PII spans. They may overlap, and most are false positives."""
    for kind, pattern in _COMPILED_PATTERNS:
        yield from (Span(kind, *match.span(1)) for match in pattern.finditer(line))
    yield from _digit_runs(line)


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the checksum is valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _character_class(character: str) -> int:
    if character.isalnum():
        return 1 if character.isdigit() else 2
    return 4 + _PUNCTUATION.find(character) if character else 0


def _keyword_distance(keywords: tuple[str, ...], words_before: list[str]) -> int:
    return next(
        (n for n, word in enumerate(reversed(words_before)) if word in keywords),
        MAX_FEATURE_VALUE,
    )


def extract_features(line: str, span: Span) -> list[int]:
    """Encode a candidate's kind, format and context as integers from 0 to ``MAX_FEATURE_VALUE``."""
    kind, start, end = span
    value = line[start:end]
    left_context = line[max(start - _CONTEXT_CHARS, 0) : start]
    digits = extract_digits(value)
    words_before = _WORD.findall(left_context.lower())
    group_sizes = [len(group) for group in _DIGITS.findall(value)] or [0]
    adjacent_chars = (
        left_context[-2:-1],
        left_context[-1:],
        line[end : end + 1],
        line[end + 1 : end + 2],
    )
    features = (
        *(kind == pii_kind for pii_kind in PII_KINDS),
        *(len(value), len(set(value)), len(digits), int(digits[:1] or 0)),
        *(sum(map(str.isupper, value)), sum(map(str.islower, value))),
        *(
            len(group_sizes),
            group_sizes[0],
            group_sizes[-1],
            min(group_sizes),
            max(group_sizes),
        ),
        *map(value.count, " .-/:+"),
        value.count("(") == value.count(")"),
        kind == "card"
        and passes_luhn(digits)
        or kind == "iban"
        and iban_remainder(value) == 1,
        bool(_HEXADECIMAL.fullmatch(value)),
        value.startswith(KEY_PREFIXES),
        *map(_character_class, adjacent_chars),
        *(
            len(_NEXT_GROUP.match(context)[1])
            for context in (left_context[::-1], line[end : end + _CONTEXT_CHARS])
        ),
        _keyword_distance(CONTEXT_KEYWORDS[kind], words_before),
        _keyword_distance(NON_PII_KEYWORDS, words_before),
    )
    return [min(feature, MAX_FEATURE_VALUE) for feature in features]

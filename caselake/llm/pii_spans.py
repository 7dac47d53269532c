"""PII span detection in a single text: rule-based matches, candidates and their features.

Offsets are in code points, and end offsets are exclusive. Every search runs in linear time.
"""

import math
import re
import string
from collections import Counter, deque
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = "email", "ip", "card", "phone"
KINDS = *BASE_KINDS, "national_id", "iban", "secret"

# API key prefixes of well-known services.
KEY_PREFIXES = "AKIA", "ASIA", "AIza", "ghp_", "sk-", "sk_live_", "xoxb-"
# A text that does not match this pattern has no base spans or candidates.
PREFILTER_PATTERN = "|".join([r"[0-9@=:]|[\[(](?i:at)[\])]", *KEY_PREFIXES])

# Keywords that typically precede each kind of PII. Those under None precede non-PII values.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write correo courriel".split(),
    "ip": "ip host client server login".split(),
    "card": "card visa mastercard credit karte carte tarjeta".split(),
    "phone": "phone tel call fax mobile telefon téléphone teléfono".split(),
    "national_id": "ssn social taxpayer".split(),
    "iban": "iban account konto compte cuenta".split(),
    "secret": "password passwd pwd secret token key apikey bearer passwort contraseña".split(),
    None: "order invoice isbn serial version build commit sha checksum sku page total".split(),
}

_CONTEXT_CHARS = 24
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER_PART_PATTERN = re.compile(r"[+(]?[0-9]+(?:[()./-]{1,2}[0-9]+)*+\)?")
_NATIONAL_ID_PATTERN = re.compile(r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}")
_DATE_PATTERN = re.compile(
    r"\b(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b"
)
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_KEY_START_PATTERN = "|".join([r"[\w+/-]*[0-9]", *KEY_PREFIXES])
# Each entry is a kind, a cheap prefilter, and a permissive pattern that captures the candidate.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(prefilter), re.compile(pattern))
    for kind, prefilter, pattern in [
        (
            "email",
            r"[@\[(]",
            rf"(?i)(?<![\w.%+-])([\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]+)++)",
        ),
        (
            "ip",
            r":[0-9A-Fa-f]{0,4}:",
            r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})\b",
        ),
        (
            "iban",
            r"[0-9]",
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        ),
        ("secret", r"[=:]", r"""[=:] ?["']?([^\s"',;&]{5,}[^\s"',;&.])"""),
        (
            "secret",
            r"",
            rf"(?<![\w+/-])(?=[\w+/-]{{20}})(?={_KEY_START_PATTERN})([\w+/-]+)",
        ),
    ]
]


class Span(NamedTuple):
    """A character range and the kind of PII it contains or may contain."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return the rule-based spans: the leftmost non-overlapping matches of each kind.

    An IP address needs octets up to 255, a card number 12 to 19 digits that pass the Luhn check,
    and a phone number a plus sign and 9 to 15 digits. If a match fails validation, its substrings
    are not retried.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in [
        ("ip", _IP_PATTERN, _is_ip_address),
        (
            "card",
            _CARD_PATTERN,
            lambda value: 12 <= len(_extract_digits(value)) <= 19
            and passes_luhn(value),
        ),
        ("phone", _PHONE_PATTERN, lambda value: 9 <= len(_extract_digits(value)) <= 15),
    ]:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that might be PII. Candidates overlap, and most are false positives."""
    for kind, prefilter, pattern in _CANDIDATE_PATTERNS:
        if prefilter.search(text):
            yield from (Span(kind, *match.span(1)) for match in pattern.finditer(text))
    # Boundaries between adjacent numbers are ambiguous, so try every short run of adjacent parts.
    starts, previous_end = deque(maxlen=6), 0
    for part in _NUMBER_PART_PATTERN.finditer(text):
        if part.start() != previous_end + 1 or text[previous_end] != " ":
            starts.clear()
        starts.append(part.start())
        previous_end, end = part.end(), part.end() - part[0].endswith(")")
        for start in starts:
            yield from (
                Span(kind, start, end) for kind in _classify_number(text[start:end])
            )


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return the format and context features of a candidate span."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start].lower()
    after = text[span.end : span.end + _CONTEXT_CHARS]
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    digits = _extract_digits(value)
    char_freqs = [count / len(value) for count in Counter(value).values()]
    preceding_words = re.findall(r"[^\W\d_]+", before)[-2:]
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        int(digits[:1] or -1),
        *map(value.count, " .-/:(+"),
        _passes_checksum(span.kind, value),
        _DATE_PATTERN.search(value) is not None,
        value.startswith(KEY_PREFIXES),
        any(word in CONTEXT_KEYWORDS[span.kind] for word in preceding_words),
        any(word in CONTEXT_KEYWORDS[None] for word in preceding_words),
        before[-1:].isalnum(),
        after[:1].isalnum(),
        before.rstrip(" \"'").endswith(("=", ":")),
        before.rstrip(" ().-")[-1:].isdigit(),
        after.lstrip(" ().-")[:1].isdigit(),
    ]


def passes_luhn(value: str) -> bool:
    """Return whether the digits of ``value`` end in a valid Luhn check digit."""
    digits = list(map(int, reversed(_extract_digits(value))))
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from ``@``, as a local-part search can be quadratic."""
    min_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < match.start():
            yield Span("email", start, match.end())
        min_start = match.end() if start < match.start() else match.start()


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _classify_number(value: str) -> Iterator[str]:
    n_digits = len(_extract_digits(value))
    if _IP_PATTERN.fullmatch(value):
        yield "ip"
    if 12 <= n_digits <= 19:
        yield "card"
    if 7 <= n_digits <= 15:
        yield "phone"
    if _NATIONAL_ID_PATTERN.fullmatch(value):
        yield "national_id"


def _passes_checksum(kind: str, value: str) -> bool:
    if kind == "ip":
        return (
            "::" in value or value.count(":") == 7
            if ":" in value
            else _is_ip_address(value)
        )
    return (
        passes_luhn(value)
        if kind == "card"
        else kind == "iban" and iban_remainder(value) == 1
    )

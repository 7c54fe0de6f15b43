"""Find candidate PII spans: high-confidence matches first, then ambiguous ones for the labelers.

Every search is linear in the length of the text, even on long runs of digits or letters.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_NAME_WORD = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
# Formats that contain a digit. A match must not be part of a longer word or number.
_NUMERIC_FORMATS = {
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "ipv6": r"(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{1,2}[0-9]{6,9}|[0-9]{9}",
    "local_phone": r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])(?:[0-9]{2,4}[ .-]){0,3}[0-9]{2,8}",
    "birth_date": r"[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "address": rf"[0-9]{{1,5}},? (?:rue (?:de la |du |de )?)?{_NAME_WORD}(?: {_NAME_WORD}){{0,3}}",
}
_NUMERIC_PATTERNS = {
    kind: re.compile(rf"(?<![\w.+-])(?:{pattern})(?![\w-]|[.:][0-9])")
    for kind, pattern in _NUMERIC_FORMATS.items()
}
_MIN_PHONE_DIGITS = 7
_OBFUSCATED_AT = re.compile(r"[\[(]at[\])]")
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}"
    r"(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}){1,8}"
)
_NEXT_NAME = rf" ((?:[A-Z]\. )?{_NAME_WORD}(?:-{_NAME_WORD})?)(?!\w)"
_NAME = re.compile(rf"{_NAME_WORD}(?={_NEXT_NAME}(?:{_NEXT_NAME})?)")

KINDS = (*HIGH_CONFIDENCE_KINDS, *_NUMERIC_PATTERNS, "spelled_email", "name")


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def candidate_spans(text: str) -> list[Span]:
    """Return the high-confidence spans, plus any ambiguous spans that don't overlap them."""
    confident = list(_find_emails(text))
    name_matches = (
        (match, group)
        for match in _NAME.finditer(text)
        for group in (1, 2)
        if match[group]
    )
    ambiguous = [
        Span("name", match.start(), match.end(group)) for match, group in name_matches
    ]
    if "at]" in text or "at)" in text:
        ambiguous += _search_matching_lines(
            text, _OBFUSCATED_AT, {"spelled_email": _OBFUSCATED_EMAIL}
        )
    for span in _search_matching_lines(
        text, _DIGIT, {"ip": _IP, "card": _CARD, "phone": _PHONE, **_NUMERIC_PATTERNS}
    ):
        if _is_valid_match(span.kind, text[span.start : span.end]):
            (confident if span.kind in HIGH_CONFIDENCE_KINDS else ambiguous).append(
                span
            )
    if not (confident and ambiguous):
        return confident + ambiguous
    covered = bytearray(len(text))
    for span in confident:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return confident + [
        span for span in ambiguous if covered.find(1, span.start, span.end) < 0
    ]


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of a string."""
    return "".join(_DIGIT.findall(value))


def _search_matching_lines(
    text: str, prefilter: re.Pattern, patterns: dict[str, re.Pattern]
) -> Iterator[Span]:
    """Search only the lines that match ``prefilter``. No pattern spans multiple lines."""
    end = 0
    while hit := prefilter.search(text, end):
        start = text.rfind("\n", 0, hit.start()) + 1
        end = text.find("\n", hit.end())
        end = len(text) if end < 0 else end
        for kind, pattern in patterns.items():
            for match in pattern.finditer(text, start, end):
                yield Span(kind, *match.span())


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each ``@``; trying every start would be quadratic."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = extract_digits(value)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return kind != "local_phone" or len(digits) >= _MIN_PHONE_DIGITS


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0

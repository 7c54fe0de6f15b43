"""Weak supervision labeling functions for PII. Each votes 1 (PII), -1 (not PII) or 0 (abstain)."""

import ipaddress
import re
from collections.abc import Callable
from typing import NamedTuple

from tonemill.llm.common_words import ALL_COMMON_WORDS
from tonemill.llm.personal_patterns import HIGH_CONFIDENCE_KINDS, Span, extract_digits

CONTEXT_CHARACTERS = 48

_CONTEXT_WORDS = 4
_WORD = re.compile(r"[^\W\d_]+")

# Gazetteers: frequent names, street words and mail hosts in English, German, French and Spanish.
_GIVEN_NAMES = frozenset(
    """james mary john patricia robert jennifer michael linda william elizabeth david barbara
    richard susan joseph jessica thomas sarah charles karen daniel nancy matthew lisa paul emily
    mark laura peter anna jane alice emma olivia george helen hans klaus jürgen stefan wolfgang
    ursula monika sabine petra jean pierre michel jacques nicolas marie nathalie isabelle sophie
    josé juan carlos luis antonio manuel maría maria carmen ana lucía wei mohammed ahmed fatima
    """.split()
)
_SURNAMES = frozenset(
    """smith johnson williams brown jones miller davis wilson anderson taylor moore jackson martin
    lee thompson harris clark lewis robinson walker doe müller schmidt schneider fischer weber meyer
    wagner becker schulz hoffmann bernard dubois durand dupont moreau laurent lefebvre garcía garcia
    rodríguez rodriguez gonzález gonzalez fernández lópez lopez martínez martinez sánchez pérez wang
    chen zhang kim nguyen khan singh patel""".split()
)
_STREET_WORDS = frozenset(
    "street avenue ave road rd boulevard blvd lane drive court terrace way rue calle".split()
)
_MAIL_WORDS = frozenset(
    "gmail yahoo outlook hotmail icloud gmx com org net edu".split()
)
_IBAN_COUNTRIES = frozenset(
    "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
)
_TITLES = frozenset(
    "mr mrs ms miss dr prof herr frau monsieur madame señor señora dear".split()
)
_NON_NAME_WORDS = _TITLES.union(
    ALL_COMMON_WORDS,
    _STREET_WORDS,
    """inc ltd gmbh company university institute foundation bank hospital school city county river
    park airport north south east west new san united public general license version""".split(),
)

# Context keywords that signal each kind of PII, and keywords that signal non-PII numbers.
_PHONE_CUES = (
    "phone tel telephone call mobile cell fax contact telefon téléphone teléfono"
)
_MAIL_CUES = "email mail contact write reach courriel correo"
_HOST_CUES = "ip ipv address host client login"
_CUES = {
    "email": _MAIL_CUES,
    "spelled_email": _MAIL_CUES,
    "phone": _PHONE_CUES,
    "local_phone": _PHONE_CUES,
    "ip": _HOST_CUES,
    "ipv6": _HOST_CUES,
    "card": "card visa mastercard credit debit karte carte tarjeta",
    "iban": "iban account bank transfer konto compte cuenta",
    "national_id": "ssn social passport taxpayer identity reisepass passeport pasaporte dni",
    "birth_date": "born birth birthday dob geboren geburtsdatum né née naissance nacido nacida",
    "address": "address lives live resides home ship wohnt adresse habite dirección vive",
    "name": "name named signed sincerely regards patient customer contact author nom nombre",
}
_NON_PII_CUES = frozenset(
    "version order invoice isbn serial sku ticket build pages total price model part".split()
)

# Introductions and sign-offs, which are almost always followed by a person's name.
_INTRODUCTION = re.compile(
    r"(?i)\b(?:name is|name:|mein name ist|je m'appelle|me llamo|(?:signed|written) by|author:"
    r"|sincerely|regards|mr|mrs|ms|dr|prof|herr|frau|monsieur|madame|señor|señora)[.,]?\s+\Z"
)
# Common surname suffixes.
_SURNAME_ENDINGS = tuple(
    "sson nson rson ova ski ska vich enko escu poulos berg mann".split()
)

_STRICT_FORMS = {
    "national_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "local_phone": re.compile(
        r"\([2-9][0-9]{2}\) ?[0-9]{3}[ .-][0-9]{4}|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}"
        r"|0[1-9](?:[ .][0-9]{2}){4}"
    ),
    "spelled_email": re.compile(r".*[\[(]dot[\])].*"),
}


class Mention(NamedTuple):
    """A candidate span and its context. ``words`` and ``words_before`` are lowercased."""

    kind: str
    value: str
    words: list[str]
    words_before: list[str]
    text_before: str


def extract_mention(
    text: str, span: Span, context_chars: int = CONTEXT_CHARACTERS
) -> Mention:
    """Extract a span from the text, along with up to ``context_chars`` preceding characters."""
    value = text[span.start : span.end]
    text_before = text[max(span.start - context_chars, 0) : span.start]
    words_before = _WORD.findall(text_before.lower())[-_CONTEXT_WORDS:]
    return Mention(
        span.kind, value, _WORD.findall(value.lower()), words_before, text_before
    )


def _label_strict_format(found: Mention) -> int:
    pattern = _STRICT_FORMS.get(found.kind)
    return int(
        found.kind in HIGH_CONFIDENCE_KINDS
        or bool(pattern and pattern.fullmatch(found.value))
    )


def _label_valid_value(found: Mention) -> int:
    if found.kind == "iban":
        iban = found.value.replace(" ", "")
        digits = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
        return 1 if int(digits) % 97 == 1 else -1
    if found.kind in ("ip", "ipv6"):
        try:
            ipaddress.ip_address(found.value)
        except ValueError:
            return -1
        return 1
    return int(found.kind == "card")


def _label_placeholder(found: Mention) -> int:
    digits = extract_digits(found.value)
    has_repeated_word = found.kind == "name" and found.words[0] == found.words[-1]
    return -int(has_repeated_word or (len(digits) > 5 and len(set(digits)) == 1))


def _label_known_prefix(found: Mention) -> int:
    if found.kind == "iban":
        return int(found.value[:2] in _IBAN_COUNTRIES)
    may_contain_name = found.kind in ("name", "email", "spelled_email")
    return int(may_contain_name and not _GIVEN_NAMES.isdisjoint(found.words[:1]))


def _label_known_suffix(found: Mention) -> int:
    if found.kind == "address":
        return int(not _STREET_WORDS.isdisjoint(found.words))
    if found.kind in ("email", "spelled_email"):
        return int(not _MAIL_WORDS.isdisjoint(found.words[-2:]))
    return int(found.kind == "name" and found.words[-1] in _SURNAMES)


def _label_non_name_word(found: Mention) -> int:
    boundary_words = found.words[:1] + found.words[-1:]
    return -int(found.kind == "name" and not _NON_NAME_WORDS.isdisjoint(boundary_words))


def _label_context_cue(found: Mention) -> int:
    return int(any(cue in found.words_before for cue in _CUES[found.kind].split()))


def _label_after_title(found: Mention) -> int:
    return int(found.kind == "name" and not _TITLES.isdisjoint(found.words_before[-1:]))


def _label_after_introduction(found: Mention) -> int:
    return int(found.kind == "name" and bool(_INTRODUCTION.search(found.text_before)))


def _label_surname_suffix(found: Mention) -> int:
    return int(found.kind == "name" and found.words[-1].endswith(_SURNAME_ENDINGS))


def _label_non_pii_cue(found: Mention) -> int:
    return -int(not _NON_PII_CUES.isdisjoint(found.words_before[-2:]))


LABELERS: dict[str, Callable[[Mention], int]] = {
    "regex: strict form": _label_strict_format,
    "regex: valid value": _label_valid_value,
    "regex: placeholder": _label_placeholder,
    "regex: introduction": _label_after_introduction,
    "regex: surname ending": _label_surname_suffix,
    "gazetteer: beginning": _label_known_prefix,
    "gazetteer: ending": _label_known_suffix,
    "gazetteer: no name": _label_non_name_word,
    "context: announced": _label_context_cue,
    "context: title": _label_after_title,
    "context: impersonal": _label_non_pii_cue,
}

# Features for the final classifier, in addition to the span's kind and the labeler votes.
FEATURE_EXTRACTORS: dict[str, Callable[[Mention], bool]] = {
    "after a colon": lambda found: found.text_before.rstrip(" ").endswith(":"),
    "begins a sentence": lambda found: found.text_before.rstrip(" ")[-1:] in ".!?\n",
    "inside a word": lambda found: found.text_before[-1:].isalnum(),
    "long": lambda found: len(found.value) >= 12,
}

"""Weak supervision labeling functions for PII. Each votes on a candidate span: 1 (PII), -1 (not PII) or 0 (abstain)."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from fareline.llm.personal_spans import Span, extract_digits, passes_luhn


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


@dataclass(frozen=True)
class Gazetteers:
    """Lowercase word lists. The defaults cover only common entries; supply larger lists for your languages."""

    given_names: frozenset[str] = _words(
        "ahmed ali alice ana andrew anna barbara bob carlos carmen charles daniel david elena elizabeth emily emma "
        "fatima hans ivan james jane jean jennifer jessica john jose josé joseph juan julia karen klaus laura linda "
        "lisa luis maria maría marie mary michael mohammed olga olivia patricia paul peter pierre priya richard "
        "robert sarah sofia sophie susan thomas wei william yuki"
    )
    family_names: frozenset[str] = _words(
        "anderson becker bernard brown chen davis doe dubois dupont fernandez fischer garcia garcía gonzalez hernandez "
        "ivanov jackson johnson jones khan kim kumar lee lopez lópez martin martinez meyer miller moore moreau müller "
        "nguyen patel perez rodriguez rossi sanchez sato schmidt schneider silva singh smith tanaka taylor thompson "
        "wagner wang weber williams wilson zhang"
    )
    street_types: frozenset[str] = _words(
        "ave avenue blvd boulevard court drive lane place rd road st street terrace way"
    )
    impersonal: frozenset[str] = _words(
        "airport association bank college commons company corporation foundation hospital hotel inc institute library "
        "licence license ltd museum park public school software state states university version"
    )
    mail_domains: frozenset[str] = _words("com edu gmail hotmail net org outlook yahoo")


# Context words that precede each PII type, and words that precede or follow non-PII numbers.
_PHONE_CUES = _words(
    "call cell fax mobile phone tel telefon telephone téléphone teléfono"
)
_ID_CUES = _words("insurance passport security ssn taxpayer")
_PAYMENT_CUES = _words(
    "account amex card carte credit debit iban konto kreditkarte mastercard tarjeta visa"
)
CUES = {
    "email": _words("contact correo courriel email mail reach write"),
    "ip": _words("client host ip login"),
    "card": _PAYMENT_CUES,
    "phone": _PHONE_CUES,
    "national_id": _ID_CUES,
    "account": _PAYMENT_CUES,
    "birth_date": _words("birth birthday born dob geboren"),
    "address": _words("address adresse deliver dirección lives living resides ship"),
    "name": _words(
        "contact dear dr frau herr madame monsieur mr mrs ms name patient prof regards señor señora signed"
    ),
    "number": _PHONE_CUES | _ID_CUES | _PAYMENT_CUES,
}
NEGATIVE_CUES = _words(
    "build doi invoice isbn issn order part patent population release serial sku ticket tracking version"
)
UNITS = _words(
    "bytes dollars eur euros inhabitants kg km miles people seconds tons units usd views"
)
# Card number prefixes of the major payment networks.
CARD_PREFIXES = ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "65")

_CONTEXT_CHARACTERS = 48
_LETTERS = re.compile(r"[^\W\d_]+")


class Candidate(NamedTuple):
    """Features of a span: its text, its digits, and the lowercase words in, before and after it."""

    span: Span
    text: str
    digits: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def at(cls, text: str, span: Span) -> "Candidate":
        """Build a candidate from a span of ``text``."""
        span_text = text[span.start : span.end]
        before = _LETTERS.findall(
            text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].lower()
        )[-3:]
        after = _LETTERS.findall(
            text[span.end : span.end + _CONTEXT_CHARACTERS].lower()
        )[:1]
        return cls(
            span,
            span_text,
            extract_digits(span_text),
            _LETTERS.findall(span_text.lower()),
            before,
            after,
        )


def strict_form(candidate: Candidate, _: Gazetteers) -> int:
    """Vote PII for spans that match a strict format and passed validation."""
    return int(candidate.span.certain)


def known_layout(candidate: Candidate, _: Gazetteers) -> int:
    """Vote PII for known identifier formats, and non-PII for dates and bare numbers, which are usually not personal."""
    return {"birth_date": -1, "number": -1, "address": 0, "name": 0}.get(
        candidate.span.kind, 1
    )


def check_digits(candidate: Candidate, _: Gazetteers) -> int:
    """Vote PII for a valid checksum and non-PII for an invalid IBAN. Abstain on invalid cards, which may be typos."""
    if candidate.span.kind == "account":
        iban = candidate.text.replace(" ", "")
        return (
            1
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else -1
        )
    return int(candidate.span.kind == "card" and passes_luhn(candidate.digits))


def placeholder_digits(candidate: Candidate, _: Gazetteers) -> int:
    """Vote non-PII for long numbers with at most two distinct digits."""
    return -int(len(candidate.digits) >= 9 and len(set(candidate.digits)) <= 2)


def listed_start(candidate: Candidate, lists: Gazetteers) -> int:
    """Vote PII for a known given name or card prefix, non-PII for other names. Skip places, which may be named after people."""
    if (
        candidate.span.kind == "name"
        and len(candidate.words) > 1
        and candidate.words[-1] not in lists.impersonal
    ):
        return -1 if lists.given_names.isdisjoint(candidate.words[:-1]) else 1
    return int(
        candidate.span.kind == "card" and candidate.digits.startswith(CARD_PREFIXES)
    )


def listed_end(candidate: Candidate, lists: Gazetteers) -> int:
    """Vote PII for a known family name, email domain or street type, and non-PII for an address with no street type."""
    if candidate.span.kind == "address":
        return -1 if lists.street_types.isdisjoint(candidate.words[1:]) else 1
    gazetteer = {"name": lists.family_names, "email": lists.mail_domains}.get(
        candidate.span.kind, frozenset()
    )
    return int(not gazetteer.isdisjoint(candidate.words[-2:]))


def impersonal_name(candidate: Candidate, lists: Gazetteers) -> int:
    """Vote non-PII for names that look like an organization or a headline, or that contain repeated words."""
    words = candidate.words
    is_non_pii = (
        len(words) > 5
        or len(set(words)) < len(words)
        or not lists.impersonal.isdisjoint(words)
    )
    return -int(candidate.span.kind == "name" and is_non_pii)


def announced(candidate: Candidate, _: Gazetteers) -> int:
    """Vote PII for spans preceded by a context cue for their type."""
    return int(not CUES[candidate.span.kind].isdisjoint(candidate.before))


def other_number(candidate: Candidate, _: Gazetteers) -> int:
    """Vote non-PII for numbers preceded by a negative cue or followed by a unit."""
    is_non_pii = not NEGATIVE_CUES.isdisjoint(
        candidate.before[-2:]
    ) or not UNITS.isdisjoint(candidate.after)
    return -int(bool(candidate.digits) and is_non_pii)


# Labeling functions and their prior accuracies, used until they are re-estimated from the corpus.
LABELERS: dict[Callable[[Candidate, Gazetteers], int], float] = {
    strict_form: 0.98,
    known_layout: 0.8,
    check_digits: 0.95,
    placeholder_digits: 0.95,
    listed_start: 0.75,
    listed_end: 0.85,
    impersonal_name: 0.97,
    announced: 0.9,
    other_number: 0.97,
}

"""Locate personal data (PII) in text: strict-format matches, and looser candidates for the classifier.

Offsets are in code points, and end offsets are exclusive. Every search is linear in the length of the text.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *CERTAIN_KINDS,
    "national_id",
    "account",
    "birth_date",
    "address",
    "name",
    "number",
)


class Span(NamedTuple):
    """A text span. A ``certain`` span matches a strict format and counts as personal data regardless of the model."""

    kind: str
    start: int
    end: int
    certain: bool = False


_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_NUMBER = re.compile(
    r"""(?=[0-9A-Z+(])(?<![\w.+-])(?:
        (?P<card>[0-9]{4}(?P<gap>[ .-]?)[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{4})
      | (?P<national_id>[0-9]{3}-[0-9]{2}-[0-9]{4})
      | (?P<phone>(?:\+?[0-9]{1,3}[ .-])?(?:\([0-9]{3}\)[ ]?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})
      | (?P<account>[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[0-9][A-Z0-9]{0,2})?)
      | (?P<birth_date>[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2})
      | (?P<address>[0-9]{1,5}(?:[ ][A-Z][a-z]{1,20}){2,4})
      | (?P<number>[0-9](?:[ /-]?[0-9]){6,18})
    )(?!\w)""",
    re.VERBOSE,
)
_OBFUSCATED_AT = re.compile(r"[\[({](?:at|AT)[\])}]")
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.%+-])[\w.%+-]{1,64} ?[\[({]at[\])}] ?[\w-]{1,63}(?:(?: ?[\[({]dot[\])}] ?|\.)[\w-]{1,63}){1,5}",
    re.IGNORECASE,
)
_CAPITALISED_WORDS = re.compile(
    r"[A-ZÀ-Þ](?<!\w\w)[a-zß-ÿ]+(?:(?:\.(?:(?<=\b[MD]r\.)|(?<=\bMs\.)|(?<=\bMrs\.)|(?<=\bProf\.)))? [A-ZÀ-Þ][a-zß-ÿ]+)+"
)


def find_certain_spans(text: str) -> list[Span]:
    """Find email and IPv4 addresses, card numbers that pass the Luhn check, and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, not shortened.
    """
    spans = list(_find_emails(text))
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span(), True)
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def find_candidate_spans(text: str, name_prefixes: frozenset[str]) -> list[Span]:
    """Find the ``certain`` spans, plus any other text that resembles a number, an address or a name.

    ``name_prefixes`` are lowercase words that may appear capitalized before a name without being part of it.
    """
    spans = find_certain_spans(text)
    masked_text = replace_spans(
        text, spans, lambda span: "\0" * (span.end - span.start)
    )
    if _DIGIT.search(masked_text):
        spans += [
            Span(match.lastgroup, *match.span())
            for match in _NUMBER.finditer(masked_text)
        ]
    if any(bracket in masked_text for bracket in "[({") and _OBFUSCATED_AT.search(
        masked_text
    ):
        spans += [
            Span("email", *match.span())
            for match in _OBFUSCATED_EMAIL.finditer(masked_text)
        ]
    for match in _CAPITALISED_WORDS.finditer(masked_text):
        start = match.start()
        for word in match[0].split(" ", 4)[:-1]:
            if word.lower().rstrip(".") not in name_prefixes:
                break
            start += len(word) + 1
        spans.append(Span("name", start, match.end()))
    return spans


def replace_spans(
    text: str, spans: list[Span], replacement: Callable[[Span], str]
) -> str:
    """Replace the spans in ``text``. If two spans overlap, the later one is trimmed to its non-overlapping part."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > cursor:
            parts += [
                text[cursor : span.start],
                replacement(span._replace(start=max(span.start, cursor))),
            ]
            cursor = span.end
    return "".join([*parts, text[cursor:]]) if parts else text


def extract_digits(text: str) -> str:
    """Return the ASCII digits in ``text``."""
    return "".join(_DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    """Return whether a card number ends in a valid Luhn check digit."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding outward from the @ sign; a left-to-right search would be quadratic on long words."""
    search_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end(), True)
            search_start = domain.end()


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    return 13 <= len(digits := extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(extract_digits(match)) <= 15

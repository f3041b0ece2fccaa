"""Linear-time detection of email addresses, IP addresses, card numbers and phone numbers in text."""

import re
from collections.abc import Iterator

import regex

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

# Emails are matched outwards from the "@", and IP addresses only from the start of a digit run. Matching at every
# position would give the same results but take quadratic time on long runs of letters or digits.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_LOCAL_PART = regex.compile(r"[A-Za-z0-9._%+-]+", regex.REVERSE)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Prefilter: every IP address and card number lies within a match of this pattern, and most texts have no match.
_NUMERIC = re.compile(r"[0-9][0-9 .-]{6,}")


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) < 4 and int(digits or 0) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    """Return whether `text` has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)
    weighted = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(weighted) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART.match(text, last_end, domain.start()):
            last_end = domain.end()
            yield "email", local_part.start(), last_end


def find_identifiers(text: str | None) -> list[Span]:
    """Return a (kind, start, end) span per identifier, sorted by start and then kind. Offsets are in code points.

    Within a kind, matches are leftmost and non-overlapping. A match that fails validation is dropped without retrying
    a shorter one. Matches of different kinds may overlap.
    """
    text = text or ""
    spans = list(_find_emails(text))
    for region in _NUMERIC.finditer(text):
        for kind, pattern, is_valid in (("ip", _IP, _is_ip), ("card", _CARD, _is_card)):
            spans += (
                (kind, *match.span())
                for match in pattern.finditer(text, *region.span())
                if is_valid(match[0])
            )
    spans += (
        ("phone", *match.span())
        for match in _PHONE.finditer(text)
        if 10 <= len(_extract_digits(match[0])) <= 15
    )
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def canonicalize_identifier(kind: str, value: str) -> str:
    """Return a canonical `kind:value` key: digits only for cards and phones, lowercase otherwise."""
    return f"{kind}:{_extract_digits(value) if kind in ('card', 'phone') else value.lower()}"


def build_placeholders(spans: list[Span]) -> list[tuple[int, int, str]]:
    """Return (start, end, placeholder) edits for sorted spans. Overlapping spans merge and use the first one's kind."""
    edits: list[tuple[int, int, str]] = []
    for kind, start, end in spans:
        if edits and start < edits[-1][1]:
            edits[-1] = edits[-1][0], max(end, edits[-1][1]), edits[-1][2]
        else:
            edits.append((start, end, f"[{kind.upper()}]"))
    return edits

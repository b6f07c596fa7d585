"""Detection of PII mentions and candidate PII tokens in a single text. All scans run in linear time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import regex

# Maximum words per context cue, and the number of characters searched on each side of a mention.
CONTEXT_WORDS = 2
_CONTEXT_CHARS = 80


class Mention(NamedTuple):
    """A span in code points, with its ``kind`` if a rule matched and its ``(side, phrase)`` context cues."""

    kind: str | None
    start: int
    end: int
    value: str
    cues: list[tuple[str, str]]


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each PII kind to a (pattern, validator) pair. The lookbehinds do not affect the matches; they only
# stop the search from restarting inside a run of characters that has just failed to match.
_RULES = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}
PII_KINDS = tuple(_RULES)

# Every mention contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"
_PREFILTER_REGEX = regex.compile(PREFILTER_PATTERN)
_TOKEN_REGEX = regex.compile(r"@?\w++(?:[.@+/-]\w++)*+")
_MIN_TOKEN_LENGTH = 6


def find_rule_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping those that fail validation."""
    for kind, (pattern, is_valid) in _RULES.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def mentions(text: str) -> list[Mention]:
    """Return all rule matches, plus other sufficiently long tokens that contain a digit or ``@``."""
    spans = list(find_rule_spans(text))
    matched_mask = bytearray(len(text))
    for _, start, end in spans:
        matched_mask[start:end] = b"\1" * (end - start)
    for token in _TOKEN_REGEX.finditer(text):
        start, end = token.span()
        if (
            end - start >= _MIN_TOKEN_LENGTH
            and not token[0].isalpha()
            and _PREFILTER_REGEX.search(token[0])
        ):
            if not any(matched_mask[start:end]):
                spans.append((None, start, end))
    return [
        Mention(kind, start, end, text[start:end], _extract_context(text, start, end))
        for kind, start, end in spans
    ]


def _extract_context(text: str, start: int, end: int) -> list[tuple[str, str]]:
    """Return the word n-grams just before and after a span, excluding characters attached to the span."""
    words_before = (
        f"{text[max(0, start - _CONTEXT_CHARS) : start]}_".encode().lower().split()[:-1]
    )
    words_after = f"_{text[end : end + _CONTEXT_CHARS]}".encode().lower().split()[1:]
    ngram_sizes = range(1, CONTEXT_WORDS + 1)
    cues = [
        ("before", words_before[-n:]) for n in ngram_sizes if n <= len(words_before)
    ]
    cues += [("after", words_after[:n]) for n in ngram_sizes if n <= len(words_after)]
    return [(side, b" ".join(words).decode()) for side, words in cues]

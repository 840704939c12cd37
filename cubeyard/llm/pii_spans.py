"""Rule-based PII matching and candidate span generation for the CRF, on a single text."""

import re
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from cubeyard.llm.semi_crf import Lattice

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "national_id", "iban", "secret", "person", "address")
FEATURE_SLOTS = 1 << 16
# Segment size limits that bound the dynamic program. Token length is unlimited.
MAX_ENTITY_TOKENS, MAX_ENTITY_WORDS = 20, 7
CHARS_BEFORE, CHARS_AFTER = 24, 2
# Longer spans rarely repeat, so they bypass the feature cache.
CACHED_FORMS, CACHED_FORM_CHARS = 1 << 15, 200
DIGIT_MASK_TABLE = str.maketrans(string.digits, "9" * 10)

EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_PATTERN = re.compile("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")

# Titles before a person's name, in English, German, French and Spanish.
TITLES = ("Mr", "Mrs", "Ms", "Mx", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
# The last word of a street address.
STREET_SUFFIXES = ("Street", "Road", "Avenue", "Lane", "St")
# Suffixes of config keys that hold secrets.
SECRET_NAME_SUFFIXES = (
    "key",
    "token",
    "secret",
    "password",
    "passwd",
    "pwd",
    "passwort",
    "contraseña",
)
# Common given names in English, German, French and Spanish.
GIVEN_NAMES = (
    "Ana Andreas Anna Antonio Carlos Carmen Claire Daniel David Elizabeth Emma Hans Isabel James "
    "Javier Jean Jennifer John José Juan Julia Laura Linda Lucía Lukas Manuel Maria Marie Mary "
    "Michael Michel Monika Nicolas Paul Peter Pierre Robert Sarah Sophie Stefan Thomas William"
).split()
# In order of priority: a long key or encoded secret, an alphanumeric run, or a single symbol.
TOKEN_PATTERN = re.compile(
    r"[A-Za-z0-9][A-Za-z0-9+/_-]{38,}[A-Za-z0-9](?:==?(?![^\W_]))?|[^\W_]+|\S"
)


class Span(NamedTuple):
    """A PII span with code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def find_rule_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, Luhn-valid card numbers and international phone numbers."""
    spans = list(_find_email_addresses(text))
    for kind, pattern, is_valid in (
        ("ip", IP_PATTERN, _is_ip),
        (
            "card",
            CARD_PATTERN,
            lambda found: 14 <= len(digits := _extract_digits(found)) <= 19
            and passes_luhn(digits),
        ),
        ("phone", PHONE_PATTERN, lambda found: 10 <= len(_extract_digits(found)) <= 15),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an ASCII alphanumeric IBAN, which is 1 if it is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


class LatticeBuilder:
    """Builds lattices of candidate segments for the CRF.

    Apart from checksums, features don't depend on digit values. They are cached by the
    digit-masked span, which keeps numeric tables cheap to process.
    """

    def __init__(self):
        self._slots = lru_cache(CACHED_FORMS)(_feature_slots)

    def of(
        self, text: str, regions: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[Lattice, list[tuple[int, int]]]]:
        """Yield the lattice and segment offsets for each region of ``text`` that has candidates.

        Text between the regions is treated as non-PII, so each region is decoded independently.
        """
        for start, stop in regions:
            window_start = max(start - CHARS_BEFORE, 0)
            window = text[window_start : stop + CHARS_AFTER]
            tokens = [
                token.span()
                for token in TOKEN_PATTERN.finditer(
                    window, start - window_start, stop - window_start
                )
            ]
            segments = list(_candidate_segments(window, tokens))
            if not segments:
                continue
            offsets = [(tokens[first][0], tokens[last][1]) for first, last in segments]
            first_tokens, last_tokens = np.array(segments).T
            lattice = Lattice(
                len(tokens),
                first_tokens,
                last_tokens + 1,
                self._features(window, offsets),
            )
            yield lattice, [
                (window_start + span_start, window_start + span_end)
                for span_start, span_end in offsets
            ]

    def _features(self, text: str, offsets: list[tuple[int, int]]) -> np.ndarray:
        masked = text.translate(DIGIT_MASK_TABLE)
        features = []
        context_by_start = {
            start: _context_before(masked, start) for start in dict(offsets)
        }
        for start, end in offsets:
            featurize = (
                self._slots if end - start <= CACHED_FORM_CHARS else _feature_slots
            )
            after = masked[end : end + CHARS_AFTER]
            features.append(
                featurize(
                    masked[start:end],
                    *context_by_start[start],
                    after,
                    *_validate_checksums(text[start:end]),
                )
            )
        return np.array(features, np.uint16)


def _candidate_segments(
    text: str, tokens: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield (first, last) token indices of segments within the entity size limits, ordered by end."""
    for last, (last_start, _) in enumerate(tokens):
        if not text[last_start].isalnum():
            continue
        n_gaps = 0
        for first in range(last, max(last - MAX_ENTITY_TOKENS, -1), -1):
            start, stop = tokens[first]
            n_gaps += first < last and stop < tokens[first + 1][0]
            if n_gaps >= MAX_ENTITY_WORDS:
                break
            if text[start].isalnum() or text[start] in "+(":
                yield first, last


def _context_before(text: str, start: int) -> tuple[tuple[str, ...], str]:
    """Return the last two words and the last two characters before ``start``."""
    before = text[max(start - CHARS_BEFORE, 0) : start]
    return tuple(re.findall(r"[^\W\d_]+", before.lower())[-2:]), before[-2:]


def _validate_checksums(span: str) -> tuple[bool, bool, bool]:
    """Return flags for whether the span is a valid card number, IPv4 address or IBAN."""
    compact = span.replace(" ", "").replace("-", "")
    return (
        13 <= len(compact) <= 19 and compact.isdecimal() and passes_luhn(compact),
        bool(IP_PATTERN.fullmatch(span)) and _is_ip(span),
        bool(IBAN_PATTERN.fullmatch(compact)) and iban_remainder(compact) == 1,
    )


def _find_email_addresses(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain, which stays linear on long runs of letters."""
    prev_end = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in EMAIL_LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            prev_end = domain.end()
            yield Span("email", start, prev_end)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _word_shape(text: str, sized: bool = False) -> str:
    """Map words to 'a', 'A' or 'Aa', numbers to '9' or their length, other alphanumerics to 'x'."""

    def get_token_shape(match: re.Match) -> str:
        token = match[0]
        if token.isdigit():
            return str(len(token)) if sized else "9"
        has_standard_case = token.islower() or token.isupper() or token.istitle()
        if token.isalpha() and has_standard_case and len(token) < 24:
            return "a" if token.islower() else "A" if token.isupper() else "Aa"
        return f"x{min(len(token) // 6, 6)}" if sized else "x"

    return re.sub(r"[^\W_]+", get_token_shape, text)


def _feature_slots(
    span: str,
    words: tuple,
    before: str,
    after: str,
    is_card: bool,
    is_ip: bool,
    is_iban: bool,
) -> list[int]:
    """Return hashed feature indices for the span's shape, checksums and surrounding context."""
    shape = _word_shape(span)
    left_shape = _word_shape(before)
    right_shape = _word_shape(after)
    shape_chars = "".join(sorted(set(shape)))
    sized_shape = _word_shape(span, sized=True)
    prev_word = "".join(words[-1:])
    boundary_flags = not re.search(r"\w[-.@:_/+]?\Z|\+\Z", left_shape), not re.match(
        r"[-.@:_/]?\w", right_shape
    )
    cue_flags = prev_word.title() in TITLES, prev_word.endswith(SECRET_NAME_SUFFIXES)
    format_flags = (
        is_ip,
        bool(re.fullmatch(r"[^\s@]++@[^\s@]+\.[^\W\d_]++", span)),
        is_iban,
        bool(re.fullmatch("[9a-f]{1,4}(?::[9a-f]{0,4}){3,7}", span)),
    )
    features = (
        boundary_flags,
        shape,
        sized_shape,
        (sized_shape, boundary_flags),
        (shape_chars, span.count("9")),
        (shape_chars, len(span) // 6, span.count(" ")),
        (is_card, shape_chars),
        (format_flags, boundary_flags),
        prev_word,
        (prev_word, shape),
        (cue_flags, shape),
        (cue_flags, left_shape, boundary_flags, " " in span),
        (cue_flags, left_shape.endswith(("a ", "A ")), boundary_flags[1], " " in span),
        (words, " " in span),
        left_shape,
        right_shape,
        span[:4],
        (span.partition(" ")[0] in GIVEN_NAMES, shape),
        (span.rpartition(" ")[2] in STREET_SUFFIXES, shape[:4]),
        span.rpartition(" ")[2][-6:].lower(),
    )
    return [
        zlib.crc32(repr(indexed_feature).encode()) % FEATURE_SLOTS
        for indexed_feature in enumerate(features)
    ]

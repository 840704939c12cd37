"""Generate labelled training examples for the span model when a corpus has no annotations.

Random values in common PII formats, along with non-PII look-alikes, are inserted between words
from the corpus. All values are synthetic; none are taken from real people.
"""

import re
import string
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

from cubeyard.llm.pii_spans import (
    GIVEN_NAMES,
    TITLES,
    STREET_SUFFIXES,
    Span,
    iban_remainder,
    passes_luhn,
)


class ValueTemplate(NamedTuple):
    """A template for values of a PII ``kind``, or for non-PII values if ``kind`` is None.

    Each value uses one of the ``formats`` and is prefixed with one of the ``lead_ins``.

    In a format, '#' is a digit, 'w' a word, 'W' a capitalized word, 'G' a given name, 'o' a number
    up to 255, 'h' a hex digit, 'U' an uppercase letter, 'u' an uppercase letter or digit, 'l' any
    letter, 'k' any letter or digit and 'b' a Base64 character. Quoted text is literal.
    """

    kind: str | None
    formats: Sequence[str]
    lead_ins: Sequence[str] = ("",)


# Common names for secrets in prose and config files, and the operators that assign values to them.
SECRET_NAMES = (
    "api_key API_KEY apikey access_token token secret client_secret SECRET_KEY "
    "password Password PASSWORD passwd pwd Passwort contraseña"
).split()
ASSIGNMENT_OPERATORS = ("=", "=", '="', " = ", ' = "', ": ", ": ", ': "')
# Common key and token formats. The quoted parts are service-specific prefixes.
KEY_FORMATS = (
    *("h" * 20, "h" * 32, "h" * 40, "k" * 40, "k" * 170, "k" + "b" * 84 + "k=="),
    *("'sk-'" + "k" * 32, "'sk_live_'" + "k" * 24, "'ghp_'" + "k" * 36),
    *("'AKIA'" + "u" * 16, f"'eyJ'{'k' * 17}.{'k' * 60}.{'k' * 43}"),
)
PII_TEMPLATES = (
    ValueTemplate(
        "email", ("w@w.'com'", "w.w@w.w.'org'", "w.##@w#.w.'com'", "W_w#@w-w.'net'")
    ),
    ValueTemplate(
        "email",
        ("w '[at]' w '[dot] com'", "w.w '(at)' w.'org'", "w.w '[at]' w '[dot] net'"),
    ),
    ValueTemplate(
        "ip",
        ("o.o.o.o", "2001:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh", "2001:hhh::hhhh:hh"),
    ),
    ValueTemplate(
        "card",
        ("#" * 16, "#### #### #### ####", "####-####-####-####", "#### ###### #####"),
    ),
    ValueTemplate(
        "phone",
        ("+# (###) ###-####", "+## ## #### ####", "+## ### #######", "+###########"),
    ),
    ValueTemplate(
        "phone",
        (
            *("(###) ###-####", "###-###-####", "###.###.####", "### ### ####"),
            *("0# ## ## ## ##", "0### #######", "0## #### ####", "(##) #####-####"),
        ),
    ),
    ValueTemplate(
        "phone",
        ("##########", "###-####", "### ####", "### ### ###", "### ### ####"),
        ("call ", "Call ", "phone ", "Phone: ", "Tel. ", "tel: ", "mobile: ", "Fax: "),
    ),
    ValueTemplate("national_id", ("###-##-####", "###.###.###-##")),
    ValueTemplate(
        "iban",
        (
            "'DE'## #### #### #### #### ##",
            "'ES'" + "#" * 22,
            "'GB'## uuuu #### #### #### ##",
        ),
    ),
    ValueTemplate("secret", KEY_FORMATS, ("", "", "Bearer ", "key ")),
    ValueTemplate("secret", ("'AKIA'" + "u" * 16, "'AKIA'" + "U" * 16)),
    *(
        ValueTemplate(
            "secret",
            formats,
            [
                name + operator
                for name in SECRET_NAMES
                for operator in ASSIGNMENT_OPERATORS
            ],
        )
        for formats in (
            KEY_FORMATS,
            ("l" * 12, "l" * 24, "l" * 40, "U" * 32, "k" * 10, "k" * 16, "w" * 8),
            ("w", "ww", "WW", "w#", "W####", "ww##", "w-w-w", "w_w#"),
        )
    ),
    ValueTemplate(
        "person", ("W", "W W", "W W-W", "G W"), [f"{title} " for title in TITLES]
    ),
    ValueTemplate(
        "person", ("W", "W W", "W W-W", "G W"), [f"{title}. " for title in TITLES]
    ),
    ValueTemplate("person", ("W", "W W", "G W"), ("Name: ", "name is ")),
    ValueTemplate(
        "person", ("W W",), ("Contact ", "Contact: ", "Dear ", "Attn: ", "Author: ")
    ),
    ValueTemplate("person", ("G W", "G W", "G W-W"), ("", "", "", "Contact ", "Dear ")),
    *(
        ValueTemplate(
            "address",
            [
                f"{'#' * n} {name} '{suffix}'"
                for n in range(1, 5)
                for suffix in STREET_SUFFIXES
            ],
        )
        for name in ("W", "W W")
    ),
)
# Dates, times, versions, amounts, measurements and reference numbers.
NON_PII_FORMATS = (
    *("#", "##", "###", "####", "#####", "######", "########"),
    *("# W", "## W W", "#### W", "### W W"),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "## W ####",
        "####-####",
        "##:##",
        "##:##:##",
    ),
    *(
        "#.#",
        "#.##.#",
        "'v'#.#.#",
        "#,###",
        "#,###,###.##",
        "$##.##",
        "##%",
        "#.########",
    ),
    *(
        "###'km'",
        "w#",
        "W-##",
        "@w",
        "###-###",
        "978-#-##-######-#",
        "## ## ##",
        "hhhhhhh",
    ),
)
NON_PII_TEMPLATES = (
    *[ValueTemplate(None, NON_PII_FORMATS)] * 3,
    # Headings, long words, config settings and URLs.
    *[ValueTemplate(None, ("W W", "W W", "W W W", "W W W W W", "## W W", "### W W"))]
    * 2,
    ValueTemplate(
        None, ("www", "Wwwww", "WW", "w-w", "w: w", "W: W w", "w=w", "w = #", "w_w(w)")
    ),
    ValueTemplate(
        None,
        (
            "'https://www.'w.'com/'w/w",
            "'https://'w.'org/'w/w-w-w-w-w-w/w/####",
            "U" * 5,
        ),
    ),
    # Hard negatives: PII cue words followed by ordinary text.
    ValueTemplate(
        None, ("w w",), ("password ", "token ", "secret ", "key ", "call ", "Contact ")
    ),
)
TRAILING_PUNCTUATION = (
    "",
    "",
    "",
    "",
    ".",
    ",",
    ";",
    ")",
    '"',
    "!!",
    "?",
    "***",
    "...",
)
FALLBACK_WORDS = (
    "amber",
    "birch",
    "cedar",
    "delta",
    "ember",
    "fjord",
    "grove",
    "heath",
)


def generate_synthetic_examples(
    words: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` short texts from ``words``, each with one or two values, and their labels."""
    rng, examples = Random(seed), []
    words = [*words, *FALLBACK_WORDS]
    for _ in range(count):
        text = _generate_filler_text(words, rng)
        spans = []
        for _ in range(rng.choice((1, 1, 1, 2))):
            kind, formats, prefixes = rng.choice(
                PII_TEMPLATES if rng.random() < 0.65 else NON_PII_TEMPLATES
            )
            text += rng.choice(prefixes)
            value = _value(kind, rng.choice(formats), words, rng)
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + rng.choice(TRAILING_PUNCTUATION) + rng.choice("    \n")
            if kind == "person":
                text += rng.choice(words) + " "
        examples.append(((text + _generate_filler_text(words, rng)).rstrip(), spans))
    return examples


def _generate_filler_text(words: Sequence[str], rng: Random) -> str:
    case_transforms = (str.lower,) * 6 + (str.capitalize, str.capitalize, str.upper)
    sampled_words = rng.choices(words, k=rng.choice((0, 2, 2, 3, 3, 3)))
    return "".join(
        rng.choice(case_transforms)(word) + rng.choice(TRAILING_PUNCTUATION[:6]) + " "
        for word in sampled_words
    )


def _value(
    kind: str | None, value_format: str, words: Sequence[str], rng: Random
) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "w": lambda: rng.choice(words),
        "W": lambda: rng.choice(words).capitalize(),
        "G": lambda: rng.choice(GIVEN_NAMES),
        "o": lambda: str(rng.randrange(256)),
        "h": lambda: rng.choice("0123456789abcdef"),
        "U": lambda: rng.choice(string.ascii_uppercase),
        "u": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "l": lambda: rng.choice(string.ascii_letters),
        "k": lambda: rng.choice(string.ascii_letters + string.digits),
        "b": lambda: rng.choice(string.ascii_letters + string.digits + "+/"),
    }
    value = re.sub(
        f"'([^']+)'|[{''.join(generators)}]",
        lambda match: match[1] or generators[match[0]](),
        value_format,
    )
    if kind == "iban":
        check_digits = 98 - iban_remainder(f"{value[:2]}00{value[4:]}".replace(" ", ""))
        return f"{value[:2]}{check_digits:02}{value[4:]}"
    # A mistyped card number is still PII, so only correct the check digit half of the time.
    if kind == "card" and rng.random() < 0.5:
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            card for card in candidates if passes_luhn(re.sub("[ -]", "", card))
        )
    return value

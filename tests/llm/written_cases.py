"""Handwritten PII test sentences, independent of the training example generator.

All names, numbers and keys are synthetic. PII spans are annotated as {kind|value}.
"""

import re

SENTENCES = [
    "If the line drops, call {phone|555 123 4567} now.",
    "Our front desk answers on {phone|(415) 555-0188} until six.",
    "Rufen Sie uns unter {phone|0301 5550123} an.",
    "Vous pouvez nous joindre au {phone|01 99 00 12 34} le matin.",
    "Tel. {phone|912 555 012}",
    "Text {phone|+44 20 7946 0958} when you land.",
    "The courier left a note with {phone|212-555-0147} on it.",
    "password: {secret|correcthorse}",
    "The config had PASSWORD={secret|hunter2} in plain sight.",
    'client_secret: "{secret|q8Zr4LmT0vXw9YbN2cKd7HfJ}"',
    "export API_KEY={secret|xKfTqWbnRzLmVhGdYpScAeJuNiOtBwXrMkDlQvZs}",
    "Authorization: Bearer {secret|7f3a9c0d2b6e4f18a5c7d9e1b3f50246}",
    "Someone pushed {secret|ghp_R2d4Xk9Lm3Qp7Vt1Zw5Yb8Nc6Hj0Fs2Ga4Ue} last night.",
    "My wifi passphrase is {secret|purple monkey dishwasher} by the way.",
    "Contact {person|Maria Schmidt}",
    "Dear {person|Oluwaseun Adeyemi}, thank you for writing.",
    "The report was reviewed by Prof. {person|Ingrid Halvorsen} in May.",
    "Yesterday {person|Thomas Okafor} moved to the night shift.",
    "Hello, my name is {person|Priya Raman} and I have a question.",
    "Frau {person|Lindqvist} hat den Termin verschoben.",
    "We had lunch with {person|Kenji Watanabe} near the station.",
    "Send the parcel to {address|742 Evergreen Avenue} before Friday.",
    "They lived at {address|18 Old Mill Road} for years.",
    "Mail {email|r.ortiz@example.net} for the slides.",
    "Write to {email|kim.lee (at) example.org} instead.",
    "The form lists {national_id|078-05-1120} as the number.",
    "CPF {national_id|123.456.789-09} consta no cadastro.",
    "Pay into {iban|DE89 3704 0044 0532 0130 00} by Monday.",
    "Charged to {card|4111 1111 1111 1111} without asking.",
    "The card ending the list was {card|5500-0000-0000-0005}.",
    "Blocked {ip|203.0.113.42} after ten attempts.",
    "It resolves to {ip|2001:db8::8a2e:73} from here.",
    "The password was changed twice last year.",
    "A token gesture is no secret to anyone.",
    "Contact us for a quote, or call tomorrow.",
    "The New York Times and Le Monde both covered it.",
    "Key Findings And Open Questions",
    "Revenue rose from 1,204,330 to 2,871,002 in 2023.",
    "The meeting runs from 09:30 to 11:45 on 14.03.2025.",
    "Upgrade to v3.12.1 or later; 2.7.18 is no longer supported.",
    "ISBN 978-3-16-148410-0, second edition, 412 pages.",
    "Set timeout = 30 and retries=5 in the settings.",
    "Donaudampfschifffahrtsgesellschaft ist ein langes Wort.",
    "See https://www.example.com/guides/getting-started for more.",
    "Note: results vary between 3.14159 and 2.71828.",
    "Flight 815 leaves from Gate 22 in Terminal 4.",
    "The score was 21 19 in the third set.",
]
_ANNOTATION_PATTERN = re.compile(r"\{(\w+)\|([^}]*)\}")


def unmarked(sentence: str) -> tuple[str, list[tuple[str, int, int]]]:
    """Strip the annotations and return the plain sentence with its (kind, start, end) PII spans."""
    spans = []
    while match := _ANNOTATION_PATTERN.search(sentence):
        spans.append((match[1], match.start(), match.start() + len(match[2])))
        sentence = sentence[: match.start()] + match[2] + sentence[match.end() :]
    return sentence, spans

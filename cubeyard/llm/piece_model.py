"""Parse a SentencePiece model file and convert it for the tokenizers library."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"
# Field numbers and enum values from the SentencePiece protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
ALGORITHM = 3
MARKER_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Append this message to a model to disable its character map, dummy prefix and space collapsing.
_DISABLED_NORMALIZER_FIELDS = bytes(
    [CHARACTER_MAP << 3 | 2, 0, DUMMY_PREFIX << 3, 0, SQUEEZE_SPACES << 3, 0]
)
NO_NORMALIZATION_OVERRIDE = (
    bytes([NORMALIZER << 3 | 2, len(_DISABLED_NORMALIZER_FIELDS)])
    + _DISABLED_NORMALIZER_FIELDS
)


class VocabEntry(NamedTuple):
    """A vocabulary piece. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed to encode and decode with a unigram or BPE model."""

    entries: list[VocabEntry]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> "PieceModel":
        """Parse a serialized model. Raise ``ValueError`` if it is corrupt or unsupported."""
        entries, specs = [], {TRAINER: {}, NORMALIZER: {}}
        for field_number, value in _fields(model_bytes):
            if field_number == PIECES:
                piece = dict(_fields(value))
                (score,) = struct.unpack("<f", piece.get(SCORE, bytes(4)))
                entries.append(
                    VocabEntry(
                        piece.get(TEXT, b"").decode(), score, piece.get(KIND, NORMAL)
                    )
                )
            elif field_number in specs:
                specs[field_number].update(_fields(value))
        trainer = specs[TRAINER]
        normalizer = specs[NORMALIZER]
        if not any(entry.kind == UNKNOWN for entry in entries):
            raise ValueError("This is no SentencePiece model: it has no unknown piece.")
        if trainer.get(ALGORITHM, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        if trainer.get(MARKER_AS_SUFFIX) or not normalizer.get(ESCAPE_SPACES, True):
            raise ValueError(
                "Only models that mark the space before a word are supported."
            )
        return cls(
            entries,
            trainer.get(ALGORITHM, UNIGRAM),
            bool(trainer.get(BYTE_FALLBACK)),
            trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()),
            normalizer.get(CHARACTER_MAP, b""),
            bool(normalizer.get(DUMMY_PREFIX, True)),
            bool(normalizer.get(SQUEEZE_SPACES, True)),
        )

    def cleaning_steps(self) -> list[normalizers.Normalizer]:
        """Return the lossy normalization steps, or an empty list for a lossless model."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(r"\A | \z"), ""))
        return steps

    def tokenizer(self, normalizing: bool = True) -> Tokenizer:
        """Build the equivalent tokenizer; without ``normalizing`` it expects normalized fragments."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        prefix_steps = [normalizers.Prepend(SPACE_MARKER)] if self.dummy_prefix else []
        if normalizing:
            tokenizer.normalizer = normalizers.Sequence(
                [*self.cleaning_steps(), *prefix_steps]
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        unknown_pattern = Regex(
            rf"\A{re.escape(self.entries[self.unknown_id()].text)}\z"
        )
        strip_prefix = normalizing and (self.dummy_prefix or self.squeeze_spaces)
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(unknown_pattern, self.unknown_surface.decode()),
                decoders.ByteFallback(),
                decoders.Fuse(),
                decoders.Strip(SPACE_MARKER, left=int(strip_prefix)),
                decoders.Replace(SPACE_MARKER, " "),
            ]
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {CONTROL: b"", UNKNOWN: self.unknown_surface}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, text.replace(SPACE_MARKER, " ").encode()
                )
            )
            for text, _, kind in self.entries
        ]

    def splits_at_words(self) -> bool:
        """Return True if no piece spans a word and the space that follows it."""
        return not any(
            SPACE_MARKER in entry.text.lstrip(SPACE_MARKER) for entry in self.entries
        )

    def unknown_id(self) -> int:
        """Return the id of the unknown token, used for out-of-vocabulary input."""
        return [entry.kind for entry in self.entries].index(UNKNOWN)

    def _unigram(self) -> models.Model:
        # Penalize control and byte pieces so any other segmentation beats their literal names.
        penalty_score = 32 * min(-1.0, *(entry.score for entry in self.entries))
        scores = [
            (text, score if kind in (NORMAL, USER_DEFINED) else penalty_score)
            for text, score, kind in self.entries
        ]
        return models.Unigram(scores, self.unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.Model:
        # The file has no merge list, so derive one from all piece pairs, ranked by merged score.
        scores = {text: score for text, score, kind in self.entries if kind == NORMAL}
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        # On tied scores, as in runs of spaces, the leftmost pair merges first. Break ties by the
        # longer left piece, since earlier merges have already extended the leftmost one.
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {entry.text: token_id for token_id, entry in enumerate(self.entries)},
            merges,
            unk_token=self.entries[self.unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    if not isinstance(message, bytes):
        raise ValueError("The model file is damaged.")
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}.get(tag & 7), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("The model file is damaged.")
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("The model file is damaged.")

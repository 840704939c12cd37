"""Encode texts with a ``tokenizers`` file, word by word when that gives identical token IDs."""

import json
import re
from codecs import charmap_decode
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cubeyard.llm import word_memo
from cubeyard.llm.arrays import Texts

ID_DTYPE = np.dtype("<u4")
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 onward.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = "".join(
    chr(0x100 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


class Encoder:
    """Tokenizer wrapper that caches per word if byte-level, and otherwise encodes whole texts."""

    def __init__(self, file: bytes):
        word_memo.set_tokenizer_threads(1)
        tokenizer = Tokenizer.from_buffer(file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_words = _splits_at_word_boundaries(json.loads(file))
        self._memo = word_memo.WordCache(
            partial(_encode_words, tokenizer, self._by_words)
        )

    def encode(self, texts: Texts) -> list[np.ndarray]:
        """Return the token IDs of each text, without adding special tokens."""
        boundaries = (
            _find_word_boundaries(texts.data)
            if self._by_words
            else np.zeros(len(texts.data), bool)
        )
        ids = word_memo.concat_ids_by_text(
            *self._memo.look_up(texts, _clear_text_end_boundaries(boundaries, texts))
        )
        return np.split(
            ids.values.to_numpy().astype(ID_DTYPE), ids.offsets.to_numpy()[1:-1]
        )


def _encode_words(
    tokenizer: Tokenizer, byte_level: bool, words: list[str]
) -> pa.StructArray:
    """Encode each word. A plain word is a single pre-token, so it goes straight to the model.

    Bypassing the rest of the tokenizer pipeline halves the cost.
    """
    tokenize = tokenizer.model.tokenize
    ids = [
        (
            [
                token.id
                for token in tokenize(
                    charmap_decode(word.encode(), None, BYTE_SYMBOLS)[0]
                )
            ]
            if byte_level and PLAIN_WORD_PATTERN.fullmatch(word)
            else tokenizer.encode(word, add_special_tokens=False).ids
        )
        for word in words
    ]
    return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32()))], ["ids"])


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark the bytes before which the byte-level pre-tokenizer splits, regardless of context.

    These are a space before a visible character, and punctuation after an ASCII letter.
    """
    is_visible, is_letter, is_punctuation = np.zeros((3, 256), bool)
    is_visible[0x21:] = True
    # Exclude the leading bytes of special tokens and of non-ASCII whitespace.
    is_visible[[ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = False
    is_letter[ord("A") : ord("Z") + 1] = is_letter[ord("a") : ord("z") + 1] = True
    is_punctuation[list(b'.,;:!?"#$%&*)\n')] = True
    boundaries = np.zeros(len(data), bool)
    boundaries[:-1] = (data[:-1] == 0x20) & is_visible.take(data[1:])
    boundaries[1:] |= is_letter.take(data[:-1]) & is_punctuation.take(data[1:])
    return boundaries


def _clear_text_end_boundaries(boundaries: np.ndarray, texts: Texts) -> np.ndarray:
    """Clear boundaries at each text's last byte, as the next text's first byte may cause them."""
    boundaries[texts.bounds[texts.bounds > 0] - 1] = False
    return boundaries


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            or _find_word_boundaries(
                np.frombuffer(b" " + token["content"].encode(), np.uint8)
            ).any()
            for token in config.get("added_tokens", ())
        )
    )

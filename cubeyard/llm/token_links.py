"""Encode texts with two tokenizers, and link the tokens that cover the same bytes.

Tokenizer A is a byte-level tokenizer from the tokenizers library, and B is a SentencePiece model.
Both encode the text with a leading space. The token boundaries they share split a text into
*groups*, and every A token is *linked* to every B token in its group.
"""

import json
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cubeyard.llm import byte_bpe, word_memo
from cubeyard.llm.arrays import (
    Texts,
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_offsets,
)
from cubeyard.llm.piece_model import (
    BPE,
    NORMAL,
    USER_DEFINED,
    NO_NORMALIZATION_OVERRIDE,
    PieceModel,
)

ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1
# Separators for serialized groups: between ids, after the A ids, after the B ids, at end of text.
_SEPARATORS = (",", "|", ";", "")


class GroupedTokens(NamedTuple):
    """One tokenizer's ``ids`` for a batch of texts, with the group offsets in ``bounds``."""

    ids: np.ndarray
    bounds: np.ndarray

    def tallied(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count token ids per group, returning (group, id, count) arrays sorted by group and id."""
        keys = np.sort(segment_ids(self.bounds) << ID_BITS | self.ids)
        offsets = run_offsets(keys)
        return (
            keys[offsets[:-1]] >> ID_BITS,
            keys[offsets[:-1]] & ID_MASK,
            np.diff(offsets),
        )


class AlignmentGroups(NamedTuple):
    """The groups for a batch of texts, with each text's offsets into the groups in ``bounds``."""

    a: GroupedTokens
    b: GroupedTokens
    bounds: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (pair, text index, link count) arrays, with pairs as ``a_id << ID_BITS | b_id``.

        Results are sorted by pair and text. Duplicate ids within a group are aggregated before
        pairing, so a long run of one character takes linear rather than quadratic time.
        """
        (a_group, a_ids, a_counts), (b_group, b_ids, b_counts) = (
            self.a.tallied(),
            self.b.tallied(),
        )
        b_group_sizes = np.bincount(b_group, minlength=self.bounds[-1])
        b_idx = ranges(
            lengths_to_offsets(b_group_sizes)[a_group], b_group_sizes[a_group]
        )
        a_idx = np.repeat(np.arange(len(a_group)), b_group_sizes[a_group])
        n_texts = len(self.bounds)
        keys = ((a_ids << ID_BITS) * n_texts + segment_ids(self.bounds)[a_group])[a_idx]
        keys += b_ids[b_idx] * n_texts
        order = np.argsort(keys)
        run_starts = run_offsets(keys := keys[order])[:-1]
        counts = np.add.reduceat((a_counts[a_idx] * b_counts[b_idx])[order], run_starts)
        return *np.divmod(keys[run_starts], n_texts), counts


class Aligner:
    """Aligns the output of two tokenizers, built from the contents of their files."""

    def __init__(self, a_file: bytes, b_file: bytes):
        self._encoders = _ByteLevelTokenizer(a_file), _SentencePieceTokenizer(b_file)
        token_ids = pa.array(
            range(max(len(encoder.surfaces) for encoder in self._encoders))
        )
        if len(token_ids) > ID_MASK:
            raise ValueError(f"A vocabulary may have at most {ID_MASK} entries.")
        self._n_ids = len(token_ids)
        self._written = pa.concat_arrays(
            [
                pc.binary_join_element_wise(token_ids.cast("string"), sep, "")
                for sep in _SEPARATORS
            ]
        ).cast(pa.large_binary())

    def groups(self, texts: Texts) -> AlignmentGroups:
        """Tokenize the texts and group their tokens at shared boundaries.

        A text has no tokens if it is empty or does not round-trip through both tokenizers.
        """
        prefixed = Texts(
            np.insert(texts.data, texts.bounds[:-1], 0x20),
            texts.bounds + np.arange(texts.size + 1),
        )
        encoded = [encoder.encode(prefixed) for encoder in self._encoders]
        is_valid, token_lengths = np.diff(texts.bounds) > 0, []
        for encoder, (ids, offsets) in zip(self._encoders, encoded):
            token_bytes = Texts.of(encoder.surfaces.take(ids))
            decoded = Texts(token_bytes.data, token_bytes.bounds[offsets]).to_arrow()
            is_valid &= pc.equal(decoded, prefixed.to_arrow()).to_numpy(
                zero_copy_only=False
            )
            token_lengths.append(np.diff(token_bytes.bounds))
        valid_masks = [np.repeat(is_valid, np.diff(offsets)) for _, offsets in encoded]
        token_offsets = [
            lengths_to_offsets(lengths[mask])
            for lengths, mask in zip(token_lengths, valid_masks)
        ]
        is_boundary = np.zeros((2, token_offsets[0][-1] + 1), bool)
        is_boundary[0, token_offsets[0]] = is_boundary[1, token_offsets[1]] = True
        is_shared_boundary = is_boundary[0] & is_boundary[1]
        a, b = (
            GroupedTokens(
                ids[mask].astype(np.int64), np.flatnonzero(is_shared_boundary[offsets])
            )
            for (ids, _), mask, offsets in zip(encoded, valid_masks, token_offsets)
        )
        text_offsets = lengths_to_offsets(np.diff(prefixed.bounds) * is_valid)
        return AlignmentGroups(
            a, b, np.searchsorted(token_offsets[0][a.bounds], text_offsets)
        )

    def digests(self, groups: AlignmentGroups) -> list[str]:
        """Return the SHA-256 of each text's groups, serialized as ``a1,a2|b1;a3|b2,b3``.

        Texts with no tokens get an empty string.
        """
        a, b = groups.a, groups.b
        lookup_idx = np.empty(len(a.ids) + len(b.ids), np.int64)
        lookup_idx[
            np.arange(len(a.ids)) + np.repeat(b.bounds[:-1], np.diff(a.bounds))
        ] = a.ids
        lookup_idx[
            np.arange(len(b.ids)) + np.repeat(a.bounds[1:], np.diff(b.bounds))
        ] = b.ids
        group_offsets = a.bounds + b.bounds
        lookup_idx[a.bounds[1:] + b.bounds[:-1] - 1] += self._n_ids
        lookup_idx[group_offsets[1:] - 1] += 2 * self._n_ids
        lookup_idx[
            group_offsets[groups.bounds[1:][np.diff(groups.bounds) > 0]] - 1
        ] += self._n_ids
        serialized = Texts.of(self._written.take(lookup_idx))
        spans = pairwise(serialized.bounds[group_offsets[groups.bounds]].tolist())
        return [
            sha256(serialized.data[i:j]).hexdigest() if i < j else "" for i, j in spans
        ]


class _ByteLevelTokenizer:
    """Tokenizer A with its special tokens removed, so their strings are encoded as plain text."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        added_tokens = spec["added_tokens"] = [
            t for t in spec.get("added_tokens", ()) if not t["special"]
        ]
        symbol_to_byte = {
            ord(symbol): byte for byte, symbol in enumerate(byte_bpe.BYTE_SYMBOLS)
        }
        surfaces = {
            token_id: entry.translate(symbol_to_byte).encode("latin-1", "replace")
            for entry, token_id in spec["model"]["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in added_tokens}
        self.surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id in range(max(surfaces) + 1)],
            pa.large_binary(),
        )
        self._encoder = byte_bpe.Encoder(json.dumps(spec).encode())

    def encode(self, prefixed: Texts) -> tuple[np.ndarray, np.ndarray]:
        ids_by_text = self._encoder.encode(prefixed)
        return np.concatenate(ids_by_text), lengths_to_offsets(
            [len(ids) for ids in ids_by_text]
        )


class _SentencePieceTokenizer:
    """Tokenizer B. Lossless BPE models encode word by word, splitting where no piece can span."""

    def __init__(self, file: bytes):
        model = PieceModel.parse(file)
        self.surfaces = pa.array(model.surfaces(), pa.large_binary())
        is_lossless = model.dummy_prefix and not model.cleaning_steps()
        self._by_words = model.algorithm == BPE and is_lossless
        self._processor = SentencePieceProcessor(
            model_proto=file + NO_NORMALIZATION_OVERRIDE if self._by_words else file
        )
        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[:, list(b' \n.,;:!?")')] = True
        for entry, surface in zip(model.entries, model.surfaces()):
            if entry.kind in (NORMAL, USER_DEFINED):
                self._may_cut[list(surface[:-1]), list(surface[1:])] = False
        self._memo = word_memo.WordCache(self._encode_words)

    def encode(self, prefixed: Texts) -> tuple[np.ndarray, np.ndarray]:
        split_mask = np.zeros(len(prefixed.data), bool)
        if self._by_words:
            byte_pairs = prefixed.data[:-1].astype(np.uint16) << 8 | prefixed.data[1:]
            split_mask[1:] = self._may_cut.take(byte_pairs)
        ids = word_memo.concat_ids_by_text(*self._memo.look_up(prefixed, split_mask))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_words(self, words: list[str]) -> pa.StructArray:
        # When encoding whole texts, the model adds the leading space itself, so strip ours.
        inputs = words if self._by_words else [text[1:] for text in words]
        ids = pa.array(
            self._processor.encode(inputs, num_threads=1), pa.list_(pa.int32())
        )
        return pa.StructArray.from_arrays([ids], ["ids"])

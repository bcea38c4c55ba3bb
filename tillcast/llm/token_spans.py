"""Compute token end offsets for two tokenizers on the same words, and group tokens at shared boundaries.

Each library reports token spans only at character granularity: when several tokens split a multibyte
character, either all their spans include it or only the last one does. Adjacent spans give coarse
boundaries, and the offsets of the tokens between them are derived from their decoded byte lengths.
"""

import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillcast.llm import subwords
from tillcast.llm.texts import sizes_to_bounds

# Sentinel that replaces the tokens of a word that does not round-trip through both tokenizers.
LOSSY = 0xFFFFFFFF
_SPACE_MARK = "▁"


class Spans(NamedTuple):
    """Token spans for a batch of words: tokens per word, token ids, and start and end offsets within each word."""

    counts: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray

    def of_words(self, word_mask: np.ndarray) -> "Spans":
        """Return the spans of the words selected by ``word_mask``."""
        token_mask = np.repeat(word_mask, self.counts)
        return Spans(
            self.counts[word_mask], self.ids[token_mask], self.offsets[token_mask]
        )

    def shifted(self, word_starts: np.ndarray) -> np.ndarray:
        """Convert word-relative offsets to absolute offsets using ``word_starts``."""
        return self.offsets + np.repeat(word_starts, self.counts)[:, None]


def _byte_level_vocab(tokenizer: Tokenizer) -> pa.Array:
    to_byte = {
        ord(character): byte for byte, character in enumerate(subwords.BYTE_ALPHABET)
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return pa.array(
        (token.translate(to_byte).encode("latin-1", "replace") for token in tokens),
        pa.binary(),
    )


def _sentencepiece_vocab(model: SentencePieceProcessor) -> pa.Array:
    def decode_piece(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    return pa.array(map(decode_piece, range(len(model))), pa.binary())


def refine_end_offsets(offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute each token's exact end byte offset from the coarse byte spans and decoded token ``sizes``."""
    starts, ends = offsets.T
    is_boundary = (starts < ends) & (ends == np.append(starts[1:], ends[-1:]))
    last_boundary = np.maximum.accumulate(
        np.where(is_boundary, np.arange(len(ends)) + 1, 0)
    )
    decoded_bounds = sizes_to_bounds(sizes)
    return (
        np.append(0, ends)[last_boundary]
        + decoded_bounds[1:]
        - decoded_bounds[last_boundary]
    )


class WordAligner:
    """Aligns words between A, a byte-level tokenizer from the tokenizers library, and B, a SentencePiece model."""

    def __init__(self, definition_a: bytes, definition_b: bytes) -> None:
        self.a = Tokenizer.from_buffer(definition_a)
        self.b = SentencePieceProcessor(model_proto=definition_b)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.entries = _byte_level_vocab(self.a), _sentencepiece_vocab(self.b)
        self.sizes = [pc.binary_length(vocab).to_numpy() for vocab in self.entries]
        has_multiword_tokens = any(
            re.search(b"[^ ] ", piece) for piece in self.entries[1].to_pylist()
        )
        self.splits_at_words = (
            subwords.splits_at_words(definition_a) and not has_multiword_tokens
        )

    def _character_spans(self, words: list[str]) -> Spans:
        encoded = self.a.encode(words, is_pretokenized=True, add_special_tokens=False)
        offsets = np.fromiter(chain.from_iterable(encoded.offsets), np.int64).reshape(
            -1, 2
        )
        counts = np.bincount(np.array(encoded.word_ids, np.intp), minlength=len(words))
        return Spans(counts, np.array(encoded.ids, np.int64), offsets)

    def _byte_spans(self, words: list[str]) -> Spans:
        # B adds the leading space itself, and its byte offsets exclude that space.
        protos = self.b.encode(
            [word[1:] for word in words], return_type="proto", num_threads=1
        )
        fields = [
            (piece.id, piece.begin, piece.end)
            for proto in protos
            for piece in proto.pieces
        ]
        table = np.fromiter(chain.from_iterable(fields), np.int64).reshape(-1, 3)
        counts = np.array([len(proto.pieces) for proto in protos])
        offsets = table[:, 1:] + 1
        offsets[sizes_to_bounds(counts)[:-1][counts > 0], 0] = 0
        return Spans(counts, table[:, 0], offsets)

    def align(self, words: list[bytes]) -> list[bytes]:
        """Align space-prefixed words, encoding each group as ``2 * id`` for A tokens, then ``2 * id + 1`` for B."""
        texts = [word.decode(errors="replace") for word in words]
        original = pa.array(words, pa.large_binary())
        sides, is_lossless = (
            self._character_spans(texts),
            self._byte_spans(texts),
        ), np.ones(len(words), bool)
        for spans, vocab in zip(sides, self.entries):
            decoded = subwords.concat_segments(
                vocab.take(spans.ids), sizes_to_bounds(spans.counts)
            )
            is_lossless &= pc.equal(decoded, original).to_numpy(zero_copy_only=False)
        a, b = (spans.of_words(is_lossless) for spans in sides)

        data, bounds = subwords.unpack(original.filter(is_lossless), "u1")
        character_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        a_offsets = character_starts[
            a.shifted(np.searchsorted(character_starts, bounds[:-1]))
        ]
        a_ends = refine_end_offsets(a_offsets, self.sizes[0][a.ids])
        b_ends = refine_end_offsets(b.shifted(bounds[:-1]), self.sizes[1][b.ids])
        ends = np.concatenate([a_ends, b_ends])
        group_ids = sizes_to_bounds(np.bincount(ends) == 2)[ends]
        codes = np.concatenate([2 * a.ids, 2 * b.ids + 1])[
            np.argsort(group_ids, kind="stable")
        ]
        aligned = iter(subwords.pack_segments(codes, a.counts + b.counts))
        sentinel = LOSSY.to_bytes(4, "little")
        return [
            next(aligned) if lossless else sentinel for lossless in is_lossless.tolist()
        ]

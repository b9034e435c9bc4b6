"""A SentencePiece BPE model that encodes by backtracking instead of applying merges to the whole text.

A sequence of pieces is the BPE encoding if and only if every adjacent pair is reproduced when its characters are merged
again (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder therefore tries the longest piece
at each position, falls back to shorter ones, and backtracks when none is compatible with the previous piece. Every
prefix of a text has only one such sequence, so a position that has failed is marked and never retried.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cartwake.llm.segments import cut, get_bytes_and_offsets

_SPACE_SYMBOL = "▁"
_MAX_CACHED_LENGTH = 64
_PAIR_CACHE_SIZE = 150_000
# Python decodes each invalid byte to one of these surrogates; SentencePiece emits one replacement character for each.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)
# Detects unsupported models: any normalizer changes this text, and a model that does not merge by score splits it differently.
_SELF_TEST_TEXT = (
    "  Ｔhe  ﬁrst\tuncharacteristically émigré antidisestablishmentarians' 1,234.50 \U0001f9ec\n"
    + " " * 19
)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


class SentencePieceModel:
    """The pieces of a BPE model with byte fallback, a leading space and no normalisation. Other models are refused.

    It is broadcast, and each worker builds the automaton and fills the caches of its own copy.
    """

    def __init__(self, model_file: str, cache_size: int = 400_000):
        processor = SentencePieceProcessor(model_file=model_file)
        self.cache_size = cache_size
        self.unknown_id = processor.unk_id()
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        )
        self.ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_SYMBOL, " "): piece_id
            for piece_id in normal_ids
        }
        self.scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in self.ids.items()
        }

        # A piece can only appear in an encoding if merging its own characters produces it.
        reachable = {
            piece
            for piece in self.ids
            if len(piece) > 1 and self.merge(piece) == [piece]
        }
        self.shorter = {
            piece: next(
                (
                    piece[:end]
                    for end in range(len(piece) - 1, 1, -1)
                    if piece[:end] in reachable
                ),
                piece[0],
            )
            for piece in reachable
        }

        self.boundaries = np.ones((256, 256), bool)
        self.boundaries[:, 0x80:0xC0] = False
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            self.boundaries[pair] = False

        surfaces = {piece_id: piece.encode() for piece, piece_id in self.ids.items()}
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        surfaces[self.unknown_id] = processor.decode([self.unknown_id]).encode()
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(processor))],
            pa.large_binary(),
        )

        merged_ids = self._ids_of(self.merge(" " + _SELF_TEST_TEXT)).tolist()
        if self.unknown_id in self.byte_ids or merged_ids != processor.encode(
            _SELF_TEST_TEXT
        ):
            raise ValueError(
                f"{model_file} is not BPE with byte fallback, a leading space and no normalisation"
            )

    def merge(self, text: str) -> list[str]:
        """Apply naive BPE to a short text: repeatedly merge the highest-scoring adjacent pair, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                break
            index = scores.index(best_score)
            parts[index] += parts.pop(index + 1)
        return parts

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self.shorter:
            automaton.add_word(piece, (len(piece) - 1, piece))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _compatible(self) -> Callable[[str, str], bool]:
        return lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: self.merge(left + right) == [left, right]
        )

    def split(self, text: str) -> list[str]:
        """Return the same pieces as `merge` in linear time. An out-of-vocabulary character becomes its own piece."""
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match = [*text, ""]
        for match_end, (offset, piece) in self._automaton.iter(text):
            longest_match[match_end - offset] = piece
        is_compatible = self._compatible
        failed_bitset = bytearray(len(text) // 8 + 1)
        pieces, pos, piece = [], 0, longest_match[0]
        while piece:
            end = pos + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                not pieces or is_compatible(pieces[-1], piece)
            ):
                pieces.append(piece)
                pos, piece = end, longest_match[end]
            elif len(piece) > 1:
                piece = self.shorter[piece]
            else:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
        return pieces

    def _ids_of(self, pieces: list[str]) -> array:
        ids = array("i")
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[byte] for byte in piece.encode())
        return ids

    def _packed_ids(self, segment: str) -> bytes:
        return self._ids_of(self.split(segment)).tobytes()

    @cached_property
    def _remembered_ids(self) -> Callable[[str], bytes]:
        return lru_cache(self.cache_size)(self._packed_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, splitting where no piece can span and encoding each distinct segment once."""
        texts = pc.replace_substring(texts, _SPACE_SYMBOL, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        segments = cut(prefixed, self.boundaries)
        encode_cached = self._remembered_ids
        packed = [
            (
                encode_cached(segment)
                if len(segment) <= _MAX_CACHED_LENGTH
                else self._packed_ids(segment)
            )
            for segment in segments.distinct.to_numpy(zero_copy_only=False)
        ]
        data, offsets = get_bytes_and_offsets(
            pa.array(packed, pa.large_binary()).take(segments.codes)
        )
        ids = data.view(np.int32)
        return pa.ListArray.from_arrays(
            pa.array(offsets[segments.bounds] // ids.itemsize, pa.int32()), ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null and out-of-vocabulary ids decode as the unknown piece."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, offsets = get_bytes_and_offsets(self.surfaces.take(ids))
        list_offsets = id_lists.offsets.to_numpy()
        # A control piece has no text, but the bytes on either side of it must not combine into one character.
        control_offsets = offsets[:-1][np.diff(offsets) == 0]
        texts = []
        keep_space_ids = (self.byte_ids[ord(" ")], self.unknown_id)
        for start, end in pairwise(offsets[list_offsets - list_offsets[0]].tolist()):
            splits = [
                start,
                *control_offsets[
                    control_offsets.searchsorted(start) : control_offsets.searchsorted(
                        end
                    )
                ],
                end,
            ]
            text = "".join(
                _decode_utf8(data[lo:hi].tobytes()) for lo, hi in pairwise(splits)
            )
            # Strip the leading space added by encoding, but only if it comes from a normal piece.
            has_dummy_prefix = (
                text.startswith(" ")
                and ids[offsets.searchsorted(start, "right") - 1] not in keep_space_ids
            )
            texts.append(text[1:] if has_dummy_prefix else text)
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and decode each text, returning a struct of its `ids` and the `decoded` text."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

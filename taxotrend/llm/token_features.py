"""Word tokenisation with text positions and hashed features, for sequence taggers."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from taxotrend.llm.arrays import odd_multipliers, lengths_to_offsets, text_slices

PREFIX_LENGTHS = (3, 4, 5, 6, 7)
# Feature order for a token: its word, its prefixes, the previous word and the next word.
NUM_OWN_FEATURES = 1 + len(PREFIX_LENGTHS)
NUM_FEATURES = NUM_OWN_FEATURES + 2
_SLICE_BYTES = 1 << 17
# Code points at or above this are ideographs or unassigned, and are treated as caseless letters.
_LOOKUP_TABLE_SIZE = 0x20000


class Tokens(NamedTuple):
    """Tokens for a batch of texts. Text ``i`` has tokens ``offsets[i]`` to ``offsets[i + 1]``.

    ``starts`` and the exclusive ``ends`` are code point offsets within each token's text.
    """

    offsets: np.ndarray
    owners: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Tokeniser:
    """Splits texts into case-insensitive alphanumeric tokens. Null texts are treated as empty."""

    def __init__(self) -> None:
        characters = np.arange(_LOOKUP_TABLE_SIZE + 1, dtype=np.uint32).view("U1")
        self._is_word = np.strings.isalnum(characters)
        self._to_lower = np.zeros(len(characters), np.int32)
        for code_point in np.flatnonzero(np.strings.isupper(characters)).tolist():
            self._to_lower[code_point] = ord(chr(code_point).lower()[0]) - code_point
        self._base, *self._salts = odd_multipliers(1 + NUM_FEATURES)
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)

    def in_parts(self, texts: pa.Array) -> Iterator[tuple[slice, Tokens]]:
        """Tokenise in chunks of whole texts, yielding each chunk's slice and tokens."""
        for chunk in text_slices(texts, _SLICE_BYTES):
            yield chunk, self.tokens(texts[chunk].fill_null("").to_pylist())

    def tokens(self, texts: list[str]) -> Tokens:
        """Tokenise all the texts and compute each token's hashed features."""
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.int32
        )
        indices = code_points.astype(np.intp)
        is_word = self._is_word.take(indices, mode="clip")
        boundaries = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]
        text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        offsets = np.searchsorted(starts, text_starts)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        is_first = np.diff(text_indices, prepend=-1) != 0

        # A substring's polynomial hash is a difference of prefix sums, rescaled to its start.
        self._extend_powers(len(code_points))
        lowercased = (code_points + self._to_lower.take(indices, mode="clip")).view(
            np.uint32
        )
        prefix_sums = np.cumsum(lowercased * self._powers[: len(code_points)])
        start_sums = prefix_sums[starts - 1]
        inverse_powers = self._inverse_powers[starts]
        stops = (
            ends,
            *(np.minimum(ends, starts + length) for length in PREFIX_LENGTHS),
        )
        token_hashes = [
            (prefix_sums[stop - 1] - start_sums) * inverse_powers for stop in stops
        ]
        context_hashes = [
            np.roll(token_hashes[0], 1) * ~is_first,
            np.roll(token_hashes[0] * ~is_first, -1),
        ]
        features = np.stack([*token_hashes, *context_hashes], axis=1) + np.array(
            self._salts
        )
        base_offsets = text_starts[text_indices]
        return Tokens(
            offsets,
            text_indices,
            is_first,
            starts - base_offsets,
            ends - base_offsets,
            features.view(np.int64),
        )

    def _extend_powers(self, length: int) -> None:
        if length > len(self._powers):
            bases = (self._base, np.uint64(pow(int(self._base), -1, 1 << 64)))
            capacity = length + _SLICE_BYTES
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(capacity, base)) for base in bases
            )

"""Sets of word shingles as 64-bit hashes, and their MinHash signatures."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from taxotrend.llm.arrays import (
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    slices_by_size,
)

# Sized so that a chunk stays in the CPU cache while all permutations are applied to it.
_SHINGLES_PER_CHUNK = 1 << 15


class ShingleSets(NamedTuple):
    """Flattened shingle sets. Set ``i`` is ``hashes[offsets[i] : offsets[i + 1]]``, ascending."""

    hashes: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct ``width``-word shingles of each text. A shorter text yields one shingle.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. Null and blank texts yield
    empty sets.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary
    indices = encoded.indices.to_numpy()
    words = vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    is_word = pc.binary_length(vocabulary).to_numpy()[indices] > 0
    word_counts = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])

    # Zero-pad each text to at least one full shingle.
    starts = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[indices[is_word]]
    factors = enumerate(odd_multipliers(width))
    window_hashes = mix64(
        sum(padded[pos : pos + starts[-1]] * factor for pos, factor in factors)
    )

    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    hashes = window_hashes[concat_ranges(starts[:-1], sizes)]
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_distinct = hashes != np.roll(hashes, 1)
    is_distinct[offsets[:-1][sizes > 0]] = True
    return ShingleSets(hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets])


def signatures(sets: ShingleSets, num_permutations: int) -> np.ndarray:
    """Compute one row of ``num_permutations`` MinHash values per set. Empty sets get all zeros."""
    sizes = np.diff(sets.offsets)
    non_empty = np.flatnonzero(sizes)
    min_hashes = np.zeros((num_permutations, len(sizes)), np.uint64)
    for chunk in slices_by_size(sizes[non_empty], _SHINGLES_PER_CHUNK):
        rows = non_empty[chunk]
        hashes = sets.hashes[sets.offsets[rows[0]] : sets.offsets[rows[-1] + 1]]
        starts = lengths_to_offsets(sizes[rows])[:-1]
        permuted = np.empty_like(hashes)
        for permutation, factor in enumerate(odd_multipliers(num_permutations)):
            min_hashes[permutation, rows] = np.minimum.reduceat(
                np.multiply(hashes, factor, permuted), starts
            )
    return min_hashes.T


def compute_digests(sets: ShingleSets) -> list[bytes]:
    """Compute a 128-bit digest of each set, for detecting identical sets."""
    return [
        xxhash.xxh3_128_digest(sets.hashes[start:end])
        for start, end in pairwise(sets.offsets)
    ]

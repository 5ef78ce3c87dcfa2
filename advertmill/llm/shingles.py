"""Hashed word shingle sets, MinHash signatures and pairwise set intersection sizes."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from advertmill.llm.arrays import (
    Ragged,
    run_start_mask,
    hash_strings,
    hash_windows,
    splitmix64,
    split_words,
)

SIGNATURE_SIZE = 128
SIGNATURE_TYPE = np.dtype("<u2")

_MULTIPLIERS = splitmix64(np.arange(SIGNATURE_SIZE)).astype(np.uint32) | 1
_MATRIX_CELLS = 2**21


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased word n-grams.

    A text with fewer than `shingle_size` words is padded to a single shingle, so no set is empty.
    """
    words = split_words(texts)
    hashes = hash_strings(pc.utf8_lower(words.distinct)).take(words.values)
    pad_lengths = np.maximum(shingle_size - words.lengths, 0)
    padded = np.insert(hashes, np.repeat(words.offsets[1:], pad_lengths), 0)
    windows = Ragged.of_lengths(
        hash_windows(padded, shingle_size), words.lengths + pad_lengths
    )
    shingles = windows.where(windows.windows_fit(shingle_size))
    for row in range(len(shingles)):
        shingles[row].sort()
    distinct_mask = run_start_mask(shingles.values)
    distinct_mask[shingles.offsets[:-1]] = True
    return shingles.where(distinct_mask)


def compute_minhash_signatures(shingle_sets: Ragged) -> np.ndarray:
    """Compute a signature of 128 16-bit MinHash values for each set.

    The probability that two signatures match at a position approximates their Jaccard similarity.
    """
    hashes = (shingle_sets.values >> 32).astype(np.uint32)
    permuted = np.empty_like(hashes)
    min_hashes = [
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), shingle_sets.offsets[:-1]
        )
        for multiplier in _MULTIPLIERS
    ]
    return splitmix64(np.column_stack(min_hashes)).astype(SIGNATURE_TYPE)


def compute_intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the intersection size of every (left, right) pair of sets by matrix multiplication."""
    codes, uniques = pd.factorize(np.append(left.values, right.values))
    codes_by_side = np.split(codes, [len(left.values)])
    left_counts, right_counts = (
        np.bincount(side_codes, minlength=len(uniques)) for side_codes in codes_by_side
    )
    # Skip elements that occur in only one set, since they add nothing to intersections between sets.
    is_shared = (
        left_counts > 1 if left is right else (left_counts > 0) & (right_counts > 0)
    )
    column_by_code = np.where(is_shared, is_shared.cumsum() - 1, -1)
    n_shared = is_shared.sum()
    coords = [
        (sets.owners, column_by_code[side_codes])
        for sets, side_codes in zip((left, right), codes_by_side)
    ]
    sizes = np.zeros((len(left), len(right)), np.int32)
    chunk_size = max(1, _MATRIX_CELLS // max(sizes.shape))
    for start in range(0, n_shared, chunk_size):
        matrices = [
            np.zeros((n_rows, min(chunk_size, n_shared - start)), np.float32)
            for n_rows in sizes.shape
        ]
        for matrix, (rows, cols) in zip(matrices, coords):
            in_chunk = (cols >= start) & (cols < start + chunk_size)
            matrix[rows[in_chunk], cols[in_chunk] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int32)
    if left is right:
        np.fill_diagonal(sizes, left.lengths)
    return sizes

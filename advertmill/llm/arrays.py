"""Flat NumPy layouts for vectorized text processing on Arrow batches, avoiding per-word loops."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_lengths(values: np.ndarray, lengths) -> "Ragged":
        """Split `values` into consecutive rows of the given lengths."""
        return Ragged(values, np.append(0, np.cumsum(lengths, dtype=np.int64)))

    @staticmethod
    def of_strings(strings: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes of a string or binary array that has no nulls."""
        binary_array = strings.cast(pa.large_binary())
        _, offsets, data = binary_array.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
        )
        return Ragged(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @staticmethod
    def of_lists(lists: pa.Array) -> "Ragged":
        """Convert a numeric Arrow list array, treating null lists as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return Ragged.of_lengths(lists.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum `weights`, which has one entry per value, within each row."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values with a boolean mask, preserving all rows."""
        return Ragged.of_lengths(self.values[mask], self.sums(mask))

    def substitute(self, replacements: "Ragged") -> "Ragged":
        """Replace each value `i` with all the values in row `i` of `replacements`."""
        gathered = replacements.to_lists().take(self.values)
        return Ragged(
            gathered.values.to_numpy(), gathered.offsets.to_numpy()[self.offsets]
        )

    def windows_fit(self, width: int) -> np.ndarray:
        """Return a mask of the positions where a window of `width` values fits within the row."""
        return (
            np.arange(width, len(self.values) + width) <= self.offsets[1:][self.owners]
        )

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_strings(self) -> pa.Array:
        """Convert rows of UTF-8 bytes to an Arrow string array."""
        offsets = pa.py_buffer(self.offsets)
        data = pa.py_buffer(self.values)
        return pa.LargeStringArray.from_buffers(len(self), offsets, data)


@dataclass(frozen=True)
class EncodedSegments(Ragged):
    """Dictionary-encoded text segments; each value is an index into `distinct`."""

    distinct: pa.Array


def split_at_mask(
    texts: Ragged, start_mask: np.ndarray, keep_mask: np.ndarray | None = None
) -> EncodedSegments:
    """Split before each byte in `start_mask`; keep segments whose first byte is in `keep_mask`."""
    start_mask = np.append(start_mask, True)
    start_mask[texts.offsets] = True
    boundaries = np.flatnonzero(start_mask)
    segments = Ragged(texts.values, boundaries).to_strings()
    starts = boundaries[:-1]
    if keep_mask is not None:
        segments = segments.filter(keep_mask[starts])
        starts = starts[keep_mask[starts]]
    encoded = segments.dictionary_encode()
    offsets = starts.searchsorted(texts.offsets)
    return EncodedSegments(encoded.indices.to_numpy(), offsets, encoded.dictionary)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value; the first is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab, LF, VT, FF and CR."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> EncodedSegments:
    """Tokenize texts on ASCII whitespace."""
    text_bytes = Ragged.of_strings(texts)
    word_mask = ~is_whitespace(text_bytes.values)
    return split_at_mask(text_bytes, run_start_mask(word_mask), word_mask)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    string_bytes = Ragged.of_strings(strings)
    positions = (
        np.arange(len(string_bytes.values)) - string_bytes.offsets[string_bytes.owners]
    )
    return splitmix64(
        string_bytes.sums(splitmix64(positions << 8 | string_bytes.values), np.uint64)
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of the window of `width` hashes starting at each position."""
    padded = np.append(hashes, np.zeros(width - 1, np.uint64))
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= 0xD1342543DE82EF95
        combined += padded[offset : offset + len(hashes)]
    return splitmix64(combined)

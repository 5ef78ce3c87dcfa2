"""Compact document fingerprints by one-permutation MinHash, in built-in expressions only.

Each shingle is hashed once. The top bits of its hash choose a bin, and a bin keeps its smallest
hash (Li, Owen and Zhang, 2012). An empty bin borrows from the first filled bin on its own random
probe sequence, which is the densification with the least variance (Shrivastava, 2017). Only the
lowest bits of each bin are stored, and `likeness` corrects for the matches that this adds by
chance (Li and König, 2010). All of it happens within a row, so nothing is shuffled.
"""

import json
import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmill.functions import ColumnOrName

# An empty bin tries this many probes one by one before it looks through its whole sequence.
_FAST_PATH_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprints of `bins` bins with `bits` bits each, over shingles of lower-case words.

    The defaults take 128 bytes, and a likeness then has a standard error of at most 0.035.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(
                "bins and bits must be powers of two, with at most 32 bits"
            )
        if self.bins * self.bits < 64:
            raise ValueError("a fingerprint must fill at least one 64-bit word")

    def add_fingerprints(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `fingerprint` to every row, repeated ones too, replacing a column of that name."""
        return docs.withColumn("fingerprint", self.fingerprint(text))

    def fingerprint(self, text: ColumnOrName) -> Column:
        """The packed bins of a whole text, as an array of 64-bit words.

        A text with too few words has one shingle of all of them, so null, empty and blank texts
        share one fingerprint. So do texts that differ only in case or white space.
        """
        lower_case = F.lower(F.coalesce(text, F.lit("")))
        hashes = _bind_once(
            F.regexp_extract_all(lower_case, F.lit(r"\S+"), 0), self._shingle_hashes
        )
        return _bind_once(
            _bind_once(self._bin_minima(hashes), self._densified_bits), self._pack
        )

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """The estimated Jaccard similarity of two fingerprints' texts; null if either is null."""
        lowest_bits = _to_signed_int64(
            sum(1 << place for place in range(0, 64, self.bits))
        )

        def differing_bins(one: Column, other: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(one.bitwiseXOR(other), by)
                for by in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(lowest_bits)
            )

        per_word = F.zip_with(left, right, differing_bins)
        differing = F.aggregate(per_word, F.lit(0), lambda total, count: total + count)
        estimate = 1 - differing / (self.bins * (1 - 2.0**-self.bits))
        return F.when(
            F.isnotnull(left) & F.isnotnull(right), F.greatest(estimate, F.lit(0.0))
        )

    def _shingle_hashes(self, words: Column) -> Column:
        """One even number per shingle; odd numbers are left free to mark the ends of bins."""

        def hash_from(start: Column) -> Column:
            shingle = (F.get(words, start + step) for step in range(self.shingle_words))
            return F.xxhash64(F.lit(self.seed), *shingle).bitwiseAND(-2)

        last_start = F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_start), hash_from)

    def _bin_minima(self, hashes: Column) -> Column:
        """Per bin its smallest hash, or null.

        The hashes are sorted together with the largest number of each bin's range. What follows
        such an end mark is then the next bin's minimum or, if that bin is empty, its end mark.
        """
        step = 2**64 // self.bins
        end_marks = _array_literal(
            list(range(step - 1 - 2**63, 2**63, step)), "array<bigint>"
        )

        def firsts(ordered: Column) -> Column:
            return F.filter(
                ordered, lambda _, at: (at == 0) | _is_odd(F.get(ordered, at - 1))
            )

        minima = _bind_once(F.sort_array(F.concat(hashes, end_marks)), firsts)
        return F.transform(minima, lambda minimum: F.when(~_is_odd(minimum), minimum))

    def _densified_bits(self, minima: Column) -> Column:
        """Per bin, the low bits of its own or its borrowed minimum.

        A minimum is hashed again with its bin's number. Otherwise all bins that borrow the same one
        would agree with another text by the same single chance.
        """

        def low_bits(probes: Column, own: Column) -> Column:
            quick = (
                F.get(minima, F.get(probes, attempt))
                for attempt in range(_FAST_PATH_PROBES)
            )
            filled = F.filter(probes, lambda probe: F.get(minima, probe).isNotNull())
            minimum = F.coalesce(
                F.get(minima, own), *quick, F.get(minima, F.get(filled, 0))
            )
            return F.xxhash64(minimum, own).bitwiseAND(2**self.bits - 1)

        return F.transform(
            _array_literal(self.probe_sequences(), "array<array<int>>"), low_bits
        )

    def probe_sequences(self) -> list[list[int]]:
        """For each bin, all bins in the order in which independent random probes reach them."""
        draw = random.Random(self.seed).random
        return [
            sorted(range(self.bins), key=lambda _: draw()) for _ in range(self.bins)
        ]

    def _pack(self, values: Column) -> Column:
        per_word = 64 // self.bits

        def word_from(start: Column) -> Column:
            return F.aggregate(
                F.slice(values, start, per_word),
                F.lit(0).cast("long"),
                lambda word, value: F.shiftleft(word, self.bits).bitwiseOR(value),
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(per_word)), word_from
        )


def to_hex(fingerprint: ColumnOrName) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(words, ""))


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once per row, not once per mention in a lambda."""
    return F.get(F.transform(F.array(value), lambda bound: use(bound)), 0)


def _array_literal(value: list, schema: str) -> Column:
    """A large array as one expression, which the optimizer folds into a literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)


def _is_odd(number: Column) -> Column:
    return number.bitwiseAND(1) == 1


def _to_signed_int64(word: int) -> int:
    return word - 2**64 if word >= 2**63 else word

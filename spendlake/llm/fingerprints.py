"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to one bin, which keeps its minimum hash (Li, Owen and Zhang 2012). Empty
bins are filled from non-empty ones by optimal densification (Shrivastava 2017). Only the low bits of each bin are
stored, and similarity estimates are corrected for random collisions (Li and König 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    conv,
    lit,
    sequence,
    shiftright,
    substring,
    transform,
    when,
)

from spendlake.llm.arrays import mix64
from spendlake.llm.frames import evaluate_once
from spendlake.llm.texts import SHINGLE_WORDS, TextBuffer, map_texts

_EMPTY_BIN = np.iinfo(np.uint64).max
_WORD_BITS = 32


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins * bits`` bits over shingles of ``shingle_words`` words.

    A text shorter than a shingle is treated as a single shingle. Identical texts always have the same fingerprint, as
    do null, empty and blank texts. Both methods return column expressions that need no shuffle and use no other column.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins < 1
            or self.bins * self.bits % _WORD_BITS
        ):
            raise ValueError(
                f"bits must be 1, 2, 4 or 8, and bins * bits a positive multiple of {_WORD_BITS}"
            )

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the bit-packed fingerprint of each text as a binary column."""
        # Row i is the probe sequence that bin i uses to find a non-empty bin. It is the same for every text.
        probes = (
            mix64(np.arange(1, self.bins**2 + 1, dtype=np.uint64))
            .reshape(self.bins, -1)
            .argsort()
            .astype(np.int32)
        )

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            minima = _densify(self._bin_minima(TextBuffer.of(texts)), probes)
            # Salt with the bin index so that bins densified from the same value collide independently.
            low_bytes = mix64(minima + np.arange(self.bins, dtype=np.uint64)).astype(
                np.uint8
            )
            low_bits = np.unpackbits(low_bytes[..., None], axis=2)[..., -self.bits :]
            return pa.array(
                map(bytes, np.packbits(low_bits.reshape(len(texts), -1), axis=1)),
                pa.binary(),
            )

        return map_texts(compute_fingerprints, "binary", text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles; null if either fingerprint is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def extract_word(fingerprint: Column, index: Column) -> Column:
            return conv(F.hex(substring(fingerprint, index * 4 + 1, 4)), 16, 10).cast(
                "bigint"
            )

        def count_mismatched_bins(xor_word: Column) -> Column:
            folded = xor_word
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(shiftright(xor_word, shift))
            return bit_count(folded.bitwiseAND(low_bit_mask))

        def xor_fingerprints(pair: Column) -> Column:
            indices = sequence(lit(0), lit(self.bins * self.bits // _WORD_BITS - 1))
            return transform(
                indices,
                lambda i: extract_word(pair[0], i).bitwiseXOR(extract_word(pair[1], i)),
            )

        xor_words = evaluate_once(array(left, right), xor_fingerprints)
        mismatches = aggregate(
            xor_words,
            lit(0),
            lambda acc, xor_word: acc + count_mismatched_bins(xor_word),
        )
        # Correct for random collisions: unrelated texts still match in one of every 2 ** bits bins.
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return evaluate_once(
            estimate, lambda value: when(value < 0, 0.0).otherwise(value)
        )

    def _bin_minima(self, texts: TextBuffer) -> np.ndarray:
        text_indices, hashes = texts.shingles(self.shingle_words)
        minima = np.full(len(texts) * self.bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(
            minima,
            text_indices * self.bins
            + ((hashes >> 32) * self.bins >> 32).view(np.int64),
            hashes >> 1,
        )
        return minima.reshape(len(texts), self.bins)


def _densify(minima: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its probe sequence."""
    densified = minima.copy()
    text_indices, bin_indices = np.nonzero(minima == _EMPTY_BIN)
    for probe in probes.T:
        if not len(text_indices):
            break
        densified[text_indices, bin_indices] = probed_values = minima[
            text_indices, probe[bin_indices]
        ]
        still_empty = probed_values == _EMPTY_BIN
        text_indices = text_indices[still_empty]
        bin_indices = bin_indices[still_empty]
    return densified

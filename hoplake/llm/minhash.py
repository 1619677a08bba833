"""Vectorised MinHash signatures and exact Jaccard similarity over character shingles."""

import numpy as np
import pyarrow as pa

from hoplake.llm import arrays

_EMPTY_BIN = np.uint32(0xFFFFFFFF)
_DENSIFICATION_PASSES = 32
_SHINGLES_PER_BATCH = 1 << 16
_BITMAP_BITS = 1024
# Shingle hashes use the low bits of a uint64, leaving the high bits for a line or pair index.
_HASH_BITS = np.uint64(48)


def compute_signatures(texts: pa.Array, width: int, num_bins: int) -> np.ndarray:
    """Compute MinHash signatures as an array of shape (num_bins, len(texts)).

    Two signatures agree in each bin with probability equal to the lines' Jaccard similarity.

    Uses one-permutation hashing: a single hash function is split into `num_bins` bins, and empty
    bins are filled from others in a fixed pseudorandom order (Shrivastava, "Optimal densification
    for fast and accurate minwise hashing", 2017). This avoids a cost proportional to signature
    length times line length.
    """
    # Filled bins become donors in the next pass, so each pass squares the fraction of empty bins.
    sort_keys = arrays.mix_hashes(
        np.arange(_DENSIFICATION_PASSES * num_bins, dtype=np.uint64)
    )
    permutations = sort_keys.reshape(-1, num_bins).argsort(axis=1)
    signatures = np.empty((num_bins, len(texts)), np.uint32)
    for chunk in arrays.chunk_slices(texts):
        min_hashes = _min_hash_per_bin(texts[chunk], width, num_bins)
        for donor_bins in permutations:
            if not (is_empty := min_hashes == _EMPTY_BIN).any():
                break
            min_hashes += is_empty * (min_hashes[donor_bins] - _EMPTY_BIN)
        signatures[:, chunk] = min_hashes
    return signatures


class ShingleSets:
    """The distinct shingle hashes of each line in a batch."""

    def __init__(self, texts: pa.Array, width: int):
        values, sizes, bitmaps = [], [], []
        for chunk in arrays.chunk_slices(texts):
            hashes, counts = _hash_shingles(texts[chunk], width, np.uint64)
            line_prefixes = np.repeat(
                np.arange(len(counts), dtype=np.uint64) << _HASH_BITS, counts
            )
            distinct_keys = arrays.sorted_distinct(
                line_prefixes | hashes >> (64 - _HASH_BITS)
            )
            line_indices = (distinct_keys >> _HASH_BITS).view(np.int64)
            bits = np.zeros(len(counts) * _BITMAP_BITS, bool)
            bits[
                line_indices * _BITMAP_BITS
                + (distinct_keys.view(np.int64) & (_BITMAP_BITS - 1))
            ] = True
            values.append(distinct_keys & ((1 << _HASH_BITS) - 1))
            sizes.append(
                np.diff(np.searchsorted(line_indices, np.arange(len(counts) + 1)))
            )
            bitmaps.append(np.packbits(bits).view(np.uint64).reshape(len(counts), -1))
        self.values, self.sizes, self.bitmaps = map(
            np.concatenate, (values, sizes, bitmaps)
        )
        self.starts = arrays.lengths_to_offsets(self.sizes)

    def similar(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the indices of line pairs whose Jaccard similarity is at least `threshold`."""
        size_sums = self.sizes[left] + self.sizes[right]
        # Prefilter: the bitmaps' Hamming distance is a lower bound on the symmetric difference.
        bitmap_xor = self.bitmaps.take(left, axis=0) ^ self.bitmaps.take(right, axis=0)
        distances = np.bitwise_count(bitmap_xor).sum(axis=1, dtype=np.int16)
        candidates = np.flatnonzero(
            (size_sums - distances) / (size_sums + distances) >= threshold
        )
        overlaps = np.zeros(len(candidates))
        for chunk in arrays.slices_by_weight(
            size_sums[candidates], _SHINGLES_PER_BATCH
        ):
            overlaps[chunk] = self._shared(
                left[candidates[chunk]], right[candidates[chunk]]
            )
        return candidates[overlaps / (size_sums[candidates] - overlaps) >= threshold]

    def _shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        line_indices = np.concatenate([left, right])
        pair_prefixes = np.arange(len(left), dtype=np.uint64) << _HASH_BITS
        shingles = self.values[
            arrays.concat_ranges(self.starts[line_indices], self.sizes[line_indices])
        ]
        sorted_keys = np.sort(
            np.repeat(np.tile(pair_prefixes, 2), self.sizes[line_indices]) | shingles
        )
        matched_pair_indices = (
            sorted_keys[~arrays.is_run_start(sorted_keys)] >> _HASH_BITS
        )
        return np.bincount(matched_pair_indices.view(np.int64), minlength=len(left))


def _hash_shingles(
    texts: pa.Array, width: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-line counts, padding short lines to one full shingle."""
    code_points, offsets = arrays.code_points(texts, after="\n" * (width - 1))
    *_, hashes = arrays.ngram_hashes(code_points, width, dtype)
    counts = np.maximum(np.diff(offsets) - 2 * (width - 1), 1)
    cross_boundary_indices = arrays.concat_ranges(
        offsets[:-1] + counts, np.diff(offsets) - counts
    )
    return arrays.mix_hashes(np.delete(hashes, cross_boundary_indices)), counts


def _min_hash_per_bin(texts: pa.Array, width: int, num_bins: int) -> np.ndarray:
    hashes, counts = _hash_shingles(texts, width, np.uint32)
    bin_indices = np.repeat(np.arange(len(counts)) * num_bins, counts)
    bin_indices += ((hashes >> 16) * num_bins) >> 16
    min_hashes = np.full(len(counts) * num_bins, _EMPTY_BIN)
    np.minimum.at(min_hashes, bin_indices, hashes)
    return np.ascontiguousarray(min_hashes.reshape(-1, num_bins).T)

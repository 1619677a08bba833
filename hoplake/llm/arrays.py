"""Vectorized NumPy and Arrow helpers that the operators use on batches of concatenated texts."""

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hoplake.llm.text import sanitized_text

# The odd number nearest to 2**64 divided by the golden ratio, as in Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Texts are processed in chunks that fit in the CPU cache. An oversized text gets its own chunk.
CHUNK_BYTES = 1 << 17
ROW_OVERHEAD_BYTES = 128


def map_text_chunks(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `func` to `text` in chunks of rows via an Arrow UDF, returning one result per row."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])

    return F.arrow_udf(apply_in_chunks, result_type)(sanitized_text())


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return slices_by_weight(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, max_bytes
    )


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices that have a total weight of at most `limit`, or a single item."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each position in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[is_run_start(values)]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a code for each 64-bit hash, in order of appearance, and each code's first index.

    A plain sort is several times faster than an argsort, so the index is packed into the low bits
    of each hash. In the rare case that two hashes collide on the remaining high bits, all hashes
    are remixed and the factorization is retried.
    """
    indices = np.arange(len(hashes))
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | indices.view(np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    is_start = is_run_start(packed | index_mask)
    dup_ranks = np.flatnonzero(~is_start)
    first_ranks = np.maximum.accumulate(
        np.where(is_start[dup_ranks - 1], dup_ranks - 1, 0)
    )
    dup_indices = order[dup_ranks]
    first_indices = order[first_ranks]
    if not np.array_equal(hashes[dup_indices], hashes[first_indices]):
        return factorize_hashes(mix_hashes(hashes))
    is_first = np.ones(len(hashes), bool)
    is_first[dup_indices] = False
    codes = np.cumsum(is_first) - 1
    codes[dup_indices] = codes[first_indices]
    return codes, np.flatnonzero(is_first)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned values bijectively so that each output bit depends on every input bit."""
    for _ in range(2):
        hashes = hashes ^ (hashes >> 4 * hashes.itemsize)
        hashes *= HASH_MULTIPLIER.astype(hashes.dtype)
    return hashes


def code_points(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with `before` and `after` and return the flattened code points and offsets."""
    padded = pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")
    codepoints = np.frombuffer(
        str(raw_bytes(padded), "utf-8").encode("utf-32-le"), np.uint32
    )
    return codepoints, lengths_to_offsets(pc.utf8_length(padded))


def in_unicode_categories(codepoints: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of code points in the given major Unicode categories, e.g. L for letters."""
    counts = np.bincount(codepoints)
    lookup = np.zeros(len(counts), bool)
    for codepoint in np.flatnonzero(counts).tolist():
        lookup[codepoint] = unicodedata.category(chr(codepoint))[0] in categories
    return lookup.take(codepoints)


def ngram_hashes(
    codepoints: np.ndarray, max_n: int, dtype: type
) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at all positions for n = 1 to `max_n`. High bits are mixed best."""
    padded = np.concatenate(
        [codepoints, np.zeros(max_n, codepoints.dtype)], dtype=dtype
    )
    hashes = np.ones(len(codepoints), dtype)
    for n in range(max_n):
        hashes = hashes + padded[n : n + len(codepoints)]
        hashes *= HASH_MULTIPLIER.astype(dtype)
        yield hashes


def tokenize_lowercase(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters and split each text on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), tokens.values.filter(non_empty)
    )


def raw_bytes(values: pa.Array) -> pa.Buffer:
    """Return a zero-copy view of the concatenated bytes of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return data[start:stop]

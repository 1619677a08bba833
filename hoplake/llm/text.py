"""Column expressions for splitting text into words, shingles and lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoplake.functions.logic import let

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the `text` column, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def shingle_hashes(tokens: Column, width: int) -> Column:
    """Return a 64-bit hash of each shingle of `width` consecutive tokens.

    A non-empty array with fewer than `width` tokens forms a single shingle.
    """

    def hash_shingles(tokens: Column) -> Column:
        num_shingles = F.greatest(
            F.size(tokens) - (width - 1), F.least(F.size(tokens), F.lit(1))
        )
        shifted = (F.slice(tokens, offset + 1, num_shingles) for offset in range(width))
        return F.transform(F.arrays_zip(*shifted), lambda shingle: F.xxhash64(shingle))

    return let(tokens, hash_shingles)


def lines(text: Column) -> Column:
    return F.split(text, "\n")


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the given zero-based indices from `text`."""

    def join_remaining_lines(text_lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: text_lines[index]), "\n"
        )

    return F.when(
        F.size(line_indices) > 0, let(lines(text), join_remaining_lines)
    ).otherwise(text)

"""Normalization, tokenization and parsing of free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoplake.functions.logic import ColumnOrName, as_column

# Decimal and scientific notation, NaN and infinity. A plain cast would also accept Java's "1.5d".
_NUMBER_PATTERN = (
    r"(?i)^\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|inf|infinity)\s*$"
)
# An optional scheme and "www.", then the host, an optional port and the path.
_URL_PATTERN = r"^(?:https?://)?(?:www\.)?([^/?#:]*)(?::\d*)?(/[^?#]*)?"
_HOST_PATTERN = r"^[a-z0-9-]*+\.[a-z0-9.-]*+\z"
MIN_PHONE_DIGITS = 7


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def to_double(text: ColumnOrName) -> Column:
    """Parse text as a double, or return null if invalid. Never raises, regardless of ANSI mode."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def lower_trimmed(text: ColumnOrName) -> Column:
    return F.lower(F.trim(text))


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFC using Spark's bundled ICU library. ASCII text skips the call."""
    text = as_column(text)
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    nfc = F.java_method(normalizer, F.lit("compose"), text, F.lit(False))
    return F.when(F.octet_length(text) > F.length(text), nfc).otherwise(text)


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize case, spacing and Unicode composition. Return null if the result is empty."""
    return empty_to_null(
        F.regexp_replace(lower_trimmed(normalize_nfc(text)), " {2,}", " ")
    )


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse whitespace to single spaces and trim. Return null if the result is empty."""
    return empty_to_null(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def words(text: ColumnOrName) -> Column:
    """Split text into lowercase, NFC-normalized alphanumeric tokens."""
    return F.regexp_extract_all(
        F.lower(normalize_nfc(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def trigram_hashes(characters: ColumnOrName) -> Column:
    """Return the distinct 64-bit trigram hashes of an array of at least three characters."""
    characters = as_column(characters)
    offsets = F.sequence(F.lit(0), F.size(characters) - 3)
    hashes = F.transform(
        offsets, lambda offset: F.xxhash64(*(characters[offset + i] for i in range(3)))
    )
    return F.array_distinct(hashes)


def extract_digits(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def phone_digits(phone: ColumnOrName) -> Column:
    """Return a phone number's digits, or null for placeholders (too few digits or all identical)."""
    valid_phone_pattern = rf"^(?!(\d)\1*+$)\d{{{MIN_PHONE_DIGITS},}}"
    return empty_to_null(
        F.regexp_extract(extract_digits(phone), valid_phone_pattern, 0)
    )


def website_host(url: ColumnOrName) -> Column:
    """Return the lowercase host without "www.", or null if it is not a dotted ASCII hostname."""
    return empty_to_null(
        F.regexp_extract(
            F.regexp_extract(lower_trimmed(url), _URL_PATTERN, 1), _HOST_PATTERN, 0
        )
    )


def website_path(url: ColumnOrName) -> Column:
    """Return the lowercase path without leading or trailing slashes (empty for the site root)."""
    return F.btrim(F.regexp_extract(lower_trimmed(url), _URL_PATTERN, 2), F.lit("/"))

"""Length, symbol and repetition statistics of single texts, in built-in functions only."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import let
from hoplake.llm.rows import with_struct_fields
from hoplake.llm.text import WORD_PATTERN, lines, shingle_hashes, sanitized_text, words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add these counts, all 0 for a null or empty text. Words are split at ASCII white space.

    - `n_words`, and `word_chars`, the code points in them;
    - `n_symbols`: characters among `SYMBOLS`;
    - `n_dup_lines`: lines with a word that equal an earlier line;
    - `n_repeat_words`: words in a run of three that occurs more than once, first time included.
    """
    text = sanitized_text()
    filled_lines = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))

    def statistics(tokens: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                filled_lines, lambda it: F.size(it) - F.size(F.array_distinct(it))
            ),
            "n_repeat_words": _count_words_in_repeated_ngrams(
                shingle_hashes(tokens, REPEAT_NGRAM_SIZE)
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return with_struct_fields(docs, let(words(text), statistics))


def too_short_or_repetitive(
    min_words: int = 50, max_repeat_percent: int = 50
) -> Column:
    """The basic quality rule, over the columns of `with_text_statistics`."""
    count = F.col("n_words")
    return (count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * count
    )


def _count_words_in_repeated_ngrams(runs: Column) -> Column:
    """Sorting brings equal runs together, so the cost is n log n however repetitive the text is.

    Numbers sort much faster than structs. So suspects are first found by half of their hash, with
    their start in the other half, and only those are sorted by all of it.
    """

    def repeated_starts(hashes: Column) -> Column:
        def in_full(number: Column) -> Column:
            start = number.bitwiseAND(0xFFFFFFFF).cast("int")
            return F.struct(hashes[start].alias("hash"), start.alias("start"))

        packed = F.transform(
            hashes, lambda value, start: F.shiftleft(value, 32) + start
        )
        suspects = _find_duplicates(packed, lambda number: F.shiftright(number, 32))
        return _find_duplicates(
            F.transform(suspects, in_full), lambda run: run["hash"]
        )["start"]

    def covered(starts: Column) -> Column:
        def shifted(by: int) -> Column:
            return F.transform(starts, lambda start: start + by)

        return F.size(reduce(F.array_union, map(shifted, range(REPEAT_NGRAM_SIZE))))

    return let(let(runs, repeated_starts), covered)


def _find_duplicates(items: Column, lead: Callable[[Column], Column]) -> Column:
    """The items whose `lead`, the part that they sort by first, is also another item's."""

    def beside_an_equal(ordered: Column) -> Column:
        def test(item: Column, rank: Column) -> Column:
            before, after = (lead(F.get(ordered, rank + step)) for step in (-1, 1))
            return (before == lead(item)) | (after == lead(item))

        return F.filter(ordered, test)

    return let(F.sort_array(items), beside_an_equal)

"""Expression helpers for literals, bit masks and multi-column predicates."""

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length, sent to the JVM as one string instead of per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), body)[0]


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.isnull(name) for name in columns)


def all_non_empty(columns: Iterable[str]) -> Column:
    """Return true if all string columns are non-null and non-empty, otherwise false or null."""
    return all_of(F.col(name) != "" for name in columns)


def null_count(columns: Iterable[str]) -> Column:
    return reduce(operator.add, (F.isnull(name).cast("int") for name in columns))


def null_column_names(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the columns that are null, in the given order."""
    return F.concat_ws(",", *(F.when(F.isnull(name), name) for name in columns))

"""Removing the lines that a host repeats across its documents, in built-in functions only.

Menus, footers and notices recur in many documents of one host, while content does not. A document
that consists mostly of such lines has nothing worth keeping.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.llm.rows import left_join_by_key, document_key
from hoplake.llm.text import lines, sanitized_text, remove_lines
from hoplake.operators.joins import skew_join
from hoplake.sources.scratch import materialize


@dataclass(frozen=True)
class LineFrequencyConfig:
    """A line goes if it is in over `max_documents` documents and over `max_share` of its host's.

    A long line, of at least `long_line_chars` letters and numbers, also goes if it is in over
    `max_long_line_documents` documents, however large its host is.

    A document is depleted if it keeps under `min_kept_share` of its letters and numbers, or none.
    """

    max_documents: int = 5
    max_share: float = 0.001
    min_kept_share: float = 0.3
    long_line_chars: int = 20
    max_long_line_documents: int = 100


def remove_frequent_lines(
    docs: DataFrame, host: str, limits: LineFrequencyConfig = LineFrequencyConfig()
) -> DataFrame:
    """Take the frequent lines out of `text`, and add `removed_lines`, `kept_share` and `depleted`.

    `host` names the column to count within; null is a host like any other. Lines are compared
    without regard to case, spacing, punctuation and the value of numbers. Lines that have neither
    letter nor digit always stay. `removed_lines` numbers the removed ones from 0.

    A line counts once per document, and rows equal in id, text and host are one document. A line
    exactly at a limit stays. A null or empty text is unchanged and depleted, with a share of 0.
    Long texts are read whole. An empty table stays empty, and columns named like the added ones are
    replaced.
    """
    key = document_key("text", host)
    profiles = docs.select(
        key, F.col(host).alias("host"), _line_digests().alias("lines")
    )
    profiles = materialize(profiles.dropDuplicates(["key"]))
    removed = (
        skew_join(
            profiles.select("key", "host", F.inline("lines")),
            _find_frequent_lines(profiles, limits),
            ["host", "hash"],
            "left_semi",
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list("number")).alias("numbers"),
            F.sum("chars").alias("lost"),
        )
    )
    chars = F.aggregate("lines.chars", F.lit(0), lambda total, more: total + more)
    kept_share = F.zeroifnull(
        F.try_divide(F.col("chars") - F.zeroifnull("lost"), "chars")
    )
    findings = (
        profiles.select("key", chars.alias("chars"))
        .join(removed, "key", "left")
        .select(
            "key",
            F.coalesce("numbers", F.array()).alias("removed_lines"),
            kept_share.alias("kept_share"),
            ((kept_share == 0) | (kept_share < limits.min_kept_share)).alias(
                "depleted"
            ),
        )
    )
    cleaned = remove_lines(F.col("text"), F.col("removed_lines"))
    return left_join_by_key(docs, key, findings).withColumn("text", cleaned)


def _line_digests() -> Column:
    """The `number`, `hash` and `chars` of each normalised line that is not empty."""

    def digest(line: Column, number: Column) -> Column:
        hashed = F.xxhash64(line).alias("hash")
        chars = F.length(line).alias("chars")
        return F.struct(number.alias("number"), hashed, chars)

    bare = F.regexp_replace(F.lower(sanitized_text()), r"[^\p{L}\p{M}\p{N}\n]+", "")
    digests = F.transform(lines(F.regexp_replace(bare, r"\p{N}+", "0")), digest)
    return F.filter(digests, lambda line: line["chars"] > 0)


def _find_frequent_lines(profiles: DataFrame, limits: LineFrequencyConfig) -> DataFrame:
    def distinct(long: bool) -> Column:
        chosen = F.filter(
            "lines", lambda line: (line["chars"] >= limits.long_line_chars) == long
        )
        hashes = F.array_distinct(chosen["hash"])
        is_long = F.lit(long).alias("is_long")
        return F.transform(
            hashes, lambda hashed: F.struct(hashed.alias("hash"), is_long)
        )

    documents = F.col("documents")
    over_ceiling = F.col("is_long") & (documents > limits.max_long_line_documents)
    repeated = (
        profiles.select(
            "host", F.inline(F.concat(distinct(long=True), distinct(long=False)))
        )
        .groupBy("host", "hash", "is_long")
        .agg(F.count("*").alias("documents"))
        .filter(over_ceiling | (documents > limits.max_documents))
    )
    with_totals = skew_join(repeated, profiles.groupBy("host").count(), ["host"])
    frequent = with_totals.filter(
        over_ceiling | (documents > limits.max_share * F.col("count"))
    )
    return materialize(frequent.select("host", "hash"))

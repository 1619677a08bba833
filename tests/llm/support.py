"""Helpers for building small test corpora. All words and languages are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hoplake.llm.tables import CORPUS_TABLES

SYLLABLES = {
    "north": ("ska", "vo", "rud", "hjal", "nø", "tik", "berg", "ul"),
    "south": ("ña", "li", "que", "mo", "zar", "ita", "pe", "dó"),
    "east": ("жи", "ко", "вна", "ду", "шел", "пр", "ость", "ам"),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "x",
    "?!",
    "Ä ä\x0bÄ\u00a0ä\r\n😀 \x00",
    "null",
]


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def perturb_text(text: str, seed: object, changes: int = 1) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), changes):
        words[index] = generate_text((seed, index), 1, "south")
    return " ".join(words)


def tokenize_ascii(text: str | None) -> list[str]:
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def make_corpus_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    """Build a three-partition DataFrame of documents with sequential IDs starting at 0."""
    texts = pa.array(list(texts), pa.string())
    table = pa.table(
        {"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts, **columns}
    )
    return spark.createDataFrame(table).repartition(3, "doc_id")


def collect_sorted(df: DataFrame, by: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: row[by])


def write_corpus(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in CORPUS_TABLES.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)

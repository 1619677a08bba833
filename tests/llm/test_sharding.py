import itertools
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from hoplake.llm.sharding import assign_shards, find_minimax_boundaries, write_shards
from tests.llm.support import make_corpus_df, collect_sorted


def min_shard_capacity(sizes, shards):
    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        boundaries = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in boundaries
        )

    return min_capacity(0, shards)


@pytest.mark.parametrize(
    "shards, cells, largest", [(1, 4, 50), (5, 4, 50), (8, 16, 900), (4, 999, 9)]
)
def test_boundaries_minimize_max_shard_size(spark, shards, cells, largest):
    rng = random.Random(shards)
    sizes = [rng.choice([1, 2, 9, rng.randint(1, largest)]) for _ in range(90)]
    *offsets, total = itertools.accumulate(sizes, initial=0)
    offsets_df = spark.createDataFrame(
        [(offset,) for offset in offsets], "offset long"
    ).coalesce(2)

    boundaries = find_minimax_boundaries(offsets_df, total, shards, cells)
    assert (
        len(boundaries) == shards
        and boundaries[-1] == total
        and set(boundaries) <= {*offsets, total}
    )
    assert max(
        end - start for start, end in itertools.pairwise([0, *boundaries])
    ) == min_shard_capacity(sizes, shards)


def test_colocates_identical_texts_and_isolates_oversized_group(spark):
    texts = ["a", None, "hot", "b", "", "c", "d", "e", *["hot"] * 20]
    assignments = [
        (row.shard, row.slot)
        for row in collect_sorted(assign_shards(make_corpus_df(spark, texts), 4))
    ]
    assert assignments[:8] == [
        (0, 0),
        (0, 1),
        (1, 0),
        (2, 0),
        (0, 2),
        (2, 1),
        (3, 0),
        (3, 1),
    ]
    assert assignments[8:] == [(1, slot) for slot in range(1, 21)]


def test_write_shards_preserves_sort_order(spark, tmp_path):
    docs = make_corpus_df(spark, [f"{i:02}" for i in range(30)])
    write_shards(
        assign_shards(docs, 3, order=-F.col("doc_id")), str(tmp_path / "shards")
    )
    files = sorted(tmp_path.glob("shards/shard=*/part-*"))
    written_rows = [
        (f.parent.name, row.doc_id)
        for f in files
        for row in spark.read.parquet(str(f)).collect()
    ]
    assert written_rows == [(f"shard={n // 10}", 29 - n) for n in range(30)]

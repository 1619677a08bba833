"""Partition ordered, atomic groups into contiguous shards, minimizing the largest shard's size.

The groups are concatenated into one byte range that can be split only at group start offsets. A
binary search finds the smallest capacity at which greedy packing fits in the available shards. The
offsets stay distributed: the search runs on a subset held by the driver, assumes that unscanned
gaps can be split anywhere, and uses Spark to scan the gaps where it places a boundary. This gives
a lower bound, which is the optimum once every boundary falls on an actual group start.
"""

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import constant_array
from hoplake.llm.rows import document_key, select_by_key
from hoplake.operators.joins import skew_join
from hoplake.operators.ordered import with_exclusive_prefix_sums
from hoplake.sources.scratch import materialize

CELLS_PER_SCAN = 4096


def text_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 for null), plus one byte for a separator."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of `text`, treating null as an empty string."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def assign_shards(
    docs: DataFrame,
    shards: int,
    size: Column | None = None,
    group: Column | None = None,
    order: Column | None = None,
    cells_per_scan: int = CELLS_PER_SCAN,
) -> DataFrame:
    """Add a zero-based `shard` and a `slot`, the row's consecutive position within its shard.

    Rows with the same `group` (default `text_digest`) stay together. Groups are sorted by their
    first row in `order` (default `doc_id`, with ties broken by hash). `size` defaults to
    `text_size`; sizes that are null or below 1 count as 1. Duplicate rows each get their own slot.
    An oversized group gets its own shard, and the rest are balanced without it. With fewer groups
    than shards, the last shards stay empty. Texts are never split. Empty input gives empty output,
    and existing columns with the same names as the added ones are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key = document_key("*")
    size = text_size() if size is None else F.greatest(size.cast("long"), F.lit(1))
    group = text_digest() if group is None else group
    rows = docs.select(
        size.alias("size"),
        group.alias("group"),
        F.struct(
            (F.lit(0) if order is None else order).alias("order"),
            key,
            F.monotonically_increasing_id().alias("repeat"),
        ).alias("place"),
    )
    offsets = _with_cumulative_offsets(materialize(rows))
    group_starts = offsets.filter("opens_group").select("offset")
    total_size = offsets.agg(F.zeroifnull(F.sum("size"))).first()[0]
    boundaries = find_minimax_boundaries(
        group_starts, total_size, shards, cells_per_scan
    )

    sharded = offsets.withColumn("shard", _bisect_right(boundaries, F.col("offset")))
    first_rows = sharded.groupBy("shard").agg(F.min("row").alias("first_row"))
    slot = (F.col("row") - F.col("first_row")).alias("slot")
    assignments = sharded.join(F.broadcast(first_rows), "shard").select(
        "key", "shard", slot
    )
    return select_by_key(docs, key, assignments)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard`. Files read in name order yield rows in `slot` order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def find_minimax_boundaries(
    group_starts: DataFrame, total_size: int, shards: int, cells_per_scan: int
) -> list[int]:
    """Return each shard's end offset, given each group's start `offset` and the total size."""
    known_offsets, unscanned = [0, total_size], {0}
    while True:
        capacity = bisect_left(
            range(total_size),
            total_size,
            key=lambda candidate: _find_greedy_boundaries(
                known_offsets, unscanned, candidate, shards
            )[-1],
        )
        boundaries = _find_greedy_boundaries(known_offsets, unscanned, capacity, shards)
        gaps = sorted(
            {
                bisect_right(known_offsets, boundary)
                for boundary in set(boundaries) - set(known_offsets)
            }
        )
        if not gaps:
            return boundaries
        lower_bounds = [known_offsets[gap - 1] for gap in gaps]
        upper_bounds = [known_offsets[gap] for gap in gaps]
        cells = _scan_gaps(
            group_starts,
            lower_bounds,
            upper_bounds,
            max(2, cells_per_scan // len(gaps)),
        )
        unscanned = unscanned - set(lower_bounds) | {
            first for first, _, count in cells if count > 2
        }
        known_offsets = sorted(
            {
                *known_offsets,
                *(offset for first, last, _ in cells for offset in (first, last)),
            }
        )


def _with_cumulative_offsets(df: DataFrame) -> DataFrame:
    """Compute each row's byte `offset` and `row` index, with the groups concatenated in order."""
    first_rows = df.groupBy("group").agg(F.min("place").alias("opener"))
    grouped = materialize(skew_join(df, first_rows, ["group"]).drop("group"))
    offsets = with_exclusive_prefix_sums(
        grouped, [], ["opener", "place"], offset=F.col("size"), row=F.lit(1)
    )
    is_group_start = (F.col("place") == F.col("opener")).alias("opens_group")
    return materialize(
        offsets.select("place.key", "size", "offset", "row", is_group_start)
    )


def _find_greedy_boundaries(
    known_offsets: list[int], unscanned: set[int], capacity: int, shards: int
) -> list[int]:
    """Return shard end offsets from greedy packing up to `capacity`, with at least one group each.

    `known_offsets` are valid split points. Those in `unscanned` start a gap that may contain more.
    """
    boundaries = [0]
    for _ in range(shards):
        max_end = min(boundaries[-1] + max(capacity, 1), known_offsets[-1])
        index = bisect_right(known_offsets, max_end) - 1
        if known_offsets[index] == max_end or known_offsets[index] in unscanned:
            boundaries.append(max_end)
        else:
            boundaries.append(
                known_offsets[index]
                if known_offsets[index] > boundaries[-1]
                else known_offsets[index + 1]
            )
    return boundaries[1:]


def _scan_gaps(
    group_starts: DataFrame,
    lower_bounds: list[int],
    upper_bounds: list[int],
    cells_per_gap: int,
) -> list[tuple]:
    """Split each gap into cells and return the min, max and count of group starts per cell."""
    offset, gap = F.col("offset"), F.col("gap")
    low, high = (
        F.get(constant_array(bounds, "long"), gap - 1)
        for bounds in (lower_bounds, upper_bounds)
    )
    cells = (
        group_starts.withColumn("gap", _bisect_right(lower_bounds, offset))
        .filter((offset > low) & (offset < high))
        .groupBy(gap, F.floor((offset - low) / (high - low) * cells_per_gap))
        .agg(F.min(offset), F.max(offset), F.count("*"))
    )
    return [cell[2:] for cell in cells.collect()]


def _bisect_right(sorted_values: list[int], value: Column) -> Column:
    """Count the elements of `sorted_values` that are at most `value`, using binary search."""
    sorted_array = constant_array(sorted_values, "long")
    steps = constant_array(
        [1 << n for n in reversed(range(len(sorted_values).bit_length()))], "int"
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)

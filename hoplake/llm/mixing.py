"""Mixing sources to target weights by Pfair scheduling, in built-in functions only.

The mix is a row of slots that take one block of documents each. Block k (from 0) of a source with
share s is released at slot floor(k / s) and is due before slot ceil((k + 1) / s). Each slot goes
to the released block with the earliest deadline. Then, after any number n of slots, every source
is less than one block away from n * s (Baruah et al., "Proportionate progress", 1996).

With whole-number weights that schedule repeats after as many slots as the weights add up to. So
one period is scheduled, and every document finds its slot from its rank within its source. Sources
of equal weight share their releases and deadlines and are served in runs, so the work of scheduling
depends on the different weights, not on the number of sources.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import let
from hoplake.llm.rows import document_key, select_by_key
from hoplake.operators.joins import broadcast_if_small, skew_join
from hoplake.operators.ordered import with_exclusive_prefix_sums
from hoplake.sources.scratch import materialize

# The different weights may add up to this much. A period has at most twice as many runs.
MAX_TURNS = 20_000
_MAX_BROADCAST_ROWS = 100_000
_RUN_SCHEMA = (
    "struct<group: int, turn: long, first_member: long, offset: long, length: long>"
)


@dataclass(frozen=True)
class PfairConfig:
    """A source's documents are shuffled by `seed` and cut into blocks of `block_size`.

    The mix ends at the first slot that its source cannot fill. But sources with up to
    `max_idle_share` of the weight in all may run out before that and leave their slots empty, so
    that one tiny source does not cut the mix short.

    If any idling is allowed, strays play no part in that, however many they are. A stray is a
    source whose share of the weight or of the documents comes to less than one slot per period.
    """

    block_size: int = 1
    max_idle_share: float = 0.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.block_size < 1 or not 0 <= self.max_idle_share < 1:
            raise ValueError(
                "a block needs a document, and the idle share must be 0 to below 1"
            )


def compute_temperature_weights(
    docs: DataFrame,
    temperature: float = 2.0,
    total: int = 1000,
    with_unrounded: bool = False,
) -> DataFrame:
    """A `weight` of at least 1 per `source`, going by its documents to the power 1 / temperature.

    A temperature above 1 tames a dominant source. The weights add up to about `total`, or more if
    the largest would get under a tenth of that, so that many sources do not all round to 1.
    `with_unrounded` adds each weight as it was before rounding, in the column `unrounded`.
    """
    sources = docs.groupBy("source").agg(
        F.pow(F.count("*"), 1 / temperature).alias("mass")
    )
    sources = materialize(sources)
    whole = sources.agg(F.least(F.sum("mass"), 10 * F.max("mass"))).first()[0]
    unrounded = total * (F.col("mass") / F.lit(whole))
    weight = F.greatest(F.round(unrounded), F.lit(1)).cast("long")
    weights = sources.select(
        "source", weight.alias("weight"), unrounded.alias("unrounded")
    )
    return weights if with_unrounded else weights.drop("unrounded")


def schedule_sources(
    docs: DataFrame, weights: DataFrame, settings: PfairConfig = PfairConfig()
) -> DataFrame:
    """Add each document's `block`, its `release`, `deadline` and `slot`, `position` and `selected`.

    `weights` gives any number of sources a whole-number `weight` each; the different weights add up
    to at most `MAX_TURNS`. Equal deadlines are served by name, with sources of equal weight taking
    the place of their last. In order of `position`, the `selected` documents are the mix. Those
    beyond its end keep their slots but are not selected. If `weights` has a column `unrounded`,
    the end is decided by those weights.

    Null is a source like any other. Documents of a source without a positive weight have no slot.
    Weights of sources without documents are ignored, and repeated weights add up. Every repeat of a
    row has a position of its own. Texts play no part. An empty table stays empty, and columns named
    like the added ones are replaced.
    """
    return select_by_key(
        docs, document_key("*"), _build_schedule(docs, weights, settings)
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: PfairConfig = PfairConfig()
) -> DataFrame:
    """The rows that `schedule_sources` selects, in their order, with no columns added."""
    selected = (
        _build_schedule(docs, weights, settings)
        .filter("selected")
        .select("key", "position")
    )
    return select_by_key(docs, document_key("*"), selected, order="position")


def _build_schedule(
    docs: DataFrame, weights: DataFrame, settings: PfairConfig
) -> DataFrame:
    key = document_key("*")
    block_size = settings.block_size
    rows = docs.select(key, "source", F.monotonically_increasing_id().alias("repeat"))
    rows = materialize(rows.withColumn("draw", F.xxhash64("key", F.lit(settings.seed))))
    sources = _weighted_sources(rows, weights)
    period = sources.agg(F.zeroifnull(F.sum("weight"))).first()[0]
    turns = broadcast_if_small(
        materialize(_schedule_period(sources, period)), _MAX_BROADCAST_ROWS
    )

    def with_slot(blocks: DataFrame) -> DataFrame:
        blocks = blocks.withColumn("turn", F.col("block") % F.col("weight"))
        slot = _div(F.col("block"), F.col("weight")) * period + F.col("offset")
        return skew_join(blocks, turns, ["source", "turn"], "left").withColumn(
            "slot", slot
        )

    unfilled = with_slot(
        sources.withColumn("block", _div(F.col("count"), F.lit(block_size)))
    )
    end = _find_cutoff_slot(materialize(unfilled), settings.max_idle_share)

    ranked = with_exclusive_prefix_sums(
        rows, ["source"], ["draw", "key", "repeat"], rank=F.lit(1)
    )
    ranked = skew_join(
        ranked, broadcast_if_small(sources, _MAX_BROADCAST_ROWS), ["source"], "left"
    )
    block = F.col("block")
    weight = F.col("weight")
    slot = F.col("slot")
    return with_slot(
        ranked.withColumn("block", _div(F.col("rank"), F.lit(block_size)))
    ).select(
        "key",
        block,
        _release_time(block, weight, period).alias("release"),
        _deadline(block, weight, period).alias("deadline"),
        slot,
        (slot * block_size + F.col("rank") % block_size).alias("position"),
        F.coalesce(slot < F.lit(end), slot.isNotNull()).alias("selected"),
    )


def _find_cutoff_slot(unfilled: DataFrame, max_idle_share: float) -> int | None:
    """Where the mix ends, given the first `slot` that each source cannot fill. None if nowhere."""
    unrounded = F.col("unrounded")
    if max_idle_share:
        slots, documents = unfilled.agg(F.sum(unrounded), F.sum("count")).first()
        by_documents = F.col("count") * F.lit(slots) / F.lit(documents)
        unfilled = unfilled.filter(F.least(unrounded, by_documents) >= 1)
    allowance = max_idle_share * unfilled.agg(F.zeroifnull(F.sum(unrounded))).first()[0]
    idle = with_exclusive_prefix_sums(unfilled, [], ["slot"], idle=unrounded)
    return (
        idle.filter(F.col("idle") + unrounded > allowance).agg(F.min("slot")).first()[0]
    )


def _weighted_sources(rows: DataFrame, weights: DataFrame) -> DataFrame:
    if dict(weights.dtypes)["weight"] not in ("tinyint", "smallint", "int", "bigint"):
        raise ValueError("weights must be whole numbers, such as parts per thousand")
    unrounded = F.sum("unrounded" if "unrounded" in weights.columns else "weight")
    totals = weights.groupBy("source").agg(
        F.sum("weight").alias("weight"), unrounded.cast("double").alias("unrounded")
    )
    sources = skew_join(rows.groupBy("source").count(), totals, ["source"])
    return materialize(sources.filter(F.col("weight") > 0))


def _schedule_period(sources: DataFrame, period: int) -> DataFrame:
    """The `offset` in the period of each `turn` of each `source`."""
    runs = F.broadcast(materialize(_schedule_runs(sources, period)))
    ahead = F.col("member") - F.col("first_member")
    return (
        with_exclusive_prefix_sums(sources, ["weight"], ["source"], member=F.lit(1))
        .join(runs, "weight")
        .filter(ahead.between(0, F.col("length") - 1))
        .select("source", "turn", (F.col("offset") + ahead).alias("offset"))
    )


def _schedule_runs(sources: DataFrame, period: int) -> DataFrame:
    """The period as runs, in each of which `length` sources of one `weight` take the same `turn`.

    A run starts at `offset`, with the source that is number `first_member` among those.
    """
    turns = sources.agg(F.zeroifnull(F.sum_distinct("weight"))).first()[0]
    if turns > MAX_TURNS:
        raise ValueError(
            f"the different weights add up to {turns}; scale them to {MAX_TURNS}"
        )

    def extend(state: Column, _: Column) -> Column:
        def serve(run: Column) -> Column:
            def counted(blocks: Column, group: Column) -> Column:
                return blocks + F.when(group == run["group"], run["length"]).otherwise(
                    0
                )

            return F.struct(
                (state["now"] + run["length"]).alias("now"),
                F.transform(state["served"], counted).alias("served"),
                F.array_append(state["runs"], run).alias("runs"),
            )

        run = _next_run(F.col("groups"), state["served"], state["now"], period)
        return F.when(state["now"] < period, let(run, serve)).otherwise(state)

    zero = F.lit(0).cast("long")
    start = F.struct(
        zero.alias("now"),
        F.array_repeat(zero, F.size("groups")).alias("served"),
        F.array().cast(f"array<{_RUN_SCHEMA}>").alias("runs"),
    )
    runs = F.aggregate(F.sequence(F.lit(1), F.lit(2 * turns)), start, extend)["runs"]
    return (
        sources.groupBy("weight")
        .agg(F.max("source").alias("last"), F.count("*").alias("members"))
        .agg(
            F.sort_array(F.collect_list(F.struct("last", "weight", "members"))).alias(
                "groups"
            )
        )
        .select("groups", F.inline(runs))
        .withColumn("weight", F.get("groups.weight", "group"))
        .drop("groups", "group")
    )


def _next_run(groups: Column, served: Column, now: Column, period: int) -> Column:
    """The released group that is due first runs until it is done or another one is released."""

    def bid(group: Column, number: Column) -> Column:
        turn = _div(served[number], group["members"])
        return F.struct(
            _deadline(turn, group["weight"], period).alias("due"),
            number.alias("group"),
            turn.alias("turn"),
            _release_time(turn, group["weight"], period).alias("release"),
        )

    def chosen(bids: Column) -> Column:
        def run_of(winner: Column) -> Column:
            members = groups[winner["group"]]["members"]
            done = served[winner["group"]] % members
            next_release = F.array_min(
                F.filter(bids["release"], lambda release: release > now)
            )
            length = F.least(members - done, next_release - now)
            return F.struct(winner["group"], winner["turn"], done, now, length).cast(
                _RUN_SCHEMA
            )

        return let(F.array_min(F.filter(bids, lambda it: it["release"] <= now)), run_of)

    return let(F.transform(groups, bid), chosen)


def _release_time(block: Column, weight: Column, period: int) -> Column:
    return _div(block * period, weight)


def _deadline(block: Column, weight: Column, period: int) -> Column:
    return _div((block + 1) * period + weight - 1, weight)


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)

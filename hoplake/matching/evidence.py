"""Listing profiles, value frequencies, blocking keys and field comparisons for record linkage."""

from collections.abc import Sequence
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions import text
from hoplake.functions.logic import any_of, bit_mask
from hoplake.functions.sphere import (
    AXES,
    km_to_chord_length,
    great_circle_km,
    squared_norm,
    unit_vector,
)
from hoplake.geo.sites import POINT, with_point
from hoplake.operators.joins import skew_join, split_by_bloom_filter
from hoplake.operators.ordered import next_value
from hoplake.quality.repair import deduplicate_by_completeness
from hoplake.sources.scratch import materialize_large

EVIDENCE_FIELDS = ("name", "address", "phone", "website", "position", "town")
# Words that vary between listings of the same brewery: "the" and legal suffixes.
NAME_STOPWORDS = ("the", "co", "company", "gmbh", "inc", "limited", "llc", "ltd")

SAME_LOCATION_KM = 0.15
SAME_AREA_KM = 50
# Names and addresses repeat across towns, so they only match within the same town.
_LOCAL_FIELDS = ("name", "address")
_IDENTIFYING_FIELDS = EVIDENCE_FIELDS[:-1]
# Points a quarter of a cell apart share a cell in one of four grids shifted along the diagonal.
_NUM_GRIDS = 4
# Broadcast the counts of the most frequent words. The rest are looked up in a separate join.
_MAX_BROADCAST_WORDS = 20_000


class ComparisonLevel(IntEnum):
    """Agreement between two listings on one field. The level is null if either value is missing."""

    DIFFERENT = 0
    SIMILAR = 1
    EQUAL = 2


def build_listings(records: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the most complete record, and set invalid coordinates to null."""
    records_with_id = records.filter(F.isnotnull("id")).withColumn(
        "id_hash", F.xxhash64("id")
    )
    maybe_duplicates, unique = split_by_bloom_filter(
        records_with_id, _shared(records_with_id, ["id_hash"]), ["id_hash"]
    )
    deduplicated = (
        deduplicate_by_completeness(maybe_duplicates)
        .unionByName(unique)
        .drop("id_hash")
    )
    return with_point(deduplicated).select("*", "point.*").drop("point")


def build_profiles(listings: DataFrame) -> DataFrame:
    """Build a profile per listing: `id`, normalized evidence fields, `rarest` words and `owners`.

    For each shared field value, `owners` estimates how many breweries have it, based on the
    cardinality of their other fields. A shared booking number has many owners. A brewery's own
    number has one, whether it is listed twice or a thousand times. `shared` is a bitmask of the
    fields whose value may also appear in another listing.
    """

    def join_words(words: Column) -> Column:
        return text.empty_to_null(F.array_join(words, " "))

    host = text.website_host("website_url")
    path = text.website_path("website_url")
    town = (text.normalize_text(name).alias(name) for name in ("country", "city"))
    profiles = materialize_large(
        listings.select(
            # Use a compact surrogate key instead of the id to reduce shuffle size below.
            F.monotonically_increasing_id().alias("row"),
            "id",
            join_words(
                F.array_except(text.words("name"), F.lit(list(NAME_STOPWORDS)))
            ).alias("name"),
            join_words(text.words("address_1")).alias("address"),
            text.phone_digits("phone").alias("phone"),
            F.concat(host, F.lit("/"), path).alias("website"),
            F.when(F.isnotnull("latitude"), F.struct(*POINT)).alias("position"),
            F.struct(*town).alias("town"),
        )
    )
    field_values = (
        profiles.select(
            "row", F.array(*map(_value_hash, EVIDENCE_FIELDS)).alias("values")
        )
        .select(
            "*",
            F.posexplode(F.slice("values", 1, len(_IDENTIFYING_FIELDS))).alias(
                "kind", "value"
            ),
        )
        .filter(F.isnotnull("value"))
    )
    shared_values = _shared(field_values, ["value"])
    field_values = materialize_large(
        split_by_bloom_filter(field_values, shared_values, ["value"])[0]
    )
    cardinalities = F.sort_array(F.collect_list("variety"))
    owner_counts = (
        field_values.select(
            "kind", "value", F.posexplode("values").alias("other_kind", "other")
        )
        .filter(F.isnotnull("other") & (F.col("other_kind") != F.col("kind")))
        .groupBy("value", "other_kind")
        .agg(F.count_distinct("other").alias("variety"))
        .filter(
            (F.col("other_kind") < len(_IDENTIFYING_FIELDS)) | (F.col("variety") > 1)
        )
        .groupBy("value")
        .agg(
            F.get(cardinalities, F.shiftright(F.size(cardinalities), 1)).alias("owners")
        )
        .join(shared_values.select("value"), "value")
    )
    owner_entries = F.collect_list(
        F.when(F.isnotnull("owners"), F.struct("kind", "owners"))
    )
    listing_stats = (
        skew_join(field_values, owner_counts, ["value"], "left")
        .groupBy("row")
        .agg(
            F.map_from_entries(owner_entries).alias("owners"),
            F.bit_or(bit_mask(F.col("kind"))).alias("shared"),
        )
    )
    with_owners = profiles.join(listing_stats, "row", "left")
    return materialize_large(
        with_owners.join(_find_rarest_words(profiles), "row", "left").drop("row")
    )


def blocking_keys() -> list[Column]:
    """Return one blocking key per identifying field and per grid, null for missing values."""
    return [
        *map(_value_hash, _IDENTIFYING_FIELDS),
        *_grid_cell_keys(list(unit_vector_columns().values()), 0),
    ]


def coarse_blocking_keys(shift_bits: int) -> list[Column]:
    """Return coarser `blocking_keys`, null for field values unique to the profile.

    Requires `unit_vector_columns`. Cells share a key within a cube `2**shift_bits` cells wide.
    """
    value_keys = (
        F.when(F.getbit("shared", F.lit(index)) == 1, _value_hash(kind))
        for index, kind in enumerate(_IDENTIFYING_FIELDS)
    )
    return [*value_keys, *_grid_cell_keys(list(map(F.col, AXES)), shift_bits)]


def unit_vector_columns() -> dict[str, Column]:
    """Return a profile's position as unit vector columns."""
    return unit_vector("position.latitude", "position.longitude")


def assign_blocks(
    profiles: DataFrame, selected_blocks: DataFrame | None = None
) -> DataFrame:
    """Return a row per profile (`of`), `kind` and `block`, limited to `selected_blocks` if set."""
    blocks = F.posexplode(F.array(*blocking_keys())).alias("kind", "block")
    members = profiles.select(F.struct(*profiles.columns).alias("of"), blocks)
    members = members.filter(F.isnotnull("block"))
    return (
        members
        if selected_blocks is None
        else skew_join(members, selected_blocks, ["block"], "left_semi")
    )


def explode_sort_keys(members: DataFrame) -> DataFrame:
    """Return one row per block member and applicable `sort` pass, with the sort key in `by`."""
    profile = F.col("of")
    kind = F.col("kind")
    sort_index = F.col("sort")
    has_owner_count = F.try_element_at(profile["owners"], kind).isNotNull()
    grid_kinds = range(len(_IDENTIFYING_FIELDS), len(_IDENTIFYING_FIELDS) + _NUM_GRIDS)
    sort_passes = [
        (has_owner_count | kind.isin(*grid_kinds[0::2]), profile["name"]),
        (has_owner_count | kind.isin(*grid_kinds[1::2]), profile["rarest"]["name"]),
        *(
            (has_owner_count & (kind != EVIDENCE_FIELDS.index(field)), profile[field])
            for field in _IDENTIFYING_FIELDS[1:]
        ),
    ]
    pass_indices = (
        F.when(applies, index).otherwise(-1)
        for index, (applies, _) in enumerate(sort_passes)
    )
    sort_keys = (
        F.when(sort_index == index, key.cast("string"))
        for index, (_, key) in enumerate(sort_passes)
    )
    return (
        members.withColumn(
            "sort", F.explode(F.array_remove(F.array(*pass_indices), -1))
        )
        .withColumn("by", F.coalesce(*sort_keys))
        .filter(F.isnotnull("by") | profile["name"].isNull())
    )


def candidate_pairs(
    profiles: DataFrame, selected_blocks: DataFrame | None = None
) -> DataFrame:
    """Generate id pairs `a` < `b` within each block using multi-pass sorted neighbourhood.

    Listings that share a value are sorted by each other field in turn, and by their rarest word.
    Listings that agree on two fields are therefore always transitively paired, and a block of n
    yields O(n) pairs. `selected_blocks` restricts which blocks are searched (default: all).
    """
    sort_entries = explode_sort_keys(assign_blocks(profiles, selected_blocks)).select(
        "block", "kind", "sort", "by", "of.name", "of.id", F.col("of.id").alias("next")
    )
    return (
        next_value(
            sort_entries, ["block", "kind", "sort"], ["by", "name", "id"], "next"
        )
        .filter(F.isnotnull("next"))
        .select(F.least("id", "next").alias("a"), F.greatest("id", "next").alias("b"))
        .distinct()
    )


def compare(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return `a` and `b` with their comparison `levels` and `owners` in `EVIDENCE_FIELDS` order."""
    for side in "ab":
        side_profiles = profiles.select(
            F.col("id").alias(side), F.struct("*").alias(f"of_{side}")
        )
        pairs = pairs.join(side_profiles, side)
    return compare_profiles(pairs)


def with_signatures(profiles: DataFrame) -> DataFrame:
    """Add each profile's `blocks` and the numeric signatures used by `level_upper_bounds`."""
    website = F.col("website")
    signatures = {
        "blocks": F.array(
            *map(_value_hash, _IDENTIFYING_FIELDS),
            *_grid_cell_keys(list(map(F.col, AXES)), 0),
        ),
        "phone_key": _value_hash("phone"),
        "website_key": _value_hash("website"),
        "host_key": F.when(website.isNotNull(), F.xxhash64(_extract_host(website))),
    }
    for kind in _LOCAL_FIELDS:
        signatures |= {
            f"{kind}_{feature}": value
            for feature, value in _text_signature(kind).items()
        }
    return profiles.withColumns(unit_vector_columns()).withColumns(signatures)


def level_upper_bounds() -> list[Column]:
    """Return upper bounds on a pair's comparison levels, in `EVIDENCE_FIELDS` order.

    The bounds are cheap to compute from the signatures in `of_a` and `of_b`. A null bound implies
    a null level, while a null level has a bound of either null or `EQUAL`.
    """
    a, b = F.col("of_a"), F.col("of_b")
    name, address = (_may_be_similar(a, b, kind) for kind in _LOCAL_FIELDS)
    phone, website, host = (
        a[f"{field}_key"] == b[f"{field}_key"] for field in ("phone", "website", "host")
    )
    is_nearby = (
        squared_norm([a[axis] - b[axis] for axis in AXES])
        <= (1.001 * km_to_chord_length(SAME_LOCATION_KM)) ** 2
    )
    return [
        *(
            may_match.cast("int") * ComparisonLevel.EQUAL.value
            for may_match in (name, address, phone)
        ),
        _comparison_level(website, host),
        is_nearby.cast("int") + ComparisonLevel.SIMILAR.value,
        F.lit(ComparisonLevel.EQUAL.value),
    ]


def compare_profiles(pairs: DataFrame) -> DataFrame:
    """Compare pairs whose profiles are already joined as `of_a` and `of_b`. See `compare`."""
    a, b = F.col("of_a"), F.col("of_b")
    distance_km = great_circle_km(
        *(side["position"][axis] for side in (a, b) for axis in POINT)
    )

    def is_equal(kind: str, key=lambda value: value) -> Column:
        return key(a[kind]) == key(b[kind])

    same_country = is_equal("town", lambda town: town["country"])
    levels = {
        "name": _comparison_level(is_equal("name"), _is_similar(a, b, "name")),
        "address": _comparison_level(is_equal("address"), _is_similar(a, b, "address")),
        "phone": _comparison_level(is_equal("phone"), is_equal("phone", _phone_suffix)),
        "website": _comparison_level(
            is_equal("website"), is_equal("website", _extract_host)
        ),
        "position": _comparison_level(
            distance_km <= SAME_LOCATION_KM, distance_km <= SAME_AREA_KM
        ),
        "town": _comparison_level(
            same_country & is_equal("town", lambda town: town["city"]), same_country
        ),
    }
    pairs, levels = pairs.withColumns(levels), {
        kind: F.col(kind) for kind in EVIDENCE_FIELDS
    }
    different_town = levels["town"] < ComparisonLevel.EQUAL.value
    for kind in _LOCAL_FIELDS:
        levels[kind] = _null_when(
            different_town & (levels[kind] > ComparisonLevel.DIFFERENT.value),
            levels[kind],
        )
    # Address, position and town are correlated, so count only the most specific agreement.
    same_position, same_town = (
        levels[kind] == ComparisonLevel.EQUAL.value for kind in ("position", "town")
    )
    same_address = levels["address"] > ComparisonLevel.DIFFERENT.value
    levels["position"] = _null_when(same_position & same_address, levels["position"])
    levels["town"] = _null_when(
        same_town & (same_position | same_address), levels["town"]
    )
    owner_counts = (
        F.greatest(
            F.lit(1),
            *(F.try_element_at(side["owners"], F.lit(index)) for side in (a, b)),
        )
        for index in range(len(EVIDENCE_FIELDS))
    )
    comparison_vector = F.array(*map(levels.get, EVIDENCE_FIELDS))
    return pairs.select(
        "a",
        "b",
        comparison_vector.alias("levels"),
        F.array(*owner_counts).alias("owners"),
    )


def _shared(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `keys` that occur in more than one row, with their `count`."""
    return materialize_large(df.groupBy(*keys).count().filter(F.col("count") > 1))


def _find_rarest_words(profiles: DataFrame) -> DataFrame:
    """Return each `row`'s name word and address word with the lowest frequency across listings."""
    words = (
        profiles.unpivot("row", _LOCAL_FIELDS, "kind", "text")
        .select("row", "kind", F.explode(F.split("text", " ")).alias("word"))
        .filter(F.col("word").rlike(r"^\p{L}"))
    )
    keys, count = ["kind", "word"], F.col("count")
    word_counts = _shared(words, keys)
    frequent_words = materialize_large(
        word_counts.orderBy(count.desc()).limit(_MAX_BROADCAST_WORDS)
    )
    joined = words.join(F.broadcast(frequent_words), keys, "left")
    infrequent_words = skew_join(
        joined.filter(count.isNull()).drop("count"), word_counts, keys, "left"
    )
    words_with_counts = joined.filter(count.isNotNull()).unionByName(
        infrequent_words.fillna({"count": 1})
    )
    sort_key = F.struct("count", "word")
    rarest = (
        F.min(F.when(F.col("kind") == kind, sort_key))["word"].alias(kind)
        for kind in _LOCAL_FIELDS
    )
    return words_with_counts.groupBy("row").agg(F.struct(*rarest).alias("rarest"))


def _value_hash(kind: str) -> Column:
    value = _phone_suffix(F.col(kind)) if kind == "phone" else F.col(kind)
    scope = ["town"] if kind in _LOCAL_FIELDS else []
    return F.when(value.isNotNull(), F.xxhash64(F.lit(kind), value, *scope))


def _grid_cell_keys(vector: Sequence[Column], shift_bits: int) -> list[Column]:
    cell_size = _NUM_GRIDS * km_to_chord_length(SAME_LOCATION_KM)
    cells = (
        [
            F.shiftright(F.floor(axis / cell_size + grid / _NUM_GRIDS), shift_bits)
            for axis in vector
        ]
        for grid in range(_NUM_GRIDS)
    )
    return [F.when(F.isnotnull("position"), F.xxhash64(*cell)) for cell in cells]


def _phone_suffix(phone: Column) -> Column:
    """Return the trailing digits common to a number's national and international formats."""
    return F.right(phone, F.lit(text.MIN_PHONE_DIGITS + 1))


def _extract_host(website: Column) -> Column:
    return F.substring_index(website, "/", 1)


def _comparison_level(equal: Column, similar: Column) -> Column:
    return (
        F.when(equal, ComparisonLevel.EQUAL.value)
        .when(similar, ComparisonLevel.SIMILAR.value)
        .when(~similar, ComparisonLevel.DIFFERENT.value)
    )


def _null_when(condition: Column, value: Column) -> Column:
    return F.when(condition, None).otherwise(value)


def _is_similar(a: Column, b: Column, kind: str) -> Column:
    """Check whether two strings are a fuzzy match.

    They must be within the maximum edit distance, or one must contain the other's rarest word.
    If both contain numbers, they must also have at least one in common.
    """
    max_edits = _max_edit_distance(F.least(F.length(a[kind]), F.length(b[kind])))
    within_edit_distance = (
        F.call_function("levenshtein", a[kind], b[kind], max_edits) >= 0
    )
    has_rarest_word = any_of(
        F.array_contains(F.split(left[kind], " "), right["rarest"][kind]).eqNullSafe(
            True
        )
        for left, right in ((a, b), (b, a))
    )
    numbers = [_extract_numbers(side[kind]) for side in (a, b)]
    numbers_conflict = (F.least(*map(F.size, numbers)) > 0) & ~F.arrays_overlap(
        *numbers
    )
    return F.when(
        a[kind].isNotNull() & b[kind].isNotNull(),
        (has_rarest_word | within_edit_distance) & ~numbers_conflict,
    )


def _may_be_similar(a: Column, b: Column, kind: str) -> Column:
    """Prefilter on signatures: true for equal or `_is_similar` text, with few false positives."""
    lengths, max_edits, bigrams, words, rarest, numbers = (
        [side[f"{kind}_{feature}"] for side in (a, b)]
        for feature in ("length", "slips", "bigrams", "words", "rarest", "numbers")
    )
    # A single edit removes at most two bigrams from a string.
    max_edits = F.least(*max_edits)
    shared_bigrams = F.bit_count(bigrams[0].bitwiseAND(bigrams[1]))
    missing_bigrams = F.greatest(*map(F.bit_count, bigrams)) - shared_bigrams
    within_edit_bounds = (F.abs(lengths[0] - lengths[1]) <= max_edits) & (
        missing_bigrams <= 2 * max_edits
    )
    may_have_rarest_word = any_of(
        bitset.bitwiseAND(mask) == mask for bitset, mask in zip(words, rarest[::-1])
    )
    numbers_compatible = numbers[0].bitwiseAND(numbers[1]) != 0
    return F.when(
        lengths[0].isNotNull() & lengths[1].isNotNull(),
        numbers_compatible & (may_have_rarest_word | within_edit_bounds),
    )


def _text_signature(kind: str) -> dict[str, Column]:
    """Return a field's length, maximum edit distance and 64-bit bitsets of its hashed tokens."""

    def hash_to_one_bit(token: Column) -> Column:
        return bit_mask(F.xxhash64(token))

    def hash_to_two_bits(token: Column) -> Column:
        return hash_to_one_bit(token).bitwiseOR(hash_to_one_bit(F.xxhash64(token)))

    def build_bitset(tokens: Column, hash_fn=hash_to_one_bit) -> Column:
        return F.aggregate(
            tokens,
            F.lit(0).cast("long"),
            lambda acc, token: acc.bitwiseOR(hash_fn(token)),
        )

    value = F.col(kind)
    return {
        "length": F.length(value),
        "slips": _max_edit_distance(F.length(value)),
        "bigrams": build_bitset(F.regexp_extract_all(value, F.lit("(?=(..))."), 1)),
        "words": build_bitset(F.split(value, " "), hash_to_two_bits),
        "rarest": hash_to_two_bits(F.col("rarest")[kind]),
        # Set all bits for a string without numbers, so it never conflicts.
        "numbers": F.coalesce(
            F.nullifzero(build_bitset(_extract_numbers(value))), F.lit(-1)
        ),
    }


def _max_edit_distance(length: Column) -> Column:
    return F.ceil(F.sqrt(length) / 2).cast("int")


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]+"), 0)

"""Location report tests using small synthetic datasets and hand-computed expected results."""

from hoplake.geo import misplaced
from hoplake.marts import locations
from hoplake.operators.grouping import roll_up_counts
from hoplake.plans.lake import BREWERIES
from tests.support import assert_same_rows, make_input_df, record

GOLD = [
    ("C", "S", "T", "micro", 3),
    ("C", "S", "T", "bar", 3),
    ("C", "S", "U", None, 2),
    ("C", None, "V", "Micro", 8),
]


def gold(spark):
    return spark.createDataFrame(GOLD, BREWERIES.gold_schema)


def make_geocoded_record(id, latitude, longitude, **overrides):
    return record(id, latitude=latitude, longitude=longitude, **overrides)


def test_rollup_distinguishes_subtotals_from_null_keys(spark):
    assert_same_rows(
        roll_up_counts(gold(spark), ["country", "state"]),
        [("C", "S", 0, 8), ("C", None, 0, 8), ("C", None, 1, 16), (None, None, 3, 16)],
    )


def test_type_mix_top_cities_and_shares(spark, lake):
    type_mix_df = locations.type_mix(gold(spark), ["micro", "nano"])
    assert_same_rows(type_mix_df, [("C", "S", 3, 0, 5, 8), ("C", None, 0, 0, 8, 8)])
    top_cities_df = locations.top_cities(gold(spark))
    assert_same_rows(
        top_cities_df, [("C", "S", "T", 6, 1, "bar"), ("C", "S", "U", 2, 2, None)]
    )

    lake.gold.overwrite(gold(spark))
    locations.register_gold_view(lake)
    assert_same_rows(
        locations.city_shares(spark, "C"),
        [
            ("S", "T", 6, 0.75, 0.375),
            ("S", "U", 2, 0.25, 0.125),
            (None, "V", 8, 1.0, 0.5),
        ],
    )


def test_city_names_and_hosts_are_normalized_before_grouping(spark):
    records = [
        record("a", city="Café  Town", website_url="https://www.Group.example/a"),
        record("a", city="Café  Town", website_url="own.example"),
        record("b", city=" CAFE\u0301 town", website_url="group.example:80"),
    ]
    records = make_input_df(spark, "brewery_records", records)
    assert_same_rows(
        locations.normalized_counts(records),
        [("c", "s", "café town", "micro", 3, 2, 2)],
    )
    assert_same_rows(locations.shared_hosts(records), [("group.example", 2, 1, 2)])


def test_coordinate_corrections_handle_any_city_size_and_null_city(spark):
    records = [
        *[make_geocoded_record("fine", "-40", "-8")] * 5,
        make_geocoded_record("swapped", "-8", "-40"),
        make_geocoded_record("compass", "40° S", "8°W"),
        make_geocoded_record("far", "10", "100"),
        *[make_geocoded_record("fine", "5", "6", city="Small")] * 2,
        make_geocoded_record("sign", "-5", "6", city="Small"),
        make_geocoded_record("either", "5", "6", city="Split"),
        make_geocoded_record("or", "-5", "6", city="Split"),
        make_geocoded_record("comma", "1,5", "2,5", city=None),
        make_geocoded_record("half", "1,5", None, city="Alone"),
        make_geocoded_record("unlocated", None, None),
    ]
    records = make_input_df(spark, "brewery_records", records)
    assert_same_rows(
        misplaced.suggest_coordinate_corrections(records).drop(
            "country", "state", "city"
        ),
        [
            ("swapped", -40.0, -8.0, "swapped"),
            ("compass", -40.0, -8.0, "notation"),
            ("far", None, None, None),
            ("sign", 5.0, 6.0, "latitude_sign"),
            ("comma", 1.5, 2.5, "notation"),
            ("half", None, None, None),
        ],
    )
    assert_same_rows(
        misplaced.find_coordinate_outliers(records).select("id"),
        [("swapped",), ("far",)],
    )

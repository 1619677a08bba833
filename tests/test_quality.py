import json

from hoplake.plans import stages
from hoplake.quality.addresses import standardize_addresses
from hoplake.quality.bronze import audit_payloads, reconcile_layers, detect_schema_drift
from hoplake.quality.queries import address_standardization
from hoplake.quality.records import profile_columns
from hoplake.sources.tables import load
from tests.support import assert_same_rows, make_input_df, record

# All addresses and phone numbers in this file are synthetic.


def standardize_rows(spark, rows, *columns):
    records = make_input_df(
        spark, "brewery_records", [record(str(i), **row) for i, row in enumerate(rows)]
    )
    result = standardize_addresses(records).select("id", *columns).collect()
    return [row[1:] for row in sorted(result, key=lambda row: int(row.id))]


def test_address_lines_are_parsed_into_components(spark):
    cases = {
        ("12 Mill St", None): ("12", "Mill", "Street", None, None, None),
        (" 12b  MILL STREET ", "ste. 4a"): (
            "12B",
            "Mill",
            "Street",
            "Suite",
            "4A",
            None,
        ),
        ("7 McAllister Rd., Apt #3", "Rear"): (
            "7",
            "McAllister",
            "Road",
            "Apartment",
            "3",
            "Rear",
        ),
        ("Kai 3-5", "Gate 1\nring\ttwice"): (
            "3-5",
            "Kai",
            None,
            "Gate",
            "1",
            "ring twice",
        ),
        ("1 Golden Gate Ave", "Flat roof"): (
            "1",
            "Golden Gate",
            "Avenue",
            None,
            None,
            "Flat roof",
        ),
        ("500 Highway 9", None): ("500", "Highway 9", None, None, None, None),
        ("港通り", None): (None, "港通り", None, None, None, None),
        (" ", "Unit B"): (None, None, None, "Unit", "B", None),
        (None, None): (None,) * 6,
    }
    rows = [{"address_1": line_1, "address_2": line_2} for line_1, line_2 in cases]
    columns = "house_number street_name street_type unit_type unit_number address_note".split()
    assert standardize_rows(spark, rows, *columns) == list(cases.values())


def test_postal_codes_are_normalized_to_most_common_format_per_country(spark):
    cases = {
        ("Digits", "01234"): ("01234", None, "valid"),
        ("Digits", "56789"): ("56789", None, "valid"),
        ("Digits", "01234-5678"): ("01234", "5678", "valid"),
        (" DIGITS", "1234"): ("01234", None, "repaired"),
        ("Digits", "012 34"): ("01234", None, "repaired"),
        ("Digits", "n/a"): ("N/A", None, "nonstandard"),
        ("Digits", " "): (None, None, "missing"),
        ("Mixed", "K1A 0B1"): ("K1A 0B1", None, "valid"),
        ("Mixed", "m5v 2t6"): ("M5V 2T6", None, "valid"),
        ("Mixed", "h0h0h0"): ("H0H 0H0", None, "repaired"),
        ("Mixed", "01234"): ("01234", None, "nonstandard"),
    }
    rows = [{"country": country, "postal_code": code} for country, code in cases]
    columns = ["postal_code", "postal_extension", "postal_status"]
    assert standardize_rows(spark, rows, *columns) == list(cases.values())


def test_phone_numbers_are_normalized_with_country_calling_code(spark):
    cases = {
        ("A", "+99 20 5550 100"): ("+99205550100", None, "valid"),
        ("A", "0099 (0)20 5550 101 ext. 7"): ("+99205550101", "7", "valid"),
        ("A", "(99) 205550102"): ("+99205550102", None, "valid"),
        ("A", "020 5550 103"): ("+99205550103", None, "repaired"),
        ("A", "+888 555 0100 12"): ("+888555010012", None, "valid"),
        ("A", "555 0104"): ("5550104", None, "nonstandard"),
        ("A", "0000000000"): (None, None, "invalid"),
        ("A", ""): (None, None, "missing"),
        ("B", "555-0105"): ("5550105", None, "valid"),
    }
    rows = [{"country": country, "phone": phone} for country, phone in cases]
    columns = ["phone", "phone_extension", "phone_status"]
    assert standardize_rows(spark, rows, *columns) == list(cases.values())


def test_standardization_preserves_records_and_parses_most_addresses(spark, data_dir):
    records = load(spark, data_dir, "brewery_records")
    result = address_standardization(spark, data_dir)
    assert_same_rows(result.select("id"), records.select("id").collect())
    parsed_count = result.filter(
        "house_number IS NOT NULL AND street_type IS NOT NULL"
    ).count()
    assert parsed_count > 0.95 * records.filter("address_1 IS NOT NULL").count()


def test_schema_drift_uses_last_duplicate_key_and_ignores_json_syntax_in_strings(spark):
    long_text = json.dumps('\\"' * 50_000)
    payload = (
        f'{{"a": 1, "a": "true", "b": "{{", "c": {{"x": 1, "x": 2}}, "": {long_text}}}'
    )
    drift = detect_schema_drift(
        make_input_df(spark, "bronze_pages", [{"line_id": 1, "payload": payload}]), "az"
    )
    assert_same_rows(
        drift.select("field_name", "json_type"),
        [
            ("a", "string"),
            ("b", "string"),
            ("c", "object"),
            ("", "string"),
            ("z", "missing"),
        ],
    )


def test_reconciliation_detects_out_of_sync_layers(spark, lake):
    def ingest_bronze(*countries):
        payload = json.dumps([record(country=country) for country in countries])
        lake.bronze.land(spark.createDataFrame([(payload,)], "payload string"))

    ingest_bronze("X", "X", "Y")
    stages.build_silver(lake)
    stages.build_gold(lake)
    ingest_bronze("X", "X", "Z")
    assert_same_rows(
        reconcile_layers(lake),
        [("X", 2, 2, 2, 1, True), ("Y", 0, 1, 1, 1, False), ("Z", 1, 0, 0, 0, False)],
    )


def test_profile_of_empty_input_lists_every_column(spark):
    records = make_input_df(spark, "brewery_records", [])
    expected = [(name, 0, 0, 0, 0, None, None) for name in records.columns]
    assert_same_rows(profile_columns(records), expected)


def test_payload_with_unmatched_closing_bracket_is_malformed(spark):
    # Synthetic payloads that are intentionally invalid.
    cases = {
        '[{"id":"b"}]],"x":[[1]': "broken",
        '1],"errors":[2': "broken",
        "[1]": "wrong_shape",
        "null": "wrong_shape",
    }
    pages = spark.createDataFrame(enumerate(cases), ["line_id", "payload"])
    assert_same_rows(
        audit_payloads(pages).select("line_id", "kind"), enumerate(cases.values())
    )
    assert detect_schema_drift(pages).isEmpty()

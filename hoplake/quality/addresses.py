"""Parse and standardize address lines, postal codes and phone numbers.

No lookup table of national rules is needed: each country's postal code format, calling code and
phone number length are inferred from the most frequent values in its records. Records without a
country form their own group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.text import (
    normalize_nfc,
    empty_to_null,
    normalize_text,
    phone_digits,
    collapse_whitespace,
)
from hoplake.operators.joins import skew_join
from hoplake.sources.scratch import materialize

# Street and unit types, each mapped to its common abbreviations.
STREET_TYPES = {
    "Alley": ["aly"],
    "Avenue": ["av", "ave"],
    "Boulevard": ["blvd"],
    "Circle": ["cir"],
    "Court": ["ct"],
    "Crescent": ["cres"],
    "Drive": ["dr"],
    "Highway": ["hwy"],
    "Lane": ["ln"],
    "Parkway": ["pkwy"],
    "Place": ["pl"],
    "Quay": ["qy"],
    "Road": ["rd"],
    "Row": [],
    "Square": ["sq"],
    "Street": ["st", "str"],
    "Terrace": ["ter"],
    "Trail": ["trl"],
    "Way": ["wy"],
}
UNIT_TYPES = {
    "Apartment": ["apt"],
    "Building": ["bldg"],
    "Floor": ["fl"],
    "Gate": [],
    "Room": ["rm"],
    "Suite": ["ste"],
    "Unit": ["#"],
}

ADDRESS_PARTS = (
    "house_number",
    "street_name",
    "street_type",
    "unit_type",
    "unit_number",
    "address_note",
    "postal_code",
    "postal_extension",
    "postal_status",
    "phone",
    "phone_extension",
    "phone_status",
)

_NUMBER = r"\d++[a-z]?(?:[-/]\d++[a-z]?)?"
_LEADING_NUMBER = rf"(?i)^({_NUMBER}),? "
_TRAILING_NUMBER = rf"(?i),? ({_NUMBER})$"
_PHONE_EXTENSION = r"(?i)(?:ext\.?|x) ?(\d{1,6})$"
_INTERNATIONAL_PREFIX = r"^\(?(?:\+|00)"
_MAX_PHONE_DIGITS = 15


def standardize_addresses(records: DataFrame) -> DataFrame:
    """Return one row per record with standardized address, postal code and phone components.

    Address lines are parsed into `house_number`, `street_name`, `street_type`, `unit_type` and
    `unit_number`, with any remaining text in `address_note`. `postal_status` and `phone_status`
    indicate whether a value is 'missing', matches its country's format ('valid'), was corrected to
    match ('repaired') or does not match ('nonstandard'). Placeholder phone numbers are marked
    'invalid' and set to null. Valid phone numbers use E.164 format when the calling code is known.
    """
    cleaned = _clean_codes(records.withColumn("country_key", normalize_text("country")))
    formats = materialize(infer_country_formats(cleaned))
    return (
        skew_join(cleaned, formats, ["country_key"], "left")
        .transform(_extract_unit)
        .transform(_extract_house_number)
        .transform(_split_street)
        .transform(_format_postal_code)
        .transform(_format_phone)
        .select("id", empty_to_null("country").alias("country"), *ADDRESS_PARTS)
    )


def infer_country_formats(cleaned: DataFrame) -> DataFrame:
    """Return the most frequent postal format, calling code and phone lengths per `country_key`."""
    is_international = F.col("is_international")
    calling_code = F.regexp_extract(
        "phone", rf"{_INTERNATIONAL_PREFIX}([1-9]\d{{0,2}})\D", 1
    )
    length = F.length("phone_digits").cast("string")
    features = {
        "usual_shape": _format_mask(F.col("postal_code")),
        "calling_code": empty_to_null(calling_code),
        "international_length": F.when(is_international, length),
        "local_length": F.when(~is_international, length),
    }
    value_counts = (
        cleaned.withColumns(features)
        .unpivot("country_key", list(features), "trait", "value")
        .groupBy("country_key", "trait", "value")
        .agg(F.count("value").alias("votes"))
    )
    sort_key = F.struct("votes", "value")
    return value_counts.groupBy("country_key").agg(
        *(
            F.max(F.when(F.col("trait") == name, sort_key))["value"].alias(name)
            for name in features
        )
    )


def _clean_codes(records: DataFrame) -> DataFrame:
    # A "(0)" after the calling code is a trunk prefix, used only for domestic calls.
    stripped = F.regexp_replace(
        "phone", rf"{_INTERNATIONAL_PREFIX}|\(0\)|{_PHONE_EXTENSION}", ""
    )
    return records.withColumns(
        {
            "postal_code": F.upper(collapse_whitespace("postal_code")),
            "phone": collapse_whitespace("phone"),
        }
    ).withColumns(
        {
            "is_international": F.col("phone").rlike(_INTERNATIONAL_PREFIX),
            "phone_digits": phone_digits(stripped),
            "phone_extension": _extract("phone", _PHONE_EXTENSION),
        }
    )


def _extract_unit(records: DataFrame) -> DataFrame:
    """Extract the unit from the first address line, falling back to the remaining lines."""
    unit = rf"(?i),? ?(?<!\w)({_spelling_pattern(UNIT_TYPES)})(?![a-z])\.? ?#?(\d[\w-]*|[a-z]\d*\b)"
    first_line = F.coalesce(
        collapse_whitespace("address_1"), collapse_whitespace("street")
    )
    extra_lines = F.concat_ws(
        ", ", collapse_whitespace("address_2"), collapse_whitespace("address_3")
    )
    return (
        records.withColumns({"line": first_line, "note": extra_lines})
        .withColumns({"line": normalize_nfc("line"), "note": normalize_nfc("note")})
        .withColumn(
            "unit", F.regexp_extract(F.concat_ws("\n", "line", "note"), unit, 0)
        )
        .withColumns(
            {
                "unit_type": _expand_abbreviation(UNIT_TYPES, _extract("unit", unit)),
                "unit_number": F.upper(_extract("unit", unit, 2)),
                "line": _remove_substring("line", "unit"),
                "address_note": _remove_substring("note", "unit"),
            }
        )
    )


def _extract_house_number(records: DataFrame) -> DataFrame:
    """Extract the house number. Prefer a leading one so "500 Highway 9" keeps its street name."""
    number = F.coalesce(
        _extract("line", _LEADING_NUMBER), _extract("line", _TRAILING_NUMBER)
    )
    street = F.when(
        F.col("line").rlike(_LEADING_NUMBER),
        F.regexp_replace("line", _LEADING_NUMBER, ""),
    ).otherwise(F.regexp_replace("line", _TRAILING_NUMBER, ""))
    return records.withColumns({"house_number": F.upper(number), "line": street})


def _split_street(records: DataFrame) -> DataFrame:
    """Split street name and type. Title-case the name unless mixed case, as in "McAllister"."""
    type_pattern = rf"(?i) ({_spelling_pattern(STREET_TYPES)})\.?$"
    name = F.regexp_replace("line", type_pattern, "")
    is_mixed_case = F.col("line").rlike(r"\p{Lu}") & F.col("line").rlike(r"\p{Ll}")
    return records.withColumns(
        {
            "street_type": _expand_abbreviation(
                STREET_TYPES, _extract("line", type_pattern)
            ),
            "street_name": F.when(is_mixed_case, name).otherwise(F.initcap(name)),
        }
    )


def _format_postal_code(records: DataFrame) -> DataFrame:
    """Apply the country's format, restore a dropped leading zero and split off any extension."""
    code = F.col("postal_code")
    mask = F.col("usual_shape")
    compact = F.col("compact")
    compact_mask = F.col("bare_shape")
    expected_length = F.length(compact_mask)
    needs_leading_zero = code.rlike(r"^\d+$") & (F.length(code) + 1 == expected_length)
    first_part = F.substring_index(code, "-", 1)
    has_extension = code.contains("-") & (_format_mask(first_part) == mask)

    sep_pos = F.regexp_instr(mask, F.lit("[ -]"))
    separator = F.substr(mask, sep_pos, F.lit(1))
    spaced = F.concat(
        F.left(compact, sep_pos - 1), separator, F.substr(compact, sep_pos)
    )
    formatted = F.when(
        _format_mask(compact) == compact_mask,
        F.when(sep_pos > 0, spaced).otherwise(compact),
    )
    status = (
        F.when(code.isNull(), "missing")
        .when(F.isnull("fitted"), "nonstandard")
        .when(F.concat_ws("-", "fitted", "postal_extension") == code, "valid")
        .otherwise("repaired")
    )
    base_code = (
        F.when(F.isnotnull("postal_extension"), first_part)
        .when(needs_leading_zero, F.concat(F.lit("0"), code))
        .otherwise(code)
    )
    return (
        records.withColumns(
            {
                "bare_shape": F.regexp_replace(mask, "[ -]", ""),
                "postal_extension": F.when(has_extension, _extract(code, "-(.+)")),
            }
        )
        .withColumn("compact", F.regexp_replace(base_code, "[ -]", ""))
        .withColumn("fitted", formatted)
        .withColumns(
            {"postal_status": status, "postal_code": F.coalesce("fitted", code)}
        )
    )


def _format_phone(records: DataFrame) -> DataFrame:
    """Format phone numbers as E.164, prepending the country's calling code to national numbers."""
    number = F.col("phone_digits")
    code = F.col("calling_code")
    expected_length = F.col("international_length").cast("int")
    is_complete = number.startswith(code) & (F.length(number) == expected_length)
    is_foreign = F.col("is_international") & ~F.coalesce(
        number.startswith(code), F.lit(False)
    )
    with_code = F.concat(code, F.regexp_replace(number, "^0", ""))
    is_valid_local = code.isNull() & (
        F.length(number) == F.col("local_length").cast("int")
    )

    def build_result(status: str, phone: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), phone.alias("phone"))

    def to_e164(digits: Column) -> Column:
        return F.concat(F.lit("+"), digits)

    formatted = (
        F.when(F.isnull("phone"), build_result("missing", number))
        .when(number.isNull(), build_result("invalid", number))
        .when(
            is_complete | (is_foreign & (F.length(number) <= _MAX_PHONE_DIGITS)),
            build_result("valid", to_e164(number)),
        )
        .when(
            ~F.col("is_international") & (F.length(with_code) == expected_length),
            build_result("repaired", to_e164(with_code)),
        )
        .when(is_valid_local, build_result("valid", number))
        .otherwise(build_result("nonstandard", number))
    )
    return records.withColumn("formatted", formatted).withColumns(
        {"phone": F.col("formatted.phone"), "phone_status": F.col("formatted.status")}
    )


def _format_mask(code: Column) -> Column:
    """Replace each digit with 9 and each letter with A, e.g. "A9A 9A9"."""
    return F.regexp_replace(F.regexp_replace(code, r"\d", "9"), r"\p{L}", "A")


def _extract(text: Column | str, pattern: str, group: int = 1) -> Column:
    return empty_to_null(F.regexp_extract(text, pattern, group))


def _remove_substring(text: str, substring: str) -> Column:
    return empty_to_null(F.btrim(F.replace(text, substring), F.lit(" ,")))


def _build_spelling_map(aliases: dict[str, list[str]]) -> dict[str, str]:
    return {
        alias: name
        for name, abbrevs in aliases.items()
        for alias in (name.lower(), *abbrevs)
    }


def _spelling_pattern(aliases: dict[str, list[str]]) -> str:
    return "|".join(_build_spelling_map(aliases))


def _expand_abbreviation(aliases: dict[str, list[str]], word: Column) -> Column:
    pairs = ",".join(
        f"{alias}:{name}" for alias, name in _build_spelling_map(aliases).items()
    )
    return F.try_element_at(F.str_to_map(F.lit(pairs)), F.lower(word))

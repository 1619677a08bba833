"""Detect coordinates that are far from their city and correct common data entry errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import ColumnOrName, all_non_empty
from hoplake.functions.sphere import great_circle_km, is_valid_point
from hoplake.functions.text import to_double
from hoplake.geo.maps import city_markers
from hoplake.geo.sites import POINT, located
from hoplake.operators.joins import skew_join
from hoplake.schemas import CITY_KEYS
from hoplake.sources.scratch import materialize

MAX_DISTANCE_KM = 100
MIN_GEOCODED_RECORDS = 5


def find_coordinate_outliers(
    records: DataFrame,
    max_km: float = MAX_DISTANCE_KM,
    min_geocoded: int = MIN_GEOCODED_RECORDS,
) -> DataFrame:
    """Return records over `max_km` from their city centre, in cities with enough valid points."""
    centres = _get_city_centres(
        city_markers(records).filter(F.col("located") >= min_geocoded)
    )
    return (
        located(skew_join(records.filter(all_non_empty(CITY_KEYS)), centres, CITY_KEYS))
        .select(
            "id",
            *CITY_KEYS,
            *POINT,
            _distance_from_centre_km(*POINT).alias("distance_km")
        )
        .filter(F.col("distance_km") > max_km)
    )


def suggest_coordinate_corrections(
    records: DataFrame, max_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Suggest corrections for records whose coordinates are invalid or far from their city.

    `correction` is the first of these to give a plausible point: 'notation' (a decimal comma, or a
    degree sign with an optional compass direction), 'swapped', 'latitude_sign', 'longitude_sign'
    and 'both_signs'. If none does, `correction` and the coordinates are null. Records missing both
    coordinates are excluded.

    A city of any size has a centre if most of its points are within `max_km` of its median
    position. Without a centre, only notation can be corrected, and no valid point is an outlier.
    """

    def is_plausible(lat: Column, lon: Column) -> Column:
        is_near = F.isnull("centre") | (_distance_from_centre_km(lat, lon) <= max_km)
        return is_valid_point(lat, lon) & is_near

    def parse_coordinate(name: str) -> Column:
        value = to_double(
            F.translate(F.regexp_replace(name, r"°\s*[NSEW]?", ""), ",", ".")
        )
        return F.when(F.col(name).rlike(r"°\s*[SW]"), -F.abs(value)).otherwise(value)

    lat, lon = map(F.col, POINT)
    candidates = {
        "notation": (lat, lon),
        "swapped": (lon, lat),
        "latitude_sign": (-lat, lon),
        "longitude_sign": (lat, -lon),
        "both_signs": (-lat, -lon),
    }
    fixes = (
        F.when(is_plausible(*p), F.struct(*p, F.lit(name)))
        for name, p in candidates.items()
    )
    fix_schema = "struct<latitude: double, longitude: double, correction: string>"
    with_coords = records.dropna("all", subset=POINT)
    reliable_centres = (
        skew_join(
            located(with_coords),
            _get_city_centres(city_markers(with_coords)),
            CITY_KEYS,
        )
        .groupBy(*CITY_KEYS, "centre")
        .agg(
            (
                2 * F.count_if(_distance_from_centre_km(*POINT) <= max_km)
                > F.count("*")
            ).alias("agreed")
        )
        .filter("agreed")
    )
    return (
        skew_join(with_coords, materialize(reliable_centres), CITY_KEYS, "left")
        .filter(~is_plausible(*map(to_double, POINT)).eqNullSafe(True))
        .withColumns({name: parse_coordinate(name) for name in POINT})
        .withColumn("best", F.coalesce(*(fix.cast(fix_schema) for fix in fixes)))
        .select("id", *CITY_KEYS, "best.*")
    )


def _get_city_centres(markers: DataFrame) -> DataFrame:
    return materialize(markers.select(*CITY_KEYS, F.struct(*POINT).alias("centre")))


def _distance_from_centre_km(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    return great_circle_km(latitude, longitude, "centre.latitude", "centre.longitude")

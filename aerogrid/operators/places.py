"""Filtering, validation and deduplication of gazetteer places for the cities table."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.defaults import COUNTRIES, EXPORT_AREA, FORECAST_AREA, GLOBAL_AREA, Box
from aerogrid.functions.geo import as_coordinate, fits_coordinate, in_box
from aerogrid.operators.forecast import distinct_points, filter_box
from aerogrid.operators.joins import Audience
from aerogrid.operators.proximity import cluster_by_proximity
from aerogrid.operators.quality import first_violated_rule
from aerogrid.operators.ranking import top_n_rows
from aerogrid.schemas import PLACE_TEXT_LENGTHS, POINT
from aerogrid.session import materialize

# Gazetteer columns stored in the cities table.
CITY_FIELDS = (
    "geonameid",
    "name",
    "asciiname",
    "country_code",
    "admin1_code",
    "population",
    "timezone",
    *POINT,
)

DUPLICATE_RADIUS_KM = 5.0


def required_field_rules() -> dict[str, Column]:
    """Return the not-null rules for required columns; each rule is true when violated."""
    return {
        "name_null": F.isnull("name"),
        "asciiname_null": F.isnull("asciiname"),
        "country_null": F.isnull("country_code"),
        "coordinate_null": F.isnull("latitude") | F.isnull("longitude"),
    }


def city_rules() -> dict[str, Column]:
    """Return all the constraints a gazetteer row must satisfy to load into the cities table."""
    length_rules = {
        f"{column.removesuffix('_code')}_length": F.length(column) > limit
        for column, limit in PLACE_TEXT_LENGTHS.items()
    }
    invalid_lat, invalid_lon = (
        F.isnotnull(name) & ~fits_coordinate(F.col(name)) for name in POINT
    )
    return (
        required_field_rules()
        | length_rules
        | {"coordinate_range": invalid_lat | invalid_lon}
    )


def line_reject_reason(rules: dict[str, Column]) -> Column:
    """Return the first structural check or rule that a parsed line fails, or null if it is valid."""
    structural_rules = {
        "field_count": ~F.col("well_formed"),
        "id_null": F.isnull("geonameid"),
    }
    return first_violated_rule(structural_rules | rules)


def in_countries(countries: Collection[str]) -> Column:
    """Check whether the country code exactly matches one of ``countries``; false for null."""
    return F.isnotnull("country_code") & F.col("country_code").isin(list(countries))


def in_area(area: Box) -> Column:
    return in_box(*map(F.col, POINT), area)


def filter_served_places(
    gazetteer: DataFrame,
    countries: Collection[str] = COUNTRIES,
    area: Box = FORECAST_AREA,
) -> DataFrame:
    """Filter to rows in the allowed countries and inside the forecast area."""
    return filter_box(gazetteer.filter(in_countries(countries)), area)


def deduplicate_places(
    gazetteer: DataFrame, columns: Collection[str] = CITY_FIELDS
) -> DataFrame:
    """Select ``columns`` and deduplicate, assuming rows that share an id are exact duplicates."""
    return gazetteer.select(*columns).distinct()


def to_city_schema(places: DataFrame) -> DataFrame:
    """Rename columns to match the cities table and cast coordinates to six decimal places."""
    renamed = places.withColumnsRenamed(
        {"geonameid": "geoname_id", "asciiname": "ascii_name"}
    )
    return renamed.withColumns({name: as_coordinate(F.col(name)) for name in POINT})


def flag_places(
    gazetteer: DataFrame,
    countries: Collection[str] = COUNTRIES,
    area: Box = FORECAST_AREA,
    export_area: Box = EXPORT_AREA,
) -> DataFrame:
    """Flag whether each place is in the forecast area, the export area and an allowed country."""
    return gazetteer.select(
        "geonameid",
        in_area(area).alias("in_main_box"),
        in_area(export_area).alias("in_export_box"),
        in_countries(countries).alias("allowed_country"),
    ).distinct()


def count_rows_by_stage(
    gazetteer: DataFrame,
    forecast: DataFrame,
    countries: Collection[str] = COUNTRIES,
    area: Box = FORECAST_AREA,
) -> DataFrame:
    """Return one row with the counts after each geocoding filter and the number of grid points."""
    is_allowed_country = in_countries(countries)
    is_served = is_allowed_country & in_area(area)
    counts = gazetteer.agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_allowed_country).alias("country_rows"),
        F.count_if(is_served).alias("box_rows"),
        F.count_distinct(F.when(is_served, F.col("geonameid"))).alias("places"),
    )
    return counts.withColumn(
        "grid_points", distinct_points(forecast).agg(F.count("*")).scalar()
    )


def preview(places: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` rows in a deterministic order, to inspect a stage of the job."""
    columns = ["name", "country_code", "population", *POINT]
    return top_n_rows(places.select(*columns), columns, count)


def compare_with_cities(places: DataFrame, cities: DataFrame) -> DataFrame:
    """Diff ``places`` against ``cities``: added, removed and changed rows, with changed columns."""
    incoming = to_city_schema(deduplicate_places(places))
    value_columns = sorted(set(incoming.columns) - {"geoname_id"})
    new = incoming.select("geoname_id", F.struct(*value_columns).alias("new"))
    old = cities.select("geoname_id", F.struct(*value_columns).alias("old"))
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    is_matched = F.col("change") == "changed"
    changed_columns = (
        F.when(
            is_matched & ~F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")), name
        )
        for name in value_columns
    )
    return (
        new.join(old, "geoname_id", "full")
        .withColumn("change", change_type)
        .withColumn("changed_columns", F.array_compact(F.array(*changed_columns)))
        .filter(~is_matched | (F.size("changed_columns") > 0))
        .select("geoname_id", "change", "changed_columns")
    )


def find_duplicate_groups(
    gazetteer: DataFrame, radius_km: float = DUPLICATE_RADIUS_KM
) -> DataFrame:
    """Group likely duplicates: nearby entries with the same name and country.

    Each group is identified by its lowest id, and its most populous entry is marked ``preferred``.
    Entries without a duplicate are excluded.
    """
    blocking_keys = ["country_code", "spelling"]
    normalized = filter_box(gazetteer, GLOBAL_AREA).withColumn(
        "spelling", F.lower("asciiname")
    )
    places = deduplicate_places(
        normalized.dropna(subset=blocking_keys),
        ["geonameid", "population", *blocking_keys, *POINT],
    )
    clustered = cluster_by_proximity(places, "geonameid", blocking_keys, radius_km)
    clustered = materialize(clustered.select("geonameid", "population", "cluster"))

    priority = F.struct("population", F.bitwise_not("geonameid"))
    groups = clustered.groupBy("cluster").agg(
        F.min("geonameid").alias("group_id"),
        F.count("*").alias("group_size"),
        F.max_by("geonameid", priority).alias("best"),
    )
    members = Audience(clustered, ["cluster"], "geonameid").join(groups)
    is_preferred = F.col("geonameid") == F.col("best")
    return members.select(
        "geonameid", "group_id", "group_size", is_preferred.alias("preferred")
    )

"""Forecast responses, built once per grid point and time zone and joined to matching requests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.functions.clock import hour_start, to_local_time, utc_offset_label
from aerogrid.functions.species import SpeciesCatalog
from aerogrid.functions.text import axis_label
from aerogrid.operators.city_series import (
    POINT_ZONE_KEY,
    fan_out_values,
    with_point_and_zone,
)
from aerogrid.operators.forecast import distinct_points, with_valid_time
from aerogrid.operators.joins import Audience
from aerogrid.operators.ranking import first_per_key
from aerogrid.operators.search import (
    CHART,
    PANELS,
    deduplicate_requests,
    resolve_requests,
)
from aerogrid.operators.series import (
    clip_to_chart_floor,
    order_by_time,
    collect_sorted_points,
    build_panels,
)
from aerogrid.schemas import POINT
from aerogrid.session import materialize

DOCUMENT_SCHEMA = """
    request_id bigint, success boolean, error string, city string, lat double, lon double,
    timezone string, axis_label string,
    panels array<struct<
        label: string, active: boolean, log_axis_max: int,
        bands: array<struct<level: string, lower_edge: double, upper_edge: double>>,
        local_times: array<string>, values: array<double>>>,
    traces array<struct<label: string, local_times: array<string>, values: array<double>>>"""

# Name of the document field that holds the series, by endpoint.
_SERIES_FIELDS = {PANELS: "panels", CHART: "traces"}

_NO_DATA_ERRORS = {PANELS: "Error generating plots", CHART: "Error generating plot"}

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm"}


def build_panel_responses(
    requests: DataFrame,
    cities: DataFrame,
    forecast: DataFrame,
    species: SpeciesCatalog,
    now: datetime,
) -> DataFrame:
    """Return one row per ranked panel for each panel request, or one row with an error ``status``."""
    resolved = _resolve_with_timezone(deduplicate_requests(requests, [PANELS]), cities)
    audience = Audience(
        resolved.withColumn("axis_label", _axis_label(now)),
        POINT_ZONE_KEY,
        "request_id",
    )
    has_data = F.isnotnull("position")
    return audience.join(
        _build_local_time_panels(audience, forecast, species), "left"
    ).select(
        "request_id",
        F.zeroifnull("position").alias("position"),
        _response_status(has_data).alias("status"),
        F.when(has_data, F.col("geoname_id")).alias("geoname_id"),
        "display_label",
        "active",
        "peak",
        "log_axis_max",
        F.when(has_data, F.col("axis_label")).alias("axis_label"),
        "points",
    )


def build_trace_responses(
    requests: DataFrame, cities: DataFrame, forecast: DataFrame, species: SpeciesCatalog
) -> DataFrame:
    """Return the numbered points of every trace for each successful combined-chart request."""
    resolved = _resolve_with_timezone(
        deduplicate_requests(requests, [CHART]), cities
    ).dropna(subset="geoname_id")
    audience = Audience(
        resolved.select("request_id", "geoname_id", *POINT_ZONE_KEY),
        POINT_ZONE_KEY,
        "request_id",
    )
    numbered = order_by_time(
        clip_to_chart_floor(with_valid_time(audience.wanted(forecast)))
    )
    labelled = numbered.withColumn(
        "display_label", species.label(F.col("constituent_type"))
    )
    return fan_out_values(labelled, audience).select(
        "request_id",
        "constituent_type",
        "position",
        "geoname_id",
        "display_label",
        "valid_utc",
        "valid_local",
        "value",
    )


def build_documents(
    requests: DataFrame,
    cities: DataFrame,
    forecast: DataFrame,
    species: SpeciesCatalog,
    now: datetime,
    endpoint: str = PANELS,
) -> DataFrame:
    """Build one JSON ``document`` matching :data:`DOCUMENT_SCHEMA` per request to ``endpoint``.

    The panels endpoint returns ranked ``panels``, each with its own axis and severity bands. The
    combined chart returns plain ``traces`` for one figure, sorted by label. The series make up most
    of the payload, so they are serialised once per grid point and time zone, then appended to each
    request's header fields.
    """
    resolved = _resolve_with_timezone(
        deduplicate_requests(requests, [endpoint]), cities
    )
    audience = Audience(resolved, POINT_ZONE_KEY, "request_id")
    label = F.col("display_label").alias("label")
    points = F.col("points.valid_local").alias("local_times"), F.col(
        "points.value"
    ).alias("values")
    if endpoint == PANELS:
        bands = species.bands(F.col("constituent_type")).alias("bands")
        series = F.struct(label, "active", "log_axis_max", bands, *points)
        order_by = ["position"]
    else:
        series = F.struct(label, *points)
        order_by = ["display_label", "constituent_type"]
    bodies = (
        _build_local_time_panels(audience, forecast, species)
        .withColumn("json", F.to_json(series, _JSON_OPTIONS))
        .groupBy(*POINT_ZONE_KEY)
        .agg(
            F.array_join(collect_sorted_points(*order_by, "json")["json"], ",").alias(
                "body"
            )
        )
    )

    status = F.col("status")
    has_data = F.isnotnull("body")
    error = (
        F.when(status == "missing_city", "City parameter is required")
        .when(status == "not_found", F.format_string("City '%s' not found", "text"))
        .otherwise(_NO_DATA_ERRORS[endpoint])
    )
    error_struct = F.struct(
        "request_id", has_data.alias("success"), error.alias("error")
    )
    header = F.struct(
        "request_id",
        has_data.alias("success"),
        "city",
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
        "timezone",
        _axis_label(now).alias("axis_label"),
    )
    unclosed_header = F.rtrim(F.to_json(header), F.lit("}"))
    series_prefix = F.lit(f',"{_SERIES_FIELDS[endpoint]}":[')
    success_json = F.concat(unclosed_header, series_prefix, "body", F.lit("]}"))
    responses = audience.join(bodies, "left")
    return responses.select(
        F.when(has_data, success_json)
        .otherwise(F.to_json(error_struct))
        .alias("document")
    )


def summarize_documents(documents: DataFrame, endpoint: str = PANELS) -> DataFrame:
    """Summarize parsed documents, reducing their panels or traces to labels and a point count."""
    series_field = _SERIES_FIELDS[endpoint]
    point_count = F.size(F.flatten(f"{series_field}.values")).cast("bigint")
    return documents.select(
        *("request_id", "success", "error", "city", "lat", "lon", "timezone"),
        F.col(f"{series_field}.label").alias(series_field),
        F.when(F.col("success"), point_count).alias("point_count"),
    )


def get_current_conditions(
    requests: DataFrame, cities: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Return the species with the highest value for each deduplicated request's city and hour."""
    resolved = _resolve_with_timezone(requests, cities).withColumn(
        "valid_utc", hour_start(F.col("requested_at"))
    )
    audience = Audience(resolved, [*POINT, "valid_utc"], "request_id")
    forecast_points = distinct_points(forecast).withColumn("in_service", F.lit(True))
    values = audience.wanted(with_valid_time(forecast))
    top_species = first_per_key(
        values, audience.on, [F.desc("value"), "constituent_type"]
    )
    conditions = audience.per_key(forecast_points).join(
        top_species.hint("merge"), audience.on, "left"
    )
    is_hour_missing = F.col("in_service") & F.isnull("value")
    status = F.when(is_hour_missing, "not_covered").otherwise(
        _response_status(F.isnotnull("in_service"))
    )
    return audience.join(conditions, "left").select(
        "request_id",
        "requested_at",
        status.alias("status"),
        "geoname_id",
        F.col("constituent_type").alias("top_species"),
        F.col("value").alias("top_value"),
    )


def _resolve_with_timezone(requests: DataFrame, cities: DataFrame) -> DataFrame:
    resolved = resolve_requests(requests, cities).drop("search_text")
    return materialize(with_point_and_zone(resolved, *resolved.columns))


def _build_local_time_panels(
    audience: Audience, forecast: DataFrame, species: SpeciesCatalog
) -> DataFrame:
    def add_local_time(point: Column) -> Column:
        local_time = to_local_time(point["valid_utc"], F.col("zone"))
        utc = point["valid_utc"].alias("valid_utc")
        value = point["value"].alias("value")
        return F.struct(utc, local_time.alias("valid_local"), value)

    utc_panels = build_panels(with_valid_time(audience.wanted(forecast)), species)
    return audience.per_key(utc_panels).withColumn(
        "points", F.transform("points", add_local_time)
    )


def _axis_label(now: datetime) -> Column:
    return axis_label(F.col("city"), utc_offset_label(F.col("zone"), now))


def _response_status(has_data: Column) -> Column:
    """Return a resolved request's status, or ``no_data`` if its grid point has no forecast."""
    return F.when((F.col("status") == "ok") & ~has_data, "no_data").otherwise(
        F.col("status")
    )

"""Forecast outlooks, alerts and rankings for cities and countries.

Either the forecast or the cities are aggregated per grid point before the two are joined. No
operator here joins every city to every hour.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerogrid.functions.clock import (
    resolve_timezone,
    hour_start,
    hours_interval,
    to_local_time,
)
from aerogrid.functions.species import SpeciesCatalog
from aerogrid.functions.values import clip_floor
from aerogrid.operators.city_series import (
    POINT_ZONE_KEY,
    city_audience,
    localize_values,
    with_point_and_zone,
)
from aerogrid.operators.forecast import (
    deduplicate_hourly_values,
    peak_time,
    with_valid_time,
    filter_horizon,
)
from aerogrid.operators.geocoding import with_grid_point, aggregate_population
from aerogrid.operators.joins import Audience
from aerogrid.operators.nearest import find_nearest_points
from aerogrid.operators.places import deduplicate_places
from aerogrid.operators.ranking import (
    first_per_key,
    top_n_per_key,
    compute_weighted_summary,
)
from aerogrid.operators.search import population_order
from aerogrid.operators.series import (
    filter_above_threshold,
    clip_to_chart_floor,
    build_panels,
)
from aerogrid.operators.snapshots import to_history_schema, get_latest_values
from aerogrid.schemas import POINT, SERIES
from aerogrid.session import materialize


def species_outlook(
    places: DataFrame, forecast: DataFrame, species: SpeciesCatalog
) -> DataFrame:
    """Rank the species at each gazetteer place's nearest grid point, with their peak severity."""
    unique_places = deduplicate_places(places, ["geonameid", "name", *POINT])
    nearest = find_nearest_points(unique_places, "geonameid", forecast)
    snapped = materialize(with_grid_point(nearest, "geonameid", "name"))
    summaries = build_panels(with_valid_time(forecast), species).drop("points")
    level = species.level(F.col("constituent_type"), F.col("peak"))
    return (
        Audience(snapped, POINT, "geonameid")
        .join(summaries.withColumn("level", level))
        .select(
            "geonameid",
            "constituent_type",
            "name",
            "display_label",
            "position",
            "active",
            "peak",
            "level",
        )
    )


def daily_outlook(
    cities: DataFrame, forecast: DataFrame, species: SpeciesCatalog
) -> DataFrame:
    """Aggregate each city's floor-clipped values by local date, including partial days."""
    code = F.col("constituent_type")
    audience = city_audience(cities)
    values = clip_to_chart_floor(deduplicate_hourly_values(audience.wanted(forecast)))
    daily = (
        localize_values(values, audience)
        .groupBy(
            *POINT_ZONE_KEY, code, F.col("valid_local").cast("date").alias("local_date")
        )
        .agg(
            F.count("*").alias("hour_count"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("peak"),
            peak_time().alias("peak_utc"),
        )
        .withColumn("level", species.level(code, F.col("peak")))
    )
    return audience.join(daily).drop(*POINT_ZONE_KEY)


def season_totals(
    cities: DataFrame, snapshots: DataFrame, season_start: tuple[int, int] = (1, 1)
) -> DataFrame:
    """Aggregate each city's history by local date, using the latest archived value for each hour.

    ``season_total`` is the cumulative concentration from the most recent ``season_start`` (month,
    day) to the end of that date, in grain-days per cubic metre: the standard measure of season
    severity. The chart floor is not applied, but negative values are noise and are clipped to 0.
    """
    code = F.col("constituent_type")
    value = clip_floor(F.col("constituent_value"), 0.0)
    audience = city_audience(cities)
    history = get_latest_values(audience.wanted(to_history_schema(snapshots)))
    is_before_start = F.array(F.month("local_date"), F.day("local_date")) < F.lit(
        [*season_start]
    )
    season = F.year("local_date") - is_before_start.cast("int")
    window = Window.partitionBy(*POINT_ZONE_KEY, code, season).orderBy("local_date")
    daily = (
        localize_values(history, audience)
        .groupBy(
            *POINT_ZONE_KEY, code, F.col("valid_local").cast("date").alias("local_date")
        )
        .agg(
            F.count("*").alias("hour_count"),
            F.avg(value).alias("mean_value"),
            F.max(value).alias("peak"),
        )
    )
    dose = F.col("mean_value") * F.col("hour_count") / 24
    return audience.join(
        daily.withColumn("season_total", F.sum(dose).over(window))
    ).drop(*POINT_ZONE_KEY)


def find_best_hours(
    cities: DataFrame,
    forecast: DataFrame,
    species: SpeciesCatalog,
    length_hours: int = 3,
    earliest: timedelta = timedelta(hours=6),
    latest: timedelta = timedelta(hours=19),
) -> DataFrame:
    """Find the consecutive daytime hours with the lowest exposure for each city and local date.

    An hour's burden is the maximum ratio of any species' value to the threshold where it becomes
    High, and a period's burden is the maximum over its hours. The period must start between
    ``earliest`` and ``latest`` local time.
    """
    code = F.col("constituent_type")
    time = F.col("valid_utc")
    audience = city_audience(cities)
    filtered_forecast = audience.wanted(forecast.filter(species.lists(code)))
    hourly_burdens = (
        clip_to_chart_floor(with_valid_time(filtered_forecast))
        .groupBy(*POINT, time)
        .agg(F.max(F.col("value") / species.threshold(code, "medium")).alias("burden"))
    )
    window = Window.partitionBy(*POINT, time - hour_start(time)).orderBy(time)
    offset = length_hours - 1
    max_burden = F.max("burden").over(window.rowsBetween(0, offset))
    end = F.lead(time, offset)
    periods = hourly_burdens.withColumns(
        {"burden": max_burden, "end": end.over(window)}
    )
    contiguous = periods.filter(F.col("end") == time + hours_interval(offset))

    start = F.col("valid_local")
    localized = localize_values(contiguous, audience).withColumn(
        "local_date", start.cast("date")
    )
    time_of_day = start - F.col("local_date").cast("timestamp_ntz")
    daytime = localized.filter(time_of_day.between(F.lit(earliest), F.lit(latest)))
    best_periods = first_per_key(
        daytime, [*POINT_ZONE_KEY, "local_date"], ["burden", time]
    )
    return audience.join(best_periods).select(
        "geoname_id",
        "local_date",
        time.alias("start_utc"),
        start.alias("start_local"),
        "burden",
    )


def find_alerts(
    cities: DataFrame,
    forecast: DataFrame,
    species: SpeciesCatalog,
    now: datetime,
    horizon_hours: int = 24,
) -> DataFrame:
    """Find the city and species pairs that are High or worse between ``now`` and the horizon."""
    high_values = with_valid_time(filter_above_threshold(forecast, species, "medium"))
    alerts = (
        filter_horizon(high_values, now, horizon_hours)
        .groupBy(*SERIES)
        .agg(
            F.min("valid_utc").alias("first_utc"),
            F.count_distinct("valid_utc").alias("hour_count"),
            F.max("value").alias("peak"),
        )
    )
    return (
        Audience(with_point_and_zone(cities, "geoname_id"), POINT, "geoname_id")
        .join(alerts)
        .select(
            "geoname_id",
            "constituent_type",
            "first_utc",
            to_local_time(F.col("first_utc"), F.col("zone")).alias("first_local"),
            "hour_count",
            "peak",
            species.level(F.col("constituent_type"), F.col("peak")).alias("level"),
        )
    )


def summarize_exposure(
    cities: DataFrame, forecast: DataFrame, species: SpeciesCatalog
) -> DataFrame:
    """Sum city counts and population by country, catalog species, hour and severity level."""
    code = F.col("constituent_type")
    audience = Audience(
        aggregate_population(cities, "country_code"), POINT, "country_code"
    )
    values = deduplicate_hourly_values(
        audience.wanted(forecast.filter(species.lists(code)))
    )
    return (
        audience.multiply(
            values.withColumn("level", species.level(code, F.col("value")))
        )
        .groupBy("country_code", code, "valid_utc", "level")
        .agg(
            F.sum("city_count").alias("city_count"),
            F.sum("population").alias("population"),
        )
    )


def rank_cities_by_peak(
    cities: DataFrame, forecast: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` cities by floor-clipped peak for each country and species.

    Cities at one grid point share its peaks, so only the ``count`` most populous are candidates.
    """
    places = with_grid_point(cities, "country_code", "geoname_id", "name", "population")
    candidates = top_n_per_key(
        places, [*POINT, "country_code"], population_order(), count
    )
    peaks = forecast.groupBy(*SERIES).agg(
        clip_floor(F.max("constituent_value")).alias("peak")
    )
    partition_cols = ["country_code", "constituent_type"]
    order_by = [F.desc("peak"), *population_order()]
    ranked = top_n_per_key(
        candidates.join(peaks, POINT), partition_cols, order_by, count
    )
    return ranked.select(*partition_cols, "position", "geoname_id", "name", "peak")


def hourly_profile(cities: DataFrame, forecast: DataFrame) -> DataFrame:
    """Summarise floor-clipped values by country, species and local hour, weighted by city count."""
    city_counts = aggregate_population(
        cities, resolve_timezone().alias("zone"), "country_code"
    )
    audience = Audience(city_counts, POINT, "country_code")
    values = clip_to_chart_floor(deduplicate_hourly_values(audience.wanted(forecast)))
    local_hour = F.hour(to_local_time(F.col("valid_utc"), F.col("zone")))
    samples = audience.multiply(values).withColumn("local_hour", local_hour)
    keys = ["country_code", "constituent_type", "local_hour"]
    return compute_weighted_summary(samples, keys, "value", "city_count")

"""Time series of the live forecast, one per grid point and species."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogrid.functions.clock import (
    MICROS_PER_HOUR,
    epoch_micros,
    hour_start,
    hours_interval,
)
from aerogrid.functions.geo import as_coordinate
from aerogrid.functions.species import SpeciesCatalog
from aerogrid.functions.values import clip_floor, is_active, log_axis_max
from aerogrid.operators.forecast import (
    deduplicate_hourly_values,
    peak_time,
    with_valid_time,
)
from aerogrid.operators.joins import Audience
from aerogrid.operators.ranking import add_position_per_key
from aerogrid.schemas import POINT, RAW_POINT, SERIES

# A fitted cycle weaker than this is float noise.
_MIN_AMPLITUDE = 1e-9


def collect_sorted_points(*fields: str) -> Column:
    """Aggregate: the ``fields`` of a series' rows as an array in ascending order."""
    return F.sort_array(F.collect_list(F.struct(*fields)))


def clip_to_chart_floor(values: DataFrame) -> DataFrame:
    """Values as charts show them: none below the floor of the logarithmic axis."""
    return values.withColumn("value", clip_floor(F.col("value")))


def build_panels(values: DataFrame, species: SpeciesCatalog) -> DataFrame:
    """One chart panel per series of ``values``, ranked within its grid point.

    Active species come first, then the order is that of the labels. ``points`` is only built
    when the caller selects it, so a summary of peaks never gathers a series.
    """
    code = F.col("constituent_type")
    value = F.col("value")
    summaries = (
        clip_to_chart_floor(values)
        .groupBy(*SERIES)
        .agg(
            is_active(value).alias("active"),
            F.max(value).alias("peak"),
            collect_sorted_points("valid_utc", "value").alias("points"),
        )
        .withColumn("display_label", species.label(code))
    )
    ranking = Window.partitionBy(*POINT).orderBy(
        F.desc("active"), "display_label", code
    )
    return summaries.select(
        *SERIES,
        "display_label",
        F.row_number().over(ranking).alias("position"),
        "active",
        "peak",
        log_axis_max(F.col("peak")).alias("log_axis_max"),
        "points",
    )


def order_by_time(values: DataFrame) -> DataFrame:
    """Number each series by instant, then value. Local time would repeat an hour in autumn."""
    return add_position_per_key(values, SERIES, "valid_utc", "value")


def add_location_grid_keys(locations: DataFrame) -> DataFrame:
    """Named locations with their coordinates as exact grid keys; none is snapped to the grid."""
    point = (
        as_coordinate(F.col(given)).alias(name) for given, name in zip(RAW_POINT, POINT)
    )
    return locations.select("name", *point)


def get_location_series(locations: DataFrame, forecast: DataFrame) -> DataFrame:
    """The numbered series at each named location, in UTC, without labels or clipping."""
    audience = Audience(add_location_grid_keys(locations), POINT, "name")
    audience, numbered = audience.in_lanes(
        order_by_time(with_valid_time(audience.wanted(forecast)))
    )
    value = F.col("value").alias("constituent_value")
    return audience.multiply(numbered).select(
        "name", "constituent_type", "position", "valid_utc", value
    )


def filter_above_threshold(
    forecast: DataFrame, species: SpeciesCatalog, threshold: str
) -> DataFrame:
    """The rows of listed species whose value is strictly above one of their thresholds."""
    value = F.col("constituent_value")
    # The lowest threshold of any species is a test that the scan can apply by itself.
    lowest = min(
        (getattr(entry, threshold) for entry in species.species), default=math.inf
    )
    limit = species.threshold(F.col("constituent_type"), threshold)
    return forecast.filter((value > lowest) & (value > limit))


def find_exceedance_episodes(forecast: DataFrame, species: SpeciesCatalog) -> DataFrame:
    """Each unbroken stretch of hours in which a series is High or worse.

    Among the high hours of a series, those of one stretch lie the same time after their rank.
    """
    time = F.col("valid_utc")
    high = deduplicate_hourly_values(
        filter_above_threshold(forecast, species, "medium")
    )
    in_step = Window.partitionBy(*SERIES, "past_the_hour").orderBy(time)
    marked = high.withColumn("past_the_hour", time - hour_start(time)).withColumn(
        "stretch", time - hours_interval(F.row_number().over(in_step))
    )
    found = marked.groupBy(*SERIES, "past_the_hour", "stretch").agg(
        F.min(time).alias("first_utc"),
        F.max(time).alias("last_utc"),
        F.count("*").alias("hour_count"),
        F.max("value").alias("peak"),
        peak_time().alias("peak_utc"),
    )
    return found.drop("past_the_hour", "stretch")


def compute_rolling_means(forecast: DataFrame) -> DataFrame:
    """Each charted value with the mean of the 24 hours up to it and its change over the last one.

    The frames are ranges of time, so a missing hour shortens them instead of shifting them.
    """
    values = clip_to_chart_floor(deduplicate_hourly_values(forecast)).withColumn(
        "at", epoch_micros(F.col("valid_utc"))
    )
    in_time = Window.partitionBy(*SERIES).orderBy("at")
    last_day = in_time.rangeBetween(1 - 24 * MICROS_PER_HOUR, 0)
    hour_before = in_time.rangeBetween(-MICROS_PER_HOUR, -MICROS_PER_HOUR)
    return values.select(
        *SERIES,
        "valid_utc",
        "value",
        F.count("*").over(last_day).alias("hour_count"),
        F.avg("value").over(last_day).alias("mean_24h"),
        (F.col("value") - F.max("value").over(hour_before)).alias("hourly_change"),
    )


def fit_daily_cycles(forecast: DataFrame) -> DataFrame:
    """Fit a 24-hour cosine to the logarithm of every active series, by least squares.

    A cosine of unknown phase is linear in the cosine and sine of the hour, so each fit follows
    from a few covariances and all series are fitted by one aggregation.
    """
    hour = F.hour("valid_utc")
    angle = hour * (math.tau / 24)
    terms = clip_to_chart_floor(deduplicate_hourly_values(forecast)).withColumns(
        {"y": F.log("value"), "c": F.cos(angle), "s": F.sin(angle)}
    )
    products = ("cc", "ss", "cs", "cy", "sy")
    distinct_hours = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), hour)))
    moments = terms.groupBy(*SERIES).agg(
        F.count("*").alias("value_count"),
        (is_active(F.col("value")) & (distinct_hours >= 3)).alias("fits"),
        *(F.avg(term).alias(term) for term in "ycs"),
        *(F.covar_pop(*pair).alias(pair) for pair in products),
    )
    cc, ss, cs, cy, sy = map(F.col, products)
    determinant = cc * ss - cs * cs
    solved = moments.filter("fits").withColumns(
        {"a": (cy * ss - sy * cs) / determinant, "b": (sy * cc - cy * cs) / determinant}
    )
    a, b = F.col("a"), F.col("b")
    has_cycle = F.hypot(a, b) >= _MIN_AMPLITUDE
    return solved.select(
        *SERIES,
        "value_count",
        (F.col("y") - a * F.col("c") - b * F.col("s")).alias("baseline"),
        F.when(has_cycle, F.hypot(a, b)).otherwise(0.0).alias("amplitude"),
        F.when(has_cycle, (F.atan2(b, a) * (24 / math.tau) + 24) % 24).alias(
            "peak_hour"
        ),
    )

"""Self-contained HTML chart pages for cities and named locations, rendered as inline SVG.

The markup is built with Spark's string functions. Curves are rendered once per grid point and
time axes once per grid point and time zone; only the header is rendered per page.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogrid.functions.clock import timestamp_literal, to_local_time, utc_offset_label
from aerogrid.functions.species import SpeciesCatalog
from aerogrid.functions.text import axis_label, escape_html, default_if_empty
from aerogrid.functions.values import CHART_FLOOR
from aerogrid.operators.city_series import POINT_ZONE_KEY, with_point_and_zone
from aerogrid.operators.forecast import deduplicate_hourly_values
from aerogrid.operators.joins import Audience
from aerogrid.operators.series import (
    add_location_grid_keys,
    collect_sorted_points,
    build_panels,
)
from aerogrid.schemas import POINT

_WIDTH, _HEIGHT = 960, 240
_TIME_TICK_COUNT = 4

_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en"><head><meta charset="utf-8"/>
<meta name="viewport" content="width=device-width, initial-scale=1"/>
<title>%1$s: allergen forecast</title>
<style>
body{font:16px system-ui,sans-serif;color:#222;background:#fff;max-width:60em;margin:2em auto}
h2{font-size:1.1em;margin:1.5em 0 0}p{color:#555;margin:.2em 0}text{font-size:14px;fill:#555}
polyline{fill:none;stroke:#1f4e8c;stroke-width:2;stroke-linejoin:round;stroke-linecap:round}
rect{fill-opacity:.16}.b0{fill:#2e9e44}.b1{fill:#f2c400}.b2{fill:#f07c00}.b3{fill:#d42020}
.now{stroke:#555;stroke-dasharray:4 4}.y{text-anchor:end}.x{text-anchor:middle}
</style></head><body><h1>%1$s</h1><p>Grains per m³ of air. %2$s.</p>
"""
_PAGE_END = "\n</body></html>\n"
_NO_DATA_HTML = "<p>There is no forecast for this place.</p>"
_PANEL_TEMPLATE = (
    "<section><h2>%1$s</h2><p>%2$s</p>"
    f'<svg viewBox="-70 -12 {_WIDTH + 150} {_HEIGHT + 44}" role="img" aria-label="%1$s. %2$s">'
)
_PANEL_END = "</svg></section>"
_BAND_TEMPLATE = (
    f'<rect class="b%1$d" y="%2$d" width="{_WIDTH}" height="%3$d"/>'
    f'<text x="{_WIDTH + 8}" y="%2$d" dy="14">%4$s</text>'
)
_VALUE_TICK_TEMPLATE = '<text class="y" x="-8" y="%d" dy="5">%,.0f</text>'
_TIME_TICK_TEMPLATE = f'<text class="x" x="%d" y="{_HEIGHT + 24}">%s</text>'
_NOW_MARKER_TEMPLATE = (
    f'<line class="now" x1="%1$d" x2="%1$d" y2="{_HEIGHT}"><title>Now</title></line>'
)


def render_chart_pages(
    cities: DataFrame,
    locations: DataFrame,
    forecast: DataFrame,
    species: SpeciesCatalog,
    now: datetime,
) -> DataFrame:
    """Render one ``html`` page per city, in local time, and per named location, in UTC.

    Each page has one panel per species, active ones first, plotted on a logarithmic axis over the
    severity bands. A place without a forecast gets a page with a no-data message.
    """
    places = _city_pages(cities).unionByName(_location_pages(locations))
    audience = Audience(places, POINT_ZONE_KEY, "file_name")
    drawings = _build_panel_drawings(audience.wanted(forecast), species, now)
    panel_footer = F.concat(_build_time_axis(), F.lit(_PANEL_END))
    bodies = audience.per_key(drawings).select(
        *POINT_ZONE_KEY,
        F.size("drawings").alias("panel_count"),
        "point_count",
        F.call_function(
            "array_join", F.array_append("drawings", ""), panel_footer
        ).alias("body"),
    )
    title = escape_html(F.col("title"))
    header = F.format_string(
        _PAGE_TEMPLATE, title, axis_label(title, utc_offset_label(F.col("zone"), now))
    )
    return audience.join(bodies, "left").select(
        "file_name",
        "kind",
        "geoname_id",
        "title",
        F.zeroifnull("panel_count").alias("panel_count"),
        F.zeroifnull("point_count").alias("point_count"),
        F.concat(
            header, F.coalesce("body", F.lit(_NO_DATA_HTML)), F.lit(_PAGE_END)
        ).alias("html"),
    )


def _city_pages(cities: DataFrame) -> DataFrame:
    fallback_title = default_if_empty(
        F.col("ascii_name"), F.format_string("Place %d", "geoname_id")
    )
    return with_point_and_zone(
        cities,
        F.format_string("city-%d.html", "geoname_id").alias("file_name"),
        F.lit("city").alias("kind"),
        "geoname_id",
        default_if_empty(F.col("name"), fallback_title).alias("title"),
    )


def _location_pages(locations: DataFrame) -> DataFrame:
    # Location names can contain any character, so use a hash for the file name.
    return add_location_grid_keys(locations).select(
        *POINT,
        F.lit("UTC").alias("zone"),
        F.format_string("location-%s.html", F.md5("name")).alias("file_name"),
        F.lit("location").alias("kind"),
        F.lit(None).cast("bigint").alias("geoname_id"),
        F.col("name").alias("title"),
    )


def _build_panel_drawings(
    forecast: DataFrame, species: SpeciesCatalog, now: datetime
) -> DataFrame:
    """Render each grid point's panels as ``drawings``, in rank order and without time axes."""
    species_code = F.col("constituent_type")
    point_window = Window.partitionBy(*POINT)
    panels = build_panels(deduplicate_hourly_values(forecast), species).withColumns(
        {
            "first_utc": F.min(F.array_min("points.valid_utc")).over(point_window),
            "last_utc": F.max(F.array_max("points.valid_utc")).over(point_window),
        }
    )

    def render_band(band: Column, severity: Column) -> Column:
        top = _scale_y(band["upper_edge"])
        bottom = _scale_y(band["lower_edge"])
        return F.format_string(
            _BAND_TEMPLATE, severity, top, bottom - top, band["level"]
        )

    def render_value_tick(exponent: Column) -> Column:
        value = F.pow(F.lit(10.0), exponent)
        return F.format_string(_VALUE_TICK_TEMPLATE, _scale_y(value), value)

    def render_vertex(point: Column) -> Column:
        return F.concat_ws(",", _scale_x(point["valid_utc"]), _scale_y(point["value"]))

    peak_label = F.format_string("Peak %,.0f", "peak")
    caption = F.concat_ws(", ", peak_label, species.level(species_code, F.col("peak")))
    now_in_range = timestamp_literal(now).between(F.col("first_utc"), F.col("last_utc"))
    drawing = F.concat_ws(
        "",
        F.format_string(_PANEL_TEMPLATE, escape_html(F.col("display_label")), caption),
        F.transform(species.bands(species_code), render_band),
        F.transform(F.sequence(F.lit(0), "log_axis_max"), render_value_tick),
        F.when(
            now_in_range,
            F.format_string(_NOW_MARKER_TEMPLATE, _scale_x(timestamp_literal(now))),
        ),
        F.format_string(
            '<polyline points="%s"/>',
            F.concat_ws(" ", F.transform("points", render_vertex)),
        ),
    )
    return (
        panels.withColumn("drawing", drawing)
        .groupBy(*POINT, "first_utc", "last_utc")
        .agg(
            collect_sorted_points("position", "drawing")["drawing"].alias("drawings"),
            F.sum(F.size("points")).alias("point_count"),
        )
    )


def _build_time_axis() -> Column:
    def render_tick(index: int) -> Column:
        utc = F.col("first_utc") + (F.col("last_utc") - F.col("first_utc")) * (
            index / _TIME_TICK_COUNT
        )
        tick_label = to_local_time(utc, F.col("zone")).cast("string").substr(6, 11)
        return F.format_string(
            _TIME_TICK_TEMPLATE, F.lit(_WIDTH * index // _TIME_TICK_COUNT), tick_label
        )

    return F.concat(*map(render_tick, range(_TIME_TICK_COUNT + 1)))


def _scale_x(utc: Column) -> Column:
    elapsed, span = (
        (end - F.col("first_utc")).cast("bigint") for end in (utc, F.col("last_utc"))
    )
    return (elapsed * _WIDTH / F.greatest(span, F.lit(1))).cast("int")


def _scale_y(value: Column) -> Column:
    fraction = F.log10(F.greatest(value, F.lit(CHART_FLOOR))) / F.col("log_axis_max")
    return F.rint(_HEIGHT * (1 - F.least(fraction, F.lit(1.0)))).cast("int")

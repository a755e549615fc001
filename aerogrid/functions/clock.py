"""Expressions for run, valid and local times, all independent of the session time zone."""

from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

# IANA names missing from Java's zone list, mapped to equivalent zones that it supports.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}

_RUN_ID_PATTERN = r"\A(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. A naive ``timestamp`` is assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def hours_interval(hours: Column | int) -> Column:
    """Return an interval of whole hours."""
    return F.expr("INTERVAL '1' HOUR") * hours


def run_start(yyyymmdd: Column, hour: Column) -> Column:
    """Build a run's start time from its eight-digit date and hour; null if either is invalid."""
    year = (yyyymmdd / 10_000).cast("int")
    month = (yyyymmdd / 100).cast("int") % 100
    start = F.try_make_timestamp_ntz(
        year, month, yyyymmdd % 100, hour, F.lit(0), F.lit(0)
    )
    return F.when(year.between(1000, 9999), start)


def run_id_time(run_id: Column) -> Column:
    """Parse a ``yyyyMMdd_HHmmss`` run id as a timestamp; null if it is invalid."""
    timestamp_str = F.regexp_replace(run_id, _RUN_ID_PATTERN, "$1-$2-$3 $4:$5:$6")
    return F.when(
        run_id.rlike(_RUN_ID_PATTERN), timestamp_str.try_cast("timestamp_ntz")
    )


def valid_time(
    start_col: str = "start_date", lead_hours_col: str = "forecast_time"
) -> Column:
    """Return the forecast valid time: the run's start plus the lead hours."""
    return F.col(start_col) + hours_interval(F.col(lead_hours_col))


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + hours_interval(F.hour(time))


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("interval hour").cast("bigint")


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch, for window range frames and hour arithmetic."""
    seconds = (time - timestamp_literal(datetime(1970, 1, 1))).cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("bigint")


@cache
def _get_supported_timezones() -> tuple[str, ...]:
    """Fetch the IANA names Spark supports from the JVM, as Python's list differs from Java's."""
    zone_ids = F.java_method(F.lit("java.time.ZoneId"), F.lit("getAvailableZoneIds"))
    (zone_ids_str,) = (
        SparkSession.active().range(1, numPartitions=1).select(zone_ids).first()
    )
    names = zone_ids_str.strip("[]").split(", ")
    return tuple(sorted(name for name in names if not name.startswith("SystemV/")))


def resolve_timezone(timezone_col: str = "timezone") -> Column:
    """Resolve a city's time zone, falling back to UTC if it is not a supported IANA name.

    One invalid zone fails the whole Spark job, so every conversion must use this function.
    """
    supported = ", ".join(f"'{name}'" for name in _get_supported_timezones())
    aliases = " ".join(
        f"WHEN '{alias}' THEN '{zone}'" for alias, zone in _ZONE_ALIASES.items()
    )
    fallback = f"CASE `{timezone_col}` {aliases} ELSE 'UTC' END"
    return F.expr(
        f"IF(`{timezone_col}` IN ({supported}), `{timezone_col}`, {fallback})"
    )


def to_local_time(utc_time: Column, zone: Column) -> Column:
    """Convert a UTC timestamp to a zone from :func:`resolve_timezone`, accounting for DST."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_time)


def utc_offset_label(zone: Column, now: datetime) -> Column:
    """Format a zone's offset at ``now`` in hours truncated toward zero: ``UTC+2``, ``UTC-3``."""
    now_utc = timestamp_literal(now)
    return F.format_string(
        "UTC%+d", hours_between(now_utc, to_local_time(now_utc, zone))
    )

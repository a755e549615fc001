"""Validation and log-scale chart helpers for concentrations in grains/m³."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Charts have a logarithmic axis that starts at 1 and reaches at least 10^3.
CHART_FLOOR = 1.0
MIN_AXIS_EXPONENT = 3

# Minimum number of values above the floor for a species to count as active.
MIN_ACTIVE_VALUES = 10


def is_missing(value: Column) -> Column:
    """Check whether a value is null or NaN."""
    return value.isNull() | F.isnan(value)


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so it is rejected too."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def clip_floor(value: Column, floor: float = CHART_FLOOR) -> Column:
    """Clip a value to a minimum of ``floor``, preserving null and NaN."""
    return F.when(value < floor, floor).otherwise(value)


def is_active(value: Column, min_values: int = MIN_ACTIVE_VALUES) -> Column:
    """Check whether at least ``min_values`` in a group, consecutive or not, exceed the floor."""
    return F.count_if(value > CHART_FLOOR) >= min_values


def log_axis_max(peak: Column) -> Column:
    """Return the axis's maximum exponent: the smallest n >= 3 such that 10^n >= ``peak``."""
    exponent = F.greatest(F.floor(F.log10(peak)), F.lit(MIN_AXIS_EXPONENT))
    return (exponent + (F.pow(F.lit(10.0), exponent) < peak).cast("int")).cast("int")

"""Data quality constraints and release checks applied before publishing to the serving tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.defaults import RELEASE_THRESHOLDS, ReleaseThresholds
from aerogrid.functions.geo import fits_coordinate
from aerogrid.functions.values import is_missing
from aerogrid.schemas import RAW_POINT, SPECIES_LENGTH

PUBLISHED = "published"


def first_violated_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule a row violates, or null. A rule is true when violated."""
    return F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def build_constraint_report(
    df: DataFrame, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Report each rule's number of ``violations`` and lowest violating ``key`` in a single scan.

    An additional ``id_repeated`` rule counts duplicate rows after the first for each key.
    """
    counts_per_key = df.groupBy(key).agg(
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items()),
        (F.count("*") - 1).alias("id_repeated"),
    )
    rule_summaries = (
        F.struct(
            F.lit(name).alias("rule"),
            F.coalesce(F.sum(name), F.lit(0)).alias("violations"),
            F.min(F.when(F.col(name) > 0, F.col(key))).alias(f"first_{key}"),
        )
        for name in (*rules, "id_repeated")
    )
    return counts_per_key.agg(F.array(*rule_summaries).alias("findings")).select(
        F.inline("findings")
    )


def has_long_species() -> Column:
    return F.length("constituent_type") > SPECIES_LENGTH


def has_storable_coordinates(coordinates: Sequence[str] = RAW_POINT) -> Column:
    lat, lon = map(F.col, coordinates)
    return fits_coordinate(lat) & fits_coordinate(lon)


def build_release_report(
    forecast: DataFrame,
    group_by: Sequence[str] = (),
    coordinates: Sequence[str] = RAW_POINT,
    gate: ReleaseThresholds = RELEASE_THRESHOLDS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Report whether a forecast, or each ``group_by`` group, is publishable and which checks fail.

    A forecast must have no missing values, over-long species names or unstorable coordinates, and
    must meet the size thresholds in ``gate``. Duplicate rows are counted, and species names are not
    checked against the catalog. ``also`` lists extra aggregates to compute in the same scan.
    """
    counts = forecast.groupBy(*group_by).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("constituent_type").alias("species_count"),
        F.count_if(is_missing(F.col("constituent_value"))).alias("missing_values"),
        F.count_if(has_long_species()).alias("long_species"),
        F.count_if(~has_storable_coordinates(coordinates)).alias("bad_coordinates"),
        *also,
    )
    gate_status = (
        F.when(F.col("species_count") < gate.min_species, "too_few_species")
        .when(F.col("row_count") < gate.min_rows, "too_few_rows")
        .otherwise("ok")
    )
    return counts.withColumn("gate", gate_status).withColumn(
        "publishable", load_outcome() == PUBLISHED
    )


def load_outcome() -> Column:
    """Map a :func:`build_release_report` row to ``constraint``, its failed gate, or ``published``."""
    violations = (
        F.col("missing_values") + F.col("long_species") + F.col("bad_coordinates")
    )
    gate_status = F.col("gate")
    return (
        F.when(violations > 0, "constraint")
        .when(gate_status != "ok", gate_status)
        .otherwise(PUBLISHED)
    )

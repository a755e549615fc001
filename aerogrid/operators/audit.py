"""Audit reports on the snapshot archive: size, completeness, grid changes and serving history."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.defaults import LEAD_HOURS
from aerogrid.functions.bitset import BitSet
from aerogrid.functions.clock import (
    timestamp_literal,
    run_id_time,
    valid_time,
    hours_between,
)
from aerogrid.functions.species import SpeciesCatalog
from aerogrid.functions.values import is_finite
from aerogrid.operators.geocoding import aggregate_population
from aerogrid.operators.joins import hint_by_size, lookup_join
from aerogrid.operators.quality import build_release_report
from aerogrid.operators.snapshots import (
    MICRO_POINT,
    decimal_coordinates,
    filter_storable_points,
    list_run_ids,
)
from aerogrid.schemas import POINT
from aerogrid.session import create_local_dataframe, materialize

WHOLE_ARCHIVE = "all"

# The maximum rank error of a quantile is the value count divided by this accuracy.
_QUANTILE_ACCURACY = 4000

# Theta sketches retain 2^14 hashes, for a standard error of 0.8 percent.
_SKETCH_BITS = 14


def compute_value_quantiles(snapshots: DataFrame) -> DataFrame:
    """Compute the count, approximate p50/p90/p99 and maximum of finite values per species."""
    value = F.col("constituent_value")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        snapshots.filter(is_finite(value))
        .groupBy("constituent_type")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
            F.max(value).alias("peak"),
        )
    )


def estimate_cardinalities(snapshots: DataFrame) -> DataFrame:
    """Count rows and estimate distinct points and cells, per snapshot and for the whole archive.

    Archive totals are computed by merging the per-snapshot sketches, which avoids a second scan.
    """
    point_hash = F.xxhash64(*MICRO_POINT).alias("point")
    cell_hash = F.xxhash64(*MICRO_POINT, "constituent_type", valid_time()).alias("cell")
    sketches = (
        filter_storable_points(snapshots)
        .select("run_id", point_hash, cell_hash)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("point", _SKETCH_BITS).alias("points"),
            F.theta_sketch_agg("cell", _SKETCH_BITS).alias("cells"),
        )
    )

    def estimate_distinct(sketch_col: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, _SKETCH_BITS))

    total_aggs = (
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        estimate_distinct("points").alias("approx_points"),
        estimate_distinct("cells").alias("approx_cells"),
    )
    sketches = materialize(sketches)
    archive_totals = sketches.agg(*total_aggs).withColumn(
        "run_id", F.lit(WHOLE_ARCHIVE)
    )
    return sketches.groupBy("run_id").agg(*total_aggs).unionByName(archive_totals)


def check_completeness(
    snapshots: DataFrame, species: SpeciesCatalog, lead_hours: range = LEAD_HOURS
) -> DataFrame:
    """Report cell counts, duplicate rows and missing lead hours per snapshot and catalog species.

    A snapshot should have every lead hour of every species at each of its points. The lead hours
    of a series are aggregated into a bitset, so only one small row per series is shuffled.
    """
    lead = F.col("forecast_time")
    group_keys = ["run_id", "constituent_type"]
    bitset = BitSet(lead_hours)
    series = materialize(
        filter_storable_points(
            snapshots.filter(lead.between(lead_hours[0], lead_hours[-1]))
        )
        .groupBy(*group_keys, *MICRO_POINT)
        .agg(
            F.count("*").alias("row_count"),
            bitset.collect(lead).alias("present"),
            bitset.collect(F.when(is_finite(F.col("constituent_value")), lead)).alias(
                "valued"
            ),
        )
    )
    expected = (
        series.groupBy("run_id")
        .agg((F.count_distinct(*MICRO_POINT) * len(lead_hours)).alias("expected_cells"))
        .withColumn(
            "constituent_type", F.explode(F.lit(species.codes).cast("array<string>"))
        )
    )
    counts = {
        "present_cells": bitset.size(F.col("present")),
        "valued_cells": bitset.size(F.col("valued")),
        "surplus_rows": F.col("row_count") - bitset.size(F.col("present")),
    }
    actual = series.groupBy(*group_keys).agg(
        *(F.sum(count).alias(name) for name, count in counts.items()),
        bitset.union(F.col("present")).alias("anywhere"),
    )
    return expected.join(actual, group_keys, "left").select(
        *group_keys,
        "expected_cells",
        *(F.zeroifnull(name).alias(name) for name in counts),
        bitset.absent(F.col("anywhere")).alias("missing_leads"),
    )


def diff_snapshot_grids(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the grid points each snapshot adds or removes, with the city count at each point.

    Each snapshot is part of two comparisons. Its points count +1 against the previous snapshot
    and -1 against the next, so a point present on both sides sums to zero.
    """
    run_pairs = list(pairwise(list_run_ids(snapshots)))
    diff_sides = create_local_dataframe(
        snapshots.sparkSession,
        [(old, new, *side) for old, new in run_pairs for side in ((old, -1), (new, 1))],
        "previous_run_id string, run_id string, side string, sign int",
    )
    grids = (
        filter_storable_points(snapshots)
        .select(F.col("run_id").alias("side"), *MICRO_POINT)
        .distinct()
    )
    changed_points = (
        grids.join(hint_by_size(diff_sides, 2 * len(run_pairs)), "side")
        .groupBy("run_id", *decimal_coordinates(), "previous_run_id")
        .agg(F.sum("sign").alias("balance"))
        .filter(F.col("balance") != 0)
    )
    return changed_points.join(aggregate_population(cities), POINT, "left").select(
        "run_id",
        *POINT,
        "previous_run_id",
        F.when(F.col("balance") > 0, "added").otherwise("removed").alias("change"),
        F.zeroifnull("city_count").alias("city_count"),
    )


def get_snapshot_age_at_request(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the snapshot active at each request time, its age, and whether it covered that time.

    The as-of join is implemented as a lookup by date, which returns the one or two service
    intervals overlapping that day. The last interval is open-ended, so the join key of later
    requests is clamped to its start date.
    """
    intervals, latest_start = _get_service_intervals(snapshots)
    days = F.sequence(
        F.col("entered").cast("date"), F.coalesce("left", "entered").cast("date")
    )
    intervals_by_day = (
        intervals.withColumn("day", F.explode(days))
        .groupBy("day")
        .agg(F.sort_array(F.collect_list(F.struct(*intervals.columns))).alias("terms"))
    )

    requested_at = F.col("requested_at")
    day = F.least(requested_at, timestamp_literal(latest_start)).cast("date")
    keyed = (
        requests.select("request_id", requested_at).distinct().withColumn("day", day)
    )
    started_intervals = F.filter(
        "terms", lambda interval: interval["entered"] <= requested_at
    )
    joined = lookup_join(
        keyed, intervals_by_day, ["day"], "request_id", intervals_by_day.count()
    )
    is_covered = requested_at.between(F.col("term.first_utc"), F.col("term.last_utc"))
    return joined.withColumn(
        "term", F.try_element_at(started_intervals, F.lit(-1))
    ).select(
        "request_id",
        "term.run_id",
        "term.start_date",
        hours_between(F.col("term.start_date"), requested_at).alias("age_hours"),
        is_covered.eqNullSafe(True).alias("covered"),
    )


def _get_service_intervals(snapshots: DataFrame) -> tuple[DataFrame, datetime]:
    """Return each snapshot's service interval (``entered``, ``left``) and the latest start time.

    A publishable snapshot is active from the time encoded in its run id until the next one starts.
    """
    time_aggs = (
        F.max("start_date").alias("start_date"),
        F.min(valid_time()).alias("first_utc"),
        F.max(valid_time()).alias("last_utc"),
    )
    report = build_release_report(snapshots, ["run_id"], also=time_aggs).filter(
        "publishable"
    )
    start_time = run_id_time(F.col("run_id")).alias("entered")
    served_runs = report.select(
        start_time, "run_id", "start_date", "first_utc", "last_utc"
    )
    history = sorted(served_runs.dropna(subset="entered").collect())
    start_times = [run.entered for run in history]
    intervals = create_local_dataframe(
        snapshots.sparkSession,
        [(*run, end_time) for run, end_time in zip(history, [*start_times[1:], None])],
        f"{served_runs.schema.toNullable().toDDL()}, left timestamp_ntz",
    )
    return intervals, max(start_times, default=datetime.min)

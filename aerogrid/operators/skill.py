"""Forecast skill, verified against later runs for the same point and hour.

Successive runs overlap, so the archive holds several forecasts of each *target*: a point, a
species and a valid time. To avoid a self-join, they are compared in a window partitioned by
target, which holds at most one row per lead hour.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerogrid.functions.clock import hours_interval, timestamp_literal, valid_time
from aerogrid.functions.geo import encode_point
from aerogrid.functions.species import SpeciesCatalog
from aerogrid.functions.values import CHART_FLOOR, clip_floor
from aerogrid.operators.snapshots import (
    MICRO_POINT,
    decimal_coordinates,
    filter_usable_rows,
)
from aerogrid.session import create_local_dataframe, materialize, estimate_task_count

# Partition key for a strip of targets at one latitude. Co-locating neighbours helps compression.
_STRIP_KEY = ["valid_utc", "constituent_type", "lat_micro"]

# ``point`` encodes both coordinates. It comes first because it resolves most sort comparisons.
TARGET_KEY = ["point", *_STRIP_KEY]

# One in this many rows is sampled to plan the shuffle. The sample never affects results.
_ROWS_PER_SAMPLE = 1_000
_HOT_KEY_ROWS = 100_000

# The last lead hour of a run's second day.
_MAX_LEAD_HOURS = 47

# Bin width for the exceedance model's log-forecast feature.
_SIGNAL_STEP = 0.05
_RIDGE_PENALTY = 1e-3
_WEIGHT_TOLERANCE = 1e-2


def newest_first_window() -> WindowSpec:
    """Return a window over each target's forecasts, newest run (shortest lead time) first."""
    return Window.partitionBy(*TARGET_KEY).orderBy("forecast_time")


def run_values(rows: DataFrame) -> DataFrame:
    """Deduplicate usable rows per target and run, keeping the latest delivery's maximum ``value``.

    The rows are shuffled and sorted once, and any :func:`newest_first_window` reuses that work.
    """
    lead_hours = F.col("forecast_time")
    # Columns that vary between neighbouring rows compress best when they are adjacent.
    deliveries = rows.select(
        F.col("constituent_value").alias("value"),
        *("lon_micro", "lat_micro", "constituent_type", "forecast_time", "run_id"),
        valid_time().alias("valid_utc"),
    )
    partitioned = _repartition_by_strip(deliveries).withColumn(
        "point", encode_point(*map(F.col, MICRO_POINT))
    )
    dedup_window = Window.partitionBy(*TARGET_KEY).orderBy(
        lead_hours, F.desc("run_id"), F.desc("value")
    )
    flagged = partitioned.withColumn(
        "superseded", F.lag(lead_hours).over(dedup_window).eqNullSafe(lead_hours)
    )
    deduplicated = flagged.filter(~F.col("superseded")).drop("superseded")
    return deduplicated.withColumn(
        "start_date", F.col("valid_utc") - hours_interval(lead_hours)
    )


def _repartition_by_strip(deliveries: DataFrame) -> DataFrame:
    """Repartition by strip into partitions small enough to sort in memory.

    Nearly all cells are unique, so a full pre-aggregation would spill without reducing the data.
    Duplicates are pre-aggregated only for hot keys: strips large enough to cause a straggler
    task, and points with very many duplicates, even if those are spread over many hours.
    """
    cell_key = deliveries.drop("value").columns
    strip_hash = F.xxhash64(*_STRIP_KEY)
    point_hash = F.xxhash64(*MICRO_POINT)
    sample_counts = (
        deliveries.sample(1 / _ROWS_PER_SAMPLE, seed=0).groupBy(*cell_key).count()
    )
    strip_skew = _estimate_key_skew(sample_counts, strip_hash, F.col("count"))
    point_skew = _estimate_key_skew(sample_counts, point_hash, F.col("count") - 1)
    (row_count, hot_strips), (_, hot_points) = strip_skew.union(point_skew).collect()
    if hot_strips or hot_points:
        is_hot = strip_hash.isin(hot_strips) | point_hash.isin(hot_points)
        pre_aggregated = (
            deliveries.filter(is_hot)
            .groupBy(*cell_key)
            .agg(F.max("value").alias("value"))
        )
        deliveries = deliveries.filter(~is_hot).unionByName(pre_aggregated)
    return deliveries.repartition(
        estimate_task_count(deliveries.sparkSession, row_count), *_STRIP_KEY
    )


def _estimate_key_skew(
    sample_counts: DataFrame, key: Column, count_col: Column
) -> DataFrame:
    """Return one row with the total row count and the hot keys, both estimated from a sample."""
    key_sizes = sample_counts.groupBy(key.alias("key")).agg(
        (F.sum(count_col) * _ROWS_PER_SAMPLE).alias("size")
    )
    hot_key = F.when(F.col("size") >= _HOT_KEY_ROWS, F.col("key"))
    return key_sizes.agg(F.zeroifnull(F.sum("size")), F.collect_list(hot_key))


def compute_revisions(snapshots: DataFrame) -> DataFrame:
    """Summarize the value changes between consecutive runs, per species."""
    change = F.col("change")
    changes = run_values(filter_usable_rows(snapshots)).withColumns(
        {
            "previous_start": F.lead("start_date").over(newest_first_window()),
            "change": F.col("value") - F.lead("value").over(newest_first_window()),
        }
    )
    revision_stats = materialize(
        changes.groupBy("start_date", "constituent_type", "previous_start").agg(
            F.count("*").alias("pair_count"),
            F.avg(change).alias("mean_change"),
            F.avg(F.abs(change)).alias("mean_abs_change"),
            F.max(F.abs(change)).alias("max_abs_change"),
            F.count_if(change > 0).alias("raised_count"),
        )
    )
    # A target missing from the previous run gets paired with an older run. Exclude those pairs.
    run_starts = sorted(
        row.start_date
        for row in revision_stats.select("start_date").distinct().collect()
    )
    consecutive_runs = create_local_dataframe(
        revision_stats.sparkSession,
        pairwise(run_starts),
        "previous_start timestamp_ntz, start_date timestamp_ntz",
    )
    return revision_stats.join(
        consecutive_runs, consecutive_runs.columns, "left_semi"
    ).select(*revision_stats.columns)


def pair_forecasts_with_truth(
    snapshots: DataFrame, floor: float | None = None
) -> DataFrame:
    """Pair each ``value`` at least 24 hours ahead with the ``truth`` for its target.

    The truth is the forecast with the shortest lead under 24 hours. Both are clipped to ``floor``,
    if given. Clipping before the shuffle selects the same values and compresses the many small ones.
    """
    lead_hours = F.col("forecast_time")
    usable = filter_usable_rows(
        _filter_verifiable_dates(snapshots.filter(lead_hours >= 0))
    )
    if floor is not None:
        usable = usable.withColumn(
            "constituent_value", clip_floor(F.col("constituent_value"), floor)
        )
    values = run_values(usable)
    truth = F.first(F.when(lead_hours < 24, F.col("value"))).over(newest_first_window())
    return values.withColumn("truth", truth).filter(
        (lead_hours >= 24) & F.isnotnull("truth")
    )


def _filter_verifiable_dates(snapshots: DataFrame) -> DataFrame:
    """Drop dates not covered by any run's first 24 hours, since they have no ground truth.

    These are the days after the newest run, and any day whose run is missing.
    """
    run_start = F.col("start_date")
    first_day, last_day, valid_day = (
        F.unix_date(time.cast("date"))
        for time in (run_start, run_start + hours_interval(23), valid_time())
    )
    runs = (
        snapshots.select(run_start)
        .dropna()
        .distinct()
        .select(first_day, last_day)
        .collect()
    )
    return snapshots.filter(
        valid_day.isin(sorted({day for run in runs for day in run}))
        | run_start.isNull()
    )


def compute_lead_errors(snapshots: DataFrame, species: SpeciesCatalog) -> DataFrame:
    """Compute bias, MAE, RMSE and contingency counts for High, per catalog species and lead hour."""
    species_code = F.col("constituent_type")
    pairs = pair_forecasts_with_truth(snapshots.filter(species.lists(species_code)))
    error = F.col("value") - F.col("truth")
    predicted_high, actual_high = (
        F.col(name) > F.col("limit") for name in ("value", "truth")
    )
    return (
        pairs.withColumn("limit", species.threshold(species_code, "medium"))
        .groupBy(species_code, "forecast_time")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.count_if(predicted_high & actual_high).alias("hits"),
            F.count_if(~predicted_high & actual_high).alias("misses"),
            F.count_if(predicted_high & ~actual_high).alias("false_alarms"),
        )
    )


def fit_lead_corrections(snapshots: DataFrame, test_from: datetime) -> DataFrame:
    """Fit and evaluate a log-log regression of truth on forecast, per species and lead day.

    Hours before ``test_from`` form the training set and the rest the test set. The test error is
    derived from the moments of the test pairs, so fitting and evaluation share one pass.
    """
    x, y = F.col("x"), F.col("y")
    pairs = pair_forecasts_with_truth(snapshots, CHART_FLOOR).withColumns(
        {"x": F.log("value"), "y": F.log("truth")}
    )
    is_train = F.col("valid_utc") < timestamp_literal(test_from)
    train_x = F.when(is_train, x)
    test_x = F.when(~is_train, x)
    test_y = F.when(~is_train, y)
    lead_day = F.floor(F.col("forecast_time") / 24).cast("int").alias("lead_day")
    slope = F.regr_slope(y, train_x)
    intercept = F.regr_intercept(y, train_x)

    residual_mean = intercept + slope * F.avg(test_x) - F.avg(test_y)
    residual_variance = (
        slope**2 * F.var_pop(test_x)
        - 2 * slope * F.covar_pop(test_x, y)
        + F.var_pop(test_y)
    )
    fits = pairs.groupBy("constituent_type", lead_day).agg(
        F.count(train_x).alias("train_count"),
        F.count(test_x).alias("test_count"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        F.sqrt(F.avg((test_x - y) ** 2)).alias("rmse_before"),
        F.sqrt(residual_mean**2 + F.abs(residual_variance)).alias("rmse_after"),
        (F.min(train_x) < F.max(train_x)).alias("varied"),
    )
    return fits.filter("varied").drop("varied")


def predict_exceedance_probability(
    snapshots: DataFrame, species: SpeciesCatalog, test_from: datetime
) -> DataFrame:
    """Return the ``probability`` that each next-day hour is High or worse, and the actual outcome.

    A logistic regression on the log ratio of forecast to threshold is trained on the hours
    before ``test_from`` and scores the rest. The archive is split by hour before any shuffle,
    so each row is paired once and no examples need to be persisted.
    """
    split_time = timestamp_literal(test_from)
    run_start = F.col("start_date")
    # The run-start bounds are implied by the valid-time bounds, but only they can be pushed down.
    train_df = snapshots.filter((valid_time() < split_time) & (run_start < split_time))
    test_df = snapshots.filter(
        (valid_time() >= split_time)
        & (run_start >= split_time - hours_interval(_MAX_LEAD_HOURS))
    )
    log_odds = _fit_log_odds(_build_labelled_examples(train_df, species), species)
    return _build_labelled_examples(test_df, species).select(
        *decimal_coordinates(),
        *("constituent_type", "start_date", "forecast_time", "exceeded"),
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )


def _build_labelled_examples(
    snapshots: DataFrame, species: SpeciesCatalog
) -> DataFrame:
    """Return second-day forecasts with a ``signal`` feature and the next day's ``exceeded`` label."""
    species_code = F.col("constituent_type")
    lead_hours = F.col("forecast_time")
    values = run_values(
        filter_usable_rows(
            snapshots.filter(
                species.lists(species_code) & lead_hours.between(0, _MAX_LEAD_HOURS)
            )
        )
    )
    threshold = species.threshold(species_code, "medium")
    outcome = F.max("value").over(newest_first_window().rangeBetween(-24, -24))
    signal = (
        F.rint(F.log(clip_floor(F.col("value")) / threshold) / _SIGNAL_STEP)
        * _SIGNAL_STEP
    )
    examples = values.withColumns({"exceeded": outcome > threshold, "signal": signal})
    return examples.dropna(subset="exceeded")


def _fit_log_odds(examples: DataFrame, species: SpeciesCatalog) -> Column:
    """Fit a ridge logistic regression and return its log-odds expression, or 0 without data.

    The model has a shared slope and intercept plus an offset per species. Identical examples are
    aggregated first, so training iterates over a few thousand weighted rows at any archive size.
    """
    species_code = F.col("constituent_type")
    features = [
        F.col("signal"),
        *((species_code == code).cast("double") for code in species.codes),
    ]
    group_cols = ["constituent_type", "signal", "exceeded"]
    example_counts = (
        examples.groupBy(*group_cols)
        .count()
        .repartition(1)
        .sortWithinPartitions(*group_cols)
    )
    train_df = materialize(example_counts).select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("exceeded").cast("double").alias("label"),
        "count",
    )
    if train_df.isEmpty():
        return F.lit(0.0)
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="count",
        regParam=_RIDGE_PENALTY,
        tol=_WEIGHT_TOLERANCE,
    ).fit(train_df)
    weights = model.coefficients.toArray().tolist()
    return model.intercept + sum(
        weight * feature for weight, feature in zip(weights, features)
    )

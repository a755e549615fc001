"""Helpers that lower size thresholds so that small inputs exercise the large-input code paths."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from aerogrid.operators import joins, proximity

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def broadcasting_up_to(spark: SparkSession, size: str) -> Iterator[None]:
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, size)
    try:
        yield
    finally:
        spark.conf.unset(_BROADCAST_THRESHOLD_KEY)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower the thresholds so that even a few rows are too many to broadcast or process unsplit."""
    with broadcasting_up_to(spark, "64b"), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "LISTED_KEYS", 0)
        patch.setattr(joins, "MIN_SLICE_ROWS", 1)
        patch.setattr(proximity, "DIRECT_COMPARISONS", 40)
        yield

"""Fault injection helpers that simulate node loss by failing a job or its tasks at a set point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from aerogrid.sources import files
from aerogrid.sources.files import Storage


class Stop(Exception):
    """Raised by a test to simulate a job failure."""


@contextmanager
def stopping_at_swap(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to the table whose path ends in ``table``, then raise ``Stop``."""
    original_create_text = Storage.create_text
    commit_counter = count()

    def create_text_or_fail(storage: Storage, path: str, text: str) -> None:
        if f"{table}/_versions/" in path and next(commit_counter) >= after:
            raise Stop(path)
        original_create_text(storage, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Storage, "create_text", create_text_or_fail)
        yield


def simulate_new_run() -> None:
    """Simulate a restart, so that folders written so far appear to belong to an earlier run."""
    files._own_folders.clear()


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """``rows`` from tasks whose first attempt hands on all of its rows and then fails."""

    def emit_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("first attempt")

    return df.mapInArrow(emit_then_fail_once, df.schema)

"""Fault injection helpers for tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.sources import stored_table
from tallyport.sources.bucketed_table import Buckets
from tallyport.sources.lake import Lake
from tallyport.sources.stored_table import StoredTable


@contextmanager
def failing_writes(table: StoredTable, times: float = float("inf")) -> Iterator[None]:
    """Make the first ``times`` writes to ``table`` fail in their tasks, after the write has started."""
    original_overwrite = stored_table._overwrite
    original_dealt = Buckets.dealt
    attempts = count()

    def inject_failure(df: DataFrame, is_target: bool) -> DataFrame:
        failing_predicate = F.assert_true(
            F.monotonically_increasing_id() < 0, "made to fail"
        ).isNull()
        return (
            df.filter(failing_predicate) if is_target and next(attempts) < times else df
        )

    def patched_overwrite(df: DataFrame, path: str, *options: str) -> None:
        original_overwrite(
            inject_failure(df, table.path.startswith(path)), path, *options
        )

    def patched_dealt(buckets: Buckets, df: DataFrame) -> DataFrame:
        return inject_failure(
            original_dealt(buckets, df), buckets._stored.path == table.path
        )

    with (
        patch.object(stored_table, "_overwrite", patched_overwrite),
        patch.object(Buckets, "dealt", patched_dealt),
    ):
        yield


def inject_call_failure(target: object, attribute: str, number: int = 0):
    """Patch a function or method to fail on the call with zero-based index ``number``."""
    original = getattr(target, attribute)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) == number:
            raise OSError("made to fail")
        return original(*args, **kwargs)

    return patch.object(target, attribute, wrapper)


def expect_injected_failure():
    """Return a context manager that asserts an injected failure is raised."""
    return pytest.raises(Exception, match="made to fail")


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    return df.mapInArrow(yield_then_fail, df.schema)


def remove_last_checkpoint_commit(lake: Lake) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the last batch was written."""
    last_commit = max(Path(lake.root).glob("checkpoints/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

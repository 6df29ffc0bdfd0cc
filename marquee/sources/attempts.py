"""Replace output atomically: each attempt writes to a new directory, and readers use the latest committed one."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from marquee.sources import storage

ATTEMPT_PREFIX = "run-"


@contextmanager
def new_attempt(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new attempt path in ``folder`` and commit it if the ``with`` block exits without an exception."""
    file_system, pattern = storage.resolve_hadoop_path(
        spark, storage.join(storage.escape_glob(folder), ATTEMPT_PREFIX + "[0-9]" * 6)
    )
    attempt_numbers = [
        int(status.getPath().getName().removeprefix(ATTEMPT_PREFIX))
        for status in file_system.globStatus(pattern) or []
    ]
    attempt_path = storage.join(
        folder, f"{ATTEMPT_PREFIX}{max(attempt_numbers, default=0) + 1:06d}"
    )
    yield attempt_path
    storage.commit(spark, attempt_path)


def iter_committed_attempts(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over the committed attempt paths in ``folder``, newest first."""
    return (
        storage.join(folder, name)
        for name in storage.iter_committed_subfolders(spark, folder)
        if name.startswith(ATTEMPT_PREFIX)
    )


def find_latest_committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed attempt in ``folder``, or ``None`` if there is none."""
    return next(iter_committed_attempts(spark, folder), None)

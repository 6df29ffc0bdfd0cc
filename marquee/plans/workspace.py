"""Store intermediate results in the cluster's shared folder, where they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import storage

log = logging.getLogger(__name__)

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="marquee-")
        file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
        log.info(
            "spark.checkpoint.dir is not set; using %s until the application ends",
            folder,
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return storage.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, output_name: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the shared folder."""
    folder = output_dir or make_unique_path(spark, output_name)
    log.info("Writing %s to %s", output_name, folder)
    return folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to truncate its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block, preserving its partitioning."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a temporary Parquet table that is deleted when the application exits.

    Unlike a checkpoint, the table has a known size, so downstream joins can decide whether to broadcast it,
    and reads benefit from column pruning.
    """
    spark = frame.sparkSession
    folder = make_unique_path(spark, "scratch")
    frame.write.parquet(folder, compression="zstd")
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(folder)


class Scratch:
    """Context manager for temporary tables that are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = make_unique_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error: object) -> None:
        file_system, hadoop_path = storage.resolve_hadoop_path(
            self._spark, self._folder
        )
        file_system.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique path under the scratch folder, which is deleted on exit."""
        return storage.join(self._folder, uuid.uuid4().hex)

    def store(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` like :func:`materialize`, but keep the table only until the ``with`` block exits."""
        path = self.new_path()
        frame.write.parquet(path, compression="zstd")
        return self._spark.read.schema(frame.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already configures it.

    Otherwise shuffle files remain until the plan is garbage-collected, and accumulate on disk in multi-step operators.
    """
    with ExitStack() as stack:
        if spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
            stack.callback(spark.conf.unset, SHUFFLE_CLEANUP_KEY)
        yield

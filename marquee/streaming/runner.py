"""File stream sources and a runner that writes them to versioned tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from marquee.schemas import TABLE_SCHEMAS
from marquee.sources import storage
from marquee.sources.delimited import RATING_FORMAT
from marquee.sources.tables import table_path


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limit for a stream.

    If ``poll_seconds`` is 0, the stream processes the available files and stops; otherwise it polls for new
    files at that interval until stopped. ``files_per_batch`` caps the number of files per micro-batch.
    """

    poll_seconds: int = 0
    files_per_batch: int = 1000


def read_table_stream(
    spark: SparkSession, folder: str, name: str, trigger_settings: Pace
) -> DataFrame:
    """Read a Parquet table as a stream, picking up new files as they arrive."""
    # The file source requires a folder or a glob. Using a glob also supports single-file tables.
    pattern = storage.join(storage.escape_glob(folder), f"{{{name}.parquet}}")
    return (
        _create_stream_reader(spark, trigger_settings)
        .schema(TABLE_SCHEMAS[name])
        .parquet(pattern)
    )


def read_rating_line_stream(
    spark: SparkSession, folder: str, trigger_settings: Pace
) -> DataFrame:
    """Stream rating lines from the landing table, falling back to the raw files with a null ``line_id``."""
    if storage.exists(spark, table_path(folder, RATING_FORMAT.landing_table)):
        return read_table_stream(
            spark, folder, RATING_FORMAT.landing_table, trigger_settings
        )
    reader = _create_stream_reader(spark, trigger_settings).options(
        recursiveFileLookup=True, pathGlobFilter=RATING_FORMAT.file_name
    )
    return reader.text(folder).selectExpr(
        "bigint(NULL) AS line_id",
        "_metadata.file_path AS file_name",
        "value AS line_text",
    )


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_settings: Pace,
) -> None:
    """Call ``process_batch`` with each micro-batch of new or updated rows and a version number starting at 1.

    On restart, Spark replays the unfinished batch with the same rows and version. ``process_batch`` must be
    idempotent, skipping tables that already have that version, so that every row is applied exactly once.
    """
    trigger = (
        {"processingTime": f"{trigger_settings.poll_seconds} seconds"}
        if trigger_settings.poll_seconds
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id + 1))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def create_stateful_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a session with the configuration of ``spark`` and ``num_partitions`` state store partitions.

    Every state partition is committed in every micro-batch, so small state should not use the thousands of
    shuffle partitions that batch jobs may need. An existing checkpoint keeps its original partition count.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def _create_stream_reader(
    spark: SparkSession, trigger_settings: Pace
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest one. Raise the limit so late data is not dropped.
    return spark.readStream.options(
        maxFilesPerTrigger=trigger_settings.files_per_batch, maxFileAge="36500d"
    )

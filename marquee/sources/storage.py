"""Path utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"


def join(folder: str, *segments: str) -> str:
    """Append path ``segments`` to ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def commit(spark: SparkSession, folder: str) -> None:
    """Write the commit marker to ``folder``. Readers ignore uncommitted folders."""
    file_system, marker = resolve_hadoop_path(spark, join(folder, COMMIT_MARKER))
    file_system.create(marker).close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a commit marker."""
    return exists(spark, join(folder, COMMIT_MARKER))


def iter_committed_subfolders(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over the names of the committed folders directly under ``folder``, in descending name order."""
    file_system, pattern = resolve_hadoop_path(
        spark, join(escape_glob(folder), "*", COMMIT_MARKER)
    )
    # Hadoop returns the matches sorted by name.
    return (
        marker.getPath().getParent().getName()
        for marker in reversed(file_system.globStatus(pattern) or [])
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(
        "\\" + character if character in "\\*?[]{}" else character
        for character in str(path)
    )

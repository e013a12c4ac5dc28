"""Directory operations through the same Hadoop file systems that Spark reads and writes.

These run on the driver a few times per batch. Per-file work runs on the executors; see ``files``.
"""

import posixpath
import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the physical location of ``path``, resolving mount points known only to the session."""
    file_system, hadoop_path = _get_fs_and_path(spark, qualify_path(spark, path))
    if file_system.exists(hadoop_path):
        return file_system.resolvePath(hadoop_path).toString()
    return posixpath.join(
        resolve_path(spark, hadoop_path.getParent().toString()), hadoop_path.getName()
    )


def find_nearest_existing_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it exists, otherwise its nearest existing ancestor."""
    file_system, hadoop_path = _get_fs_and_path(spark, qualify_path(spark, path))
    while not file_system.exists(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified path, percent-encoded to match Spark's file metadata."""
    _, hadoop_path = _get_fs_and_path(spark, qualify_path(spark, path))
    return hadoop_path.toUri().toString()


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories; empty if ``path`` does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    entries = file_system.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def list_folder_numbers(spark: SparkSession, path: str, prefix: str = "") -> list[int]:
    """Return the sorted numbers of the subdirectories of ``path`` named ``<prefix><number>``."""
    pattern = re.compile(re.escape(prefix) + "([0-9]+)")
    matches = map(pattern.fullmatch, subfolders(spark, path))
    return sorted(int(match[1]) for match in matches if match)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``. Raise if ``target`` exists or the rename fails."""
    file_system, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def make_staging_path(parent_dir: str) -> str:
    """Return a unique hidden path in ``parent_dir``, which readers ignore."""
    return f"{parent_dir}/_staging-{uuid.uuid4().hex}"


def publish_atomically(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a hidden staging directory, then rename it to ``target``.

    Readers never see partial output. If ``target`` exists, an earlier attempt succeeded and
    nothing is written, which makes every step built on this function idempotent.
    """
    if exists(spark, target):
        return
    staging_path = make_staging_path(target.rpartition("/")[0])
    write(staging_path)
    move(spark, staging_path, target)

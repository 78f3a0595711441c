"""Hadoop FileSystem helpers and temporary work folders shared by executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from logscope.errors import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_own_work_folders: set[str] = set()
# Entries published by this process: folder -> entry name -> (file count, size in bytes).
_own_publications: dict[str, dict[str, tuple[int, int]]] = {}


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM: one Py4J call per entry takes seconds for a large listing.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names that Spark readers treat as data."""
    return [
        name for name in list_names(spark, folder) if name[0] not in "_." or "=" in name
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if it exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def publication(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging folder and move its data into the target folder on success.

    Replaces data previously published by this process. Other data is never deleted: if the
    target contains any, InputError is raised before anything is written.
    """
    fs, hadoop_path = _resolve_path(spark, folder)
    owned = _own_publications.setdefault(fs.makeQualified(hadoop_path).toString(), {})
    staging = f"_staging-{uuid.uuid4().hex}"

    def resolve_entry(name: str):
        return _resolve_path(spark, f"{folder}/{name}")[1]

    def get_entry_stats(name: str) -> tuple[int, int]:
        summary = fs.getContentSummary(resolve_entry(name))
        return summary.getFileCount(), summary.getLength()

    def validate_ownership() -> None:
        for name in list_names(spark, folder):
            is_internal = name.startswith((".", "_SUCCESS", "_staging-"))
            if not is_internal and (
                name not in owned or owned[name] != get_entry_stats(name)
            ):
                raise InputError(
                    f"{folder} holds {name}, which this run did not write and will not remove; "
                    "clear the folder or name a new one"
                )

    validate_ownership()
    try:
        yield f"{folder}/{staging}"
        validate_ownership()
        while owned:
            fs.delete(resolve_entry(owned.popitem()[0]), True)
        for name in list_visible_names(spark, f"{folder}/{staging}"):
            if not fs.rename(resolve_entry(f"{staging}/{name}"), resolve_entry(name)):
                raise OSError(f"could not move {name} into {folder}")
            owned[name] = get_entry_stats(name)
    finally:
        fs.delete(resolve_entry(staging), True)


def create_work_folder(
    spark: SparkSession, purpose: str, releasable: bool = True
) -> str:
    """Make an empty folder under spark.checkpoint.dir that lasts until the application exits."""
    folder = f"{_get_checkpoint_root(spark).rstrip('/')}/logscope-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if releasable:
        _own_work_folders.add(folder)
    return folder


def release_work_folder(spark: SparkSession, folder: str) -> None:
    """Delete a releasable work folder created by this process. Other paths are ignored."""
    if folder in _own_work_folders:
        _own_work_folders.discard(folder)
        fs, hadoop_path = _resolve_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def release_work_folders(spark: SparkSession) -> None:
    """Delete this process's releasable work folders to free space in a long-running session.

    Call only between jobs: DataFrames returned by earlier jobs may become unreadable.
    """
    for folder in list(_own_work_folders):
        release_work_folder(spark, folder)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] not in ("local", "local-cluster"):
        raise InputError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logscope-"))
    return sc.getCheckpointDir()

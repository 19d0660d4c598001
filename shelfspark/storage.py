"""File operations that Spark's readers and writers don't cover, for any Hadoop-compatible file system."""

from __future__ import annotations

import atexit
import hashlib
import shutil
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from shelfspark.errors import InputError

_RUN_FOLDER = f"shelfspark-{uuid.uuid4().hex}"
_MARKS_PER_PAGE = 1000


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the file and folder paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path)]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and host, so code outside the JVM resolves it the same way as Spark."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def fingerprint(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """Return a short hash that changes when the settings change or files at ``paths`` are added or replaced."""
    hash_inputs = list(settings)
    for path in paths:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        hash_inputs.append(path)
        if fs.exists(hadoop_path):
            summary = fs.getContentSummary(hadoop_path)
            modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
            hash_inputs += [summary.getFileCount(), summary.getLength(), modified_at]
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that all executors reach and that outlives them, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise InputError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="shelfspark-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint folder. It is deleted when the application exits."""
    run_folder = f"{get_checkpoint_folder(spark)}/{_RUN_FOLDER}"
    fs, hadoop_path = _get_filesystem_and_path(spark, run_folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{run_folder}/{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to ``create_scratch_folder`` for a trial run."""
    return output_dir or create_scratch_folder(spark)


class AtomicMarker:
    """A small, atomically updated value that a single writer uses to persist its progress.

    Each value is stored in the name of a new empty file, prefixed with a sequence number, so readers never see a
    partial write, even on object stores. Files are grouped in numbered subfolders to keep finding the latest fast.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def read(self) -> str | None:
        """Return the latest value, or None if nothing has been written."""
        name = self._newest()
        return name and name.partition("-")[2]

    def write(self, value: object) -> None:
        """Atomically replace the value."""
        previous = self._newest()
        sequence = int(previous.partition("-")[0]) + 1 if previous else 0
        fs, marker_path = _get_filesystem_and_path(
            self._spark,
            f"{self._folder}/{sequence // _MARKS_PER_PAGE:07d}/{sequence:010d}-{value}",
        )
        if not fs.createNewFile(marker_path):
            raise OSError(
                f"Could not record progress in {self._folder}; is another run writing there?"
            )

    def _newest(self) -> str | None:
        marker_paths = (
            path
            for subdir in self._newest_first(self._folder)
            for path in self._newest_first(subdir)
        )
        return next((path.rpartition("/")[2] for path in marker_paths), None)

    def _newest_first(self, folder: str) -> Iterator[str]:
        return reversed(glob_paths(self._spark, f"{folder}/[0-9]*"))

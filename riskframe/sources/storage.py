"""Shared cluster storage and basic file operations on any Hadoop-compatible file system."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors of {master} share"
        )
    temp_dir = tempfile.mkdtemp(prefix="riskframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory. The result has no lineage and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class FileSystemClient:
    """Wraps the Hadoop file system for `location` to list directories, get sizes and read or write small text files."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def create(self, path: str, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

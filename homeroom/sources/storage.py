"""Utilities for folders and tables on storage shared by all executors."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from homeroom.session import configured

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Daily rows compress to a few bytes each. A default-sized row group would hold tens of millions
# of them, and a row group cannot be split across tasks.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": 500_000}

# A task keeps one file open per output partition and buffers a row group for each in memory.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
PARTITION_OPTIONS = PARQUET_OPTIONS | {
    "parquet.block.size": 4 << 20,
    "compression": "zstd",
}

# Once a query's result is written, its shuffle files only waste executor disk space.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="homeroom-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, for use when the caller gives no output path."""
    path = _unused_path(spark, prefix)
    log.info("Writing %s to %s", prefix, path)
    return path


def _unused_path(spark: SparkSession, prefix: str) -> str:
    return f"{shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure the session has a checkpoint directory on shared storage."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


def write_new_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a Parquet table at a new ``path`` and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning, and has size statistics.
    """
    with configured(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchFolder:
    """Context manager for a shared temporary folder of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._path = _unused_path(spark, prefix)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a temporary table that is valid until the context exits."""
        return write_new_table(rows, f"{self._path}/{uuid.uuid4().hex}")


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``path`` holds anything but earlier output."""
    if not all(
        name.startswith("part-") for name in Folder(rows.sparkSession, path).names()
    ):
        raise FileExistsError(
            f"Not replacing {path}: its files are not an earlier output"
        )
    return rows.write.mode("overwrite")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back.

    Spark clears the target before running the query. If a table already exists, the rows are
    therefore staged first, so a failed query leaves that table intact.
    """
    spark = rows.sparkSession
    with ScratchFolder(spark, "replacement") as scratch:
        output_df = scratch.table(rows) if Folder(spark, path).names() else rows
        safe_overwrite_writer(output_df, path).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def replace_text(spark: SparkSession, text: str, path: str) -> None:
    """Write one line of text to ``path``, overwriting any earlier output."""
    safe_overwrite_writer(
        spark.createDataFrame(pa.table({"value": [text]})), path
    ).text(path)


def write_partitions(
    rows: DataFrame, path: str, partition_column: str, **options: str
) -> None:
    """Write ``rows`` as a Parquet table partitioned by ``partition_column``.

    Concurrent writers avoid Spark's default per-task sort on that column, which spills most rows.
    """
    with configured(rows.sparkSession, CONCURRENT_WRITER_SETTINGS):
        rows.write.save(
            path,
            "parquet",
            partitionBy=partition_column,
            **PARTITION_OPTIONS,
            **options,
        )


def replace_partitions(rows: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Spark stages the files and moves each complete partition into place after all tasks finish.
    """
    write_partitions(
        rows, path, partition_column, mode="overwrite", partitionOverwriteMode="dynamic"
    )


class Folder:
    """A folder on any Hadoop-compatible file system, for markers and other small files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
        folder = self._hadoop_path(self.path)
        if not self._files.exists(folder):
            return []
        names = (entry.getPath().getName() for entry in self._files.listStatus(folder))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size of the folder in bytes, including subfolders."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str = "") -> None:
        """Create a small text file atomically."""
        temp_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._hadoop_path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(temp_path, name)

    def move_in(self, source: str, name: str) -> None:
        """Move a file or folder into this folder as ``name``, which must not already exist."""
        target = self._hadoop_path(self.path, name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{name}")
        if not self._files.rename(self._hadoop_path(source), target):
            raise OSError(f"Could not move {source} to {self.path}/{name}")

"""File and directory operations on any file system that Spark can access.

PySpark has no API for these, so this is the only module that calls Hadoop's ``FileSystem``
through the Py4J gateway. It only deletes staging and working directories created in the same run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from tallywalk.workspace import recording_folders, unique_name

COPY_BUFFER_BYTES = 2**20


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI. A catalog would resolve a relative path against the database."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_file(spark: SparkSession, file: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, file)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system, failing if ``target`` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"Cannot move {source} to {target}, which exists.")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"The storage refused to move {source} to {target}.")


def concatenate_files(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate staging files, in order, into a new file in the same directory. The parts may be deleted.

    File systems with native concat support, such as HDFS, relink the blocks without copying data.
    On other file systems the bytes are streamed through a single buffer.
    """
    fs, target_path = _get_fs_and_path(spark, target)
    sources = [_get_fs_and_path(spark, part)[1] for part in parts]
    if fs.hasPathCapability(target_path, "fs.capability.paths.concat"):
        non_empty_sources = [
            source for source in sources if fs.getFileStatus(source).getLen()
        ]
        path_array = spark.sparkContext._gateway.new_array(
            _hadoop_class(spark, "fs.Path"), len(non_empty_sources)
        )
        path_array[:] = non_empty_sources
        write_file(spark, target)
        fs.concat(target_path, path_array)
        return
    with closing(fs.create(target_path, False)) as output_stream:
        for source in sources:
            with closing(fs.open(source)) as input_stream:
                _hadoop_class(spark, "io.IOUtils").copyBytes(
                    input_stream, output_stream, COPY_BUFFER_BYTES
                )


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging directory under ``parent`` that Spark's readers ignore, and delete it on exit.

    Tasks of a failed job that are still running may recreate the directory, but it is never read.
    """
    folder = f"{parent}/{unique_name('_staging')}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def expiring_work(spark: SparkSession) -> Iterator[None]:
    """Delete the working directories this thread creates inside the block on exit, even after a failure.

    Results may still read from those directories, so write them elsewhere before the block exits.
    Checkpoints are left to Spark's own cleaner.
    """
    with recording_folders() as folders:
        try:
            yield
        finally:
            for folder in folders:
                fs, hadoop_path = _get_fs_and_path(spark, folder)
                fs.delete(hadoop_path, True)

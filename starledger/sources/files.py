"""Helpers for folders and small JSON records on any Hadoop-compatible file system."""

import json
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.schemas import Schema, to_ddl
from starledger.session import create_local_df

_BINARY_FILE = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so the catalog and writers resolve the same location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_files(
    spark: SparkSession, path: str, partitions: Schema | None = None
) -> DataFrame:
    """List data files with their size, modification time and partition values, without opening them."""
    schema = to_ddl({**_BINARY_FILE, **(partitions or {})})
    # The binaryFile source rejects partition columns when there are no files to discover them from.
    if partitions and list_files(spark, path).isEmpty():
        return create_local_df(spark, [], schema).drop("content")
    return spark.read.format("binaryFile").schema(schema).load(path).drop("content")


def fingerprint(spark: SparkSession, path: str) -> int | None:
    """Hash the file metadata under a path to detect added, replaced or removed data files."""
    return list_files(spark, path).agg(F.bit_xor(F.xxhash64("*"))).first()[0]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents, if missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing file at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Replace the JSON record at the path. After a crash mid-write, the previous version stays current.

    Numbered versions alternate between two files, so the latest complete one is never overwritten.
    """
    next_version = _read_latest_version(spark, path)["number"] + 1
    write_bytes(
        spark,
        f"{path}.{next_version % 2}",
        json.dumps({"number": next_version, "record": record}).encode(),
    )


def read_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the latest complete JSON record at the path, or an empty dict if there is none."""
    return _read_latest_version(spark, path)["record"]


def _read_latest_version(spark: SparkSession, path: str) -> dict[str, Any]:
    # Treat an unversioned file as the oldest version.
    unversioned = {"number": -1, "record": _read_json(spark, path)}
    versions = filter(
        None, (_read_json(spark, f"{path}.{suffix}") for suffix in range(2))
    )
    return max([unversioned, *versions], key=lambda version: version["number"])


def _read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Parse a JSON file, returning an empty dict if it is missing or corrupt (e.g. truncated by a crash)."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return {}
    finally:
        stream.close()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a path's immediate subfolders, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path, or 0 if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def publish_files(spark: SparkSession, staging: str, target: str) -> None:
    """Move data files from a staging folder to the target, preserving their relative paths.

    Spark generates unique file names, so nothing is overwritten. Retrying after a crash moves
    the remaining files.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, staging)
    make_folder(spark, target)
    for entry in fs.listStatus(hadoop_path):
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if entry.isDirectory():
            publish_files(spark, f"{staging}/{name}", f"{target}/{name}")
        elif not fs.rename(
            entry.getPath(), _get_filesystem_and_path(spark, f"{target}/{name}")[1]
        ):
            raise OSError(f"could not move {name} to {target}")


class ManagedFolder:
    """A uniquely named folder created by this run. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)

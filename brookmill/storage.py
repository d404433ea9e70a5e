"""Helpers for marker files, schema files and working directories on any file system that Spark supports."""

from __future__ import annotations

import contextlib
import functools
import json
import os
import uuid
from collections.abc import Sequence
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or directory on a Hadoop-compatible file system. Use it for metadata, never for table data."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def absolute_path(self) -> str:
        """The path part of the location's URI, percent-encoded as in Spark's ``_metadata.file_path``."""
        return self._fs.makeQualified(self._hadoop_path).toUri().getRawPath()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def modified_millis(self) -> int:
        return self._fs.getFileStatus(self._hadoop_path).getModificationTime()

    def is_complete(self) -> bool:
        """Return whether a Spark write to this directory has committed."""
        return (self / SUCCESS_MARKER).exists()

    def is_stream_output(self) -> bool:
        """Return whether a streaming file sink writes here. If so, readers only see files in its metadata log."""
        return (self / "_spark_metadata").exists()

    def child_names(self) -> list[str]:
        statuses = self._fs.listStatus(self._hadoop_path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def children(self) -> list[Location]:
        return [self / name for name in self.child_names()]

    def require_replaceable(self, partition_by: Sequence[str] = ()) -> None:
        """Raise if the directory contains anything other than previous output with the same layout.

        This guards against overwriting unrelated data when a path is mistyped.
        """
        allowed_prefixes = (
            "_",
            ".",
            f"{partition_by[0]}=" if partition_by else "part-",
        )
        unexpected = [
            name for name in self.child_names() if not name.startswith(allowed_prefixes)
        ]
        if unexpected:
            raise FileExistsError(
                f"{self.path} is not replaced because it holds other things, such as {unexpected[0]}"
            )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def rename(self, target: Location) -> None:
        self._fs.mkdirs(target._hadoop_path.getParent())
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def move_files_into(self, target: Location, depth: int) -> None:
        """Move data files nested ``depth`` partition levels deep to the same relative paths under ``target``."""
        for child in self.children():
            if depth and "=" in child.name:
                child.move_files_into(target / child.name, depth - 1)
            elif not depth and child.name.startswith("part-"):
                child.rename(target / child.name)

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> object | None:
        """Return the value last written by :meth:`write_json`, or None.

        Some file systems delete the destination before renaming. After a crash between those steps, the value is
        recovered from the temporary ``.draft`` file.
        """
        if self.exists():
            return json.loads(self.read_bytes())
        temp_file = Location(self._spark, f"{self.path}.draft")
        with contextlib.suppress(json.JSONDecodeError):
            return json.loads(temp_file.read_bytes()) if temp_file.exists() else None
        return None

    def write_json(self, value: object) -> None:
        """Write JSON to a temporary file and rename it, as Spark does for checkpoints, to avoid partial writes."""
        temp_file = Location(self._spark, f"{self.path}.draft")
        temp_file.write_bytes(json.dumps(value).encode())
        gateway = self._spark.sparkContext._gateway
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        overwrite = gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(temp_file._hadoop_path, self._hadoop_path, overwrite)


class WorkFolder(Location):
    """A new, uniquely named directory under ``parent``. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}.{uuid.uuid4().hex}")

    def remove(self, first: str = SUCCESS_MARKER) -> None:
        """Delete the commit marker ``first``, then the directory, so that partial data never appears committed."""
        self._fs.delete((self / first)._hadoop_path, False)
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._fs.deleteOnExit(self._hadoop_path)


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir`` or, where that is unset, one in the warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/brookmill-stages"
    )


def scratch_folder(spark: SparkSession, prefix: str) -> WorkFolder:
    """Return a new scratch directory under the shared root. It is deleted on application exit, if not earlier."""
    return WorkFolder(spark, _application_folder(shared_root(spark)), prefix)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new :func:`scratch_folder`."""
    return scratch_folder(spark, prefix).path


@functools.cache
def _application_folder(root: str) -> str:
    app_dir = WorkFolder(SparkSession.active(), root, "brookmill")
    app_dir.remove_at_exit()
    return app_dir.path


def read_definition(
    spark: SparkSession, file: str | Traversable, file_kind: str
) -> bytes:
    """Read a schema or descriptor file, given as a path or as a package resource."""
    source = Location(spark, file) if isinstance(file, str) else file
    if not source.is_file():
        raise FileNotFoundError(f"{file_kind} file not found: {file}")
    return source.read_bytes()

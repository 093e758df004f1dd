"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from itertools import accumulate
from typing import Any

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from labelmend.core.frames import create_small_df

_COPY_BUFFER_BYTES = 1 << 20


def glob_escape(text: str) -> str:
    """Escape glob metacharacters so the text matches literally in a Hadoop path pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


class Folder:
    """A folder on any Hadoop file system. Names are relative paths and may contain slashes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_class(self.path).getFileSystem(self._conf)
        fs_uri = self._fs.getUri()
        self._is_local = fs_uri.getScheme() == "file"
        if self._is_local:
            # RawLocalFileSystem writes no checksum sidecar files, which a rename could leave stale.
            self._fs = self._java("org.apache.hadoop.fs.RawLocalFileSystem")()
            self._fs.initialize(fs_uri, self._conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._at("")).toUri().getPath()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted entry names in this folder or a subfolder; empty if it does not exist."""
        if not self.exists(subfolder):
            return []
        statuses = self._fs.listStatus(self._at(subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file directly in this folder, including hidden files."""
        files = (
            status for status in self._fs.listStatus(self._at("")) if status.isFile()
        )
        return {status.getPath().getName(): status.getLen() for status in files}

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the recursive size of a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_bytes(self, name: str) -> bytes:
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes())

    def create(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._fs.create(self._at(name), False)) as stream:
            stream.write(content)

    def read_json(self, name: str, default: Any = None) -> Any:
        return json.loads(self.read_bytes(name)) if self.exists(name) else default

    def write_json(self, name: str, value: Any) -> None:
        """Atomically create or replace a JSON file, so readers never see a partial write."""
        parent, slash, _ = name.rpartition("/")
        temp_name = f"{parent}{slash}.draft-{uuid.uuid4().hex}"
        self.create(temp_name, json.dumps(value).encode())
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Atomically rename a completed file to its final name, overwriting any existing file."""
        if self._fs.isDirectory(self._at(name)):
            raise IsADirectoryError(self / name)
        if self._is_local:
            if not self._fs.rename(self._at(temp_name), self._at(name)):
                raise OSError(f"Could not rename {self / temp_name} to {self / name}")
            return
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        file_context_class = self._java("org.apache.hadoop.fs.FileContext")
        file_context_class.getFileContext(self._fs.getUri(), self._conf).rename(
            self._at(temp_name),
            self._at(name),
            self._array(rename_enum, [rename_enum.OVERWRITE]),
        )

    def concatenate(self, parts_by_file: Mapping[str, Sequence[str]]) -> None:
        """Create each output file by concatenating its parts in order.

        On a mounted file system, executors copy the parts to their offsets in parallel. Other
        file systems use native concat if they support it and fall back to a sequential copy.
        """
        if self._is_local:
            self._copy_in_parallel(parts_by_file)
        else:
            for name, parts in parts_by_file.items():
                self._join(parts, name)

    def _copy_in_parallel(self, parts_by_file: Mapping[str, Sequence[str]]) -> None:
        root, tasks = self.absolute_path(), []
        for name, parts in parts_by_file.items():
            self.create(name, b"")
            offsets = accumulate(map(self.size, parts), initial=0)
            tasks += [
                (f"{root}/{part}", f"{root}/{name}", pos)
                for part, pos in zip(parts, offsets)
            ]
        tasks_df = create_small_df(
            self.spark, tasks, "part string, whole string, offset bigint"
        )
        tasks_df.mapInArrow(_copy_parts, "copied bigint").count()

    def _join(self, parts: Sequence[str], name: str) -> None:
        target = self._at(name)
        sources = [
            path
            for path in map(self._at, parts)
            if self._fs.getFileStatus(path).getLen()
        ]
        if sources and self._fs.hasPathCapability(target, "fs.capability.paths.concat"):
            self.create(name, b"")
            self._fs.concat(target, self._array(self._path_class, sources))
            return
        copy_bytes = self._java("org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._fs.create(target, False)) as output:
            for source in sources:
                with closing(self._fs.open(source)) as stream:
                    copy_bytes(stream, output, _COPY_BUFFER_BYTES, False)

    def is_mounted(self) -> bool:
        """Return whether executors can open this folder's files as local paths."""
        return self._is_local

    def extract(
        self, name: str, ranges_by_file: Mapping[str, Sequence[range]], target: Folder
    ) -> None:
        """Copy byte ranges of ``name`` into new files in ``target``, in parallel.

        Both folders must be mounted.
        """
        source = f"{self.absolute_path()}/{name}"
        root = target.absolute_path()
        tasks = []
        for output_name, spans in ranges_by_file.items():
            target.create(output_name, b"")
            tasks.append(
                (
                    source,
                    f"{root}/{output_name}",
                    [[span.start, span.stop] for span in spans],
                )
            )
        schema = "whole string, piece string, spans array<array<bigint>>"
        create_small_df(self.spark, tasks, schema).mapInArrow(
            _copy_spans, "copied bigint"
        ).count()

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging subfolder, yield its name and delete it on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        try:
            yield name
        finally:
            self._fs.delete(self._at(name), True)

    def staging_until_exit(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        # deleteOnExit runs on close, and only the cached FileSystem instance is closed at exit.
        self._at(name).getFileSystem(self._conf).deleteOnExit(self._at(name))
        return name

    def _at(self, name: str) -> JavaObject:
        return self._path_class(self / name)

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark.sparkContext._jvm, class_name)

    def _array(self, element_class: Any, values: Sequence[JavaObject]) -> JavaObject:
        array = self.spark.sparkContext._gateway.new_array(element_class, len(values))
        array[:] = values
        return array


def _copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each part to its offset in the output file. Idempotent, so task retries are safe."""
    for batch in batches:
        for task in batch.to_pylist():
            with open(task["part"], "rb") as source, open(
                task["whole"], "r+b"
            ) as target:
                target.seek(task["offset"])
                shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)
        yield pa.record_batch({"copied": [len(batch)]})


def _copy_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for task in batch.to_pylist():
            with open(task["whole"], "rb") as source, open(
                task["piece"], "r+b"
            ) as target:
                for start, stop in task["spans"]:
                    source.seek(start)
                    for offset in range(start, stop, _COPY_BUFFER_BYTES):
                        target.write(
                            source.read(min(_COPY_BUFFER_BYTES, stop - offset))
                        )
                    if source.tell() != stop:
                        raise EOFError(f"{task['whole']} ends before byte {stop}")
        yield pa.record_batch({"copied": [len(batch)]})

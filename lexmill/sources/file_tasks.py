"""Executor-side file operations using Arrow filesystems.

Spark's built-in data sources cannot set output file names, and they skip hidden and empty files.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession

from lexmill import storage

ENTRY_SCHEMA = pa.schema(
    [("prefix", pa.string()), ("name", pa.string()), ("size_bytes", pa.int64())]
)

_IN_PROGRESS_MARKER = ".lexmill-unfinished"
_ENTRIES_PER_BATCH = 10_000
# Map Hadoop connector URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass
class FileTree:
    """Access files under a root directory by relative path."""

    system_uri: str
    folder: str

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, path = self._resolve(name)
        return filesystem.open_input_file(path)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream, committing the file only if the block exits without an error."""
        filesystem = self._system_and_root[0]
        with self._draft(name) as temp_path, filesystem.open_output_stream(
            temp_path, None
        ) as stream:
            yield stream

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write `content` to one file per consecutive `name` group and yield the other columns."""
        for _, chunks in groupby(_group_consecutive_by_name(batches), itemgetter(0)):
            name, metadata, content = next(chunks)
            with self.create(name) as stream:
                stream.write(content)
                stream.writelines(chunk for _, _, chunk in chunks)
            yield metadata

    def copy(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copy each `source` to `name` with the filesystem's native copy and yield the names."""
        for batch in batches:
            for row in batch.to_pylist():
                filesystem, source_path = self._resolve(row["source"])
                with self._draft(row["name"]) as temp_path:
                    filesystem.copy_file(source_path, temp_path)
            yield batch.select(["name"])

    def expand(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """List entries matching `prefix` in each directory `name`; subdirectory sizes are null."""
        directories = (
            directory for batch in batches for directory in batch.to_pylist()
        )
        entries = (
            entry
            for d in directories
            for entry in self._entries(d["name"], d["prefix"])
        )
        for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(entry_batch, ENTRY_SCHEMA)

    @cached_property
    def _system_and_root(self) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = self.system_uri.partition(":")
        filesystem, base_path = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
        )
        return filesystem, base_path.rstrip("/") + self.folder

    def _resolve(self, name: str) -> tuple[fs.FileSystem, str]:
        if name.startswith("/") or ".." in name.split("/"):
            raise ValueError(f"{name!r} does not lie below {self.folder}")
        filesystem, root = self._system_and_root
        return filesystem, posixpath.join(root, name)

    def _entries(self, directory: str, prefix: str) -> Iterator[dict]:
        filesystem, path = self._resolve(directory)
        if filesystem.get_file_info(path).type != fs.FileType.Directory:
            return
        file_infos = filesystem.get_file_info(fs.FileSelector(path))
        checksum_names = {f".{info.base_name}.crc" for info in file_infos}
        for info in file_infos:
            if info.base_name in checksum_names or info.base_name.endswith(
                _IN_PROGRESS_MARKER
            ):
                continue
            name = directory + info.base_name + ("" if info.is_file else "/")
            if name.startswith(prefix):
                size = info.size if info.is_file else None
                yield {"prefix": prefix, "name": name, "size_bytes": size}

    @contextmanager
    def _draft(self, name: str) -> Iterator[str]:
        # Rename a temp file on success so failed or retried tasks never expose a partial file.
        filesystem, path = self._resolve(name)
        parent_dir = posixpath.dirname(path)
        temp_path = posixpath.join(
            parent_dir, f".{uuid.uuid4().hex}{_IN_PROGRESS_MARKER}"
        )
        filesystem.create_dir(parent_dir)
        yield temp_path
        filesystem.move(temp_path, path)


def get_file_tree(spark: SparkSession, root: str) -> FileTree:
    """Resolve `root` against the session and return a `FileTree` that executors can use."""
    return FileTree(
        *storage.split_filesystem_uri(spark, storage.resolve_path(spark, root))
    )


def _group_consecutive_by_name(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch, pa.Buffer]]:
    """Yield (name, metadata, concatenated content) per consecutive `name` group in each batch."""
    for batch in batches:
        name_runs = pc.run_end_encode(batch["name"])
        offsets = [0, *name_runs.run_ends.to_pylist()]
        grouped_content = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), batch["content"]
        )
        joined_content = pc.binary_join(
            grouped_content, pa.scalar("", batch["content"].type)
        )
        metadata = batch.drop_columns("content")
        for name, offset, content in zip(
            name_runs.values.to_pylist(), offsets, joined_content
        ):
            yield name, metadata.slice(offset, 1), content.as_buffer()

"""Task-side file writes and byte-range reads on any filesystem supported by PyArrow."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

from pyarrow import fs
from pyspark.sql import SparkSession

from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_GZIP_FORMAT = 31


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a fully qualified URI, so tasks use the same location as Spark's readers and writers."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )
    return re.sub(r"^s3[an]:", "s3:", uri)


class GzipMemberWriter:
    """Writer for independently readable gzip members that rolls over to a new file at about ``max_file_bytes``.

    File names are unique, so two attempts of the same task never write to the same file. Readers only use the
    locations reported by successful tasks, so they never see files left by failed attempts.
    """

    def __init__(
        self, folder: str, suffix: str, max_file_bytes: float, level: int
    ) -> None:
        self.filesystem, self.folder = fs.FileSystem.from_uri(folder)
        self.suffix = suffix
        self.max_file_bytes = max_file_bytes
        self.level = level
        self.stream, self.name, self.size = None, "", 0

    def __enter__(self) -> GzipMemberWriter:
        return self

    def __exit__(self, *_: object) -> None:
        self._close_file()

    def append(self, content: bytes) -> tuple[str, int, int]:
        """Write ``content`` as a gzip member and return its file name, offset and compressed length."""
        if self.stream is None or self.size >= self.max_file_bytes:
            self._close_file()
            self.name, self.size = uuid.uuid4().hex + self.suffix, 0
            self.filesystem.create_dir(self.folder)
            self.stream = self.filesystem.open_output_stream(
                f"{self.folder}/{self.name}", None, buffer_size=1 << 20
            )
        length = self.stream.write(zlib.compress(content, self.level, _GZIP_FORMAT))
        self.size += length
        return self.name, self.size - length, length

    def _close_file(self) -> None:
        if self.stream is not None:
            self.stream.close()


def read_members(
    folder: str, places: Iterable[tuple[str, int, int]]
) -> Iterator[bytes]:
    """Yield the decompressed member at each (file name, offset, length). Consecutive reads of a file share a handle."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    file, current_file_name = None, None
    try:
        for file_name, offset, length in places:
            if file_name != current_file_name:
                if file is not None:
                    file.close()
                file, current_file_name = (
                    filesystem.open_input_file(f"{path}/{file_name}"),
                    file_name,
                )
            yield zlib.decompress(file.read_at(length, offset), _GZIP_FORMAT)
    finally:
        if file is not None:
            file.close()

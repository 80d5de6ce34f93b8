"""Write multi-member gzip files to shared storage and read them by byte range within tasks.

A folder is any path or URI supported by Arrow's filesystems, such as HDFS or S3.
"""

import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyarrow.fs import FileSystem

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3


class GzipMemberWriter:
    """Appends gzip members to the file identified by ``name``."""

    def __init__(self, name: str, stream: pa.NativeFile) -> None:
        self.name = name
        self._stream = stream
        self._size = 0

    def add(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` as an independent gzip member and return its offset and length."""
        length = self._stream.write(
            zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        )
        self._size += length
        return self._size - length, length


class GzipMemberStore:
    """A folder of multi-member gzip files.

    Recently read files stay open in an LRU cache for the lifetime of the store.
    """

    def __init__(self, folder: str) -> None:
        self._system, self._root = FileSystem.from_uri(folder)
        self._open = lru_cache(maxsize=64)(self._system.open_input_file)

    @contextmanager
    def create(self, subfolder: str, suffix: str) -> Iterator[GzipMemberWriter]:
        """Yield a writer for a uniquely named file, so that task attempts never collide."""
        name = f"{subfolder}/{uuid.uuid4().hex}{suffix}"
        self._system.create_dir(f"{self._root}/{subfolder}")
        path = f"{self._root}/{name}"
        with self._system.open_output_stream(path, None, buffer_size=1 << 20) as stream:
            yield GzipMemberWriter(name, stream)

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Fetch one gzip member with a single range read and return its decompressed content."""
        return zlib.decompress(
            self._open(f"{self._root}/{name}").read_at(length, offset), _GZIP_WBITS
        )

"""Helpers for direct file I/O from tasks, on storage shared by all executors."""

import os
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a mounted path or URI to a filesystem and the path within it."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            parsed.path if parsed.scheme else path
        )
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class IntegerFile:
    """Random-access reader for a flat binary file of integers that loads only requested slices."""

    def __init__(self, path: str, dtype: str):
        self._system, self._path = resolve_filesystem(path)
        if isinstance(self._system, fs.LocalFileSystem):
            self._system = fs.LocalFileSystem(use_mmap=True)
        self._dtype = np.dtype(dtype)

    def __len__(self) -> int:
        with self._system.open_input_file(self._path) as file:
            return file.size() // self._dtype.itemsize

    def read(self, start: int, end: int) -> np.ndarray:
        """Read elements ``[start, end)``, clamped to the file size; local files are memory-mapped."""
        with self._system.open_input_file(self._path) as file:
            start_byte, end_byte = (
                min(index * self._dtype.itemsize, file.size()) for index in (start, end)
            )
            file.seek(start_byte)
            return np.frombuffer(file.read_buffer(end_byte - start_byte), self._dtype)

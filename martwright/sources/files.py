"""Basic file operations for any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API for the file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(self._settings)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries; empty if the directory is missing."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, path: str) -> int:
        """Return a file's size in bytes."""
        return self._system.getFileStatus(self._path(path)).getLen()

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small file."""
        with closing(self._system.create(self._path(path), True)) as stream:
            stream.write(bytearray(text.encode()))

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(f"Another writer created {path} first.")

    def put_in_place(self, staged_path: str, target_path: str) -> None:
        """Atomically rename a staged file to ``target_path``, overwriting any existing file."""
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        rename_options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(self._path(staged_path), self._path(target_path), rename_options)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a hidden temporary directory in ``parent``. The library deletes nothing else."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(staging_dir))
        try:
            yield staging_dir
        finally:
            self._system.delete(self._path(staging_dir), True)

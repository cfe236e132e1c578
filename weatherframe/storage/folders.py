"""Directory listing and small metadata file I/O through the Hadoop FileSystem API."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._root).isFile()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the URI scheme is not ``file``."""
        uri = self._fs.makeQualified(self._root).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """List non-hidden direct children by name; empty if the directory does not exist."""
        statuses = self._fs.listStatus(self._root) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._fs.getContentSummary(self._root).getLength()

    def stamp(self) -> str:
        """Return a fingerprint of the file's modification time and size, for change detection."""
        status = self._fs.getFileStatus(self._root)
        return f"{status.getModificationTime()}-{status.getLen()}"

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a new text file."""
        temp_name = f"_{uuid.uuid4().hex}"
        with closing(self._fs.create(self._child(temp_name), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.publish(temp_name, name)

    def create_parquet(self, name: str, df: DataFrame) -> None:
        """Atomically write a DataFrame to a new Parquet directory."""
        temp_name = f"_{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{temp_name}")
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a temporary file or directory to its final name, which must not already exist."""
        if self.has(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job.")

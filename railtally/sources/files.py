"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


@dataclass(frozen=True)
class Location:
    """A path on a local disk, HDFS or an object store. ``location / "name"`` is a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the file size in bytes."""
        fs, path = self.resolve()
        return fs.getFileStatus(path).getLen()

    def is_same(self, other: "Location") -> bool:
        """Return whether both locations resolve to the same fully qualified path."""
        (fs, path), (other_fs, other_path) = self.resolve(), other.resolve()
        return fs.makeQualified(path).equals(other_fs.makeQualified(other_path))

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def any_data_file(self) -> "Location | None":
        """Return one file that Spark would read, if any, without listing the whole directory."""
        fs, path = self.resolve()
        entries = fs.listStatusIterator(path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return self / name
        return None

    def read_text(self) -> str:
        """Return the file's contents, or an empty string if it doesn't exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return ""
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        fs, path = self.resolve()
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, _HADOOP_PATH_CLASS)(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

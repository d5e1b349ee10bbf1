"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder path, resolved the same way as in Spark's readers and writers."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the file or folder exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def qualified(self) -> str:
        """Return the path with its scheme and authority, for use outside the JVM."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. It must not already exist."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid4().hex}.unfinished")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise FileExistsError(self.path)

    def create_folder(self) -> None:
        """Create this folder if it does not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder. The target must not exist."""
        fs, path = self._resolve()
        destination = target._resolve()[1]
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return the location of a uniquely named subfolder."""
        return OwnFolder(self.spark, (self / f"{prefix}-{uuid4().hex}").path)

    def _resolve(self):
        path_class, hadoop_conf = _get_hadoop_handles(self.spark)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path


class OwnFolder(Location):
    """A folder owned by this run, from :meth:`Location.new_folder`. Only these can be deleted."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, path = self._resolve()
        fs.delete(path, True)


@lru_cache(maxsize=16)
def _get_hadoop_handles(spark: SparkSession) -> tuple:
    """Return the Hadoop ``Path`` class and configuration, cached because JVM lookups are slow."""
    return (
        spark._jvm.org.apache.hadoop.fs.Path,
        spark._jsparkSession.sessionState().newHadoopConf(),
    )

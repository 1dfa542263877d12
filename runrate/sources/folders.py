"""File access through the Hadoop FileSystem API, supporting any location Spark can read."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}"

    def uri(self) -> str:
        """Return the directory's fully qualified URI, as Spark would resolve it."""
        return (
            self._files.makeQualified(self._hadoop_path(self.location))
            .toUri()
            .toASCIIString()
        )

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._resolve(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted base names of entries matching a glob pattern."""
        statuses = self._files.globStatus(self._resolve(pattern)) or ()
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._resolve(f"{name}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._resolve(name)):
            raise OSError(f"could not create {self.path(name)}")

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))

"""Read and write small control files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Storage:
    """Wraps the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names of a small folder, or an empty list if it is missing."""
        statuses = (
            self._files.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a text file. Raises `FileExistsError` rather than overwriting."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def create_temporary(self, folder: str) -> None:
        """Create a folder that is deleted on application exit. It must not already exist."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._files.mkdirs(self._path(folder))
        self._files.deleteOnExit(self._path(folder))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path so that Spark and tasks using Arrow resolve it to the same location.

    For paths without a scheme, Spark uses the default file system while Arrow uses the local one.
    """
    uri = Storage(spark, path).absolute(path)
    return uri if path.startswith("file:") else uri.removeprefix("file:")

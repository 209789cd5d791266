"""Read and write small files, such as metadata and commit markers, on any file system that Spark supports."""

from pyspark.sql import SparkSession


class FileStore:
    """Wrapper around the Hadoop ``FileSystem`` for a directory. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        statuses = self._system.globStatus(self._path(pattern))
        return sorted(status.getPath().toString() for status in statuses or ())

    def create(self, path: str, content: str | bytes = "") -> None:
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def rename(self, path: str, target: str) -> None:
        """Rename a directory. Raise ``OSError`` if ``target`` already exists or the rename fails."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(path), self._path(target)
        ):
            raise OSError(f"{path} could not be renamed to {target}")

    def read(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

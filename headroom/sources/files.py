"""File operations used by jobs, built on the Hadoop FileSystem API."""

import re
import uuid

from pyspark.sql import SparkSession

# Placeholder Spark uses in a partition directory name when the value is null or an empty string.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def escape_glob(text: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", text)


class Folder:
    """A directory on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_class(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(
                self._path_class(f"{escape_glob(self.path)}/{pattern}")
            )
            or ()
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching `pattern`; empty if the directory is missing."""
        paths = (status.getPath().toString() for status in self._matches(pattern))
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def last(self, pattern: str) -> str | None:
        """Return the last file name matching `pattern`, without fetching the rest from the JVM."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def rename(self, name: str, new_name: str) -> None:
        """Rename a path, raising `FileExistsError` rather than overwriting the destination."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._at(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

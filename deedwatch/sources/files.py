"""File utilities for any file system available through the cluster's Hadoop configuration."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Hadoop FileSystem wrapper for listing directories and reading and writing small files. Never overwrites."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return the base name of every path that matches a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return [
            status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
        ]

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to `target`, which must not already exist."""
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise (
                FileExistsError(target)
                if fs.exists(hadoop_path)
                else OSError(f"Could not move {source} to {target}")
            )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically write `text` to `path`; raise FileExistsError if it already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        self.write_bytes(temp_path, text.encode())
        self.move(temp_path, path)

    def remove_folder(self, path: str) -> None:
        """Recursively delete a directory created by the caller."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

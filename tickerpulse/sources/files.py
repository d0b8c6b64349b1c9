"""File operations using the Hadoop FileSystem API, so any path that Spark can read is supported."""

import json

from pyspark.sql import SparkSession


class Location:
    """A file or folder on one of the cluster's file systems. `str()` returns its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    def qualified(self) -> "Location":
        """Return this location as a fully qualified path, including its scheme."""
        return Location(self._spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def ensure_folder(self) -> "Location":
        """Create this folder if the path does not exist."""
        if not self.exists():
            self._fs.mkdirs(self._path)
        return self

    def touch(self) -> None:
        """Create an empty file and its parent folders if the file does not exist."""
        self._fs.createNewFile(self._path)

    def write_json(self, value: object) -> None:
        """Write `value` to a small JSON file. Fail if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self) -> object:
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list["Location"]:
        """Return the locations under this folder that match a glob pattern, sorted by path."""
        statuses = self._fs.globStatus((self / pattern)._path) or []
        return [
            Location(self._spark, path)
            for path in sorted(status.getPath().toString() for status in statuses)
        ]

    def move_to(self, target: "Location") -> None:
        """Move this file or folder with a single rename. `target` must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def remove(self) -> None:
        """Recursively delete this folder. Use only for temporary folders that the caller has just created."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path)

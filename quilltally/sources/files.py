"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterable
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

_VERSIONS_FOLDER = "_versions"


class FileSystemClient:
    """Client for the file system containing ``folder``. It only modifies paths that it created."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_names: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, so that equivalent paths compare equal."""
        return self._system.makeQualified(self._path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, in ascending order."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def last_matching(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[-1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Fails if the file already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def publish_version(self, folder: str, version: str) -> None:
        """Mark the subfolder ``version`` as current by writing the next numbered pointer file."""
        latest_pointer = self.last_matching(f"{folder}/{_VERSIONS_FOLDER}/*.txt")
        sequence_number = (
            1 if latest_pointer is None else int(PurePosixPath(latest_pointer).stem) + 1
        )
        self.create_text(
            f"{folder}/{_VERSIONS_FOLDER}/{sequence_number:06d}.txt", version
        )

    def published_version(self, folder: str) -> str | None:
        """Return the path of the current version, or None if none has been published."""
        latest_pointer = self.last_matching(f"{folder}/{_VERSIONS_FOLDER}/*.txt")
        return latest_pointer and f"{folder}/{self.read_text(latest_pointer)}"

    def new_name(self, prefix: str = "") -> str:
        """Generate a random folder name and register it so this client can delete it later."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own_names.add(name)
        return name

    def discard_own(self, folders: Iterable[str]) -> list[str]:
        """Delete the ``folders`` whose names this client generated, and return the rest."""
        unowned_folders = []
        for folder in folders:
            if PurePosixPath(folder).name in self._own_names:
                self._system.delete(self._path(folder), True)
            else:
                unowned_folders.append(folder)
        return unowned_folders

    def create_temporary_folder(self, parent: str) -> str:
        """Create a randomly named folder that is deleted when the application exits."""
        folder = f"{parent}/{self.new_name()}"
        self._system.mkdirs(self._path(folder))
        self._system.deleteOnExit(self._path(folder))
        return folder

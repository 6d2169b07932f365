"""Lightweight file operations using the session's Hadoop FileSystem API."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a shared file system, for manifests and file listing. Spark handles data I/O."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(location)
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._system.makeQualified(path).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._system.exists(self._path(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths in this folder that match a glob pattern."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def reveal(self, name: str) -> None:
        """Rename the subfolder ``_name``, which Spark's readers skip, to ``name``."""
        if not self._system.rename(self._path(f"_{name}"), self._path(name)):
            raise OSError(f"Could not rename {self.location}/_{name}")

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Replace the suffix of matching files, for extensions that Spark does not write."""
        for location in self.find(f"*{old_suffix}"):
            target_path = self._path_class(
                location.removesuffix(old_suffix) + new_suffix
            )
            if not self._system.rename(self._path_class(location), target_path):
                raise OSError(f"Could not rename {location}")

    def create_once(self, name: str, file_name: str, text: str) -> bool:
        """Create the subfolder ``name`` with one file in it, unless another writer already has.

        The subfolder is staged under a temporary name and renamed into place. Renaming onto a
        non-empty folder does not overwrite its contents, so reading the file back shows whether
        this writer won the race. ``text`` must therefore be unique per writer.
        """
        temp_dir = f"{name}.pending-{uuid4().hex}"
        stream = self._system.create(self._path(f"{temp_dir}/{file_name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._system.rename(self._path(temp_dir), self._path(name))
        return self.read_text(f"{name}/{file_name}") == text

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self._system.delete(self._path(""), True)

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")


def list_landed_files(
    spark: SparkSession, location: str, pattern: str = "*"
) -> list[str]:
    """List the files visible to Spark's readers, or return an empty list for a missing folder."""
    if not Folder(spark, location).exists(""):
        return []
    df = spark.read.text(location, recursiveFileLookup=True, pathGlobFilter=pattern)
    return sorted(map(unquote, df.inputFiles()))

"""Path operations on any file system the session can access: HDFS, object stores or local disk."""

from urllib.parse import unquote

from pyspark.sql import SparkSession

# Directories created by this run. Only these are ever deleted.
_OWNED_FOLDERS: set[str] = set()


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "Location":
        """Build a location from a percent-encoded URI, as returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def holds(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, which must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> None:
        """Rename this location to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")
        if self.uri in _OWNED_FOLDERS:
            _OWNED_FOLDERS.remove(self.uri)
            _OWNED_FOLDERS.add(target.uri)

    def create(self) -> None:
        """Create this directory, which must not already exist."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.uri} as a new folder")
        _OWNED_FOLDERS.add(self.uri)

    def create_temporary(self) -> None:
        """Create this directory, which must not already exist, and mark it for deletion on exit."""
        self.create()
        self._files.deleteOnExit(self._path)

    def remove_if_own(self) -> bool:
        """Delete this directory and return True if this run created it; otherwise return False."""
        if self.uri not in _OWNED_FOLDERS:
            return False
        _OWNED_FOLDERS.remove(self.uri)
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
        return True

"""File system operations that Spark's readers and writers do not provide.

They use Hadoop's ``FileSystem`` API, so they support any path that the session can read.
"""

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves to the same location on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted non-hidden entry names, or ``[]`` if it does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to make one Py4J call instead of several per entry.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        names = (
            f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:]
            if listing
            else []
        )
        return sorted(name for name in names if not name.startswith("."))

    def touch(self) -> None:
        """Create an empty file, which becomes visible atomically on every storage backend."""
        self._fs.create(self._path, False).close()

    def create_temporary_folder(self) -> None:
        """Create this folder and register it for deletion when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete this folder now, but only if :meth:`create_temporary_folder` created it."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

"""File operations used by the commit protocol, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystemClient:
    """Lists, creates, renames and removes paths on the file system of `root`. It never overwrites."""

    def __init__(self, spark: SparkSession, root: str):
        self._java = spark.sparkContext._jvm
        self._path = self._java.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def sees_all_names(self) -> bool:
        """Check that listings are complete. In a non-UTF-8 locale, Java silently skips non-ASCII local file names."""
        is_local = self._system.getUri().getScheme() == "file"
        return (
            not is_local or self._java.System.getProperty("sun.jnu.encoding") == "UTF-8"
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def size_of(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def rename(self, source: str, target: str) -> None:
        # If the target is an existing directory, Hadoop would move the source into it instead of failing.
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory created by this run."""
        self._system.delete(self._path(directory), True)

    def remove_at_exit(self, directory: str) -> None:
        """Like `remove`, but deferred until Spark exits."""
        self._system.deleteOnExit(self._path(directory))

"""File listing and small text file I/O on any file system configured for Spark."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file's path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


class Files:
    """Wrapper for the Hadoop FileSystem operations that have no DataFrame equivalent."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def entries(self, path: str) -> list[FileEntry]:
        """List a folder's entries, or the file itself. Return an empty list if the path does not exist."""
        return sorted(
            FileEntry(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._list(path)
        )

    def total_size(self, path: str) -> int:
        """Return the size in bytes of a file or folder tree, or 0 if the path does not exist."""
        fs, hadoop_path = self._resolve(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._list(folder))

    def _list(self, path: str) -> list:
        fs, hadoop_path = self._resolve(path)
        return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new file by writing to a temporary path and renaming, so readers never see a partial write."""
        fs, hadoop_path = self._resolve(path)
        temp_path = hadoop_path.suffix(".unfinished")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise OSError(f"Could not create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, creating parent folders as needed. The target must not already exist."""
        fs, hadoop_path = self._resolve(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}")

    def create_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted recursively when the application exits."""
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
            raise OSError(f"Could not create {path}")
        fs.deleteOnExit(hadoop_path)

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder. Use only on paths the caller created in this run."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

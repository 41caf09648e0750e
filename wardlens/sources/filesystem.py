"""File and folder operations on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self, pattern: str) -> list[str]:
        """Return the child names matching a glob, or an empty list if this folder is missing."""
        if not self.exists():
            return []
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return [
            child.getPath().getName()
            for child in self._files.listStatus(self._path, glob_filter)
        ]

    def parquet_columns(self) -> list[str]:
        """Return the column names of the first data file, including partition columns.

        The list is empty if there are no data files. Unlike Spark's schema inference, this neither
        lists all files nor runs a job.
        """
        entries = self._files.listFiles(self._path, True)
        table_path = self.qualified()
        while entries.hasNext():
            entry = entries.next()
            path_parts = entry.getPath().toString().removeprefix(table_path).split("/")
            if entry.getLen() and not any(
                part.startswith(("_", ".")) for part in path_parts
            ):
                reader_class = getattr(
                    self._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
                )
                file_class = getattr(
                    self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
                )
                with closing(
                    reader_class.open(
                        file_class.fromStatus(entry, self._files.getConf())
                    )
                ) as reader:
                    fields = reader.getFileMetaData().getSchema().getFields()
                partition_cols = [
                    part.partition("=")[0] for part in path_parts[:-1] if "=" in part
                ]
                return [field.getName() for field in fields] + partition_cols
        return []

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small file, which must not exist yet."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def rename(self, target: str) -> None:
        """Rename this folder. Fail if ``target`` exists, as Hadoop would nest the folder in it."""
        if self._files.exists(self._path_class(target)):
            raise FileExistsError(f"{target} exists already")
        if not self._files.rename(self._path, self._path_class(target)):
            raise OSError(f"Could not rename {self.path} to {target}")

    def remove(self) -> None:
        """Delete this folder recursively. Use only on folders the caller has just created."""
        self._files.delete(self._path, True)


def require_input(spark: SparkSession, path: str) -> None:
    """Fail fast if an input is missing, before any work is done or output is written."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"Input not found: {path}")

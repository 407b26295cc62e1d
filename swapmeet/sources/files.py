"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Smaller files are not worth a shuffle, and larger files have enough row groups to be read in parallel.
_REPARTITION_BYTE_RANGE = range(2 << 20, 1 << 30)


class Location:
    """A file or folder on the file system resolved from its path: local, HDFS or cloud storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def children(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def rename(self, target: "Location") -> None:
        """Move to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self._path} to {target._path}")

    def remove(self) -> None:
        """Delete recursively. Use only on randomly named folders that the caller has just created."""
        self._files.delete(self._path, True)


def repartition_single_file(
    df: DataFrame, path: str | None, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys`` if the source is a single mid-sized file, to avoid decoding it all in one task."""
    source = Location(df.sparkSession, path) if path else None
    if source and source.is_file() and source.size() in _REPARTITION_BYTE_RANGE:
        return df.repartition(*keys)
    return df

"""Path operations on any file system Spark is configured for: local disk, HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
# Parquet v2 uses delta encoding, which suits sequential numbers and ids.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class Folder:
    """A folder that may not exist yet. ``folder / "name"`` returns a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def write(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        compact: bool = False,
        plain: Sequence[str] = (),
    ) -> None:
        """Write rows as Parquet, followed by ``SUCCESS_MARKER``. The folder must not already exist.

        ``compact`` trades CPU time for smaller files, which helps for dates, codes and ids but not for hashes.
        ``plain`` columns skip dictionary encoding, which only adds overhead for values that rarely repeat outside runs.
        """
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.options(
            **{f"parquet.enable.dictionary#{name}": "false" for name in plain}
        )
        writer.options(**(_COMPACT_WRITE_OPTIONS if compact else {})).parquet(
            self.path, partitionBy=partition_by
        )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read this folder as Parquet. Passing a schema avoids the schema inference job."""
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path
        )

    def store(self, rows: DataFrame, compact: bool = False) -> DataFrame:
        """Write rows and return a DataFrame backed by the written files."""
        self.write(rows, compact=compact)
        return self.read(rows.schema)

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> Folder:
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def create_temporary(self) -> Folder:
        """Create this folder, which must not already exist, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        fs, path = self.create()._resolve()
        fs.deleteOnExit(path)
        return self

    @contextmanager
    def temporarily(self) -> Iterator[Folder]:
        """Create this folder, which must not already exist, and delete it when the context exits."""
        cleanup = self.claim()
        try:
            yield self.create_temporary()
        finally:
            cleanup()

    def claim(self) -> Callable[[], None]:
        """Claim an unused path and return a callback that deletes it. Only claimed paths can be deleted."""
        if self.exists():
            raise FileExistsError(self.path)
        fs, path = self._resolve()

        def cleanup() -> None:
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

        return cleanup

    def move_to(self, target: Folder) -> None:
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def mark(self, marker: str) -> None:
        """Create an empty marker file. Unlike renaming a folder, this is atomic on every file system."""
        fs, path = (self / marker)._resolve()
        fs.create(path, False).close()

    def create_editable(self, name: str, text: str) -> None:
        """Create a new text file without a checksum sidecar, which a later edit would invalidate."""
        fs, path = (self / name)._resolve()
        while is_instance_of(
            self.spark.sparkContext._gateway,
            fs,
            "org.apache.hadoop.fs.FilterFileSystem",
        ):
            fs = fs.getRawFileSystem()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def file_size(self, name: str) -> int | None:
        """Return the size in bytes of a file in this folder, or None if it does not exist."""
        fs, path = (self / name)._resolve()
        return fs.getFileStatus(path).getLen() if fs.exists(path) else None

    def children(self) -> list[str]:
        """Return the sorted names of this folder's direct children."""
        return sorted(path.getName() for path in self._matching("*"))

    def marked_children(self, marker: str) -> list[str]:
        """Return the sorted names of the direct subfolders that contain the marker file."""
        return sorted(
            path.getParent().getName() for path in self._matching(f"*/{marker}")
        )

    def _matching(self, pattern: str) -> list:
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        fs, path = (Folder(self.spark, escaped_path) / pattern)._resolve()
        return [status.getPath() for status in fs.globStatus(path) or ()]

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

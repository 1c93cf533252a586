"""Small-file I/O and directory listings on any file system accessible to the session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starmart import __version__


class Location:
    """A local, HDFS or object-store path. Used only for metadata; table data is read and written by Spark."""

    def __init__(self, spark: SparkSession, path: str, parent: Location | None = None):
        self._spark = spark
        if parent:
            self._text = f"{parent}/{path}"
            self._path = parent._path.suffix(f"/{path}")
            self._system = parent._system
        else:
            self._text = path
            self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
            self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, name, parent=self)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves the same way on every machine."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries."""
        return [entry.getPath().getName() for entry in self._entries()]

    def last_name(self) -> str | None:
        """Return the last entry name in sort order, without fetching the others from the JVM."""
        entries = self._entries()
        return entries[-1].getPath().getName() if len(entries) else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Write to a temporary file and rename it into place, so that readers never see a partial write."""
        jvm = self._spark._jvm
        temp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        file_context.getFileContext(
            self._system.getUri(), self._system.getConf()
        ).rename(temp_file._path, self._path, options)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def _entries(self):
        """List entries with a glob, since Hadoop sorts glob matches but does not guarantee listing order."""
        return self._system.globStatus((self / "*")._path) or []


class TemporaryFolder(Location):
    """A new, uniquely named directory under ``parent``, deleted on application exit unless removed earlier.

    These are the only paths that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def fingerprint(spark: SparkSession, path: str) -> int:
    """Hash the path, size and modification time of every file under ``path``, together with the library version.

    File contents are not read. Subdirectories are included recursively, as they are when reading exports.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    hashes = F.xxhash64("path", "length", "modificationTime")
    return files.agg(F.xxhash64(F.bit_xor(hashes), F.lit(__version__))).first()[0]
